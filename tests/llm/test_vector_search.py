import numpy as np
import pyarrow as pa

from shockcast.llm.vector_search import PLACED_ROWS, Index, nearest_vectors, placed

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def by_hand(ids, x, every, k):
    out = {}
    for i, q in zip(ids, x):
        if i % every == 0:
            scores = x @ q
            out[i] = [(ids[j], scores[j]) for j in sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j])) if ids[j] != i][:k]
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 32)).astype("<f4").astype(float)
    frame = spark.createDataFrame([(i, v.tolist(), 0, 0.0) for i, v in enumerate(x)], SCHEMA)
    expected, got = by_hand(range(len(x)), x, 50, 20), {}
    for r in nearest_vectors(frame, every=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert np.isclose(r.score, x[r.query_id] @ x[r.vec_id], rtol=1e-12)
    assert set(got) == set(expected) and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in expected[q]} & set(got[q])) / 20 for q in got]) >= 0.9


def test_copies_ties_and_odd_vectors(spark):
    same, other = [3.0, 4.0], [1.0, 0.0]
    rows = [(i, same) for i in range(40)] + [(50, other), (60, None), (70, [0.0, 0.0]), (80, [float("nan"), 1.0]), (90, [None, 1.0]),
                                             (100, [float("inf"), 1.0]), (None, same)]
    out = {}
    for r in nearest_vectors(spark.createDataFrame([(i, v, 0, 0.0) for i, v in rows], SCHEMA), every=10, k=5).orderBy("rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(out) == {0, 10, 20, 30, 50}
    assert out[0] == [(n, n, 25.0) for n in range(1, 6)]
    assert [v for _, v, _ in out[10]] == [0, 1, 2, 3, 4] and out[50] == [(n + 1, n, 3.0) for n in range(5)]


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0], 0, 0.0), (1, [2.0], 0, 0.0)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(two, every=2).collect()] == [(0, 1, 1, 2.0)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), every=2).count() == 0


def test_copies_for_many_lists_come_in_small_batches():
    rng = np.random.default_rng(4)
    x, index = rng.normal(size=(300, 4)).astype("<f4"), Index(rng.normal(size=(1000, 5)), np.eye(5), 100.0)
    batch = pa.RecordBatch.from_pydict({"query": list(range(300)), "vector": [v.tobytes() for v in x]})
    parts = list(placed(batch, "query", index, 700))
    assert max(map(len, parts)) <= PLACED_ROWS
    rows = pa.Table.from_batches(parts)
    assert len(set(zip(rows["query"].to_pylist(), rows["list"].to_pylist()))) == len(rows) == 300 * 700
