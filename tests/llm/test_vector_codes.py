import hashlib

import numpy as np
import pytest

from shockcast.llm.vector_codes import Slices, compress_vectors, decode, encode, learn_codebooks
from shockcast.llm.vector_rows import whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label string, code int"


def by_hand(vectors):
    """Codes, errors and codebooks, with every part compared with every entry."""
    x = np.floor(1024 * np.array(vectors)).astype(int).reshape(len(vectors), 4, -1)
    books = [x[:256, p].copy() for p in range(4)]

    def nearest(p):
        far = ((x[:, p][:, None] - books[p]) ** 2).sum(2)
        return far.argmin(1), far.min(1)

    for _ in range(4):
        for p in range(4):
            own, _ = nearest(p)
            for entry in set(own.tolist()):
                books[p][entry] = x[own == entry, p].sum(0) // (own == entry).sum()
    found = [nearest(p) for p in range(4)]
    return ["".join(f"{own[i]:02x}" for own, _ in found) for i in range(len(x))], sum(e for _, e in found), books


def test_equals_full_comparison(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(700, 12)) * (rng.random(700)[:, None] < 0.7), 1)  # many ties and repeated vectors
    codes, errors, books = by_hand(x)
    frame = spark.createDataFrame([(i, v.tolist(), "ab"[i % 2], 7) for i, v in enumerate(x)], SCHEMA)
    out = compress_vectors(frame.repartition(5)).orderBy("vec_id").collect()
    assert [r.code for r in out] == codes and [r.error for r in out] == errors.tolist()
    assert [r.label_error for r in out[:2]] == [errors[::2].sum(), errors[1::2].sum()]
    numbers = ",".join(str(n) for book in books for entry in book for n in entry)
    assert {r.codebooks_sha256 for r in out} == {hashlib.sha256(numbers.encode()).hexdigest()}


def test_a_code_stands_for_a_vector_at_the_stated_distance(spark):
    rng = np.random.default_rng(4)
    frame = spark.createDataFrame([(i, v.tolist(), None, 0) for i, v in enumerate(rng.normal(size=(300, 8)))], SCHEMA)
    rows, _ = whole_vectors(frame, "vec_id")
    books = learn_codebooks(rows)
    coded = {r.vec_id: r for r in encode(rows, books).collect()}
    for r in rows.collect():
        assert ((np.array(r.x) - decode(coded[r.vec_id].code, books)) ** 2).sum() == coded[r.vec_id].error


@pytest.mark.parametrize("spread", [1, 30, 10_000])
def test_slices_find_the_nearest_from_any_radius(spread):
    rng = np.random.default_rng(spread)
    book, points = rng.integers(-spread, spread + 1, (256, 5)), rng.integers(-3 * spread, 3 * spread + 1, (400, 5))
    far = ((points[:, None] - book) ** 2).sum(2)
    for radius in (1, spread, 100 * spread):
        slices = Slices(book)
        slices.radius = radius
        entry, error = slices.nearest(points)
        assert (entry == far.argmin(1)).all() and (error == far.min(1)).all()


def test_odd_vectors(spark):
    good = [0.5] * 4
    rows = [(1, good, None, 0), (1, good, None, 0), (None, good, "a", 0), (2, None, "a", 0), (3, [], "a", 0), (4, [1.0, None, 1.0, 1.0], "a", 0),
            (5, [float("nan")] * 4, "a", 0), (6, [float("-inf")] * 4, "a", 0), (7, [1.0], "a", 0), (8, [-1e300] * 4, "a", 0)]
    out = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.code, r.error) for r in out) == [(0, "00000000", 0), (1, "00000000", 0), (1, "00000000", 0), (8, "02020202", 0)]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    three = compress_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0], "a", 0)], SCHEMA)).first()  # the last part is filled up
    assert (three.code, three.error) == ("00000000", 0)
