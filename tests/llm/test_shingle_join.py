import random
from collections import Counter

import numpy as np

from shockcast.llm import shingle_join
from shockcast.llm.shingle_join import compare, fewest_matches, keep_one_of_each, near_duplicates, probably_in


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    sets = [(i, runs(t)) for i, t in rows if i is not None]
    near = [(a, b) for n, (a, x) in enumerate(sets) for b, y in sets[n + 1:] if x and y and len(x & y) / len(x | y) >= 0.8]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    links = Counter(x for pair in near for x in pair)
    return sorted((i, root[i], links[i]) for i, _ in sets)


def rows():
    rng = random.Random(8)
    out = []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 40, 150]))]
        for _ in range(rng.randint(1, 12)):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(3000)}"
            out.append(" ".join(text))
    rng.shuffle(out)
    return [*enumerate(out), (900, None), (901, ""), (902, "... !"), (None, out[0])]


def test_equals_comparing_all_documents(docs, monkeypatch):
    expected = by_hand([r for r in rows() if r[0] != 902] + [(902, "")])
    assert sorted(map(tuple, near_duplicates(docs(rows())).collect())) == expected
    assert sum(n for _, _, n in expected) > 80
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", 3)  # groups in several blocks
    assert sorted(map(tuple, near_duplicates(docs(rows())).collect())) == expected


def test_texts_of_one_block_are_linked_only_once():
    alike = [np.arange(10, dtype=np.uint64)] * 2
    links = lambda across: compare(np.arange(2), np.ones(2, np.int64), np.zeros(2, int), across, np.zeros((2, 128), np.uint32), alike,
                                   0.8, fewest_matches(0.8))[0].tolist()
    assert links(across=False) == [1, 1]
    assert links(across=True) == [0, 0]  # the other block is empty


def test_one_of_each_class_stays(docs):
    kept = [r.doc_id for r in keep_one_of_each(docs(rows())).collect()]
    assert sorted(kept, key=str) == sorted([None, *{c for _, c, _ in by_hand(rows()[:-2])}, 902], key=str)
    assert near_duplicates(docs([])).count() == 0


def test_filter_keeps_every_member_and_few_others(spark, docs):
    members = spark.range(0, 3000, 3).withColumnRenamed("id", "text_id")
    kept = {r.doc_id for r in probably_in(docs([(i, "a") for i in range(3000)]), members).collect()}
    assert kept >= set(range(0, 3000, 3)) and len(kept) < 1010
