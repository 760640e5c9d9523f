import hashlib
import random
import re

from shockcast.llm import decontaminate
from shockcast.llm.decontaminate import find_leaks, leak_report, remove_contaminated, source_spans

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items, n):
    words, hit, ids = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        for i in range(max(1, len(own) - n + 1)) if own else ():
            window = own[i:i + n]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item_id)
    return len(words), hit, ids


def random_rows():
    rng = random.Random(3)
    words = ["a", "B", "é", "ÉA", "x1", "a b"]
    some = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    return ([(i, some(rng.randint(0, 60))) for i in range(60)] + [(98, None), (99, ""), (7, "a b"), (7, "a b")],
            [(i, some(rng.randint(1, 6))) for i in range(12)] + [(50, None), (51, "..."), (None, "a")])


def test_equals_a_search_word_by_word(spark, docs):
    rows, items = random_rows()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, leak_report(docs(rows), benchmark, 3).drop("spans").collect()))
    expected = []
    for doc_id, text in rows:
        n, hit, ids = by_hand(text, [i for i in items if i[0] is not None], 3)
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append((doc_id, n, len(hit), len(ids), digest, bool(hit)))
    assert got == sorted(expected)
    assert sum(r[-1] for r in expected) > 10


def test_several_passes_find_the_same(spark, docs, monkeypatch):
    rows, items = random_rows()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = sorted(find_leaks(docs(rows), benchmark, 3).collect())
    clean = sorted(remove_contaminated(docs(rows), benchmark, 3).collect())
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 40)
    assert sorted(find_leaks(docs(rows), benchmark, 3).collect()) == once
    assert sorted(remove_contaminated(docs(rows), benchmark, 3).collect()) == clean
    assert len(clean) == sum(not r.hit_words for r in once)


def test_spans_lie_in_the_original(spark, docs):
    text = "See: One, TWO\nthree! End."
    row = leak_report(docs([(1, text)]), spark.createDataFrame([(1, "one two three")], "item_id long, text string")).first()
    assert row.spans == "5:19" and text[5:19] == "One, TWO\nthree"
    assert source_spans(text, []) == []


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert leak_report(docs([(1, "a b")]), none).first().n_words == 2
    assert leak_report(docs([]), none).count() == 0
    assert remove_contaminated(docs([(1, "a b")]), none).count() == 1
