import random
import re

from shockcast.llm.line_dedup import NEAR_WORDS, dedup_lines, repeated_lines

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def one_edit(a, b):
    if a == b:
        return True
    a, b = sorted((a, b), key=len)
    if len(b) < NEAR_WORDS or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(rows):
    seen, out = [], set()
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for i, line in enumerate((text or "").split("\n")):
            words = WORD.findall(line.lower())
            if words:
                if any(one_edit(words, s) for s in seen):
                    out.add((doc_id, i))
                seen.append(words)
    return out


def test_equals_comparing_all_lines(spark, docs):
    rng = random.Random(4)
    lines = [[rng.choice("abc") for _ in range(rng.randint(1, 14))] for _ in range(12)]

    def changed():
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(line) + 1)
            line[at:at + rng.randint(0, 1)] = [rng.choice("abcd")] * rng.randint(0, 1)
        return rng.choice([" ", ", "]).join(line)

    rows = [(i, "\n".join(changed() for _ in range(rng.randint(0, 7))) + rng.choice(["", "\n", "\n\n"])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, "a b c d e f")]
    got = {tuple(r) for r in repeated_lines(docs(rows).select("doc_id", "text").where("doc_id is not null")).collect()}
    expected = by_hand(rows)
    assert got == expected and len(expected) > 50


def test_texts_lose_only_repeated_lines(docs):
    boiler = "All rights reserved by the made up company, two thousand and one."
    rows = [(1, f"first\n{boiler}\nend"), (2, f"{boiler.upper()}\nSecond  text\n"), (3, boiler.replace("one", "two")),
            (4, None), (None, boiler), (5, "short\n--\nShort!\n--")]
    out = {r.doc_id: r for r in dedup_lines(docs(rows)).collect()}
    assert [out[i].text for i in (1, 2, 3, 4, 5, None)] == [rows[0][1], "Second  text\n", "", None, "short\n--\n--", boiler]
    assert (out[2].n_lines, out[2].n_removed, out[2].source, out[2].part) == (3, 1, "src2", "extra")
    assert dedup_lines(docs([])).count() == 0


def test_equal_keys_alone_remove_nothing(spark, docs, monkeypatch):
    """Every line gets the keys of the first, as if all hashes collided."""
    from shockcast.llm import line_dedup

    rows = [(1, "one two three four five six seven eight nine ten"), (2, "one two three four five six seven eight nine eleven"),
            (3, "ten nine eight seven six five four three two one")]
    keys = spark.createDataFrame([(k, h, 0) for k in (1, 2) for h in [r.hash for r in docs(rows).mapInArrow(
        line_dedup._lines, "doc_id long, line int, hash long, halves array<long>").collect()]], "key long, hash long, role byte")
    monkeypatch.setattr(line_dedup, "stored", lambda df, purpose, own=line_dedup.stored: own(keys if purpose == "variants" else df, purpose))
    assert [tuple(r) for r in line_dedup.repeated_lines(docs(rows)).collect()] == [(2, 0)]


def test_one_edit():
    from shockcast.llm.line_dedup import one_edit

    cases = {("a b c", "a x c"): True, ("a b c", "a c"): True, ("a b c", "a b c d"): True, ("b c", "a b c"): True, ("a b", "a b"): False,
             ("a b c", "c b a"): False, ("a b c d", "a b"): False, ("a b c", "x a b"): False, ("", "a"): True}
    assert {(a, b): one_edit(a.split(), b.split()) for a, b in cases} == cases
    assert {(a, b): one_edit(b.split(), a.split()) for a, b in cases} == cases


def test_clashing_column_names(spark, docs):
    rows = docs([(1, "same words"), (2, "same words\nnew")]).withColumnsRenamed({"part": "repeated", "score": "repeated_in"})
    assert {r.doc_id: (r.text, r.repeated, r.repeated_in) for r in dedup_lines(rows).collect()} == {1: ("same words", "extra", 1), 2: ("new", "extra", 1)}
