import re

from shockcast.llm.pii_scan import find_disguised, find_plain, scan_documents

# all addresses and numbers here are made up for the tests
CARD = "4111 1111 1111 1111"


def simple(text):
    """The rules stated with one pattern for each kind."""
    luhn = lambda s: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(s))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    found = [(*m.span(), k) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)]
    return sorted(found, key=lambda s: (s[0], list(rules).index(s[2])))


def test_plain_finds_follow_the_patterns():
    import random
    rng = random.Random(2)
    parts = ["a.b@c.d", "@", ".", "a", "1.2.3.4", "256.1.1.1", ".5", "0001", CARD, "4111-1111-1111-1112", "+1 (555) 010-9999",
             "+", " ", "-", "7", "x@y", "é", "@z.example", "\n", "(", "0012.3.4.5"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert find_plain(text) == simple(text), text


def test_disguises_map_back_to_the_source():
    cases = {
        "write to jane.doe (at) mail [dot] example [dot] com today": ("email", "jane.doe (at) mail [dot] example [dot] com"),
        "ask bob at example dot com please": ("email", "bob at example dot com"),
        "ѕam@ехample.com.": ("email", "ѕam@ехample.com"),
        "call plus one five five five, zero one zero, nine nine nine nine now": (
            "phone", "plus one five five five, zero one zero, nine nine nine nine"),
        "card ４１１１ １１１１ １１１１ １１１１ end": ("card", "４１１１ １１１１ １１１１ １１１１")}
    for text, (kind, source) in cases.items():
        begin = text.index(source)
        assert find_disguised(text, find_plain(text)) == [(begin, begin + len(source), kind)], text
    for text in ("Meet me at noon. one two three", "we look at example.com", "привет мир", "at dot at dot"):
        assert find_disguised(text, find_plain(text)) == [], text


def test_every_disguise_is_looked_for():
    for source, kind in {"jan@mail[.]example[.]com": "email", "192[.]168[.]0[.]1": "ip",
                         "plus 1 five 5 five 5 zero 1 zero 9 nine": "phone"}.items():
        assert (4, 4 + len(source), kind) in find_disguised(f"see {source} now", []), source


def test_disguised_finds_that_reach_beyond_plain_ones():
    text = "to mаria@example.com"  # the second letter is Cyrillic
    plain = find_plain(text)
    assert plain == [(5, 20, "email")] and find_disguised(text, plain) == [(3, 20, "email")]
    text = "tо maria@example.com"
    assert find_disguised(text, find_plain(text)) == []


def test_odd_rows(docs):
    rows = [(1, None), (2, ""), (3, "1" * 300_000), (4, "a" * 300_000), (5, "x@y.example"), (5, "x@y.example")]
    out = sorted(map(tuple, scan_documents(docs(rows)).collect()))
    assert [r[:5] for r in out] == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0), (5, 1, 0, 0, 0), (5, 1, 0, 0, 0)]
    assert out[-1][6] == "email:0:11"
    assert scan_documents(docs([])).count() == 0
