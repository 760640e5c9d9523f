"""Personal data in text, disguised or not, with its place in the original.

Plain e-mail addresses, IPv4 addresses, card and phone numbers are found in the text as it
stands. Disguised ones are found in a rewritten copy: look-alike letters and digits become
ASCII, spelled digits become digits, and "(at)" or "dot" become signs. The rewriting keeps,
for each character, the place that it came from, so a find there maps back to the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a number starts where a run of digits starts, so long runs are read once
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

#: Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = str.maketrans("аеорсухіјѕАВЕКМНОРСТХІЈЅοανΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                           "aeopcyxijsABEKMHOPCTXIJSoavABEZHIKMNOPTYX")
#: Full-width forms stand in ASCII order.
LOOKALIKES |= {0xFF01 + i: 0x21 + i for i in range(94)}

SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
           "eight": "8", "nine": "9", "plus": "+"}
_SPELLED = "|".join(SPELLED)
_DIGIT_RUN = re.compile(rf"\b(?=[efnopstz])(?:{_SPELLED})(?:[ .,()-]+(?:{_SPELLED}|[0-9]+)){{5,}}\b", re.IGNORECASE)
_WORD_OR_GAP = re.compile(r"[A-Za-z]+|[ ,]+")
_SIGN = re.compile(r"[\[({<]\s*+(?:at|@|dot|\.)\s*+[\])}>]", re.IGNORECASE)
_SPACE = re.compile(r"\s*+")
_SPOKEN = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}( at )[A-Za-z0-9-]{1,63}((?: dot [A-Za-z0-9-]{2,63})+)", re.IGNORECASE)
_DOT = re.compile(" dot ", re.IGNORECASE)
_LOOKALIKE = re.compile("[Ͱ-ӿ！-～]")
#: What :func:`rewrite` changes; a text without any of these holds no disguise. A spoken address has a dot.
_DISGUISES = (_LOOKALIKE, _SIGN, _DOT, _DIGIT_RUN)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < at and (m := _DOMAIN.match(text, at)):
            yield begin, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def find_plain(text: str) -> list[tuple[int, int, str]]:
    """Spans of undisguised personal data (start, end, kind), by start and then kind."""
    found = [(*span, "email") for span in emails(text)]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "." in text:
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def rewrite(text: str) -> tuple[str, list[int]]:
    """The text without disguises, and for each of its characters (and the end) its place in ``text``."""
    shown = text.translate(LOOKALIKES)  # one character for one
    edits: list[tuple[int, int, str]] = []
    for m in _DIGIT_RUN.finditer(shown):
        edits += [(m.start() + w.start(), m.start() + w.end(), SPELLED.get(w[0].lower(), "")) for w in _WORD_OR_GAP.finditer(m[0])]
    after = 0
    for m in _SIGN.finditer(shown):  # with the white space around it
        begin, after = after + len(shown[after:m.start()].rstrip()), _SPACE.match(shown, m.end()).end()
        edits.append((begin, after, "@" if "at" in m[0].lower() or "@" in m[0] else "."))
    for m in _SPOKEN.finditer(shown):
        edits.append((*m.span(1), "@"))
        edits += [(m.start(2) + d.start(), m.start(2) + d.end(), ".") for d in _DOT.finditer(m[2])]
    out, places, at = [], [], 0
    for begin, end, new in sorted(edits):
        if begin < at:
            continue
        out += [shown[at:begin], new]
        places += [*range(at, begin), *[begin] * len(new)]
        at = end
    return "".join([*out, shown[at:]]), [*places, *range(at, len(text) + 1)]


def find_disguised(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans in ``text`` of personal data that only shows after :func:`rewrite`: those not within a plain one."""
    if not any(pattern.search(text) for pattern in _DISGUISES):
        return []
    shown, places = rewrite(text)
    spans = [(places[a], places[b - 1] + 1, kind) for a, b, kind in find_plain(shown)]
    # a last character that stands for a word ends where the next one begins
    spans = [(a, max(b, places[e]) if e < len(places) else b, kind)
             for (a, b, kind), (_, e, _) in zip(spans, find_plain(shown))]
    spans = [(a, a + len(text[a:b].rstrip()), kind) for a, b, kind in spans]
    return [s for s in spans if not any(a <= s[0] and s[1] <= b for a, b, _ in plain)]


def listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


RESULT = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()),
                    ("spans", pa.string()), ("n_disguised", pa.int64())])


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its personal data.

    Columns: doc_id; n_email, n_ip, n_card and n_phone (undisguised ones); base_sha256, the hash of their
    spans as kind:start:end, joined by commas; spans, the same text for all spans, disguised ones too; and
    n_disguised. Places count characters, the end is exclusive. A null text is empty and has no spans.
    Repeated rows each give a row; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py() or ""
                plain = find_plain(text)
                more = find_disguised(text, plain)
                every = sorted(plain + more, key=lambda s: (s[0], KINDS.index(s[2])))
                kinds = [kind for _, _, kind in plain]
                rows.append((doc_id, *map(kinds.count, KINDS), hashlib.sha256(listed(plain).encode()).hexdigest(),
                             listed(every), len(more)))
            yield pa.RecordBatch.from_pylist([dict(zip(RESULT.names, r)) for r in rows], schema=RESULT)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")
