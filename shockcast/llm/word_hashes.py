"""Words of a batch of texts as NumPy arrays of hashes and byte positions.

A word is a run of letters, digits and non-ASCII characters; A-Z count as a-z. The
functions work on the UTF-8 bytes of a whole batch at once, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 256 << 10

SHINGLE_WORDS = 5

#: Base of the polynomial hashes of sequences.
BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)
#: Lower-cased byte for each byte of a word, 0 for a byte between words.
LOWER_OR_GAP = np.array([b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0
                         for b in range(256)], dtype=np.uint8)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` (at least)."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, 1024), base, dtype=np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_sums(values: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any slice by :func:`slice_hash`."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])


def slice_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]``, the same wherever the slice stands."""
    return (sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start]


@dataclass
class Words:
    """Words of some texts in order. ``first`` has, for each text, the index of its first
    word, and the number of all words at the end; ``start`` and ``end`` are byte positions
    in ``data``, where text ``i`` begins at ``text_start[i]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    text_start: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins (with the end); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def words(texts: pa.Array) -> Words:
    """All words of ``texts``."""
    data, at = utf8(texts)
    lower = LOWER_OR_GAP[data]
    inside = lower > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]])[: len(data)] | edge[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]])[: len(data)] | edge[1:])) + 1
    hashes = mix(slice_hash(sequence_sums(_BYTE_VALUES[lower]), starts, ends))
    return Words(hashes, starts, ends, np.searchsorted(starts, at), data, at)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``most`` bytes each; a longer text stands alone."""
    sizes = np.asarray(pc.binary_length(texts.fill_null("")), dtype=np.int64)
    begin, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > most:
            yield begin, i
            begin, held = i, 0
        held += n
    if begin < len(sizes):
        yield begin, len(sizes)


def shingles(found: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and for each text the index of its first run (with
    the end). A text of fewer words, but not none, has one run of all its words."""
    sums = sequence_sums(found.hashes)
    counts = np.diff(found.first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(first[-1]) - np.repeat(first[:-1] - found.first[:-1], runs)
    end = np.minimum(begin + n, np.repeat(found.first[1:], runs))
    return mix(slice_hash(sums, begin, end)), first
