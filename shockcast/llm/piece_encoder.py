"""Token ids of whole texts, with the ids of each word remembered.

A tokenizer's rules never look across the gap between two words, so a text's ids are the
ids of its words in a row. Words repeat, so most of them are looked up instead of encoded
again; the result equals that of encoding the text in one piece.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shockcast.llm.word_hashes import slices

#: White space by Unicode, as the tokenizers' patterns see it.
_GAP = "\t\n\x0b\x0c\r \x85\xa0  -     　"
#: With spaces kept, one space before a word belongs to it, and a longer gap splits before its last character.
_WITH_SPACES = re.compile(f" ?[^{_GAP}]+|[{_GAP}]+(?![^{_GAP}])|[{_GAP}]+")
_WITHOUT_SPACES = re.compile(f"[^{_GAP}]+")

#: Remembered words, and characters of the longest one; together they bound the memory.
MOST_WORDS, LONGEST_WORD = 600_000, 48
#: Texts whose new words are encoded together.
TOGETHER_BYTES = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers.

    ``spaces``: whether the vocabulary encodes white space (byte-level) or drops it. A text that holds the name of an added
    token, such as an end mark, is encoded in one piece, as these names may stand inside words.
    """

    def __init__(self, path: str, spaces: bool):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = (_WITH_SPACES if spaces else _WITHOUT_SPACES).findall
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.fresh: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        return self.fresh[piece]

    def _pieces(self, text: str) -> list[str]:
        return [text] if any(name in text for name in self.added) else self.pieces(text)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """All ids of each text; a null text has none. Words that are new in some texts are encoded together."""
        for a, b in slices(texts, TOGETHER_BYTES):
            split = [self._pieces(text or "") for text in texts[a:b].to_pylist()]
            new = [piece for piece in set(chain.from_iterable(split)) if piece not in self]
            ids = [found.ids for found in self.tokenizer.encode_batch(new, add_special_tokens=False)]
            data = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = [0, *(4 * n for n in accumulate(map(len, ids)))]
            self.fresh = {piece: data[ends[i]:ends[i + 1]] for i, piece in enumerate(new)}
            if len(self) < MOST_WORDS:
                self.update((piece, found) for piece, found in self.fresh.items() if len(piece) <= LONGEST_WORD)
            for pieces in split:
                yield b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        """All ids of one text."""
        return next(self.encode_all(pa.array([text], pa.string())))


@functools.cache
def encoder(path: str, spaces: bool) -> PieceEncoder:
    """The process's encoder for a vocabulary; later tasks find the words of earlier ones.

    A task has one core, so the tokenizer uses one thread.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path, spaces)
