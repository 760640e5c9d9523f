import functools
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shockcast.llm.mixture_packing import cut, cut_shared, pack, plan_phases, stride
from shockcast.llm.piece_encoder import PieceEncoder, tokenizer_path
from shockcast.llm.token_store import read_document, read_token_index, write_token_store

ROWS = [(5, "Hello  world\n\n it's 10 o'clock"), (2, None), (3, ""), (9, "é" * 30_000), (9, "same id"), (None, "no id"),
        (1, "Tabs\tand\x0bmore \x1c\x85 end <|endoftext|> ")]


@functools.cache
def tokenizer(name):
    loaded = Tokenizer.from_file(tokenizer_path(name))
    return loaded


def whole(name, text, end_id=2):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name,spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_encode_as_the_whole_text(name, spaces):
    rng = random.Random(5)
    encoder, parts = PieceEncoder(tokenizer_path(name), spaces), [" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x1f", "\x85", "'s",
        "'ll", "Don't", "é", "é", "Σ", "ΑΣ", "12", "!?", "<|endoftext|>", "​", "漢字", "a"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(name, text)[:-1], repr(text)


def test_store_round_trip(spark, docs):
    path = os.path.join(tempfile.mkdtemp(), "store")
    write_token_store(docs(ROWS), path, tokenizer_path("byte_bpe_50k.json"), 2)
    got = sorted(read_token_index(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 5, 9, 9]
    assert sorted(r.ids_crc32 for r in got) == sorted(crc(whole("byte_bpe_50k.json", t)) for _, t in ROWS)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)]).tolist()[:-1]
    assert read_document(spark, path, 5) == whole("byte_bpe_50k.json", ROWS[0][1])
    assert read_document(spark, path, 4) is None


def test_empty_store(spark, docs):
    path = os.path.join(tempfile.mkdtemp(), "store")
    write_token_store(docs([]), path, tokenizer_path("byte_bpe_50k.json"), 2)
    assert read_token_index(spark, path).count() == 0


@pytest.mark.parametrize("weights", [None, [5.0, 1.0, 1.0, 2.0]])
def test_sequences_fill_gaplessly(weights):
    rng = random.Random(1)
    for size in (16, 64):
        totals = [rng.randint(1000, 2000), 300, 400, rng.randint(1, 900)]
        phases = plan_phases(totals, weights)
        filled = {}
        for queue, total in enumerate(totals):
            at = 0
            while at < total:
                end = min(total, at + rng.randint(1, 90))
                pieces = list(cut(phases, queue, at, end, size))
                assert [p[0] for p in pieces] == [at, *(p[1] for p in pieces[:-1])] and pieces[-1][1] == end
                for a, b, sequence, offset in pieces:
                    filled.setdefault(sequence, []).append((offset, offset + b - a, queue))
                at = end
        for sequence, parts in filled.items():
            parts.sort()
            assert [p[0] for p in parts] == [0, *(p[1] for p in parts[:-1])]
            assert parts[-1][1] == min(size, sum(totals) - sequence * size)
            if not weights and parts[-1][1] == size:
                for queue, total in enumerate(totals):
                    share = sum(b - a for a, b, q in parts if q == queue)
                    assert abs(share - size * total / sum(totals)) < 2


def test_small_sources_take_turns():
    size, each, sources = 4096, 40_007, 100
    total = each * sources
    for sizes in ([total], [total * 3, total], [total * 90, total]):  # alone, and beside a large source
        phases, queue, given, filled = plan_phases(sizes), len(sizes) - 1, {}, 0
        for source in range(sources):
            at = source * each
            for a, b, sequence, _ in cut_shared(phases, queue, at, at + each, size, total, stride(total // 64)):
                assert a == at
                at = b
                tenth = min(sequence * size * 10 // sum(sizes), 9)
                given[source, tenth] = given.get((source, tenth), 0) + b - a
                filled += b - a
        assert filled == total
        assert all(abs(given.get((source, tenth), 0) - each / 10) < 400 for source in range(sources) for tenth in range(10))


@pytest.mark.parametrize("weights", [None, {"src0": 3.0, "src1": 1.0}])
def test_every_id_lies_in_one_piece(spark, docs, weights):
    rows = [(i, "word and more words " * (i % 17)) for i in range(80)] + [(200, None), (201, "")]
    out = pack(docs(rows), tokenizer_path("word_bpe_49k.json"), 2, size=64, weights=weights).collect()
    for doc_id, text in rows:
        ids, at = whole("word_bpe_49k.json", text), 0
        for p in sorted((p for p in out if p.doc_id == doc_id), key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == crc(ids[at:at + p.length])
            at += p.length
        assert at == len(ids)
    ends = {}
    for p in sorted(out, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert all(n == 64 for s, n in ends.items() if s != max(ends))
    assert pack(docs([]), tokenizer_path("word_bpe_49k.json"), 2).count() == 0
