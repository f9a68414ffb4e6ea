"""Encoding, packing and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelfstat.llm import bpe, packing, token_files

# Made up for these tests: special tokens, unusual characters, long words, nothing at all.
TEXTS = [
    None, "", " \n ", "Don't STOP, we'd say", "<|endoftext|>x<|startoftext|>", "\x1c\x1da\x1fb", "a" * 3000,
    "Été ΣΑΣ İx ǅ ﬁ ½² ３", "日本語 12", "same words here", "same words here",
    "word " * 9000, "=" * 200 + "!?" * 50,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_random_texts_encode_like_the_library(vocabulary, library):
    rng = random.Random(1)
    ranges = [(32, 127), (160, 0x3000), (0x3000, 0xD7FF), (0x10000, 0x1FFFF)]
    texts = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(60)) for _ in range(300)]
    for text, ids in zip(texts, bpe.Encoder(vocabulary).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encode_and_decode(docs, vocabulary, library):
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_covers_every_token_once(docs, vocabulary, library):
    sequences = defaultdict(list)
    covered = defaultdict(int)
    for r in packing.pack_documents(docs, vocabulary, end_id=1, size=512).collect():
        ids = [*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start : r.start + r.length]
        assert r.start == r.piece * 512 and len(ids) == r.length
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 512
    total = sum(covered.values())
    assert len(covered) == len(TEXTS) and len(sequences) == -(-total // 512)


def test_fullest_sequence_closes_first():
    packer = packing.BestFit(size=10, bins=2)
    assert [packer.place(n) for n in (6, 8, 9)] == [(0, 0), (1, 0), (2, 0)]
    assert packer.place(2) == (0, 6)  # the sequence with 8 is closed
    with pytest.raises(ValueError):
        packer.place(11)


def test_token_counts_across_blocks(spark, docs, vocabulary, library):
    index = token_files.write_token_files(docs, vocabulary, end_id=49407)
    for block_bytes in (64, 1 << 20):
        counts = token_files.count_tokens(index.select("path").distinct(), 49407, block_bytes=block_bytes)
        rows = index.join(counts, ["path", "ordinal"]).collect()
        assert len(rows) == len(TEXTS) == counts.count()
        for row in rows:
            if "<|" not in (TEXTS[row.doc_id] or ""):  # ordinary text in token files
                assert row.n_tokens == len(library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids)


def test_empty_table(docs, vocabulary):
    nothing = docs.where("false")
    assert packing.pack_documents(nothing, vocabulary, 1).count() == 0
    assert token_files.document_token_counts(nothing, vocabulary, 49407).count() == 0
