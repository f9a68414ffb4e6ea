"""Token alignment, vector codes and benchmark passages against plain versions, all columns included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfstat.llm import decontamination, queries, token_alignment, vector_codes
from shelfstat.llm.fm_index import FmIndex

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}  # other letters stay as they are


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def tables(spark, scratch):
    """Writes tables to a folder of their own, which the queries then read."""

    def write(**named) -> str:
        folder = tempfile.mkdtemp(dir=scratch)
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    for size in (2, 5, 70):
        symbols = np.append(np.tile(rng.integers(0, size, 150), 3), 0)
        index = FmIndex(symbols, size)
        phrases = rng.integers(1, size, (40, 4))
        phrases[::3, :2] = 0  # shorter ones
        for phrase, low, high in zip(phrases, *index.find(phrases), strict=True):
            wanted = phrase[phrase > 0]
            places = [i for i in range(len(symbols) - len(wanted) + 1) if (symbols[i : i + len(wanted)] == wanted).all()]
            assert sorted(index.locate(np.arange(low, high))) == places


def passages(docs: list, items: list, width: int = 10) -> dict:
    """Number, words, words hit, and items of every document, window by window."""
    windows = defaultdict(set)
    for item, text in items:
        each = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(each) - width + 1) if each else 0):
            windows[tuple(each[i : i + width])].add(item)
    result = {}
    for doc, text in docs:
        each, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(each) - size + 1):
                if owners := windows.get(tuple(each[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        result[doc] = (len(each), len(hit), len(found), digest(",".join(sorted(map(str, found)))), bool(hit))
    return result


def test_benchmark_passages(spark, tables, monkeypatch):
    rng = random.Random(5)
    some = [f"w{i}" for i in range(30)] + ["é", "日本"]
    items = [(i, " ".join(rng.choices(some, k=rng.choice([1, 9, 10, 11, 40])))) for i in range(2, 30)]
    items += [(100, items[5][1]), (101, None), (102, " - "), (103, "Only Four Short words")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "w1"), (4, "x " * 5000 + items[3][1].upper() + " y" * 9)]
    docs += [(i, rng.choice([" ", "-", "\n"]).join([*rng.choices(some, k=30), items[i % 28][1], "only", "four, short", "WORDS"])) for i in range(5, 60)]
    docs += [(60, docs[20][1])]
    folder = tables(documents=(docs, "doc_id long, text string"), benchmark=(items, "item_id long, text string"))
    want = passages(docs, items)
    for shard, block in ((8_000_000, 4_000_000), (500, 300)):  # also several shards and blocks
        monkeypatch.setattr(decontamination, "SHARD_CHARS", shard)
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        got = queries.benchmark_overlaps(spark, folder).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(docs)


def test_spans_and_empty_benchmark(spark):
    # Made-up columns whose names clash with the result's.
    docs = spark.createDataFrame([("a", "É x; One two,  three é four five", 1), ("b", "one two", 2), ("b", "one two", 2)], "name string, body string, items int")
    items = spark.createDataFrame([(None, "two three É"), (7, "three é four")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, items, width=3, key="name", text="body").collect()
    by_name = {r.name: r for r in found}
    assert [tuple(s) for s in by_name["a"].spans] == [(docs.first().body.index("three"), docs.first().body.index(" five"))]
    assert by_name["a"]["items"] == ["7"] and len(found) == 3 and by_name["b"].spans == []
    assert decontamination.benchmark_passages(docs, items.where("false"), key="name", text="body").where("n_hit > 0").count() == 0
    assert decontamination.benchmark_passages(docs.where("false"), items, key="name", text="body").count() == 0


def coded(rows: list) -> dict:
    """The quantiser with whole-number arithmetic, one part position after the other."""
    kept = sorted((i, label, [int(np.floor(1024 * float(x))) for x in v]) for i, v, label in rows if v is not None and None not in v and np.isfinite(v).all())
    parts = np.array([v for _, _, v in kept], np.int64).reshape(len(kept), 4, -1).swapaxes(0, 1)
    numbers, errors, entries = [], 0, []
    for part in parts:
        book = part[:256].copy()
        for last in (False, False, False, False, True):
            distances = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for entry in set(nearest.tolist()) if not last else ():
                members = part[nearest == entry]
                book[entry] = members.sum(axis=0) // len(members)
        numbers.append(nearest)
        errors = errors + distances.min(axis=1)
        entries += book.ravel().tolist()
    by_label = Counter()
    for (_, label, _), error in zip(kept, errors.tolist(), strict=True):
        by_label[label] += error
    books = digest(",".join(map(str, entries)))
    return {i: ("".join(f"{n[row]:02x}" for n in numbers), int(errors[row]), by_label[label], books) for row, (i, label, _) in enumerate(kept)}


def test_vector_codes(spark, tables):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(700, 12)).round(3)
    vectors[300:500] = vectors[40]  # a crowd in one place
    rows = [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [float("-inf")] * 12, 2), (904, [5e5] * 12, 9)]
    rng.shuffle(rows)
    schema = "vec_id long, embedding array<double>, label int"
    for some in (rows, [r for r in rows if r[0] < 20]):  # also fewer vectors than entries
        got = queries.compressed_embeddings(spark, tables(embeddings=(some, schema))).collect()
        assert {r.vec_id: tuple(r)[1:] for r in got} == coded(some)


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int, code string"
    repeated = spark.createDataFrame([(1, [1.0] * 8, 1, "x"), (1, [1.0] * 8, 1, "x"), (None, [2.0] * 8, 1, "x"), (2, [3.0], 1, "x")], schema)
    codes = vector_codes.compress(repeated)
    # The row without a key comes first; the vector of another length takes no part.
    assert sorted((r.vec_id or 0, r.code, r.error) for r in codes.rows.collect()) == [(0, [0] * 4, 0), (1, [1] * 4, 0), (1, [1] * 4, 0)]
    assert vector_codes.compress(repeated.where("false")).rows.count() == 0


class PlainTokens:
    """Both vocabularies by their own libraries."""

    def __init__(self):
        import sentencepiece
        from tokenizers import Tokenizer

        folder = os.environ["TOKENIZER_DIR"]
        self.a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.symbols = {s: bytes([b]) for b, s in enumerate(token_alignment.byte_symbols())}

    def tokens(self, text: str) -> tuple[list, list]:
        """(id, bytes) of A and B."""
        encoded = self.a.encode(" " + text, add_special_tokens=False)
        pieces = [(i, self.b.id_to_piece(i)) for i in self.b.encode(text)]
        return (
            [(i, b"".join(self.symbols[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)],
            [(i, bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces],
        )


def aligned(docs: list) -> dict:
    plain, result, holding = PlainTokens(), {}, Counter()
    for doc, text in docs:
        a, b = plain.tokens(text or "")
        raw = f" {text}".encode()
        if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            result[doc] = None
            continue
        spans = [list(zip((i for i, _ in side), np.cumsum([0, *(len(x) for _, x in side)]).tolist(), np.cumsum([len(x) for _, x in side]).tolist())) for side in (a, b)]
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        result[doc] = (len(a), len(b), len(ends), links, digest(";".join(groups)))
        holding.update(set(links))
    highest = Counter()
    for (i, _), n in holding.items():
        highest[i] = max(highest[i], n)
    return {
        doc: (*r[:3], len(r[3]), sum(holding[x] == highest[x[0]] for x in r[3]), sum(holding[x] for x in r[3]), r[4]) if r else (0,) * 6 + ("",)
        for doc, r in result.items()
    }


# Made up for this test: white space of all kinds, special tokens, text that a side changes.
TEXTS = [
    None, "", " ", "a ", "  a", "a  b", "a\n b", "a \nb", "a   b    c  ", "\n\n", "x▁ y", "▁", "<s> hi </s> <unk> <0x41>", "<|endoftext|> x",
    "aaa aaaa aaaaa", "é é ﬁ 你好 世界 🎉🎉", "a　 b", "a\x1c b", "\x00 y", "'s 's's we'll", "x" * 900, "The same words here", "The same words here",
]


def test_token_alignment(spark, tables):
    rng = random.Random(2)
    words = "of the unbelievable tokenization, Straße naïve 12345 x=y; don't 東京 \t and  more".split(" ")
    docs = [*enumerate(TEXTS), *((100 + i, " ".join(rng.choices(words, k=40))) for i in range(60))]
    got = queries.aligned_tokens(spark, tables(documents=(docs, "doc_id long, text string"))).collect()
    want = aligned(docs)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(docs)


def test_rare_pairs_are_joined(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(t, t, "x") for t in TEXTS], "name string, other string, row string")
    few, all_known = (
        sorted(map(str, token_alignment.align_documents(docs, *files, key="name", text="other", frequent_pairs=n).collect())) for n in (2, 10_000)
    )
    assert few == all_known
    assert token_alignment.align_documents(docs.where("false"), *files, key="name", text="other").count() == 0
