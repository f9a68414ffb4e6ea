"""Aligning the tokens that two vocabularies cut the same texts into.

Byte offsets where tokens of both sides end cut a text into groups.  Tokens of a group whose
bytes overlap are linked, and every pair of linked ids is counted by the documents that
hold it.

Most groups are one token of each side with the same bytes.  A map from each id of A to
the id of B with its bytes makes such a pair one number, and each task counts them in an
array as long as the vocabulary.  Only other pairs go through a shuffle.  To look counts up,
tasks get those arrays and the most frequent of the other pairs, both of bounded size; the
remaining pairs are joined.

Neither side has tokens that span a space after another character, so a text is cut there,
and each distinct chunk of some documents is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.batches import by_size, schema_of, slices
from shelfstat.llm.bpe import byte_symbols
from shelfstat.llm.storage import written

# Characters of text aligned together, and of chunks encoded together.
CHARS_PER_ROUND, CHARS_PER_CALL = 1_000_000, 2_000
# Pairs of other than equal bytes that tasks look up in an array: the most frequent ones.
FREQUENT_PAIRS = 1 << 18

# How byte-level vocabularies split a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space behind a character that is none, unless it ends the text; and other white space before one.
CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
OTHER_BEFORE_SPACE = re.compile(r"[^\S ] ")


def chunks_of(text: str) -> list[str]:
    """A text cut at spaces that no token of either side spans."""
    chunks = text.split(" ")
    return CUT.split(text) if "" in chunks or OTHER_BEFORE_SPACE.search(text) else chunks


def expanded(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


@dataclass
class Aligned:
    """Distinct chunks: their tokens, groups and links, and how the groups are written."""

    sums: np.ndarray  # a row for each chunk: tokens of A, of B, groups, links, and 1 if usable
    texts: list[str]
    links: np.ndarray  # (id of A << 32) + id of B
    starts: np.ndarray  # where each chunk's links start


class Aligner:
    """A byte-level vocabulary (``tokenizers`` JSON) as A and a SentencePiece model as B.

    A must number its merges in their order, as such vocabularies do; then an id is a rank."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(first, encoding="utf-8") as file:
            spec = json.load(file)
        names, added = spec["model"]["vocab"], {token["content"] for token in spec["added_tokens"]}
        bytes_of = {s: b for b, s in enumerate(byte_symbols())}
        self.bytes_a = [b""] * (max(names.values()) + 1)
        ranks = {bytes(map(bytes_of.get, name)): number for name, number in names.items() if name not in added}
        for value, number in ranks.items():
            self.bytes_a[number] = value
        self.a = Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=second)
        ids = range(self.b.vocab_size())
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        # Where a piece and a single byte are the same, the piece is what texts are cut into.
        proper = sorted((i for i in ids if not (self.b.is_control(i) or self.b.is_unknown(i))), key=self.b.is_byte, reverse=True)
        same = {self.bytes_b[i]: i for i in proper}
        self.same = np.array([same.get(value, -1) for value in self.bytes_a])
        # How an id is written: with a comma behind it, or with the sign that ends its side.
        numbers = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in numbers]
        self.numbers = len(numbers)

    def encode(self, chunks: list[str]) -> tuple[list[int], list[int]] | None:
        """The ids of chunks that follow each other; None if a side changes their bytes."""
        text = " ".join(chunks)
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
        raw = (" " + text).encode()
        same = b"".join(map(self.bytes_a.__getitem__, a)) == raw == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else None

    def align(self, chunks: list[str]) -> Aligned:
        """Align every chunk with a space before it.  Chunks are distinct and not empty."""
        # Chunks with white space at an end are encoded alone, others many at once.
        calls, alone, size = [[]], [], 0
        for i, chunk in enumerate(chunks):
            if chunk[0].isspace() or chunk[-1].isspace():
                alone.append([i])
                continue
            if size > CHARS_PER_CALL:
                calls.append([])
                size = 0
            calls[-1].append(i)
            size += len(chunk)
        calls += alone
        order, ids_a, ids_b, usable = [], [], [], np.zeros(len(chunks), np.int64)
        while calls:
            call = calls.pop()
            if not call:
                continue
            if found := self.encode([chunks[i] for i in call]):
                order += call
                ids_a += found[0]
                ids_b += found[1]
            elif len(call) > 1:  # the halves tell which chunk is to blame
                calls += [call[: len(call) // 2], call[len(call) // 2 :]]
        usable[order] = 1
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        lengths = np.array([len(chunks[i].encode()) + 1 for i in order], np.int64)
        ends, ends_a, ends_b = np.cumsum(lengths), np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)

        first = np.searchsorted(ends_b, ends_a - self.lengths_a[a], "right")
        partners = np.searchsorted(ends_b, ends_a) - first + 1
        links = (np.repeat(a, partners) << 32) + b[expanded(partners, first)]

        # Tokens of A before those of B in every group, and the sign behind each.
        last_a, last_b = (np.diff(g, append=len(common)) > 0 for g in (group_a, group_b))
        entries = np.concatenate([a + self.numbers * last_a, b + 2 * self.numbers * last_b])
        entries = entries[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")]
        words = [*map(self.written.__getitem__, entries.tolist())]

        bounds = [np.searchsorted(x, ends, "right") for x in (ends_a, ends_b, common)]
        bounds.append(np.append(0, np.cumsum(partners))[bounds[0]])
        sums = np.zeros((len(chunks), 5), np.int64)
        sums[order, :4] = np.stack([np.diff(x, prepend=0) for x in bounds], axis=1)
        sums[:, 4] = usable
        texts, start = [""] * len(chunks), 0
        for i, end in zip(order, (bounds[0] + bounds[1]).tolist(), strict=True):
            texts[i] = "".join(words[start:end])
            start = end
        starts = np.zeros(len(chunks), np.int64)
        starts[order] = bounds[3] - sums[order, 3]
        return Aligned(sums, texts, links, starts)


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """The two vocabularies, loaded once in each Python worker."""
    return Aligner(first, second)


class Numbers(dict):
    """Numbers its keys from 0, in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def align_texts(model: Aligner, texts: list[str | None]) -> Iterator[tuple[list[int], str, np.ndarray]]:
    """For each text its sums, the digest of its groups, and its links in order."""
    numbers = Numbers()
    parts = [np.fromiter(map(numbers.__getitem__, chunks_of(text)), np.int64) if text else np.empty(0, np.int64) for text in texts]
    aligned = model.align(list(numbers))
    for at in parts:
        sums = aligned.sums[at]
        if not len(at) or not sums[:, 4].all():
            yield [0, 0, 0, 0], "", np.empty(0, np.int64)
            continue
        groups = "".join(map(aligned.texts.__getitem__, at.tolist()))[:-1]
        links = aligned.links[expanded(sums[:, 3], aligned.starts[at])]
        links.sort()
        yield sums[:, :4].sum(axis=0).tolist(), hashlib.sha256(groups.encode()).hexdigest(), links


def packed(values: np.ndarray) -> bytes:
    """Sorted numbers as compressed differences: a document has thousands of links."""
    return zlib.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def unpacked(column: pa.BinaryArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, one after another, and where each row's start and the last end."""
    rows = [np.cumsum(np.frombuffer(zlib.decompress(value), kind), dtype=np.int64) for value in column.to_pylist()]
    return np.concatenate([np.empty(0, np.int64), *rows]), np.cumsum([0, *map(len, rows)])


def new_in_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which numbers differ from the one before in the same row."""
    new = np.diff(values, prepend=-1) != 0
    new[bounds[bounds < len(values)]] = True
    return new


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def align_documents(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text",
                    frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document.

    ``first`` encodes a space and the text, ``second`` the text, before which it puts a space
    itself.  Returns ``key``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links, ``n_best`` (links whose pair is in as many documents as any pair of their A id),
    ``count_sum`` (the links' documents added up) and ``groups_sha256``.  A null or empty text
    has no tokens, nor has one that either side would change.  Repeated rows count as
    documents of their own."""
    sums = ("n_a", "n_b", "n_groups", "n_links")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(first, second)
        row = TaskContext.get().partitionId() << 33
        for keys, texts in by_size(batches, CHARS_PER_ROUND):
            numbers, digests, links = zip(*align_texts(model, texts), strict=True)
            equal = [model.same[x >> 32] == x & 0xFFFFFFFF for x in links]
            columns = [pa.array(np.arange(row, row + len(texts))), keys, *(pa.array(c, pa.int64()) for c in zip(*numbers, strict=True)), pa.array(digests)]
            columns.append(pa.array([packed((x[e] >> 32).astype(np.int32)) for x, e in zip(links, equal, strict=True)]))
            columns.append(pa.array([packed(x[~e]) for x, e in zip(links, equal, strict=True)]))
            row += len(texts)
            yield pa.RecordBatch.from_arrays(columns, names=["row", key, *sums, "groups_sha256", "equal", "other"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(first, second)
        holding = np.zeros(len(model.same), np.int64)

        def counted(equal: bool, pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), equal)), pa.array(pairs), pa.array(n)], names=["equal", "pair", "n"])

        for batch in slices(batches):
            found = (unpacked(column, kind) for column, kind in zip(batch.columns, (np.int32, np.int64), strict=True))
            ids, pairs = (values[new_in_row(values, bounds)] for values, bounds in found)
            holding += np.bincount(ids, minlength=len(holding))
            yield counted(False, *np.unique(pairs, return_counts=True))
        used = np.flatnonzero(holding)
        yield counted(True, (used << 32) + model.same[used], holding[used])

    aligned = written(docs.select(key, text).mapInArrow(align, schema_of(
        docs, "row long", key, *(f"{c} long" for c in sums), "groups_sha256 string", "equal binary", "other binary")), "alignments")
    counts = written(
        aligned.select("equal", "other").mapInArrow(count, "equal boolean, pair long, n long").groupBy("equal", "pair").agg(F.sum("n").alias("n")),
        "pair-counts",
    )
    # Of every id of A the highest count, and the count of its equal pair: as many rows as it has ids.
    highest = counts.groupBy(F.shiftright("pair", 32).cast("int").alias("a")).agg(
        F.max("n").alias("most"), F.coalesce(F.max(F.when(F.col("equal"), F.col("n"))), F.lit(0)).alias("equal")
    )
    size = 1 << 16
    by_id = highest.toArrow()
    ids = by_id.column("a").to_numpy()
    most, equals = (np.zeros(max(size, ids.max(initial=0) + 1), np.int64) for _ in range(2))
    most[ids], equals[ids] = by_id.column("most").to_numpy(), by_id.column("equal").to_numpy()
    others = counts.where("NOT equal").select("pair", "n")
    table = others.orderBy(F.desc("n"), "pair").limit(frequent_pairs).orderBy("pair").toArrow()
    known, known_n = (np.append(table.column(c).to_numpy(), -1) for c in ("pair", "n"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, equal = unpacked(batch.column(batch.num_columns - 2), np.int32)
            pairs, other = unpacked(batch.column(batch.num_columns - 1), np.int64)
            at = np.searchsorted(known[:-1], pairs)
            found = known[at] == pairs
            n = np.where(found, known_n[at], 0)
            rest = pa.ListArray.from_arrays(np.append(0, np.cumsum(row_sums(~found, other))).astype(np.int32), pa.array(pairs[~found]))
            best = row_sums(equals[ids] == most[ids], equal) + row_sums(found & (n == most[pairs >> 32]), other)
            total = row_sums(equals[ids], equal) + row_sums(n, other)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(best), pa.array(total), rest], names=[*batch.schema.names[:-2], "n_best", "count_sum", "rest"])

    looked_up = written(aligned.mapInArrow(look_up, schema_of(
        aligned, "row", key, *sums, "groups_sha256", "n_best long", "count_sum long", "rest array<long>")), "alignments")
    best_of = F.broadcast(highest.select("a", "most"))
    rest = (
        looked_up.select("row", F.explode("rest").alias("pair")).join(others, "pair")
        .join(best_of, F.shiftright("pair", 32).cast("int") == F.col("a"))
        .groupBy("row").agg(F.sum((F.col("n") == F.col("most")).cast("long")).alias("more_best"), F.sum("n").alias("more"))
    )
    return looked_up.join(rest, "row", "left").select(
        key, *sums,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
