"""Byte-pair encoding and decoding of whole documents.

The merges of a word are found with a segment tree over its adjacent pairs.  A leaf
holds ``rank * size + position`` of the pair that starts there, an inner node the smaller
of its two children, so the root names the leftmost pair of the lowest rank.  Merging it
changes three leaves, each repaired along its path to the root; the word is done when the
root holds no pair.  Words of similar length are merged together, one NumPy row each.

A text is cut at white space.  The ids of each distinct chunk are computed once and then
looked up, so a task's cost follows the text's length and its new chunks, not its merges.

The encoder reads vocabularies in the ``tokenizers`` JSON format with the model's merges,
an optional word-end suffix, NFC and lower-casing, one split pattern and byte-level
symbols.  Ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfstat.llm.batches import schema_of, slices

# White space as Unicode defines it.  str.split() would also cut at U+001C to U+001F.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATOR_CONTROLS = re.compile(r"[\x1c-\x1f]")

# Chunks whose ids a task remembers, to bound its memory; beyond that it forgets those that
# the texts at hand don't hold, which keeps frequent ones.
REMEMBERED_CHUNKS = 250_000
# Characters of text whose unknown chunks are merged together.
CHARS_PER_ROUND = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    symbols = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [symbols[b] for b in range(256)]


class Merges:
    """The merge table: ranks and results of pairs of ids, looked up for whole arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.width = max(vocabulary.values()) + 1
        left = np.array([vocabulary[a] for a, _ in merges], dtype=np.int64)
        right = np.array([vocabulary[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, -1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1; a negative id stands for no symbol."""
        wanted = left * self.width + right
        at = np.searchsorted(self.keys, wanted)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], -1)


def merge_words(symbols: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge every row of ``symbols`` (ids, then -1 up to a power-of-two width) completely.

    Returns the same shape, with -1 where a symbol was merged into an earlier one.  All
    arrays are addressed flat; each row has one extra column, the position "none"."""
    n, size = symbols.shape
    levels = size.bit_length() - 1
    wide = size + 1
    ids = np.concatenate([symbols, np.full((n, 1), -1)], axis=1).ravel()
    after = np.tile(np.append(np.arange(1, wide), size), n)
    before = np.tile(np.append(np.arange(-1, size - 1), size), n)
    before[::wide] = size

    tree = np.empty((n, 2 * size), dtype=np.int64)
    no_pair = (len(merges.merged) + 1) * size
    grid = ids.reshape(n, wide)
    some = np.flatnonzero(grid[:, 1:].ravel() >= 0)
    leaves = np.full(n * size, no_pair)
    rank = merges.rank(grid[:, :size].ravel()[some], grid[:, 1:].ravel()[some])
    leaves[some] = np.where(rank >= 0, rank * size + some % size, no_pair)
    tree[:, size:] = leaves.reshape(n, size)
    for level in range(levels - 1, -1, -1):
        low = 1 << level
        tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
    tree = tree.ravel()

    rows = np.arange(n)
    while True:
        best = tree[rows * (2 * size) + 1]
        busy = best < no_pair
        rows, best = rows[busy], best[busy]
        if not len(rows):
            return ids.reshape(n, wide)[:, :size]
        base, root = rows * wide, rows * (2 * size)
        at = best % size
        gone = after[base + at]
        following = after[base + gone]
        previous = before[base + at]
        merged = merges.merged[best // size]
        ids[base + at] = merged
        ids[base + gone] = -1
        after[base + at] = following
        before[base + following] = at
        with_next = merges.rank(merged, ids[base + following])
        with_previous = merges.rank(ids[base + previous], merged)
        # Without a previous symbol, the leaf of the vanished one is written twice.
        earlier = np.where(previous < size, previous, gone)
        for leaf, value in ((at, with_next), (earlier, with_previous), (gone, None)):
            tree[root + size + leaf] = no_pair if value is None else np.where(value >= 0, value * size + leaf, no_pair)
        nodes = np.stack([at, earlier, gone]) + size
        for _ in range(levels):
            nodes >>= 1
            left = root + 2 * nodes
            tree[root + nodes] = np.minimum(tree[left], tree[left + 1])


class Encoder:
    """Encodes and decodes texts with one vocabulary file.

    ``special_tokens``: whether the vocabulary's added tokens are recognised in a text, as
    the ``tokenizers`` library does by default, or are ordinary text."""

    def __init__(self, path: str, special_tokens: bool = True):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = Merges(vocabulary, pairs)
        suffix = model.get("end_of_word_suffix") or ""
        self.inner = np.array([vocabulary.get(s, -1) for s in byte_symbols()], dtype=np.int64)
        self.final = np.array([vocabulary.get(s + suffix, -1) for s in byte_symbols()], dtype=np.int64)
        self.bytes_of = {s: b for b, s in enumerate(byte_symbols())}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]} if special_tokens else {}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        # Characters below U+0300 are in normal form and get lower-cased one by one.
        self.unusual = re.compile("|".join(["[\\u0300-\\U0010ffff]", *map(re.escape, self.added)]))
        names = {i: t for t, i in vocabulary.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.names = [names.get(i, "").encode("utf-8") for i in range(max(names) + 1)]
        self.size = len(self.names)

        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n")
        self.known: dict[str, bytes] = {}

    def learn(self, chunks: Iterable[str]) -> None:
        """Compute and remember the ids of chunks without white space."""
        plain = list(chunks)
        unusual: list[str] = []
        if self.unusual.search("\n".join(plain)):
            unusual = [c for c in plain if self.unusual.search(c)]
            plain = [c for c in plain if not self.unusual.search(c)]
        words = self.pattern.findall("\n".join(plain).lower())
        self.known.update(zip(plain, self.encode_words(" ".join(words).encode("utf-8"), len(plain)), strict=True))
        # Other characters are normalised chunk by chunk, but merged together.
        split = {c: [p for p in (self.added_pattern.split(c) if self.added_pattern else [c]) if p] for c in unusual}
        found = {p: self.words(p) for pieces in split.values() for p in pieces if p not in self.added}
        spelled = [p for p, words in found.items() if words]
        ids = dict.fromkeys(found, b"") | {p: i.to_bytes(4, "little") for p, i in self.added.items()}
        ids.update(zip(spelled, self.encode_words(b" \n ".join(map(found.get, spelled)), len(spelled)), strict=True))
        self.known.update((chunk, b"".join(map(ids.__getitem__, pieces))) for chunk, pieces in split.items())

    def words(self, piece: str) -> bytes:
        """The words of a piece of any characters, split by the library's own rules."""
        found = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(piece))
        return b" ".join(bytes(self.bytes_of[c] for c in word) for word, _ in found)

    def encode_words(self, words: bytes, chunks: int) -> list[bytes]:
        """The ids of each chunk: words are parted by spaces, chunks by a word that is a line feed."""
        if not words:
            return [b""] * chunks
        text = np.frombuffer(words, np.uint8)
        spaces = np.flatnonzero(text == 0x20)
        starts = np.append(0, spaces + 1)
        lengths = np.append(spaces, len(text)) - starts
        divides = text[starts] == 0x0A
        power = np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        power[divides] = 0
        counts = np.zeros(len(starts), dtype=np.int64)
        done = []
        for p in np.unique(power[~divides]).tolist():
            size = 1 << p
            group = np.flatnonzero(power == p)
            step = max(1, (1 << 20) // size)
            for part in (group[i : i + step] for i in range(0, len(group), step)):
                columns = np.arange(size)
                inside = columns < lengths[part, None]
                raw = text[np.minimum(starts[part, None] + columns, len(text) - 1)]
                symbols = np.where(inside, self.inner[raw], -1)
                last = np.arange(len(part)), lengths[part] - 1
                symbols[last] = self.final[raw[last]]
                merged = merge_words(symbols, self.merges)
                kept = merged >= 0
                counts[part] = kept.sum(axis=1)
                done.append((part, kept, merged[kept]))
        ends = np.cumsum(counts)
        ids = np.empty(ends[-1], dtype="<u4")
        for part, kept, values in done:
            places = (ends - counts)[part, None] + np.cumsum(kept, axis=1) - 1
            ids[places[kept]] = values
        flat = ids.tobytes()
        bounds = [0, *(ends[divides] * 4).tolist(), len(flat)]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit; none for a null or empty one."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            text = text or ""
            chunks = text.split() if not SEPARATOR_CONTROLS.search(text) else [c for c in SPACES.split(text) if c]
            waiting.append(chunks)
            chars += len(text)
            if chars >= CHARS_PER_ROUND:
                yield from self._look_up(waiting)
                waiting, chars = [], 0
        yield from self._look_up(waiting)

    def _look_up(self, texts: list[list[str]]) -> Iterator[bytes]:
        wanted = set().union(*texts)
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {c: self.known[c] for c in wanted & self.known.keys()}
        self.learn(wanted - self.known.keys())
        for chunks in texts:
            yield b"".join(map(self.known.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        """The text of ids in UTF-8: the tokens' names with a space between them, which is
        how the library decodes a vocabulary without a decoder of its own."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str, special_tokens: bool = True) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    return Encoder(path, special_tokens)


ENCODED = "ids binary"


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 special_tokens: bool = True) -> DataFrame:
    """The token ids of every text: ``key`` and ``ids``, little-endian unsigned 32-bit numbers.

    A null or empty text has no ids.  Repeated rows stay; other columns are left out."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer, special_tokens)
        for batch in slices(batches):
            ids = pa.array(model.encode(batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[key, "ids"])

    return docs.select(key, text).mapInArrow(encode, schema_of(docs, key, ENCODED))


def decode_ids(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for, in a column ``decoded``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in slices(batches):
            texts = [model.decode(ids or b"") for ids in batch.column(1).to_pylist()]
            decoded = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[key, "ids", "decoded"])

    return encoded.select(key, "ids").mapInArrow(decode, schema_of(encoded, key, ENCODED, "decoded string"))
