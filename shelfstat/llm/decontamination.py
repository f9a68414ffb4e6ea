"""Finding benchmark passages in training documents.

A window is a number of consecutive words of a benchmark item.  Each task gathers documents
into shards and builds a full-text index over each, in which it seeks all windows at once.
The occurrences found are merged to the spans that should be removed.  No row is shuffled.

Only benchmark words matter, and a run of them shorter than the shortest window holds none,
so other words stay out of the index.  The benchmark is written in blocks of bounded size
that tasks read one after another; a small benchmark is one block, which a task keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.batches import by_size, schema_of
from shelfstat.llm.fm_index import FmIndex
from shelfstat.llm.storage import open_input, written

# Characters of documents indexed together, and of benchmark items sought together.
SHARD_CHARS = 8_000_000
BLOCK_CHARS = 4_000_000

# Words are of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
IS_WORD = np.frombuffer(WORD_BYTES, np.uint8) != 0x20


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def character_spans(text: str, first: np.ndarray, last: np.ndarray) -> list[dict[str, int]]:
    """Where the runs of words from ``first`` to ``last`` start and end in a text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(IS_WORD[raw], prepend=False, append=False))  # start, end, start, ...
    chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
    starts, ends = chars[edges[2 * first]], chars[edges[2 * last + 1]]
    return [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


class Windows:
    """The distinct windows of benchmark items, as rows of word numbers from 1."""

    def __init__(self, names: list[str | None], texts: list[str | None], width: int):
        self.names = names
        self.numbers: dict[bytes, int] = {}
        rows, owners = [np.empty((0, width), np.int64)], [np.empty(0, np.int64)]
        for item, text in enumerate(texts):
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)], np.int64)
            if len(ids):
                padded = np.concatenate([np.zeros(max(0, width - len(ids)), np.int64), ids])
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, width))
                owners.append(np.full(len(rows[-1]), item))
        self.rows, at = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.rows, axis=1)
        # The items of window i are owners[starts[i]:starts[i + 1]].
        order = np.argsort(at.ravel(), kind="stable")
        self.owners = np.concatenate(owners)[order]
        self.starts = np.searchsorted(at.ravel()[order], np.arange(len(self.rows) + 1))

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows, and the places in ``ids`` where they start.  A zero ends each document."""
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.rows):
            return nothing
        edges = np.flatnonzero(np.diff(ids != 0, prepend=False, append=False))
        lengths = edges[1::2] - edges[::2]
        long = lengths >= self.lengths.min()
        if not long.any():
            return nothing
        # Each run that is long enough, and the zero behind it.
        starts, lengths = edges[::2][long], lengths[long] + 1
        places = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        index = FmIndex(ids[places], len(self.numbers) + 1)
        low, high = index.find(self.rows)
        counts = high - low
        suffixes = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(np.arange(len(self.rows)), counts), places[index.locate(suffixes)]


@lru_cache(maxsize=1)
def read_block(path: str, width: int) -> Windows:
    """A block of the benchmark; each Python worker keeps the last one that it read."""
    with open_input(path) as file:
        block = pq.read_table(file)
    return Windows(block.column("item").to_pylist(), block.column("text").to_pylist(), width)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """What every document shares with the benchmark.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (those with a window in the document, as sorted distinct strings) and ``spans``
    (``start`` and ``end`` of the merged passages, in characters).  An item with fewer than
    ``width`` words is one window.  A null or empty text has no words; a repeated document
    comes back as often; items without an id hit words but aren't listed."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text != ''")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = written(items.repartition(1 + size // BLOCK_CHARS, F.xxhash64("item", "text")), "benchmark").inputFiles()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in by_size(batches, SHARD_CHARS):
            found: list[set[str]] = [set() for _ in texts]
            hit = None
            for path in blocks:
                windows = read_block(path, width)
                parts = []
                for value in texts:
                    parts += [np.fromiter(map(windows.numbers.get, words(value), repeat(0)), np.int64), [0]]
                ids = np.concatenate(parts)
                if hit is None:
                    ends = np.cumsum([len(p) for p in parts])[1::2]  # behind each document's closing zero
                    hit = np.zeros(len(ids) + 1, np.int64)
                which, at = windows.occurrences(ids)
                np.add.at(hit, at, 1)
                np.add.at(hit, at + windows.lengths[which], -1)
                pairs = np.unique(np.stack([np.searchsorted(ends, at, "right"), which]), axis=1)
                for doc, window in pairs.T.tolist():
                    found[doc].update(windows.names[i] for i in windows.owners[windows.starts[window] : windows.starts[window + 1]])
            if hit is None:
                ends = np.cumsum([len(words(value)) + 1 for value in texts])
                hit = np.zeros(ends[-1] + 1, np.int64)
            inside = np.cumsum(hit[:-1]) > 0
            starts = np.append(0, ends[:-1])
            spans = []
            for value, start, end in zip(texts, starts, ends, strict=True):
                edges = np.flatnonzero(np.diff(inside[start:end], prepend=False, append=False))
                spans.append(character_spans(value, edges[::2], edges[1::2] - 1) if len(edges) else [])
            columns = [
                keys,
                pa.array(ends - starts - 1, pa.int64()),
                pa.array(np.add.reduceat(inside, starts, dtype=np.int64)),
                pa.array([sorted(names - {None}) for names in found], pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_words", "n_hit", "items", "spans"])

    schema = schema_of(docs, key, "n_words long", "n_hit long", "items array<string>", "spans array<struct<start: long, end: long>>")
    return docs.select(key, text).mapInArrow(search, schema)
