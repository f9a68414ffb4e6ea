"""Packing tokenised documents into sequences of a fixed length.

Bounded-space online best fit: an item goes into the open sequence with the least free
space that still holds it.  A bitset keyed by free space finds that sequence, so the cost
of an item does not depend on how many are open.  Their number is bounded; when an item
fits none and no more may open, the fullest closes first.

Items are dealt out to groups at random and packed longest first within each group, so
groups are alike, no task packs more than a bounded number of tokens, and short items fill
what long ones leave.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.batches import runs, schema_of, slices
from shelfstat.llm.bpe import encoder
from shelfstat.llm.storage import written

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 2048
# Tokens packed together, in sequences: at most about as many as may be open.
GROUP_SEQUENCES = 2000


class BestFit:
    """Places items one by one into sequences of ``size``, with at most ``bins`` open."""

    def __init__(self, size: int, bins: int):
        self.size, self.bins = size, bins
        self.spaces = 0  # bit f is set while a sequence with f free places is open
        self.by_space: dict[int, list[int]] = {}
        self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """The item's sequence, numbered from 0, and its offset there."""
        if not 0 < length <= self.size:
            raise ValueError(f"an item of {length} doesn't fit a sequence of {self.size}")
        fitting = self.spaces >> length
        if fitting:
            free = (fitting & -fitting).bit_length() - 1 + length
            number = self._take(free)
        else:
            if self.open >= self.bins:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            free, number = self.size, self.started
            self.started += 1
        left = free - length
        if left:
            self.by_space.setdefault(left, []).append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.size - free

    def _take(self, free: int) -> int:
        held = self.by_space[free]
        number = held.pop()
        if not held:
            self.spaces &= ~(1 << free)
        self.open -= 1
        return number


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document: its ids, then ``end_id``, cut every ``size`` ids.

    ``piece`` counts from 0, ``start`` is the number of the document's ids before it, and
    ``ids_crc32`` the checksum of its ids as little-endian unsigned 32-bit numbers.  A null
    or empty text is a document of ``end_id`` alone.  Repeated rows give repeated pieces."""
    end = end_id.to_bytes(4, "little")
    names = [key, "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in slices(batches):
            rows: list[int] = []
            pieces: list[tuple[int, int, int, int]] = []
            for row, ids in enumerate(model.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start : start + 4 * size]
                    rows.append(row)
                    pieces.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=names)

    schema = schema_of(docs, key, "piece int", "start long", "length long", "ids_crc32 long")
    return docs.select(key, text).mapInArrow(cut, schema)


def pack(items: DataFrame, size: int = SEQUENCE_TOKENS, bins: int = OPEN_SEQUENCES) -> DataFrame:
    """``items`` with the sequence and the offset at which each lies.

    ``length`` must lie between 1 and ``size``.  Sequences have no gaps, and their numbers
    are unique but not dense.  ``items`` is read twice: pass a written table."""
    total = items.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / size / GROUP_SEQUENCES))
    names = items.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group,), parts in runs(batches, 1):
            packer = BestFit(size, bins)
            for part in parts:
                placed = [packer.place(n) for n in part.column("length").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array([(group << 32) + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                    names=[*names, "sequence_id", "offset"],
                )

    dealt = items.select(F.pmod(F.xxhash64(*names), F.lit(groups)).alias("_group"), "*")
    return (
        dealt.repartition("_group").sortWithinPartitions("_group", F.desc("length"))
        .mapInArrow(place, schema_of(items, *names, "sequence_id long", "offset long"))
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's pieces, packed: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  An empty table gives an empty one."""
    return pack(written(cut_documents(docs, tokenizer, end_id, size, key, text), "pieces"), size)
