"""Joining documents whose sets of word n-grams are nearly equal.

Two documents are linked when the Jaccard similarity of their n-gram sets reaches a
threshold.  The join partitions the sets vertically: all n-grams have one global order, that
of their hashes, and the order is cut into fragments.

* Candidates: sets that differ in at most d n-grams agree completely in at least one of d + 1
  fragments.  So each set emits keys for its d + 1 largest fragments, made of its n-grams
  there, and only sets with a common key can be linked.  Frequent n-grams come last in the
  order: they count only for sets that have too few others, so a passage that many documents
  share does not bring them together.
* Overlaps: documents connected by keys meet in a task, which counts the common n-grams of all
  pairs for one fragment at a time, as a product of membership matrices, and adds up the
  counts.  Only the links that hold a group together leave the task.

Equal sets are one node from the start, so thousands of copies cost as much as one.  A task
sends each key on only once and links further sets with it on the spot, so a key that very
many sets share is a few rows.  Large groups are split into blocks, and every pair of blocks
is a unit of its own.

N-grams and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.llm.batches import runs, slices
from shelfstat.llm.components import components
from shelfstat.llm.storage import marked, written

# Sets compared at once, n-grams they hold together, and columns of a membership matrix: all
# bound a task's memory.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000
FRAGMENT_COLUMNS = 2048
# Words of a text hashed at once, and keys and sets that a task remembers: for the same purpose.
WORDS_AT_ONCE = 1 << 18
REMEMBERED_KEYS, REMEMBERED_SETS = 1 << 20, 1 << 18
# Occurrences of n-grams are counted in so many counters, summed in so many blocks.  One is frequent
# if its counter exceeds the average by this share of the number of documents, and by this number.
COUNTERS, COUNTER_BLOCKS = 1 << 21, 64
FREQUENT_SHARE, FREQUENT_DOCUMENTS = 1 / 2500, 8

MIX_1, MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_2
    values = (values ^ (values >> np.uint64(27))) * MIX_1
    return values ^ (values >> np.uint64(31))


IS_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * MIX_1)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every word, in order: the sum of the hashes of its bytes at their places.

    Words are parted by ASCII white space, and A-Z are lower-cased."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(~IS_SPACE[raw], prepend=False, append=False))  # start, end, start, ...
    hashes = [np.empty(0, np.uint64)]
    for first in range(0, len(edges), 2 * WORDS_AT_ONCE):
        part = edges[first : first + 2 * WORDS_AT_ONCE]
        starts = part[::2] - part[0]
        letters = raw[part[0] : part[-1]]
        places = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
        values = mixed(BYTE_HASHES[letters] + places.astype(np.uint64) * MIX_1)
        hashes.append(np.add.reduceat(values, part[:-1] - part[0])[::2])
    return np.concatenate(hashes)


def ngrams(text: str | None, width: int) -> np.ndarray:
    """The hashes of a text's word n-grams, in order.

    A text with fewer than ``width`` words has one n-gram of all of them, one without words
    has none."""
    each = word_hashes(text)
    if not len(each):
        return each
    width = min(width, len(each))
    count = len(each) - width + 1
    grams = np.full(count, width, np.uint64)
    for i in range(width):
        grams = mixed(grams * MIX_1 + each[i : count + i])
    return grams


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams."""
    grams = np.sort(ngrams(text, width))
    return grams[np.diff(grams, prepend=~grams[:1]) != 0]


@dataclass(frozen=True)
class Threshold:
    """Linked means ``denominator * intersection >= numerator * union``."""

    numerator: int
    denominator: int

    def differences(self, sizes: int) -> int:
        """The most n-grams in which linked sets of so many members together differ."""
        t = Fraction(self.numerator, self.denominator)
        return int(sizes * (1 - t) / (1 + t))

    def classes(self, size: int) -> Iterator[tuple[int, int, int]]:
        """The size classes in which a set of ``size`` and a partner at least as large may
        both be: number, the most differences of linked sets there, and of this set's own.

        Classes end at powers of 2, so there are mostly one or two."""
        largest = size * self.denominator // self.numerator
        number, start, end = 0, 1, 2
        while start <= largest:
            if size < end:
                yield number, self.differences(2 * (end - 1)), self.differences(size + min(largest, end - 1))
            number, start, end = number + 1, end, 2 * end


def fragment_keys(grams: np.ndarray, frequent: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Keys of which linked sets have at least one in common, unless they are equal.

    ``frequent`` tells for each counter whether its n-grams are; the first keys leave them
    out.  Linked sets differ in at most ``own`` fragments, so the ``own + 1`` largest will do:
    the largest one on which both agree is among them in either set.  Sizes, then keys, rank
    them alike everywhere.  A set with fewer fragments emits the keys of all, and those of
    further orders, with all its n-grams, until one has enough.  Of two linked sets, the one
    that stops first has enough at an order for which both have emitted keys."""
    rare = grams[~frequent[grams & np.uint64(len(frequent) - 1)]]
    keys = []
    for number, most, own in threshold.classes(len(grams)):
        if most == 0:
            continue  # only equal sets are linked
        fragments = np.uint64(most + 2 + most // 4)
        order, filled = 0, 0
        while filled <= own:
            ranked = np.sort(mixed(grams + np.uint64(order))) if order else rare
            at = ((ranked >> np.uint64(32)) * fragments) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(at, prepend=fragments))
            filled = len(starts)
            if filled:
                place = at[starts] + np.uint64((number << 40) + (order << 32))
                found = mixed(np.add.reduceat(mixed(ranked), starts) + mixed(place))
                keys.append(found[np.lexsort((found, np.diff(starts, append=len(ranked))))[-(own + 1) :]])
            order += 1
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


class Remembered:
    """Which set was the first with a key, as far as a table of fixed size tells.

    A key takes the place of an older one with the same last bits, which is then forgotten."""

    def __init__(self, size: int):
        self.keys = np.arange(1, size + 1, dtype=np.uint64)  # no key in its own place
        self.sets = np.zeros(size, np.uint64)

    def first(self, keys: np.ndarray, node: int) -> np.ndarray:
        """The first set with each key: ``node``, unless an earlier one is known."""
        at = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        new = self.keys[at] != keys
        self.keys[at[new]] = keys[new]
        self.sets[at[new]] = node
        return np.where(new, np.uint64(node), self.sets[at])


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """For each counter whether its n-grams are frequent in all documents (``text``).

    An n-gram counts in the place that its last bits name.  The few that share a place with a
    frequent one pass for frequent too, which affects the work to do, never the result."""
    size = COUNTERS // COUNTER_BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(COUNTERS, np.uint32), 0
        for batch in slices(batches):
            grams = np.concatenate([ngrams(value, width) for value in batch.column(0).to_pylist()])
            counts += np.bincount((grams & np.uint64(COUNTERS - 1)).view(np.int64), minlength=COUNTERS).astype(np.uint32)
            rows += batch.num_rows
        if rows:
            packed = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(counts, COUNTER_BLOCKS)]
            totals = [pa.array([n] * COUNTER_BLOCKS, pa.int64()) for n in (rows, int(counts.sum(dtype=np.int64)))]
            columns = [pa.array(range(COUNTER_BLOCKS), pa.int32()), *totals, pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "docs", "grams", "counts"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (block,), parts in runs(batches, 1):
            counts, rows, grams = np.zeros(size, np.int64), 0, 0
            for part in slices(parts, 10):
                rows += sum(part.column(1).to_pylist())
                grams += sum(part.column(2).to_pylist())
                for packed in part.column(3).to_pylist():
                    counts += np.frombuffer(pa.decompress(packed, 4 * size, "zstd"), np.uint32)
            many = counts >= grams / COUNTERS + max(FREQUENT_DOCUMENTS, FREQUENT_SHARE * rows)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(many).tobytes()])], names=["block", "many"])

    counted = docs.select("text").mapInArrow(count, "block int, docs long, grams long, counts binary")
    judged = counted.repartition("block").sortWithinPartitions("block").mapInArrow(judge, "block int, many binary")
    frequent = np.zeros((COUNTER_BLOCKS, size), bool)
    for row in judged.collect():
        frequent[row.block] = np.unpackbits(np.frombuffer(row.many, np.uint8))
    return frequent.ravel()


def links(sets: list[np.ndarray], first: int, threshold: Threshold) -> np.ndarray:
    """For each set the smallest position that links lead to; only pairs of one set before
    position ``first`` and one from there on are compared, or all if ``first`` is 0.

    The overlaps of all pairs are counted one fragment of the global order at a time."""
    sizes = np.array([len(s) for s in sets])
    grams, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = holders[column] > 1
    column, owner = (np.cumsum(holders > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((first or len(sets), len(sets) - first), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT_COLUMNS):
        low, high = np.searchsorted(column, [start, start + FRAGMENT_COLUMNS])
        member = np.zeros((len(sets), min(FRAGMENT_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        member[owner[low:high], column[low:high] - start] = 1
        overlap += member[: first or len(sets)] @ member[first:].T
    union = sizes[: first or len(sets), None] + sizes[first:] - overlap
    linked = threshold.denominator * overlap.astype(np.float64) >= threshold.numerator * union
    label = np.arange(len(sets))
    while True:
        left, right = label[: first or len(sets)], label[first:]
        new = label.copy()
        new[first:] = np.minimum(new[first:], np.where(linked, left[:, None], len(sets)).min(axis=0))
        new[: first or len(sets)] = np.minimum(new[: first or len(sets)], np.where(linked, right, len(sets)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_components(docs: DataFrame, width: int = 5, threshold: Threshold = Threshold(8, 10),
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its number of distinct n-grams and its group of linked ones.

    Returns ``key`` (a whole number), ``n_shingles`` and ``component_id``, the smallest key
    that links lead to, the document's own included.  A null or empty text, or one of white
    space, has no n-grams and is linked with nothing.  Repeated texts are linked; a repeated
    row comes back as often.  No pair is left out, however large its group."""
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    packed = np.packbits(frequent_shingles(docs, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, holders, count = Remembered(REMEMBERED_SETS), Remembered(REMEMBERED_KEYS), 0
        frequent = np.unpackbits(packed).astype(bool)
        for batch in slices(batches):
            sizes, nodes, keys, near = [], [], [], []
            for value in batch.column(1).to_pylist():
                grams = shingles(value, width)
                node = xxhash.xxh3_64_intdigest(grams.tobytes()) if len(grams) else None
                sizes.append(len(grams))
                nodes.append(node)
                # Equal sets have equal keys: once from each task will do.
                if node is None or seen.first(np.array([node], np.uint64), count := count + 1)[0] != count:
                    keys.append([])
                    near.append([])
                    continue
                own = fragment_keys(grams, frequent, threshold)
                first = holders.first(own, node)
                keys.append(own[first == node].view(np.int64))
                near.append(np.unique(first[first != node]).view(np.int64))
            lists = [pa.array(c, pa.list_(pa.int64())) for c in (keys, near)]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.uint64()).view(pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "n", "node", "keys", "near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, left, right), parts in runs(batches, 3):
            docs, blocks, sets = [], [], []
            for part in slices(parts):
                blocks += part.column(3).to_pylist()
                docs += part.column(4).to_pylist()
                sets += [shingles(value, width) for value in part.column(5).to_pylist()]
            first = 0 if left == right else blocks.count(left)
            label = links(sets, first, threshold) if len(sets) > 1 and first < len(sets) else np.arange(len(sets))
            moved = np.flatnonzero(label != np.arange(len(sets)))
            docs = np.array(docs)
            yield pa.RecordBatch.from_arrays([pa.array(docs[moved]), pa.array(docs[label[moved]])], names=["a", "b"])

    described = written(docs.mapInArrow(describe, "doc long, n long, node long, keys array<long>, near array<long>"), "shingle-keys")
    first_doc = described.where("node IS NOT NULL").groupBy("node").agg(F.min("doc").alias("doc"), F.max("n").alias("n"))

    same_key = Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = described.select("node", F.explode("keys").alias("key")).select(F.col("node").alias("a"), F.min("node").over(same_key).alias("b"))
    within = described.select(F.col("node").alias("a"), F.explode("near").alias("b"))
    groups = components(across.where("a != b").unionAll(within))

    # The sets of each group in blocks, and each block with every other of its group.  Nodes
    # are hashes, so they deal themselves out evenly.  Texts travel, not their n-grams: hashes
    # don't compress and would take about three times the room in a shuffle.
    members = groups.join(first_doc, "node")
    last = F.expr(f"CAST(greatest((count(*) - 1) DIV {BLOCK_SETS}, sum(n) DIV {BLOCK_SHINGLES}) AS INT)").alias("last")
    counts = members.groupBy("component").agg(last)
    wanted = members.join(counts, "component").withColumn("block", F.expr("CAST(pmod(node, last + 1) AS INT)"))
    wanted = written(wanted.select("component", "block", "last", "doc"), "shingle-groups")
    # Only texts to compare are worth a shuffle.
    texts = marked(docs, "doc", wanted, "likely").where("likely").drop("likely")
    pairs = wanted.join(texts, "doc").withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "doc", "text"
    )
    edges = (
        pairs.repartition("component", "left", "right").sortWithinPartitions("component", "left", "right", "block")
        .mapInArrow(compare, "a long, b long")
    )
    linked = components(edges).select(F.col("node").alias("first"), F.col("component"))
    firsts = first_doc.select("node", F.col("doc").alias("first")).join(linked, "first", "left")
    return described.join(firsts, "node", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc").alias("component_id")
    )
