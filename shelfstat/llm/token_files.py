"""Token counts from flat token files.

A token file holds the ids of many documents one after another, each followed by an
end-of-document id, and nothing else: no header, no index.  Such files are counted by
scanning for the separator.  Each task takes blocks of the files and finds all separators
of a block in one vectorised comparison.  A document that crosses block boundaries is put
together by a prefix scan over the blocks of its file: the distance from the last separator
before a block to the block's start belongs to the first document that ends in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.llm.batches import schema_of, slices
from shelfstat.llm.bpe import encoder
from shelfstat.llm.storage import create, new_folder, open_input, spread, written

BLOCK_BYTES = 8 << 20


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, width: int = 2,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all texts, one file for each task, and list what the files hold.

    Ids are little-endian unsigned numbers of ``width`` bytes.  The vocabulary's special
    tokens are ordinary text here, so a text never yields ``end_id``.  A null or empty text
    is a separator alone.  Returns ``path``, ``ordinal`` (the document's place in its file,
    from 0) and ``key``.  Files of lost or repeated attempts are not listed."""
    folder = new_folder(docs.sparkSession, "tokens")
    kind = f"<u{width}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer, special_tokens=False)
        if max(model.size - 1, end_id) >= 1 << (8 * width):
            raise ValueError(f"ids up to {model.size - 1} need more than {width} bytes")
        name = f"{uuid.uuid4().hex}.bin"
        system, path = create(folder, name)
        end = np.array([end_id], dtype=kind).tobytes()
        done = 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in slices(batches):
                for ids in model.encode(batch.column(1).to_pylist()):
                    out.write(np.frombuffer(ids, "<u4").astype(kind).tobytes() + end)
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{name}"] * n), pa.array(np.arange(done, done + n)), batch.column(0)],
                    names=["path", "ordinal", key],
                )
                done += n

    return written(
        docs.select(key, text).mapInArrow(write, schema_of(docs, "path string", "ordinal long", key)), "token-index"
    )


def count_tokens(files: DataFrame, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The number of tokens of every document in token files, separators not counted.

    ``files`` has a row for each file with its ``path``.  Returns ``path``, ``ordinal`` and
    ``n_tokens``.  Ids after a file's last separator are one more document; an empty file
    has none."""
    kind = np.dtype(f"<u{width}")
    step = block_bytes // width

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(0).to_pylist()
            lengths = []
            for path in paths:
                with open_input(path) as file:
                    lengths.append(file.size() // width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], names=["path", "size"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            path, size, start = (c[0].as_py() for c in batch.columns)
            with open_input(path) as file:
                ids = np.frombuffer(file.read_at(min(step, size - start) * width, start * width), kind)
            ends = np.flatnonzero(ids == end_id) + start
            last = int(ends[-1]) if len(ends) else None
            if start + len(ids) == size and last != size - 1:
                ends = np.append(ends, size)  # the file's end closes what no separator does
            lengths = np.diff(ends, prepend=start - 1) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([start]), pa.array([lengths.tolist()], pa.list_(pa.int64())), pa.array([last], pa.int64())],
                names=["path", "start", "lengths", "last"],
            )

    blocks = (
        spread(files.select("path"), "path").mapInArrow(sizes, "path string, size long").where("size > 0")
        .select("path", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(step))).alias("start"))
    )
    found = spread(blocks, "path", "start").mapInArrow(scan, "path string, start long, lengths array<long>, last long")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path",
        F.coalesce(F.sum(F.size("lengths")).over(before), F.lit(0)).alias("earlier"),
        (F.col("start") - 1 - F.coalesce(F.max("last").over(before), F.lit(-1))).alias("carried"),
        "lengths",
    )
    return stitched.select("path", "earlier", "carried", F.posexplode("lengths").alias("i", "length")).select(
        "path",
        (F.col("earlier") + F.col("i")).alias("ordinal"),
        (F.col("length") + F.when(F.col("i") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"),
    )


def document_token_counts(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens`` of every document, counted in token files written for it."""
    index = write_token_files(docs, tokenizer, end_id, key=key, text=text)
    counts = count_tokens(index.select("path").distinct(), end_id)
    # Both sides grow with the corpus, though a file of them packs small: never broadcast one.
    return index.join(counts.hint("merge"), ["path", "ordinal"]).select(key, "n_tokens")
