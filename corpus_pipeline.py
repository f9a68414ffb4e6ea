"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder with
the other tables.  Its result is written and read again before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm import line_dedup, packing, shingle_join, toxicity
from shelfstat.llm.queries import PACKED_END_ID, toxicity_model, vocabulary
from shelfstat.llm.storage import marked, written
from shelfstat.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = toxicity_model(docs, read_table(spark, tables, "labels"))
    score = "_toxicity"
    return toxicity.score(docs, model, score=score).where(F.col(score) < toxicity.REJECT_SCORE).drop(score)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that other documents on many sites hold as well.

    A document that had nothing else is gone; one that was empty before stays."""
    cleaned = line_dedup.remove_spread_lines(docs)
    left = (F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\n", "")) != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 over 5-word shingles, the first one.

    The first one has the smallest ``doc_id``; documents without one come last.  Rows of equal
    ``doc_id`` and text are one document, those that differ in either are several."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = shingle_join.linked_components(keyed, width=5, threshold=shingle_join.Threshold(8, 10), key="_key")
    groups = written(groups.select("_key", "component_id"), "near-copies")
    several = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1")
    members = written(groups.join(several, "component_id").select("_key", "component_id"), "near-copies")
    # Documents that are alone stay where they are; only the others move.
    rows = marked(keyed, "_key", members, "_likely")
    named = rows.where("_likely").select("_key", "doc_id").join(members.distinct(), "_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select("first._key")
    copies = members.join(kept, "_key", "left_anti")
    left = rows.where("_likely").join(copies, "_key", "left_anti").dropDuplicates(["_key"])
    return rows.where("NOT _likely").select(*docs.columns).unionAll(left.select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, vocabulary(), PACKED_END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", remove_boilerplate),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables), "pipeline")
    return docs
