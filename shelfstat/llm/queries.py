"""Queries over the corpus tables: each applies one operator to a whole table.

Every function takes a session and the folder that holds the tables as ``NAME.parquet``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm import (
    bpe,
    decontamination,
    exact_search,
    line_dedup,
    packing,
    projected_search,
    shingle_join,
    token_alignment,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
    warc,
)
from shelfstat.sources.tables import read_table

# The id that closes a document in packed sequences.
PACKED_END_ID = 1
# <|endoftext|> of the vocabulary below.
END_OF_TEXT_ID = 49407


def vocabulary() -> str:
    """The vocabulary file that the corpus queries encode with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    docs = read_table(spark, tables, "documents")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, vocabulary()), vocabulary())
    return decoded.select(
        "doc_id",
        F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), vocabulary(), PACKED_END_ID)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of tokens of every document, counted by scanning token files."""
    return token_files.document_token_counts(read_table(spark, tables, "documents"), vocabulary(), END_OF_TEXT_ID)


def held_out(key: str = "doc_id") -> Column:
    """Rows whose labels no model may see: a quarter, by the checksum of their key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, and whether it leads to rejection."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables, "labels"))
    rejected = (F.col("score") >= toxicity.REJECT_SCORE).cast("int")
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", rejected.alias("predicted"))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles overlap by nine tenths."""
    docs = read_table(spark, tables, "documents")
    return shingle_join.linked_components(docs, width=3, threshold=shingle_join.Threshold(90, 100))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it is read back from the web archives written for it."""
    found = warc.read_archives(warc.write_archives(read_table(spark, tables, "pages")))
    number = F.length(F.lit(warc.RECORD_ID)) + 1
    return found.select(
        F.substring("record_id", number, F.length("record_id")).try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.substring("refers_to", number, F.length("refers_to")).cast("long").alias("refers_to"),
    )


def highest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding."""
    return exact_search.highest_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    return projected_search.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


# Verdict, host and path; a host stands for its subdomains too.
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is blocked, and by which rule."""
    return url_filter.judge(read_table(spark, tables, "pages").select("page_id", "url"), URL_RULES)


def documents_without_spread_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, freed of lines that spread over many sites."""
    return line_dedup.remove_spread_lines(read_table(spark, tables, "documents"))


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document lies in passages of ten words that benchmark items hold too."""
    found = decontamination.benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """A code of four bytes for every embedding, with its error and that of its whole label."""
    codes = vector_codes.compress(read_table(spark, tables, "embeddings"))
    entries = ",".join(str(x) for codebook in codes.codebooks for x in codebook.ravel().tolist())
    by_label = codes.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level vocabulary and one of pieces cut every document, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(
        read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
