"""Publish job: every raw catalog record as one timestamped JSON message, paced.

1. **Stage.**  Export records are written as Parquet with at most
   ``records_per_file`` rows per file, each with its file's header, its cells and
   which columns of the file are numeric.  A later run adds the records that the
   folder doesn't hold yet: those of new exports, and the rest of an export whose
   staging was stopped.
2. **Publish.**  A file stream over the staged files takes at most
   ``files_per_trigger`` files per micro-batch, which bounds the records sent
   per batch.  Each record becomes one keyless message: a JSON object with
   every header column of its file (names as spelled there; missing-value
   tokens as ``null``; numbers as JSON numbers where the file's column is
   numeric) plus ``timestamp``, the send time as UTC text with six fractional
   digits, replacing any column of that name.  The sink is a parameter: a
   Parquet message folder (exactly once through the file sink's log) or Kafka
   (at least once).  The checkpoint makes a restart resume where it stopped.
3. **Progress.**  Every micro-batch logs how many records were sent out of the
   staged total.  With a message folder the count goes on where earlier runs
   stopped; with Kafka it starts anew in each run.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from shelfstat.functions.csv_text import csv_cells, csv_records, strip_bom
from shelfstat.functions.events import send_time
from shelfstat.schema import NUMERIC_COLUMNS
from shelfstat.sources.exports import add_input_arguments, open_exports, record_counts, without_tokens
from shelfstat.workspace import source_key

log = logging.getLogger(__name__)

DEFAULT_TOPIC = "catalog-product-feed"

# A number as JSON writes it: no plus sign and no leading zeros.
JSON_NUMBER = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

STAGED_SCHEMA = (
    "file_id BIGINT, record_no INT, file_name STRING, records BIGINT, "
    "header ARRAY<STRING>, numeric ARRAY<BOOLEAN>, cells ARRAY<STRING>"
)


def json_literal(c: Column) -> Column:
    """``c`` as a JSON string literal, or ``null``."""
    s = F.to_json(F.array(c))
    return F.substr(s, F.lit(2), F.length(s) - 2)


def message_json(header: Column, cells: Column, numeric: Column, stamp: Column) -> Column:
    """The JSON object text of one record; numeric cells keep their digits."""
    positions = F.filter(
        F.sequence(F.lit(0), F.size(header) - 1),
        lambda i: F.lower(F.trim(F.get(header, i))) != F.lit("timestamp"),
    )

    def value(i: Column) -> Column:
        v = without_tokens(F.get(cells, i))
        return F.when(v.isNull(), F.lit("null")).when(F.get(numeric, i), v).otherwise(json_literal(v))

    pairs = F.transform(positions, lambda i: F.concat(json_literal(F.get(header, i)), F.lit(":"), value(i)))
    members = F.array_append(pairs, F.concat(F.lit('"timestamp":'), json_literal(stamp)))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def staged_records(exports: DataFrame) -> DataFrame:
    """Every export record with its file's header, record count and numeric columns.

    A column is numeric if it is one of the numeric product fields and all its present cells
    in the file are JSON numbers.  Other fields are text, so an identifier such as ``007``
    stays as it is.  All is found within the file's own row, without a shuffle."""

    def once(files: DataFrame, **found: Column) -> DataFrame:
        """``files`` with further columns that a generator computes, once for each file: the
        optimiser would move a plain projection behind the split into records."""
        return files.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in found.items())))))

    lines = F.col("lines")
    cut = once(exports.select("file_id", "file_name", "body"), lines=csv_records(strip_bom(F.col("body"))))
    split = once(
        cut.where(F.size(lines) > 1),
        header=csv_cells(F.get(lines, 0)), rows=F.transform(F.slice(lines, 2, F.size(lines) - 1), csv_cells),
    )

    def all_numbers(name: Column, i: Column) -> Column:
        cells = F.transform(F.col("rows"), lambda row: without_tokens(F.get(row, i)))
        numbers = F.forall(cells, lambda c: c.isNull() | c.rlike(JSON_NUMBER))
        return F.when(F.lower(F.trim(name)).isin(*NUMERIC_COLUMNS), numbers).otherwise(False)

    described = once(split, records=F.size("rows").cast("long"), numeric=F.transform("header", all_numbers)).select(
        "file_id", "file_name", "records", "header", "numeric", F.posexplode("rows").alias("pos", "cells")
    )
    return described.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("record_no"), "file_name", "records", "header", "numeric", "cells"
    )


def read_staged(spark: SparkSession, staging: str) -> DataFrame | None:
    """The staged records, or None before the first run."""
    try:
        return spark.read.schema(STAGED_SCHEMA).parquet(staging)
    except AnalysisException:
        return None


def stage(spark: SparkSession, exports: DataFrame, staging: str, records_per_file: int = 1000) -> int:
    """Add the records that the staging folder doesn't hold yet; return its record total.

    A ``file_id`` stands for one text: a corrected export needs an id of its own."""
    staged = read_staged(spark, staging)
    if staged is None:
        missing = staged_records(exports)
    else:
        held = staged.groupBy("file_id").agg(F.count("*").alias("held"), F.max("records").alias("records"))
        whole = held.where(F.col("held") == F.col("records")).select("file_id")
        missing = staged_records(exports.join(whole, "file_id", "left_anti")).join(
            staged.select("file_id", "record_no"), ["file_id", "record_no"], "left_anti"
        )
    missing.write.mode("append").option("maxRecordsPerFile", str(records_per_file)).parquet(staging)
    return spark.read.schema(STAGED_SCHEMA).parquet(staging).count()


def messages(staged: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyless messages (``topic``, ``value``) for staged records, stamped now.

    ``file_id`` tells a message folder's readers where a message comes from; Kafka ignores it."""
    body = message_json(F.col("header"), F.col("cells"), F.col("numeric"), send_time())
    return staged.select(F.lit(topic).alias("topic"), body.cast("binary").alias("value"), "file_id")


def sent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that a message folder holds; none before the first run."""
    schema = "topic STRING, value BINARY, file_id BIGINT"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def publish_progress(spark: SparkSession, exports: DataFrame, folder: str) -> DataFrame:
    """Per export file its data records, and how many of them the message folder holds."""
    sent = sent_messages(spark, folder).groupBy("file_id").agg(F.count("*").alias("sent"))
    return record_counts(exports).join(sent, "file_id", "left").select(
        "file_id", "file_name", "records", F.coalesce("sent", F.lit(0).cast("long")).alias("sent")
    )


class _Progress(StreamingQueryListener):
    def __init__(self, query_name: str, total: int, topic: str, sent: int):
        self.query_name, self.total, self.topic, self.sent = query_name, total, topic, sent

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        if p.name == self.query_name:
            self.sent += p.numInputRows
            log.info("Sent %d of %d records to %s", self.sent, self.total, self.topic)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def publish(
    spark: SparkSession,
    exports: DataFrame,
    staging: str,
    checkpoint: str,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
    topic: str = DEFAULT_TOPIC,
    records_per_file: int = 1000,
    files_per_trigger: int = 16,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, int, StreamingQueryListener]:
    """Stage the records and start publishing them.

    Returns the query, the record total and the progress listener (remove it
    with ``spark.streams.removeListener`` once the query has stopped).

    For Kafka pass ``sink_format="kafka"`` and ``sink_options`` with
    ``kafka.bootstrap.servers``; ``topic`` goes into each message.  For a folder
    pass ``sink_options={"path": folder}``."""
    options = sink_options or {}
    total = stage(spark, exports, staging, records_per_file)
    stream = (
        spark.readStream.schema(STAGED_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(staging)
    )
    name = f"publish_{source_key(checkpoint)}"
    sent = sent_messages(spark, options["path"]).count() if sink_format == "parquet" else 0
    listener = _Progress(name, total, topic, sent)
    spark.streams.addListener(listener)
    writer = (
        messages(stream, topic)
        .writeStream.queryName(name)
        .format(sink_format)
        .options(**options)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start(), total, listener


def decode_published(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Messages of a Parquet message folder as text columns named by lower-cased keys."""
    m = F.from_json(F.col("value").cast("string"), "map<string,string>")
    entries = F.map_entries(m)

    def field(name: str) -> Column:
        hit = F.filter(entries, lambda e: F.lower(e["key"]) == F.lit(name))
        return F.get(hit, 0)["value"].alias(name)

    return spark.read.parquet(folder).select(*[field(c) for c in columns])


def main(argv: list[str] | None = None) -> None:
    """Command line: publish an export table's records to a message folder or Kafka."""
    import argparse

    p = argparse.ArgumentParser(description="Publish every catalog record as one JSON message, paced.")
    add_input_arguments(p)
    p.add_argument("--topic", default=DEFAULT_TOPIC)
    p.add_argument("--checkpoint", required=True, help="checkpoint folder; reuse it to resume")
    p.add_argument("--staging", help="staging folder (default: <checkpoint>/staging)")
    p.add_argument("--sink-format", default="parquet", help="parquet (message folder) or kafka")
    p.add_argument("--path", help="message folder, for a folder sink")
    p.add_argument("--servers", help="kafka.bootstrap.servers, for a Kafka sink")
    p.add_argument("--records-per-file", type=int, default=1000)
    p.add_argument("--files-per-trigger", type=int, default=16)
    p.add_argument("--interval", help="processing-time trigger such as '1 second' (default: all available, then stop)")
    args = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("shelfstat-publish").getOrCreate()
    options = {}
    if args.path:
        options["path"] = args.path
    if args.servers:
        options["kafka.bootstrap.servers"] = args.servers
    trigger = {"processingTime": args.interval} if args.interval else {"availableNow": True}
    query, total, listener = publish(
        spark,
        open_exports(spark, args.input, args.input_format),
        staging=args.staging or f"{args.checkpoint.rstrip('/')}/staging",
        checkpoint=f"{args.checkpoint.rstrip('/')}/query",
        sink_format=args.sink_format,
        sink_options=options,
        topic=args.topic,
        records_per_file=args.records_per_file,
        files_per_trigger=args.files_per_trigger,
        trigger=trigger,
    )
    print(f"publishing {total} records to {args.topic}")
    query.awaitTermination()
    spark.streams.removeListener(listener)


if __name__ == "__main__":
    main()
