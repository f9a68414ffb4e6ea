"""What the message stream and the exports say about products over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.operators.neighbours import with_neighbour
from shelfstat.schema import PRODUCT_COLUMNS


def rejected_messages(updates: DataFrame) -> DataFrame:
    """Per product its messages, the late and the redelivered ones, and those that are either.

    ``updates`` has ``product_id``, ``timestamp``, ``kafka_ts``, ``msg_id`` and ``body``, equal
    for equal messages.  A message is late if an earlier arrival was sent after it.  Arrivals
    are compared hour by hour, so a product with a large share of them is not one task's work.
    """
    hourly = updates.withColumn("hour", F.date_trunc("hour", "kafka_ts"))
    arrived = Window.partitionBy("product_id", "hour").orderBy("kafka_ts", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    hours = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.groupBy("product_id", "hour").agg(F.max("timestamp").alias("newest")).select(
        "product_id", "hour", F.max("newest").over(hours).alias("before")
    )
    newest = F.greatest("before", "newest")
    marked = (
        hourly.withColumn("newest", F.max("timestamp").over(arrived)).join(before, ["product_id", "hour"])
        .withColumn("late", F.coalesce(F.col("timestamp") < newest, F.lit(False)))
    )
    # Copies share a send time: once one of them is late, so are all that follow.
    bodies = marked.groupBy("product_id", "body").agg(
        F.count("*").alias("copies"), F.count_if("late").alias("late"), F.bool_and("late").cast("long").alias("first_late")
    )
    return bodies.groupBy("product_id").agg(
        F.sum("copies").alias("messages"),
        F.sum("late").alias("late"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.sum(F.col("copies") - 1 + F.col("first_late")).alias("rejected"),
    )


def price_points(updates: DataFrame) -> DataFrame:
    """The selling price at every send time of a product, from the message that arrived last."""
    last = F.max(F.struct("kafka_ts", "msg_id", "discounted_price"))
    priced = updates.where(F.col("discounted_price").isNotNull())
    return priced.groupBy("product_id", "timestamp").agg(last.alias("last")).select(
        "product_id", "timestamp", F.col("last.discounted_price").alias("discounted_price")
    )


def price_periods(points: DataFrame) -> DataFrame:
    """From when to when each price of a product held; the last period has no end."""
    by, order = ["product_id"], ["timestamp"]
    before = with_neighbour(points, "_before", "discounted_price", by, order, F.to_date("timestamp"))
    starts = before.where(F.col("_before").isNull() | (F.col("_before") != F.col("discounted_price"))).drop("_before")
    ends = with_neighbour(starts, "valid_to", "timestamp", by, order, F.to_date("timestamp"), following=True)
    return ends.select("product_id", "discounted_price", F.col("timestamp").alias("valid_from"), "valid_to")


def category_drift(summaries: DataFrame, files: DataFrame) -> DataFrame:
    """Per category and export file, how count and mean price changed since the file before.

    ``summaries`` are category summaries by ``file_id``; ``files`` has ``file_id`` and
    ``exported_at`` of every file, also of those without a summary.  Every summary is put down
    for its own file and, as the earlier state, for the next one, so one grouping compares them."""
    files = files.select("file_id", "exported_at")
    order, day = ["exported_at", "file_id"], F.to_date("exported_at")
    ordered = with_neighbour(files, "previous", "file_id", [], order, day)
    ordered = with_neighbour(ordered, "next", "file_id", [], order, day, following=True)
    none = F.lit(None).cast("double")
    price, count = F.col("avg_discounted_price"), F.col("total_products")
    states = summaries.join(ordered.drop("exported_at"), "file_id").select(
        "category",
        F.inline(F.array(
            F.struct(F.col("file_id").alias("file"), F.col("previous").alias("previous_file_id"),
                     count.alias("change"), price.alias("now"), none.alias("then")),
            F.struct(F.col("next").alias("file"), F.col("file_id").alias("previous_file_id"),
                     (-count).alias("change"), none.alias("now"), price.alias("then")),
        )),
    )
    return (
        states.where("file IS NOT NULL AND previous_file_id IS NOT NULL")
        .groupBy(F.col("file").alias("file_id"), "previous_file_id", "category")
        .agg(F.sum("change").alias("product_count_change"), F.round(F.max("now") - F.max("then"), 2).alias("avg_price_change"))
    )


def reconciled(exported: DataFrame, fed: DataFrame) -> DataFrame:
    """Each product's newest exported record against its state in the message stream.

    ``exported`` holds conformed rows with ``exported_at``, ``fed`` one row per product."""
    fields = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    newest = F.max(F.struct("exported_at", "file_id", "record_no", *fields)).alias("e")
    left = exported.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(newest)
    right = fed.select("product_id", F.struct("timestamp", *fields).alias("f"))
    both = F.col("e").isNotNull() & F.col("f").isNotNull()
    unequal = F.array(*(F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"f.{c}")), F.lit(c)) for c in fields))
    differing = F.when(both, F.array_compact(unequal))
    status = (
        F.when(F.col("f").isNull(), "only_exports").when(F.col("e").isNull(), "only_feed")
        .when(F.size(differing) == 0, "same").otherwise("different")
    )
    return left.join(right, "product_id", "full").select(
        "product_id", status.alias("status"), differing.alias("differing_fields"),
        F.col("e.exported_at").alias("exported_at"), F.col("f.timestamp").alias("timestamp"),
    )


def prices_at_export(exported: DataFrame, points: DataFrame) -> DataFrame:
    """Each exported price beside the price that the feed held when the export was made.

    ``exported`` has ``file_id``, ``record_no``, ``exported_at``, ``product_id`` and
    ``discounted_price``; ``points`` has the feed's price at every send time of a product.
    An as-of join by merged order: prices and exports of a product lie on one time line, and
    each export takes the last price before it or at the same time.  Records of one product
    and export are one point there, and a product's days are sorted apart from each other, so
    neither a much exported nor a much reported product is one task's work."""
    asked = exported.where("product_id IS NOT NULL").select("product_id", F.col("exported_at").alias("time")).distinct()
    line = (
        asked.withColumn("price", F.lit(None).cast("float"))
        .unionByName(points.select("product_id", F.col("timestamp").alias("time"), F.col("discounted_price").alias("price")))
        .withColumn("day", F.to_date("time"))
    )
    # A price at the time of an export counts, so a null price comes last.
    within = Window.partitionBy("product_id", "day").orderBy("time", F.col("price").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_of_day = F.max_by("price", F.when(F.col("price").isNotNull(), F.col("time"))).alias("price")
    earlier = line.groupBy("product_id", "day").agg(last_of_day).select(
        "product_id", "day", F.last("price", ignorenulls=True).over(days).alias("earlier")
    )
    held = (
        line.withColumn("feed_price", F.last("price", ignorenulls=True).over(within)).where("price IS NULL")
        .join(earlier, ["product_id", "day"])
        .select("product_id", F.col("time").alias("exported_at"), F.coalesce("feed_price", "earlier").alias("feed_price"))
    )
    same = F.col("discounted_price") == F.col("feed_price")
    return exported.join(held, ["product_id", "exported_at"], "left").select(
        "file_id", "record_no", "product_id", "discounted_price", "feed_price",
        F.when(same.isNull(), "unknown").when(same, "same").otherwise("different").alias("status"),
    )
