"""Structured Streaming versions of the event, check-in and headline analyses.

Sources are Parquet folders or files read as streams; each job keeps its progress and
aggregate state in a checkpoint folder, so stopping and restarting it neither loses
nor double-counts rows.  Aggregates run in update mode: each micro-batch's changed
keys are merged into a ``KeyedTable`` under the micro-batch id, which makes a replayed
batch a no-op, and the final table resolves every key to its newest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.merge import KeyedTable
from tidemark.plans.behavior import EVENT_COLUMNS, classify_events, in_window
from tidemark.plans.checkins import probability_from_counts
from tidemark.functions.numeric import safe_ratio
from tidemark.functions.text import distinct_terms
from tidemark.session import new_work_dir
from tidemark.sources.parsers import parse_checkin_lines, parse_headline_lines, read_stop_words
from tidemark.sources.tables import read_table, table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: StructType | str | None = None) -> DataFrame:
    """Stream the Parquet files under ``path``.

    The schema is the one given, or else that of the files there now, so a job can start
    on an empty landing folder when ``schema`` is passed. A folder is watched for new
    files. A single file is given as a one-match glob, since the file source otherwise
    expects a folder.
    """
    reader = spark.readStream.schema(schema if schema is not None else spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


# Micro-batches between snapshots of a maintained table.
DEFAULT_COMPACT_EVERY = 100
# Events that are matched with each other are kept together by stretches of time and shares of the items.
STRETCH_HOURS = 72
ITEM_SHARES = 4


def maintain_aggregate(aggregated: DataFrame, keys: list[str], target_path: str, checkpoint: str,
                       compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Run a streaming aggregate until its source is drained, merging each micro-batch's
    updated rows into a keyed table, and return the resolved table.

    Every ``compact_every`` micro-batches the table takes a snapshot, so reading it never
    has to go through more than that many batches.
    """
    spark = aggregated.sparkSession
    target = KeyedTable(spark, target_path, keys)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            target.compact(batch_id)

    _drain(aggregated.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    if not target.exists():
        return spark.createDataFrame([], aggregated.schema)
    return target.read(aggregated.columns)


# ---- jobs ---------------------------------------------------------------------------------------


def ingest_event_stream(events: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Write in-window events with a known behaviour under ``status=accepted``, partitioned
    by date, and the rest under ``status=quarantine``, exactly once through the file
    sink's commit log; return the accepted table written so far."""
    table = classify_events(events)
    _drain(table.writeStream.format("parquet").partitionBy("status", "date").option("path", out_path), checkpoint)
    # With the schema given, a table without an accepted row reads as empty.
    written = events.sparkSession.read.schema(table.schema).parquet(out_path)
    return written.where(F.col("status") == "accepted").select(*EVENT_COLUMNS)


def behavior_totals_stream(events: DataFrame, target: str, checkpoint: str) -> DataFrame:
    counts = in_window(events).groupBy("behavior").agg(F.count(F.lit(1)).alias("events"))
    return maintain_aggregate(counts, ["behavior"], target, checkpoint)


def item_popularity_stream(events: DataFrame, target: str, checkpoint: str) -> DataFrame:
    counts = in_window(events).groupBy("behavior", "item_id").agg(F.count(F.lit(1)).alias("events"))
    return maintain_aggregate(counts, ["behavior", "item_id"], target, checkpoint)


def daily_activity_stream(events: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Per-day views, purchases and active users; late rows count in their own date.

    The stream keeps one row per (date, user), so distinct users per day come out of a
    plain count over the maintained table; no watermark drops late rows.
    """
    per_user = in_window(events).groupBy("date", "user_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(F.col("behavior") == "buy").alias("purchases"),
    )
    table = maintain_aggregate(per_user, ["date", "user_id"], target, checkpoint)
    daily = table.groupBy("date").agg(
        F.sum("views").cast("long").alias("views"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.count(F.lit(1)).alias("users"),
    )
    return daily.where((F.col("views") > 0) & (F.col("purchases") > 0)).select(
        "date", "views", "purchases", "users",
        safe_ratio(F.col("views"), F.col("users")).alias("views_per_user"),
        safe_ratio(F.col("purchases"), F.col("users")).alias("purchases_per_user"),
    )


def local_instant(time: str) -> Column:
    """The whole second of a stored local time as an instant, without a time-zone shift."""
    return F.timestamp_seconds(F.unix_timestamp(time))


def views_before_purchases(kept: DataFrame, most_hours: int) -> DataFrame:
    """``(user_id, item_id, bought_at, viewed_at)``: each purchase among a row's ``events`` with each view that counts for it."""
    bought_at, viewed_at = F.col("bought.event_time"), F.col("viewed.event_time")
    bought = kept.select("user_id", "events", F.explode("events").alias("bought")).where("bought.behavior = 'buy'")
    # Items are compared first: that is cheap and leaves few pairs.
    return bought.select("user_id", "bought", F.explode("events").alias("viewed")).where(
        (F.col("viewed.item_id") == F.col("bought.item_id")) & (F.col("viewed.behavior") == "pv")
        & (viewed_at < bought_at) & (viewed_at >= bought_at - F.expr(f"INTERVAL {most_hours} HOURS"))
    ).select("user_id", "bought.item_id", bought_at.alias("bought_at"), viewed_at.alias("viewed_at"))


def latest_views(found: DataFrame) -> DataFrame:
    """The latest view of each purchase."""
    return found.groupBy("user_id", "item_id", "bought_at").agg(F.max("viewed_at").alias("viewed_at"))


def viewed_then_bought_stream(events: DataFrame, out_path: str, checkpoint: str, most_hours: int = 24,
                              latest: str = "9 days") -> DataFrame:
    """``(user_id, item_id, bought_at, viewed_at)``: purchases with the shopper's latest view of the item before them.

    A view counts if it is earlier than the purchase by at most ``most_hours``. Rows may arrive in any
    order, up to ``latest`` behind the newest one; then views and purchases that nothing can match
    any more are forgotten. The state has one entry for a shopper's events of some days in a share of the items,
    not one for each event. These stretches overlap by ``most_hours``, so a purchase is in one with all its views.
    A late view may add a better match, so the latest one is chosen when the table is read.
    """
    # Watermarks need instants. Whole seconds are enough, as the stretches begin and end at full hours.
    timed = in_window(events).where(F.col("behavior").isin("pv", "buy")).withColumn(
        "instant", local_instant("event_time")).withWatermark("instant", latest)
    stretch = F.window("instant", f"{STRETCH_HOURS + int(most_hours)} hours", f"{STRETCH_HOURS} hours")
    kept = timed.groupBy("user_id", F.pmod(F.xxhash64("item_id"), F.lit(ITEM_SHARES)).alias("share"), stretch.alias("stretch")).agg(
        F.collect_set(F.struct("item_id", "behavior", "event_time")).alias("events"))
    rows = views_before_purchases(kept, int(most_hours))
    spark = events.sparkSession
    target = KeyedTable(spark, out_path, ["user_id", "item_id", "bought_at"])
    _drain(rows.writeStream.outputMode("update").foreachBatch(
        lambda found, batch_id: target.merge(latest_views(found), batch_id)), checkpoint)
    # With the schema given, a table without a match reads as empty.
    written = spark.read.schema(rows.schema).parquet(out_path) if target.exists() else spark.createDataFrame([], rows.schema)
    return latest_views(written)


def checkin_probability_stream(lines: DataFrame, target: str, checkpoint: str) -> DataFrame:
    counts = parse_checkin_lines(lines).groupBy("user_id", "loc_id").agg(F.count(F.lit(1)).alias("n"))
    table = maintain_aggregate(counts, ["user_id", "loc_id"], target, checkpoint)
    return probability_from_counts(table)


def term_frequency_stream(lines: DataFrame, stop_terms: DataFrame, target: str, checkpoint: str) -> DataFrame:
    headlines = parse_headline_lines(lines)
    terms = headlines.select("year", F.explode(distinct_terms(F.col("text"))).alias("term"))
    kept = terms.join(stop_terms.select("term"), "term", "left_anti")
    counts = kept.groupBy("year", "term").agg(F.count(F.lit(1)).alias("tf"))
    return maintain_aggregate(counts, ["year", "term"], target, checkpoint).select("year", "term", "tf")


# ---- whole jobs over a folder of tables -------------------------------------------------------


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(root, name))


def run_shop_events_stream_ingest(spark, root):
    """Streams the event log into a date-partitioned table and a quarantine, exactly once. Reads
    its input from the tables in ``root``.
    """
    work = new_work_dir(spark, "event-stream")
    return ingest_event_stream(_stream(spark, root, "shop_events"), f"{work}/events", f"{work}/checkpoint")


def run_behavior_totals_stream(spark, root):
    """Running events per behaviour from the streamed event log. Reads its input from the tables in
    ``root``.
    """
    work = new_work_dir(spark, "behavior-totals-stream")
    return behavior_totals_stream(_stream(spark, root, "shop_events"), f"{work}/table", f"{work}/checkpoint")


def run_item_popularity_stream(spark, root):
    """Running events per (behaviour, item) from the streamed event log. Reads its input from the
    tables in ``root``.
    """
    work = new_work_dir(spark, "item-popularity-stream")
    return item_popularity_stream(_stream(spark, root, "shop_events"), f"{work}/table", f"{work}/checkpoint")


def run_daily_activity_stream(spark, root):
    """Per-day views, purchases and active users; late rows count in their own date. Reads its
    input from the tables in ``root``.
    """
    work = new_work_dir(spark, "daily-activity-stream")
    return daily_activity_stream(_stream(spark, root, "shop_events"), f"{work}/table", f"{work}/checkpoint")


def run_viewed_then_bought_stream(spark, root):
    """Purchases with the latest view of the item in the day before, from the streamed event log. Reads its
    input from the tables in ``root``.
    """
    work = new_work_dir(spark, "viewed-then-bought-stream")
    return viewed_then_bought_stream(_stream(spark, root, "shop_events"), f"{work}/table", f"{work}/checkpoint")


def run_checkin_probability_stream(spark, root):
    """Each user's share of check-ins per location, kept up to date from streamed lines. Reads its
    input from the tables in ``root``.
    """
    work = new_work_dir(spark, "checkin-stream")
    return checkin_probability_stream(_stream(spark, root, "checkin_lines"), f"{work}/table", f"{work}/checkpoint")


def run_term_frequency_stream(spark, root):
    """Headlines per (year, term), kept up to date from streamed headline lines. Reads its input
    from the tables in ``root``.
    """
    work = new_work_dir(spark, "term-stream")
    stop_terms = read_stop_words(read_table(spark, root, "stop_words"))
    return term_frequency_stream(_stream(spark, root, "headline_lines"), stop_terms, f"{work}/table",
                                 f"{work}/checkpoint")
