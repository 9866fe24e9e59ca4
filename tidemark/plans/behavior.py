"""Shopper behaviour analysis over an event log of ``(user_id, item_id, category_id,
behavior, event_time)`` with behaviours ``pv`` (page view), ``cart``, ``fav`` and ``buy``.

Events are the rows inside the collection window, taken on ``event_time`` as stored
(no time-zone shift); repeated rows each count. Per-user results are built with
grouped aggregates, which Spark combines map-side before shuffling, so a single very
active account does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import percent_text, round_half_even, safe_ratio, step_score
from tidemark.functions.sketches import approx_distinct
from tidemark.operators.broadcast import with_scalars
from tidemark.operators.topk import top_k_per_group
from tidemark.plans.common import materialize, report_sections
from tidemark.session import new_work_dir
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import read_csv_table, read_table

# The collection window: start inclusive, end exclusive, local time as stored.
WINDOW_START = "2017-11-25 00:00:00"
WINDOW_END = "2017-12-04 00:00:00"

BEHAVIORS = ["pv", "cart", "fav", "buy"]

# Smoothing added to both sides of the view-based conversion rates.
CONVERSION_EPS = 1e-10

# Recency/frequency scoring: inclusive upper bounds and the score each one gives.
RECENCY_BOUNDS = [1, 2, 4, 6, 8]
RECENCY_SCORES = [6, 5, 4, 3, 2]
RECENCY_OTHERWISE = 1
FREQUENCY_BOUNDS = [2, 4, 6, 8]
FREQUENCY_SCORES = [1, 2, 3, 4]
FREQUENCY_OTHERWISE = 5

# Segment names by (recency score above its mean, frequency score above its mean).
SEGMENT_BOTH = "Best Customers"
SEGMENT_FREQUENCY_ONLY = "Potential Loyalist"
SEGMENT_RECENCY_ONLY = "Needing Attention"
SEGMENT_NEITHER = "About to Sleep"


def _ntz(value: str) -> Column:
    return F.to_timestamp_ntz(F.lit(value))


def in_window(events: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Events inside ``[start, end)`` with their calendar ``date``; the filter reaches the scan."""
    ts = F.col("event_time")
    return events.where((ts >= _ntz(start)) & (ts < _ntz(end))).withColumn("date", F.to_date(ts))


def _is(behavior: str) -> Column:
    return F.col("behavior") == behavior


def tally(events: DataFrame, *columns: str) -> DataFrame:
    """Equal events as one row with their number ``n``, written once for analyses that read it repeatedly."""
    return materialize(events.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")), "event-tally")


def _count(events: DataFrame, behavior: str | None = None) -> Column:
    """The number of events, or of those with one behaviour; rows of a ``tally`` count ``n`` times."""
    wanted = F.lit(True) if behavior is None else _is(behavior)
    if "n" not in events.columns:
        return F.count_if(wanted)
    return F.coalesce(F.sum(F.when(wanted, F.col("n"))), F.lit(0))


def purchases(events: DataFrame) -> DataFrame:
    return events.where(_is("buy"))


# ---- profile and rankings ----------------------------------------------------------------


def dataset_profile(events: DataFrame) -> DataFrame:
    """One row: exact distinct users, items and categories, first and last date, days spanned."""
    return events.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("category_id").alias("categories"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ).withColumn("days", (F.datediff("max_date", "min_date") + 1).cast("long"))


def dataset_profile_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One row of estimated distinct users, items and categories.

    One pass estimates all three with sketches merged map-side, so no distinct values are
    shuffled. Small counts are exact, since the sketches start as lists.
    """
    cols = {"users": "user_id", "items": "item_id", "categories": "category_id"}
    return events.agg(*[approx_distinct(c, lg_config_k).cast("long").alias(name) for name, c in cols.items()])


def events_per_user(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(_count(events).alias("n"))


def mean_and_median(per_user: DataFrame) -> DataFrame:
    """One row: mean and exact median (interpolated for an even count) of ``n``."""
    return per_user.agg(F.avg("n").alias("mean"), F.median("n").cast("double").alias("median"))


def interaction_stats(events: DataFrame) -> DataFrame:
    """Mean and median events per active user."""
    return mean_and_median(events_per_user(events))


def interaction_stats_approx(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Mean and approximate median of events per active user, rank error about 1/accuracy."""
    return events_per_user(events).agg(
        F.avg("n").alias("mean"), F.percentile_approx("n", 0.5, accuracy).cast("double").alias("median")
    )


def category_breadth(events: DataFrame) -> DataFrame:
    """Distinct categories per user."""
    return events.groupBy("user_id").agg(F.count_distinct("category_id").alias("categories"))


def item_popularity(events: DataFrame) -> DataFrame:
    """Events per (behavior, item)."""
    return events.groupBy("behavior", "item_id").agg(F.count(F.lit(1)).alias("events"))


def top_per_behavior(events: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent values of ``column`` per behaviour, ties by the smaller value."""
    counts = events.groupBy("behavior", column).agg(_count(events).alias("events"))
    ranked = top_k_per_group(counts, ["behavior"], [F.col("events").desc(), F.col(column).asc()], k)
    return ranked.select("behavior", "rank", column, "events")


def top_items(events: DataFrame, k: int = 10) -> DataFrame:
    return top_per_behavior(events, "item_id", k)


def top_categories(events: DataFrame, k: int = 10) -> DataFrame:
    return top_per_behavior(events, "category_id", k)


def behavior_matrix(events: DataFrame) -> DataFrame:
    """Per-user event counts for each behaviour, zero-filled."""
    return events.groupBy("user_id").agg(
        *[_count(events, behavior).alias(behavior) for behavior in ("buy", "cart", "fav", "pv")]
    )


def behavior_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("behavior").agg(_count(events).alias("events"))


# ---- conversion and funnel ---------------------------------------------------------------


def user_conversion(matrix: DataFrame, eps: float | None = CONVERSION_EPS) -> DataFrame:
    """Per-user rates: views to intent ``(cart+fav+eps)/(pv+eps)``, intent to buy
    ``buy/(cart+fav)`` (0 without intent) and views to buy ``(buy+eps)/(pv+eps)``.

    With ``eps=None`` the rates are not smoothed, and those of a user without views are null.
    """
    intent = F.col("cart") + F.col("fav")
    smooth = F.lit(eps or 0.0)
    per_view = lambda events: F.try_divide(events + smooth, F.col("pv") + smooth)
    return matrix.select(
        "user_id",
        per_view(intent).alias("pv_to_intent"),
        F.when(intent > 0, F.col("buy").cast("double") / intent.cast("double")).otherwise(F.lit(0.0))
        .alias("intent_to_buy"),
        per_view(F.col("buy")).alias("pv_to_buy"),
    )


def user_conversion_percent(matrix: DataFrame, eps: float = CONVERSION_EPS) -> DataFrame:
    """The per-user rates as percentage text with two decimals, e.g. ``50.00%``."""
    rates = user_conversion(matrix, eps)
    return rates.select(
        "user_id", *[percent_text(F.col(c)).alias(c) for c in ("pv_to_intent", "intent_to_buy", "pv_to_buy")]
    )


def conversion_rate_summary(matrix: DataFrame) -> DataFrame:
    """``(rate, users, mean, median)`` of the per-user conversion rates without smoothing.

    A user whose divisor is 0 has no such rate and is left out of it.
    """
    intent = F.col("cart") + F.col("fav")
    rates = {
        "pv_to_intent": F.try_divide(intent, F.col("pv")),
        "intent_to_buy": F.try_divide(F.col("buy"), intent),
        "pv_to_buy": F.try_divide(F.col("buy"), F.col("pv")),
    }
    summary = matrix.agg(*[
        F.struct(F.lit(name).alias("rate"), F.count(rate).alias("users"), F.avg(rate).alias("mean"),
                 F.median(rate).alias("median")).alias(name)
        for name, rate in rates.items()
    ])
    return summary.select(F.inline(F.array(*rates)))


def purchase_paths(events: DataFrame) -> DataFrame:
    """``(viewed, carted, favourited, purchases, mean_hours)``: what came before each purchase of an item.

    Only events of the same user and item that are strictly earlier than the purchase count.
    ``mean_hours`` is the mean time from the first of them to the purchase. The first event of
    each kind decides, so a pair of user and item needs one row of minima and no sorting.
    """
    pair = ["user_id", "item_id"]
    kinds = {"viewed": "pv", "carted": "cart", "favourited": "fav"}
    first = events.where(F.col("behavior").isin(*kinds.values())).groupBy(*pair).agg(
        *[F.min(F.when(_is(kind), F.col("event_time"))).alias(f"first_{name}") for name, kind in kinds.items()])
    bought = purchases(events).groupBy(*pair, "event_time").agg(F.count(F.lit(1)).alias("n"))
    earlier = {name: F.coalesce(F.col(f"first_{name}") < F.col("event_time"), F.lit(False)) for name in kinds}
    gap = F.col("event_time") - F.least(*[F.col(f"first_{name}") for name in kinds])
    part = lambda unit: F.extract(F.lit(unit), gap).cast("double")
    hours = part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600
    paths = bought.join(first, pair, "left").select(*[is_earlier.alias(name) for name, is_earlier in earlier.items()], "n",
                                                    hours.alias("hours"))
    any_earlier = F.col("viewed") | F.col("carted") | F.col("favourited")
    return paths.groupBy(*kinds).agg(
        F.sum("n").alias("purchases"),
        (F.sum(F.when(any_earlier, F.col("hours") * F.col("n"))) / F.sum("n")).alias("mean_hours"))


def _funnel_counts(events: DataFrame) -> list[Column]:
    return [
        _count(events, "pv").alias("s1"),
        (_count(events, "cart") + _count(events, "fav")).alias("s2"),
        _count(events, "buy").alias("s3"),
    ]


def _funnel_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    stages = F.array(
        F.struct(F.lit(1).alias("position"), F.lit("PageView").alias("stage"), F.col("s1").alias("events")),
        F.struct(F.lit(2).alias("position"), F.lit("CartAndFav").alias("stage"), F.col("s2").alias("events")),
        F.struct(F.lit(3).alias("position"), F.lit("Bought").alias("stage"), F.col("s3").alias("events")),
    )
    rows = counts.select(*keys, "s1", F.inline(stages))
    return rows.select(
        *keys, "position", "stage", "events",
        F.try_divide(F.col("events") * F.lit(100.0), F.col("s1").cast("double")).alias("pct_of_first"),
    )


def funnel(events: DataFrame) -> DataFrame:
    """Three stages counted in events: page views, cart or favourite, purchases; each as a
    percentage of page views, null when there are none."""
    return _funnel_rows(events.agg(*_funnel_counts(events)), [])


def daily_funnel(events: DataFrame) -> DataFrame:
    """The funnel for each date having any event."""
    return _funnel_rows(events.groupBy("date").agg(*_funnel_counts(events)), ["date"])


def daily_funnel_by_category(events: DataFrame) -> DataFrame:
    """The three-stage funnel for each date and item category having any event, to see
    where each category loses shoppers from day to day."""
    return _funnel_rows(events.groupBy("date", "category_id").agg(*_funnel_counts(events)), ["date", "category_id"])


# ---- purchases, recency and frequency ------------------------------------------------------


def repurchase_rate(events: DataFrame) -> DataFrame:
    """Buyers, buyers with more than one purchase row, and their ratio."""
    per_buyer = events_per_user(purchases(events))
    return per_buyer.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") > 1).alias("repeat_buyers")
    ).withColumn("rate", safe_ratio(F.col("repeat_buyers"), F.col("buyers")))


def purchase_frequency(events: DataFrame) -> DataFrame:
    """Mean and median purchases per buyer."""
    return mean_and_median(events_per_user(purchases(events)))


def recency_frequency(events: DataFrame) -> DataFrame:
    """Per buyer: days from the last purchase date to the day after the latest purchase
    overall (always >= 1), and the number of purchases.

    The per-buyer table (one row per buyer) is written once to the shared folder, so
    the anchor date, the scores and their means all read it instead of scanning the
    event log again.
    """
    per_buyer = materialize(
        purchases(events).groupBy("user_id").agg(F.max("date").alias("last_date"), _count(events).alias("frequency")),
        "buyers",
    )
    anchor = per_buyer.agg(F.date_add(F.max("last_date"), 1).alias("anchor"))
    return with_scalars(per_buyer, anchor).select(
        "user_id", F.datediff("anchor", "last_date").cast("long").alias("recency"), "frequency"
    )


def rf_segments(events: DataFrame) -> DataFrame:
    """Recency and frequency scores per buyer and the segment from comparing each score
    strictly with its mean over all buyers."""
    rf = recency_frequency(events)
    scored = rf.select(
        "user_id", "recency", "frequency",
        step_score(F.col("recency"), RECENCY_BOUNDS, RECENCY_SCORES, RECENCY_OTHERWISE).alias("r_score"),
        step_score(F.col("frequency"), FREQUENCY_BOUNDS, FREQUENCY_SCORES, FREQUENCY_OTHERWISE).alias("f_score"),
    )
    means = scored.agg(F.avg("r_score").alias("r_mean"), F.avg("f_score").alias("f_mean"))
    r_up = F.col("r_score") > F.col("r_mean")
    f_up = F.col("f_score") > F.col("f_mean")
    segment = (
        F.when(r_up & f_up, SEGMENT_BOTH)
        .when(f_up, SEGMENT_FREQUENCY_ONLY)
        .when(r_up, SEGMENT_RECENCY_ONLY)
        .otherwise(SEGMENT_NEITHER)
    )
    return with_scalars(scored, means).select(
        "user_id", "recency", "frequency", "r_score", "f_score", segment.alias("segment")
    )


def segment_shares(events: DataFrame) -> DataFrame:
    """Buyers per segment and their percentage of all buyers."""
    return shares_of_segments(rf_segments(events))


def shares_of_segments(segments: DataFrame) -> DataFrame:
    """Buyers per segment and their percentage of all buyers, from ``rf_segments`` rows."""
    per_segment = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("users"))
    total = per_segment.agg(F.sum("users").alias("total"))
    return with_scalars(per_segment, total).select(
        "segment", "users", (F.col("users") * F.lit(100.0) / F.col("total")).alias("pct")
    )


def segment_conversion(events: DataFrame) -> DataFrame:
    """Per segment: buyers, their events by behaviour over the whole log, and buy / pv.

    Events are reduced to one row per user before meeting the segments, so the join
    is between two per-user tables and no user's raw events are shuffled together.
    """
    matrix = behavior_matrix(events)
    segments = rf_segments(events).select("user_id", "segment")
    joined = matrix.join(segments, "user_id")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.sum(b).cast("long").alias(b) for b in BEHAVIORS],
    ).withColumn("pv_to_buy", safe_ratio(F.col("buy"), F.col("pv")))


def category_conversion(events: DataFrame) -> DataFrame:
    """Per item category: events by behaviour, distinct buyers, and purchases per view
    (null without views). Shows which categories turn browsing into purchases."""
    return events.groupBy("category_id").agg(
        F.count_if(_is("pv")).alias("views"),
        F.count_if(_is("cart")).alias("carts"),
        F.count_if(_is("fav")).alias("favs"),
        F.count_if(_is("buy")).alias("purchases"),
        F.count_distinct(F.when(_is("buy"), F.col("user_id"))).alias("buyers"),
    ).withColumn("pv_to_buy", safe_ratio(F.col("purchases"), F.col("views")))


# ---- activity per user ------------------------------------------------------------------------


def _activity(events: DataFrame) -> list[Column]:
    return [
        _count(events, "pv").alias("views"),
        _count(events, "buy").alias("purchases"),
        F.count_distinct("user_id").alias("users"),
    ]


def activity_per_user(events: DataFrame) -> DataFrame:
    """One row: views, purchases, active users, and views and purchases per user to four places."""
    return events.agg(*_activity(events)).select(
        "views", "purchases", "users",
        round_half_even(safe_ratio(F.col("views"), F.col("users")), 4).alias("views_per_user"),
        round_half_even(safe_ratio(F.col("purchases"), F.col("users")), 4).alias("purchases_per_user"),
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Per date with both views and purchases: counts, active users and per-user ratios."""
    return (
        events.groupBy("date")
        .agg(*_activity(events))
        .where((F.col("views") > 0) & (F.col("purchases") > 0))
        .select(
            "date", "views", "purchases", "users",
            safe_ratio(F.col("views"), F.col("users")).alias("views_per_user"),
            safe_ratio(F.col("purchases"), F.col("users")).alias("purchases_per_user"),
        )
    )


# ---- ingest ----------------------------------------------------------------------------------------


EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "event_time", "date"]
QUARANTINE = "status=quarantine"


def classify_events(raw: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Every raw event with ``status`` (``accepted`` or ``quarantine``), ``date`` for
    accepted rows, and ``reason`` for quarantined ones: outside the window or an
    unknown behaviour."""
    ts = F.col("event_time")
    in_range = F.coalesce((ts >= _ntz(start)) & (ts < _ntz(end)), F.lit(False))
    ok = in_range & F.coalesce(F.col("behavior").isin(*BEHAVIORS), F.lit(False))
    return raw.select(
        "user_id", "item_id", "category_id", "behavior", "event_time",
        F.when(ok, F.to_date(ts)).alias("date"),
        F.when(~in_range, "outside window").when(~ok, "unknown behavior").alias("reason"),
        F.when(ok, "accepted").otherwise("quarantine").alias("status"),
    )


def ingest_events(raw: DataFrame, out_path: str) -> DataFrame:
    """Write accepted events partitioned by date under ``status=accepted`` and rejected
    ones under ``status=quarantine`` in one pass; return the accepted table.

    Rows are rebalanced by folder before the write, so small days get one file each, and
    adaptive execution splits a busy day over several.
    """
    table = classify_events(raw)
    write_table(table.hint("rebalance", "status", "date"), out_path, partition_by=["status", "date"])
    # With the schema given, a table without an accepted row reads as empty.
    written = raw.sparkSession.read.schema(table.schema).parquet(out_path)
    return written.where("status = 'accepted'").select(*EVENT_COLUMNS)


# Column headers of the published CSV file and the names used here.
EVENT_CSV_HEADERS = {"userID": "user_id", "itemID": "item_id", "category": "category_id", "behavior": "behavior", "date": "date"}


def import_event_csv(spark: SparkSession, csv_path: str, out_path: str, line_breaks_in_fields: bool = True) -> DataFrame:
    """Write the published CSV form of the event log as a typed table; return its readable records.

    Columns are found by their headers. A record is readable if its ids are 64-bit integers and
    its date is a calendar date (``yyyy-MM-dd``); it goes under ``status=accepted``. The others go
    under ``status=quarantine`` with their fields as they were, in ``raw``.

    Quoted fields may span lines, so each file is read by one task. Where no field does, turn
    ``line_breaks_in_fields`` off: a large file is then split over many tasks.
    """
    raw = read_csv_table(spark, csv_path, rename=EVENT_CSV_HEADERS, line_breaks_in_fields=line_breaks_in_fields)
    typed = {name: F.when(F.col(name).rlike("^[+-]?[0-9]+$"), F.col(name).try_cast("long"))
             for name in ("user_id", "item_id", "category_id")}
    typed |= {"behavior": F.col("behavior"),
              "date": F.when(F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("date").try_cast("date"))}
    readable = F.lit(True)
    for name in ("user_id", "item_id", "category_id", "date"):
        readable = readable & typed[name].isNotNull()
    table = raw.select(
        *[value.alias(name) for name, value in typed.items()],
        F.when(~readable, F.struct(*typed)).alias("raw"),
        F.when(readable, "accepted").otherwise("quarantine").alias("status"),
    )
    write_table(table, out_path, partition_by=["status"])
    return spark.read.schema(table.schema).parquet(out_path).where("status = 'accepted'").select(*typed)


# ---- whole jobs over a folder of tables -------------------------------------------------------


def events(spark: SparkSession, root: str) -> DataFrame:
    """The window's events from the ``shop_events`` table of ``root``."""
    return in_window(read_table(spark, root, "shop_events"))


def run_dataset_profile(spark, root):
    """One row: exact distinct users, items and categories, first and last date, days spanned.
    Reads its input from the tables in ``root``.
    """
    return dataset_profile(events(spark, root))


def run_dataset_profile_approx(spark, root):
    """One row of estimated distinct users, items and categories. Reads its input from the tables
    in ``root``.
    """
    return dataset_profile_approx(events(spark, root))


def run_interaction_stats(spark, root):
    """Mean and median events per active user. Reads its input from the tables in ``root``."""
    return interaction_stats(events(spark, root))


def run_interaction_stats_approx(spark, root):
    """Mean and approximate median of events per active user, rank error about 1/accuracy. Reads
    its input from the tables in ``root``.
    """
    return interaction_stats_approx(events(spark, root))


def run_category_breadth(spark, root):
    """Distinct categories per user. Reads its input from the tables in ``root``."""
    return category_breadth(events(spark, root))


def run_category_breadth_buy(spark, root):
    """Distinct categories each buyer purchased from, over the window's purchases. Reads its input
    from the tables in ``root``.
    """
    return category_breadth(purchases(events(spark, root)))


def run_item_popularity(spark, root):
    """Events per (behavior, item). Reads its input from the tables in ``root``."""
    return item_popularity(events(spark, root))


def run_top_items(spark, root, k: int = 10):
    """The ten most frequent items for each behaviour, ties by the smaller item id. Reads its input
    from the tables in ``root``.
    """
    return top_items(events(spark, root), k)


def run_top_categories(spark, root, k: int = 10):
    """The ten most frequent categories for each behaviour, ties by the smaller category id. Reads
    its input from the tables in ``root``.
    """
    return top_categories(events(spark, root), k)


def run_behavior_matrix(spark, root):
    """Per-user event counts for each behaviour, zero-filled. Reads its input from the tables in ``root``."""
    return behavior_matrix(events(spark, root))


def run_behavior_totals(spark, root):
    """Events per behaviour type over the window. Reads its input from the tables in ``root``."""
    return behavior_totals(events(spark, root))


def run_user_conversion(spark, root):
    """Per-user rates: views to intent ``(cart+fav+eps)/(pv+eps)``, intent to buy
    ``buy/(cart+fav)`` (0 without intent) and views to buy ``(buy+eps)/(pv+eps)``. Reads its
    input from the tables in ``root``.
    """
    return user_conversion(behavior_matrix(events(spark, root)))


def run_user_conversion_percent(spark, root):
    """The per-user rates as percentage text with two decimals, e.g. ``50.00%``. Reads its input
    from the tables in ``root``.
    """
    return user_conversion_percent(behavior_matrix(events(spark, root)))


def run_conversion_rate_summary(spark, root):
    """Mean and median of the users' conversion rates without smoothing. Reads its input from the
    tables in ``root``.
    """
    return conversion_rate_summary(behavior_matrix(events(spark, root)))


def run_purchase_paths(spark, root):
    """What shoppers did with an item before buying it, and how long they took. Reads its input from
    the tables in ``root``.
    """
    return purchase_paths(events(spark, root))


def run_funnel(spark, root):
    """Three stages counted in events: page views, cart or favourite, purchases; each as a
    percentage of page views, null when there are none. Reads its input from the tables in
    ``root``.
    """
    return funnel(events(spark, root))


def run_daily_funnel(spark, root):
    """The funnel for each date having any event. Reads its input from the tables in ``root``."""
    return daily_funnel(events(spark, root))


def run_daily_funnel_by_category(spark, root):
    """The funnel per date and category. Reads its input from the tables in ``root``."""
    return daily_funnel_by_category(events(spark, root))


def run_repurchase_rate(spark, root):
    """Buyers, buyers with more than one purchase row, and their ratio. Reads its input from the
    tables in ``root``.
    """
    return repurchase_rate(events(spark, root))


def run_purchase_frequency(spark, root):
    """Mean and median purchases per buyer. Reads its input from the tables in ``root``."""
    return purchase_frequency(events(spark, root))


def run_recency_frequency(spark, root):
    """Per buyer: days from the last purchase date to the day after the latest purchase overall
    (always >= 1), and the number of purchases. Reads its input from the tables in ``root``.
    """
    return recency_frequency(events(spark, root))


def run_rf_segments(spark, root):
    """Recency and frequency scores per buyer and the segment from comparing each score strictly
    with its mean over all buyers. Reads its input from the tables in ``root``.
    """
    return rf_segments(events(spark, root))


def run_segment_shares(spark, root):
    """Buyers per segment and their percentage of all buyers. Reads its input from the tables in ``root``."""
    return segment_shares(events(spark, root))


def run_segment_conversion(spark, root):
    """Per segment: buyers, their events by behaviour over the whole log, and buy / pv. Reads its
    input from the tables in ``root``.
    """
    return segment_conversion(events(spark, root))


def run_category_conversion(spark, root):
    """Per item category: events by behaviour, distinct buyers, and purchases per view (null
    without views). Shows which categories turn browsing into purchases. Reads its input from
    the tables in ``root``.
    """
    return category_conversion(events(spark, root))


def run_activity_per_user(spark, root):
    """One row: views, purchases, active users, and views and purchases per user to four places.
    Reads its input from the tables in ``root``.
    """
    return activity_per_user(events(spark, root))


def run_daily_activity(spark, root):
    """Per date with both views and purchases: counts, active users and per-user ratios. Reads its
    input from the tables in ``root``.
    """
    return daily_activity(events(spark, root))


def run_ingest_shop_events(spark: SparkSession, root: str) -> DataFrame:
    """Validates the event log and writes accepted events by date, plus a quarantine, to a fresh
    folder. Reads its input from the tables in ``root``.
    """
    return ingest_events(read_table(spark, root, "shop_events"), new_work_dir(spark, "shop-events"))


def shopper_profile(ev: DataFrame) -> DataFrame:
    """The first shopper analysis in one job: profile, interaction statistics, category
    breadth over all events and purchases, top items and categories per behaviour, and
    the behaviour matrix, as ``(section, record)`` rows. Every section reads only its own
    columns of the log: few events are equal in all of them, so a common tally would be a second log."""
    return report_sections({
        "dataset_profile": dataset_profile(ev),
        "interaction_stats": interaction_stats(ev),
        "category_breadth": category_breadth(ev),
        "category_breadth_buy": category_breadth(purchases(ev)),
        "top_items": top_items(ev),
        "top_categories": top_categories(ev),
        "behavior_matrix": behavior_matrix(ev),
    })


def shopper_rfm_funnel(ev: DataFrame) -> DataFrame:
    """The second shopper analysis in one job: conversion rates, behaviour totals, funnel,
    repurchase, purchase frequency, recency/frequency segments and activity per user.
    The event log is read once. The segments are computed once and feed both their own
    section and the shares."""
    ev = tally(ev, "user_id", "behavior", "date")
    segments = rf_segments(ev)
    return report_sections({
        "user_conversion": user_conversion(behavior_matrix(ev)),
        "behavior_totals": behavior_totals(ev),
        "funnel": funnel(ev),
        "repurchase_rate": repurchase_rate(ev),
        "purchase_frequency": purchase_frequency(ev),
        "rf_segments": segments,
        "segment_shares": shares_of_segments(segments),
        "activity_per_user": activity_per_user(ev),
        "daily_activity": daily_activity(ev),
    })


def run_shopper_profile_notebook(spark, root):
    """The first shopper analysis in one job, as (section, record) rows. Reads its input from the
    tables in ``root``.
    """
    return shopper_profile(events(spark, root))


def run_shopper_rfm_funnel_notebook(spark, root):
    """The second shopper analysis in one job, as (section, record) rows. Reads its input from the
    tables in ``root``.
    """
    return shopper_rfm_funnel(events(spark, root))


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

_EVENTS_SQL = """
WITH ev AS (
  SELECT *, CAST(event_time AS DATE) AS date FROM shop_events
  WHERE event_time >= TIMESTAMP '2017-11-25 00:00:00' AND event_time < TIMESTAMP '2017-12-04 00:00:00'
)"""

_MATRIX_SQL = _EVENTS_SQL + """,
m AS (SELECT user_id, count_if(behavior = 'buy')::BIGINT AS buy, count_if(behavior = 'cart')::BIGINT AS cart,
             count_if(behavior = 'fav')::BIGINT AS fav, count_if(behavior = 'pv')::BIGINT AS pv
      FROM ev GROUP BY user_id)"""

_RF_SQL = _EVENTS_SQL + """,
pb AS (SELECT user_id, max(date) AS last_date, count(*)::BIGINT AS frequency FROM ev WHERE behavior = 'buy' GROUP BY user_id),
rf AS (SELECT user_id, (SELECT max(last_date) FROM pb) + 1 - last_date AS recency, frequency FROM pb),
sc AS (SELECT user_id, recency::BIGINT AS recency, frequency,
              (CASE WHEN recency <= 1 THEN 6 WHEN recency <= 2 THEN 5 WHEN recency <= 4 THEN 4
                    WHEN recency <= 6 THEN 3 WHEN recency <= 8 THEN 2 ELSE 1 END)::INTEGER AS r_score,
              (CASE WHEN frequency <= 2 THEN 1 WHEN frequency <= 4 THEN 2 WHEN frequency <= 6 THEN 3
                    WHEN frequency <= 8 THEN 4 ELSE 5 END)::INTEGER AS f_score
       FROM rf),
seg AS (SELECT *, CASE WHEN r_score > (SELECT avg(r_score) FROM sc) AND f_score > (SELECT avg(f_score) FROM sc)
                       THEN 'Best Customers'
                       WHEN f_score > (SELECT avg(f_score) FROM sc) THEN 'Potential Loyalist'
                       WHEN r_score > (SELECT avg(r_score) FROM sc) THEN 'Needing Attention'
                       ELSE 'About to Sleep' END AS segment FROM sc)"""

DATASET_PROFILE_SQL = _EVENTS_SQL + """
SELECT count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT item_id)::BIGINT AS items,
       count(DISTINCT category_id)::BIGINT AS categories, min(date) AS min_date, max(date) AS max_date,
       (max(date) - min(date) + 1)::BIGINT AS days FROM ev"""

INTERACTION_STATS_SQL = _EVENTS_SQL + """
SELECT avg(n) AS mean, median(n)::DOUBLE AS median FROM (SELECT user_id, count(*) AS n FROM ev GROUP BY user_id)"""

CATEGORY_BREADTH_SQL = _EVENTS_SQL + """
SELECT user_id, count(DISTINCT category_id)::BIGINT AS categories FROM ev GROUP BY user_id"""

CATEGORY_BREADTH_BUY_SQL = _EVENTS_SQL + """
SELECT user_id, count(DISTINCT category_id)::BIGINT AS categories FROM ev WHERE behavior = 'buy' GROUP BY user_id"""

ITEM_POPULARITY_SQL = _EVENTS_SQL + """
SELECT behavior, item_id, count(*)::BIGINT AS events FROM ev GROUP BY behavior, item_id"""

TOP_ITEMS_SQL = _EVENTS_SQL + """,
c AS (SELECT behavior, item_id, count(*)::BIGINT AS events FROM ev GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY behavior ORDER BY events DESC, item_id) AS rank FROM c)
SELECT behavior, rank::INTEGER AS rank, item_id, events FROM r WHERE rank <= 10"""

TOP_CATEGORIES_SQL = _EVENTS_SQL + """,
c AS (SELECT behavior, category_id, count(*)::BIGINT AS events FROM ev GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY behavior ORDER BY events DESC, category_id) AS rank FROM c)
SELECT behavior, rank::INTEGER AS rank, category_id, events FROM r WHERE rank <= 10"""

BEHAVIOR_MATRIX_SQL = _MATRIX_SQL + "\nSELECT user_id, buy, cart, fav, pv FROM m"

BEHAVIOR_TOTALS_SQL = _EVENTS_SQL + "\nSELECT behavior, count(*)::BIGINT AS events FROM ev GROUP BY behavior"

USER_CONVERSION_SQL = _MATRIX_SQL + """
SELECT user_id, (cart + fav + 1e-10) / (pv + 1e-10) AS pv_to_intent,
       CASE WHEN cart + fav > 0 THEN buy / (cart + fav) ELSE 0.0 END AS intent_to_buy,
       (buy + 1e-10) / (pv + 1e-10) AS pv_to_buy FROM m"""

USER_CONVERSION_PERCENT_SQL = _MATRIX_SQL + """,
r AS (SELECT user_id, (cart + fav + 1e-10) / (pv + 1e-10) AS a,
             CASE WHEN cart + fav > 0 THEN buy / (cart + fav) ELSE 0.0 END AS b,
             (buy + 1e-10) / (pv + 1e-10) AS c FROM m)
SELECT user_id, printf('%.2f%%', round_even(a * 100.0 * 100, 0) / 100) AS pv_to_intent,
       printf('%.2f%%', round_even(b * 100.0 * 100, 0) / 100) AS intent_to_buy,
       printf('%.2f%%', round_even(c * 100.0 * 100, 0) / 100) AS pv_to_buy FROM r"""

FUNNEL_SQL = _EVENTS_SQL + """,
c AS (SELECT count_if(behavior = 'pv') AS s1, count_if(behavior = 'cart') + count_if(behavior = 'fav') AS s2,
             count_if(behavior = 'buy') AS s3 FROM ev),
s AS (SELECT 1 AS position, 'PageView' AS stage, s1 AS events, s1 FROM c
      UNION ALL SELECT 2, 'CartAndFav', s2, s1 FROM c UNION ALL SELECT 3, 'Bought', s3, s1 FROM c)
SELECT position::INTEGER AS position, stage, events::BIGINT AS events,
       CASE WHEN s1 = 0 THEN NULL ELSE events * 100.0 / s1 END AS pct_of_first FROM s"""

DAILY_FUNNEL_SQL = _EVENTS_SQL + """,
c AS (SELECT date, count_if(behavior = 'pv') AS s1, count_if(behavior = 'cart') + count_if(behavior = 'fav') AS s2,
             count_if(behavior = 'buy') AS s3 FROM ev GROUP BY date),
s AS (SELECT date, 1 AS position, 'PageView' AS stage, s1 AS events, s1 FROM c
      UNION ALL SELECT date, 2, 'CartAndFav', s2, s1 FROM c UNION ALL SELECT date, 3, 'Bought', s3, s1 FROM c)
SELECT date, position::INTEGER AS position, stage, events::BIGINT AS events,
       CASE WHEN s1 = 0 THEN NULL ELSE events * 100.0 / s1 END AS pct_of_first FROM s"""

DAILY_FUNNEL_BY_CATEGORY_SQL = _EVENTS_SQL + """,
c AS (SELECT date, category_id, count_if(behavior = 'pv') AS s1,
             count_if(behavior = 'cart') + count_if(behavior = 'fav') AS s2, count_if(behavior = 'buy') AS s3
      FROM ev GROUP BY date, category_id),
s AS (SELECT date, category_id, 1 AS position, 'PageView' AS stage, s1 AS events, s1 FROM c
      UNION ALL SELECT date, category_id, 2, 'CartAndFav', s2, s1 FROM c
      UNION ALL SELECT date, category_id, 3, 'Bought', s3, s1 FROM c)
SELECT date, category_id, position::INTEGER AS position, stage, events::BIGINT AS events,
       CASE WHEN s1 = 0 THEN NULL ELSE events * 100.0 / s1 END AS pct_of_first FROM s"""

REPURCHASE_RATE_SQL = _EVENTS_SQL + """,
b AS (SELECT user_id, count(*) AS n FROM ev WHERE behavior = 'buy' GROUP BY user_id)
SELECT count(*)::BIGINT AS buyers, count_if(n > 1)::BIGINT AS repeat_buyers,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if(n > 1) / count(*) END AS rate FROM b"""

PURCHASE_FREQUENCY_SQL = _EVENTS_SQL + """
SELECT avg(n) AS mean, median(n)::DOUBLE AS median
FROM (SELECT user_id, count(*) AS n FROM ev WHERE behavior = 'buy' GROUP BY user_id)"""

RECENCY_FREQUENCY_SQL = _RF_SQL + "\nSELECT user_id, recency::BIGINT AS recency, frequency FROM rf"

RF_SEGMENTS_SQL = _RF_SQL + "\nSELECT user_id, recency, frequency, r_score, f_score, segment FROM seg"

SEGMENT_SHARES_SQL = _RF_SQL + """
SELECT segment, count(*)::BIGINT AS users, count(*) * 100.0 / (SELECT count(*) FROM seg) AS pct
FROM seg GROUP BY segment"""

SEGMENT_CONVERSION_SQL = _RF_SQL + """,
m AS (SELECT user_id, count_if(behavior = 'buy') AS buy, count_if(behavior = 'cart') AS cart,
             count_if(behavior = 'fav') AS fav, count_if(behavior = 'pv') AS pv FROM ev GROUP BY user_id)
SELECT segment, count(*)::BIGINT AS users, sum(pv)::BIGINT AS pv, sum(cart)::BIGINT AS cart,
       sum(fav)::BIGINT AS fav, sum(buy)::BIGINT AS buy,
       CASE WHEN sum(pv) = 0 THEN NULL ELSE sum(buy) / sum(pv) END AS pv_to_buy
FROM seg JOIN m USING (user_id) GROUP BY segment"""

ACTIVITY_PER_USER_SQL = _EVENTS_SQL + """,
a AS (SELECT count_if(behavior = 'pv')::BIGINT AS views, count_if(behavior = 'buy')::BIGINT AS purchases,
             count(DISTINCT user_id)::BIGINT AS users FROM ev)
SELECT views, purchases, users,
       CASE WHEN users = 0 THEN NULL ELSE round_even(views / users * 1e4, 0) / 1e4 END AS views_per_user,
       CASE WHEN users = 0 THEN NULL ELSE round_even(purchases / users * 1e4, 0) / 1e4 END AS purchases_per_user
FROM a"""

DAILY_ACTIVITY_SQL = _EVENTS_SQL + """,
a AS (SELECT date, count_if(behavior = 'pv')::BIGINT AS views, count_if(behavior = 'buy')::BIGINT AS purchases,
             count(DISTINCT user_id)::BIGINT AS users FROM ev GROUP BY date)
SELECT date, views, purchases, users, views / users AS views_per_user, purchases / users AS purchases_per_user
FROM a WHERE views > 0 AND purchases > 0"""

CATEGORY_CONVERSION_SQL = _EVENTS_SQL + """
SELECT category_id, count_if(behavior = 'pv')::BIGINT AS views, count_if(behavior = 'cart')::BIGINT AS carts,
       count_if(behavior = 'fav')::BIGINT AS favs, count_if(behavior = 'buy')::BIGINT AS purchases,
       count(DISTINCT CASE WHEN behavior = 'buy' THEN user_id END)::BIGINT AS buyers,
       CASE WHEN count_if(behavior = 'pv') = 0 THEN NULL
            ELSE count_if(behavior = 'buy') / count_if(behavior = 'pv') END AS pv_to_buy
FROM ev GROUP BY category_id"""

INGEST_SHOP_EVENTS_SQL = _EVENTS_SQL + """
SELECT user_id, item_id, category_id, behavior, event_time, date FROM ev
WHERE behavior IN ('pv', 'cart', 'fav', 'buy')"""

CONVERSION_RATE_SUMMARY_SQL = _MATRIX_SQL + """,
r AS (SELECT unnest(['pv_to_intent', 'intent_to_buy', 'pv_to_buy']) AS rate,
             unnest([CASE WHEN pv > 0 THEN (cart + fav) / pv END, CASE WHEN cart + fav > 0 THEN buy / (cart + fav) END,
                     CASE WHEN pv > 0 THEN buy / pv END]) AS value FROM m)
SELECT rate, count(value)::BIGINT AS users, avg(value) AS mean, median(value) AS median FROM r GROUP BY rate"""

PURCHASE_PATHS_SQL = _EVENTS_SQL + """,
b AS (SELECT row_number() OVER () AS n, user_id, item_id, event_time FROM ev WHERE behavior = 'buy'),
p AS (SELECT b.n, coalesce(bool_or(e.behavior = 'pv'), false) AS viewed, coalesce(bool_or(e.behavior = 'cart'), false) AS carted,
             coalesce(bool_or(e.behavior = 'fav'), false) AS favourited,
             (epoch_us(any_value(b.event_time)) - epoch_us(min(e.event_time))) / 3.6e9 AS hours
      FROM b LEFT JOIN ev e ON e.user_id = b.user_id AND e.item_id = b.item_id AND e.event_time < b.event_time
                               AND e.behavior IN ('pv', 'cart', 'fav') GROUP BY b.n)
SELECT viewed, carted, favourited, count(*)::BIGINT AS purchases, avg(hours) AS mean_hours FROM p GROUP BY ALL"""

VIEWED_THEN_BOUGHT_SQL = _EVENTS_SQL + """
SELECT b.user_id, b.item_id, b.event_time AS bought_at, max(v.event_time) AS viewed_at
FROM ev b JOIN ev v ON v.user_id = b.user_id AND v.item_id = b.item_id AND v.event_time < b.event_time
  AND v.event_time >= b.event_time - INTERVAL 24 HOUR
WHERE b.behavior = 'buy' AND v.behavior = 'pv' GROUP BY ALL"""
