"""Visits, returning shoppers, shared baskets and matched views, on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import journeys
from tidemark.plans.behavior import in_window
from tidemark.streaming import incremental

SCHEMA = "user_id long, item_id long, category_id long, behavior string, event_time timestamp_ntz"


def _log(spark, rows):
    """Events from (user, item, category, behaviour, time); the date is in November or December 2017."""
    at = lambda text: dt.datetime.strptime(f"2017-{text}", "%Y-%m-%d %H:%M:%S")
    return spark.createDataFrame([(*row[:4], at(row[4])) for row in rows], SCHEMA)


def _rows(df):
    return sorted(tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_only_steps_in_order_within_a_visit_count(spark):
    log = _log(spark, [
        (1, 1, 1, "buy", "11-26 10:00:00"), (1, 1, 1, "pv", "11-26 10:05:00"), (1, 2, 1, "cart", "11-26 10:30:00"),
        # The purchase comes half an hour after the cart: still the same visit, over midnight.
        (2, 1, 1, "pv", "11-26 23:40:00"), (2, 1, 1, "fav", "11-26 23:50:00"), (2, 9, 1, "buy", "11-27 00:20:00"),
        # One second more starts a new visit.
        (3, 1, 1, "pv", "11-26 10:00:00"), (3, 1, 1, "cart", "11-26 10:30:01"),
        # Equal times are not later.
        (4, 1, 1, "pv", "11-26 10:00:00"), (4, 1, 1, "cart", "11-26 10:00:00"), (4, 1, 1, "buy", "11-26 10:00:00"),
    ])
    twice = in_window(log.union(log))
    assert _rows(journeys.visit_funnel(twice)) == [(1, "PageView", 4, 100.0), (2, "CartAndFav", 2, 50.0), (3, "Bought", 1, 25.0)]
    stages = {(r["user_id"], f"{r['started']:%H:%M}"): r["stage"] for r in journeys.visit_stages(twice).collect()}
    assert stages == {(1, "10:00"): 2, (2, "23:40"): 3, (3, "10:00"): 1, (3, "10:30"): 0, (4, "10:00"): 1}


def test_steps_within_a_quarter_of_an_hour(spark):
    """All orders of up to six events, some at the same time, and no window over the events themselves."""
    kinds = ["pv", "cart", "buy"]
    visits = {user: [(kinds[user // 3**i % 3], i - (user >> i) % 2) for i in range(6)] for user in range(3**6)}
    log = _log(spark, [(user, 1, 1, kind, f"11-26 10:0{1 + at}:00") for user, steps in visits.items() for kind, at in steps])

    def reached(steps):
        views = [at for kind, at in steps if kind == "pv"]
        intents = [at for kind, at in steps if kind == "cart" and views and at > min(views)]
        bought = any(kind == "buy" and intents and at > min(intents) for kind, at in steps)
        return 3 if bought else 2 if intents else 1 if views else 0

    found = journeys.visit_stages(log)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Window" in line and "behavior" in line] and "first_view" not in plan
    assert {r["user_id"]: r["stage"] for r in found.collect()} == {user: reached(steps) for user, steps in visits.items()}


def test_long_visits_are_followed_over_many_quarters(spark):
    minutes = lambda i: f"11-26 {8 + i // 3:02d}:{i % 3 * 20:02d}:00"
    rows = [(1, 1, 1, "pv", minutes(i)) for i in range(20)]
    rows[7] = (1, 1, 1, "cart", minutes(7))
    rows[19] = (1, 1, 1, "buy", minutes(19))
    assert [r["stage"] for r in journeys.visit_stages(in_window(_log(spark, rows))).collect()] == [3]


def test_a_funnel_without_views_has_no_shares(spark):
    log = in_window(_log(spark, [(1, 1, 1, "buy", "11-26 10:00:00")]))
    assert _rows(journeys.visit_funnel(log)) == [(1, "PageView", 0, None), (2, "CartAndFav", 0, None), (3, "Bought", 0, None)]


def test_retention_counts_returns_after_a_pause(spark):
    log = in_window(_log(spark, [(1, 1, 1, "pv", "12-01 10:00:00"), (1, 1, 1, "pv", "12-01 11:00:00"), (2, 1, 1, "pv", "12-01 10:00:00"),
                                 (2, 1, 1, "pv", "12-03 10:00:00"), (3, 1, 1, "pv", "12-03 23:59:59")]))
    first, last = dt.date(2017, 12, 1), dt.date(2017, 12, 3)
    assert _rows(journeys.shopper_retention(log)) == [(first, 0, 2, 1.0), (first, 1, 0, 0.0), (first, 2, 1, 0.5), (last, 0, 1, 1.0)]
    with pytest.raises(ValueError, match="62 days"):
        journeys.shopper_retention(log, "2017-01-01", "2017-12-31")


@pytest.mark.parametrize("basket_part", [1, 2, 500])
def test_shared_baskets(spark, basket_part):
    """However baskets are divided, the pairs are the same."""
    baskets = [{1, 2}, {1, 2}, {1}, {3}, {4, 5, 6}]
    rows = [(user, 1, category, "buy", "11-26 10:00:00") for user, basket in enumerate(baskets) for category in basket]
    log = _log(spark, rows + rows[:1] + [(0, 1, 3, "cart", "11-26 10:00:00")])
    assert _rows(journeys.categories_bought_together(in_window(log), basket_part)) == [
        (1, 2, 2, 0.6667, 1.0, 1.6667), (4, 5, 1, 1.0, 1.0, 5.0), (4, 6, 1, 1.0, 1.0, 5.0), (5, 6, 1, 1.0, 1.0, 5.0)]


def test_purchases_find_views_that_arrive_later_and_after_a_restart(spark, tmp_path):
    source = str(tmp_path / "landing")
    batches = [
        [(1, 1, 1, "buy", "11-26 10:00:00"), (1, 1, 1, "buy", "11-26 11:00:00"), (2, 1, 1, "buy", "11-27 10:00:00"), (3, 1, 1, "buy", "12-03 10:00:00")],
        [(1, 1, 1, "pv", "11-26 09:00:00"), (2, 1, 1, "pv", "11-26 09:59:59"), (1, 2, 1, "pv", "11-26 10:30:00")],
        [(1, 1, 1, "pv", "11-26 10:00:00"), (1, 1, 1, "pv", "11-26 10:00:00"), (1, 1, 1, "pv", "12-05 10:00:00")],
    ]
    for batch in batches:  # each run of the job ends once the folder is read, and the next goes on from there
        _log(spark, batch).coalesce(1).write.mode("append").parquet(source)
        found = incremental.viewed_then_bought_stream(incremental.read_stream(spark, source), str(tmp_path / "out"), str(tmp_path / "state"))
    times = found.select("user_id", "item_id", F.date_format("bought_at", "dd HH:mm"), F.date_format("viewed_at", "dd HH:mm"))
    assert _rows(times) == [(1, 1, "26 10:00", "26 09:00"), (1, 1, "26 11:00", "26 10:00")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_local_times_become_instants_without_a_shift_or_text(spark, zone):
    """Also hours that the time zone leaves out or repeats."""
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT explode(sequence(TIMESTAMP_NTZ'2017-03-01 00:00:00.75', TIMESTAMP_NTZ'2017-12-04', INTERVAL 29 MINUTES)) AS t")
        instants = times.select("t", incremental.local_instant("t").alias("instant"))
        shifted = instants.where("unix_seconds(instant) <> unix_seconds(CAST(concat(CAST(t AS STRING), 'Z') AS TIMESTAMP)) OR instant IS NULL")
        assert instants.count() > 10_000 and shifted.count() == 0
        assert "as string" not in instants._jdf.queryExecution().optimizedPlan().toString().lower()
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)


def test_views_are_matched_row_by_row(spark):
    """Within the day before the purchase, of the same item, and without functions that run over arrays uncompiled."""
    log = _log(spark, [(1, 1, 1, "buy", "11-27 10:00:00"), (1, 1, 1, "pv", "11-26 10:00:00"), (1, 1, 1, "pv", "11-27 09:00:00"),
                       (1, 1, 1, "pv", "11-26 09:59:59"), (1, 1, 1, "pv", "11-27 10:00:00"), (1, 2, 1, "pv", "11-27 09:00:00"),
                       (1, None, 1, "buy", "11-27 10:00:00"), (1, None, 1, "pv", "11-27 09:30:00"), (2, 1, 1, "pv", "11-27 09:30:00"),
                       (None, 1, 1, "buy", "11-27 10:00:00"), (None, 1, 1, "pv", "11-27 09:45:00")])
    kept = log.groupBy("user_id").agg(F.collect_set(F.struct("item_id", "behavior", "event_time")).alias("events"))
    found = incremental.views_before_purchases(kept, 24)
    time = lambda name: F.date_format(name, "dd HH:mm")
    assert {tuple(r) for r in found.select("user_id", "item_id", time("viewed_at")).collect()} == {
        (1, 1, "26 10:00"), (1, 1, "27 09:00"), (None, 1, "27 09:45")}
    assert {tuple(r) for r in incremental.latest_views(found).select("user_id", time("viewed_at")).collect()} == {
        (1, "27 09:00"), (None, "27 09:45")}
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_matching_views_keeps_few_entries_for_many_events(spark, tmp_path):
    start = dt.datetime(2017, 11, 26, 8)
    # Made-up events: one shopper looks at 60 items and then buys them.
    rows = [(1, i, 1, kind, start + dt.timedelta(minutes=i + wait)) for i in range(60) for kind, wait in (("pv", 0), ("buy", 90))]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id long, behavior string, event_time timestamp_ntz").write.parquet(str(tmp_path / "in"))
    found = incremental.viewed_then_bought_stream(incremental.read_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "state"))
    assert {(r["item_id"], r["viewed_at"]) for r in found.collect()} == {(i, start + dt.timedelta(minutes=i)) for i in range(60)}
    assert spark.read.format("statestore").load(str(tmp_path / "state")).count() <= 2 * incremental.ITEM_SHARES
