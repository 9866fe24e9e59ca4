"""Keyed upserts and streaming restarts: replays change nothing, late files are counted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.merge import KeyedTable
from tidemark.plans import behavior
from tidemark.streaming import incremental


def test_latest_row_wins_and_replays_are_idempotent(spark, tmp_path):
    schema = "k string, flag string, v long, pos long"
    table = KeyedTable(spark, str(tmp_path / "t"), ["k", "flag"])
    b0 = spark.createDataFrame([("a", None, 1, 0), ("a", None, 2, 1), ("b", "x", 5, 2)], schema)
    b1 = spark.createDataFrame([("a", None, 3, 0), ("c", "y", 7, 1)], schema)
    table.merge(b0, 0, order="pos")
    table.merge(b1, 1, order="pos")
    first = sorted(tuple(r) for r in table.read(["k", "flag", "v"]).collect())
    table.merge(b0, 0, order="pos")  # replaying an old batch
    again = sorted(tuple(r) for r in table.read(["k", "flag", "v"]).collect())
    assert first == again == [("a", None, 3), ("b", "x", 5), ("c", "y", 7)]


def test_snapshots_keep_the_resolved_rows(spark, tmp_path):
    schema = "k string, v long"
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    for i in range(3):
        table.merge(spark.createDataFrame([("a", i), (f"k{i}", i)], schema), i)
    table.compact(2)
    table.compact(2)  # taking the same snapshot again changes nothing
    assert table.snapshots() == [2]
    table.merge(spark.createDataFrame([("a", 9)], schema), 3)
    expected = [("a", 9), ("k0", 0), ("k1", 1), ("k2", 2)]
    assert sorted(tuple(r) for r in table.read(["k", "v"]).collect()) == expected
    table.merge(spark.createDataFrame([("a", 2), ("k2", 2)], schema), 2)  # replay of a snapshotted batch
    assert sorted(tuple(r) for r in table.read(["k", "v"]).collect()) == expected
    text = table.read(["k", "v"])._jdf.queryExecution().executedPlan().toString()
    assert "batch_no" in text and "PartitionFilters" in text


def test_stream_snapshots_every_few_batches(spark, tmp_path):
    source = str(tmp_path / "source")
    for day in (25, 26, 27, 28, 29):
        _event_file(spark, source, [(u, 10, 1, "pv", f"2017-11-{day} 10:00:00") for u in range(1, 4)])
    stream = incremental.read_stream(spark, source, max_files_per_trigger=1)
    target = str(tmp_path / "t")
    incremental.maintain_aggregate(
        behavior.in_window(stream).groupBy("behavior").count(), ["behavior"], target, str(tmp_path / "cp"),
        compact_every=2,
    )
    table = KeyedTable(spark, target, ["behavior"])
    assert table.snapshots() == [1, 3]
    assert [tuple(r) for r in table.read(["behavior", "count"]).collect()] == [("pv", 15)]


def _event_file(spark, path, rows):
    spark.createDataFrame(
        [(u, i, c, b, dt.datetime.fromisoformat(t)) for u, i, c, b, t in rows],
        "user_id long, item_id long, category_id long, behavior string, event_time timestamp_ntz",
    ).coalesce(1).write.mode("append").parquet(path)


def test_stream_resumes_without_double_counting(spark, tmp_path):
    source = str(tmp_path / "source")
    _event_file(spark, source, [(1, 10, 1, "pv", "2017-11-26 10:00:00"), (1, 10, 1, "buy", "2017-11-26 11:00:00"),
                                (2, 11, 1, "pv", "2017-10-01 10:00:00")])
    target, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    first = incremental.behavior_totals_stream(incremental.read_stream(spark, source), target, checkpoint)
    assert sorted(tuple(r) for r in first.collect()) == [("buy", 1), ("pv", 1)]
    # A restart with nothing new changes nothing; a late file is added to the running totals.
    again = incremental.behavior_totals_stream(incremental.read_stream(spark, source), target, checkpoint)
    assert sorted(tuple(r) for r in again.collect()) == [("buy", 1), ("pv", 1)]
    _event_file(spark, source, [(3, 12, 1, "pv", "2017-11-25 00:00:00"), (1, 10, 1, "buy", "2017-11-26 11:00:00")])
    final = incremental.behavior_totals_stream(incremental.read_stream(spark, source), target, checkpoint)
    batch = behavior.behavior_totals(behavior.in_window(spark.read.parquet(source)))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in batch.collect()) \
        == [("buy", 2), ("pv", 2)]


def test_daily_stream_counts_late_rows_in_their_own_date(spark, tmp_path):
    source = str(tmp_path / "source")
    _event_file(spark, source, [(1, 10, 1, "pv", "2017-11-27 10:00:00"), (1, 10, 1, "buy", "2017-11-27 11:00:00")])
    target, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    incremental.daily_activity_stream(incremental.read_stream(spark, source), target, checkpoint)
    _event_file(spark, source, [(2, 10, 1, "pv", "2017-11-26 09:00:00"), (2, 10, 1, "buy", "2017-11-26 09:30:00"),
                                (3, 10, 1, "pv", "2017-11-27 12:00:00")])
    got = incremental.daily_activity_stream(incremental.read_stream(spark, source), target, checkpoint)
    rows = sorted((r["date"], r["views"], r["purchases"], r["users"]) for r in got.collect())
    assert rows == [(dt.date(2017, 11, 26), 1, 1, 1), (dt.date(2017, 11, 27), 2, 1, 2)]


def test_stream_ingest_resumes_exactly_once(spark, tmp_path):
    source = str(tmp_path / "source")
    _event_file(spark, source, [(1, 10, 1, "pv", "2017-11-26 10:00:00"), (1, 10, 1, "pv", "2017-11-26 10:00:00"),
                                (2, 11, 1, "pv", "1970-01-01 00:00:00")])
    out, checkpoint = str(tmp_path / "events"), str(tmp_path / "checkpoint")
    incremental.ingest_event_stream(incremental.read_stream(spark, source), out, checkpoint)
    _event_file(spark, source, [(3, 12, 1, "fav", "2017-12-03 23:59:59")])
    table = incremental.ingest_event_stream(incremental.read_stream(spark, source), out, checkpoint)
    assert table.count() == 3
    assert spark.read.parquet(out).where(F.col("status") == "quarantine").count() == 1
    assert table.where(F.col("date") == dt.date(2017, 12, 3)).count() == 1


def _lines_file(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").parquet(path)


def test_text_streams_resume_and_count_new_lines(spark, tmp_path):
    # Made-up headline and check-in lines arriving in two files.
    heads, stops = str(tmp_path / "heads"), spark.createDataFrame([("the",)], "term string")
    _lines_file(spark, heads, ["20200101,a b", "20200102,a the", "no comma"])
    tf_args = (str(tmp_path / "tf"), str(tmp_path / "tf-checkpoint"))
    incremental.term_frequency_stream(incremental.read_stream(spark, heads), stops, *tf_args)
    _lines_file(spark, heads, ["20200103,a", "20210101,b"])
    tf = incremental.term_frequency_stream(incremental.read_stream(spark, heads), stops, *tf_args)
    assert sorted(tuple(r) for r in tf.collect()) == [("2020", "a", 3), ("2020", "b", 1), ("2021", "b", 1)]

    visits = str(tmp_path / "visits")
    _lines_file(spark, visits, ["u1,l1,t", "u1,l2,t"])
    cp_args = (str(tmp_path / "cp"), str(tmp_path / "cp-checkpoint"))
    incremental.checkin_probability_stream(incremental.read_stream(spark, visits), *cp_args)
    _lines_file(spark, visits, ["U1 , L1", "u2,l2,t", ""])
    probs = incremental.checkin_probability_stream(incremental.read_stream(spark, visits), *cp_args)
    got = sorted((r["loc_id"], r["user_id"], round(r["probability"], 6)) for r in probs.collect())
    assert got == [("l1", "u1", 0.666667), ("l2", "u1", 0.333333), ("l2", "u2", 1.0)]


def test_many_micro_batches_equal_one_batch(spark, tmp_path):
    source = str(tmp_path / "source")
    for day in (25, 26, 27):
        _event_file(spark, source, [(u, 10 + u % 3, 1, kind, f"2017-11-{day} 0{u % 9}:00:00")
                                    for u in range(1, 8) for kind in ("pv", "buy", "pv")])
    stream = incremental.read_stream(spark, source, max_files_per_trigger=1)
    items = incremental.item_popularity_stream(stream, str(tmp_path / "items"), str(tmp_path / "items-cp"))
    batch = behavior.item_popularity(behavior.in_window(spark.read.parquet(source)))
    assert sorted(tuple(r) for r in items.collect()) == sorted(tuple(r) for r in batch.collect())
    batches = spark.read.parquet(str(tmp_path / "items")).select("batch_no").distinct().count()
    assert batches == 3


def test_stream_can_start_on_an_empty_folder(spark, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    schema = "user_id long, item_id long, category_id long, behavior string, event_time timestamp_ntz"
    target, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    empty = incremental.behavior_totals_stream(incremental.read_stream(spark, str(source), schema=schema),
                                               target, checkpoint)
    assert empty.count() == 0
    _event_file(spark, str(source), [(1, 10, 1, "pv", "2017-11-26 10:00:00")])
    later = incremental.behavior_totals_stream(incremental.read_stream(spark, str(source), schema=schema),
                                               target, checkpoint)
    assert [tuple(r) for r in later.collect()] == [("pv", 1)]
