"""The analyses that run as a whole return what their single parts return; so does the CSV import."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tidemark.plans import behavior, terms, traffic
from tidemark.plans.common import report_sections
from tidemark.streaming import incremental

CASES = [
    (traffic, "route_traffic_notebook", [
        "flow_direction", "direction_counts", "monthly_country_averages", "multi_port_markets", "orient_seat_routes",
        "nonstop_routes", "route_competition", "demand_vs_capacity"]),
    (behavior, "shopper_profile_notebook", [
        "dataset_profile", "interaction_stats", "category_breadth", "category_breadth_buy", "top_items", "top_categories",
        "behavior_matrix"]),
    (behavior, "shopper_rfm_funnel_notebook", [
        "user_conversion", "behavior_totals", "funnel", "repurchase_rate", "purchase_frequency", "rf_segments",
        "segment_shares", "activity_per_user", "daily_activity"]),
]


@pytest.mark.parametrize(("module", "name", "sections"), CASES, ids=[case[1] for case in CASES])
def test_sections_equal_the_single_analyses(spark, sf001, module, name, sections):
    whole = Counter(tuple(r) for r in getattr(module, f"run_{name}")(spark, sf001).collect())
    single = {section: getattr(module, f"run_{section}")(spark, sf001) for section in sections}
    assert whole == Counter(tuple(r) for r in report_sections(single).collect())


def test_approximate_top_terms_equal_exact_ones_over_few_years(spark, sf001):
    # A term has few years, and small counts are exact, so the weights must agree.
    assert sorted(terms.run_top_terms_approx(spark, sf001).collect()) == sorted(terms.run_top_terms(spark, sf001).collect())


def test_csv_import_keeps_unreadable_records(spark, tmp_path):
    # Records made up for the test, with the columns in another order than published.
    (tmp_path / "events.csv").write_text(
        'behavior,userID,date,itemID,category\npv,1,2017-11-26,10,100\n" a, ""b""\nc ",2,2017-12-01,20,200\n'
        '"",3,2017-12-02,30,300\nbuy,x4,2017-12-02,40,400\nbuy,5,unknown,50,500\nbuy,6,2017-02-30,60,99999999999999999999\n')
    got = behavior.import_event_csv(spark, str(tmp_path / "events.csv"), str(tmp_path / "table"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 10, 100, "pv", date(2017, 11, 26)), (2, 20, 200, ' a, "b"\nc ', date(2017, 12, 1)), (3, 30, 300, "", date(2017, 12, 2))]
    bad = spark.read.parquet(str(tmp_path / "table")).where("status = 'quarantine'").select("raw.*").collect()
    assert sorted((r["user_id"], r["date"], r["category_id"]) for r in bad) == [
        ("5", "unknown", "500"), ("6", "2017-02-30", "99999999999999999999"), ("x4", "2017-12-02", "400")]


def test_monthly_csv_imports_keep_unreadable_numbers(spark, tmp_path):
    # Rows made up for the test.
    (tmp_path / "traffic.csv").write_text(
        "Month,AustralianPort,ForeignPort,Country,Passengers_In,Freight_In_(tonnes),Passengers_Out\n"
        "Jan-20,A,B,C,10,,7\nFeb-20,A,B,C,n/a,1.5,7\nSmarch-20,A,B,C,1,1,1\n")
    got = traffic.import_traffic_csv(spark, str(tmp_path / "traffic.csv"), str(tmp_path / "traffic"))
    assert [(r["month_label"], r["passengers_in"], r["freight_in"], r["year"]) for r in got.collect()] == [("Jan-20", 10, None, 2020)]
    bad = spark.read.parquet(str(tmp_path / "traffic")).where("status = 'quarantine'").select("raw.*")
    assert sorted((r["month_label"], r["passengers_in"]) for r in bad.collect()) == [("Feb-20", "n/a"), ("Smarch-20", "1")]
    (tmp_path / "seats.csv").write_text("Month,In_Out,Route,Stops,Max_Seats\nJan-20,I,AAA-BBB,0,100\nJan-20,O,BBB-AAA,0,1O0\n")
    seats = traffic.import_seats_csv(spark, str(tmp_path / "seats.csv"), str(tmp_path / "seats"))
    assert [(r["route"], r["max_seats"]) for r in seats.collect()] == [("AAA-BBB", 100)]


def test_event_stream_starts_on_an_empty_folder(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    schema = "user_id long, item_id long, category_id long, behavior string, event_time timestamp_ntz"
    stream = incremental.read_stream(spark, str(tmp_path / "landing"), schema=schema)
    table = incremental.ingest_event_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert table.columns == behavior.EVENT_COLUMNS and table.count() == 0


def test_one_csv_file_without_line_breaks_in_fields_is_split_over_tasks(spark, tmp_path):
    lines = [f"{i},{i},7,buy,2017-11-25" for i in range(20_000)]
    (tmp_path / "events.csv").write_text("\n".join(["userID,itemID,category,behavior,date", *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        got = behavior.import_event_csv(spark, str(tmp_path / "events.csv"), str(tmp_path / "table"), line_breaks_in_fields=False)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r["user_id"] for r in got.collect()) == list(range(20_000))
    assert len(list((tmp_path / "table" / "status=accepted").glob("*.parquet"))) > 1
