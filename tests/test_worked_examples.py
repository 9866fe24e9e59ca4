"""Small hand-made inputs with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import behavior, checkins, terms, traffic
from tidemark.sources import parse_checkin_lines, parse_headline_lines, parse_set_records, read_stop_words

TRAFFIC_SCHEMA = (
    "month_label string, home_port string, foreign_port string, country string, passengers_in long, "
    "passengers_out long, freight_in double, freight_out double, mail_in double, mail_out double, "
    "passengers_total long, year long, month_num long"
)
SEAT_SCHEMA = (
    "month_label string, in_out string, home_city string, foreign_city string, airline string, route string, "
    "port_country string, stops long, all_flights long, max_seats long, year long, month_num long"
)
EVENT_SCHEMA = "user_id long, item_id long, category_id long, behavior string, event_time timestamp_ntz"


def traffic_rows(spark, rows):
    full = [(m, h, f, c, pi, po, fi, fo, mi, mo, (pi or 0) + (po or 0), 0, 0) for (m, h, f, c, pi, po, fi, fo, mi, mo)
            in rows]
    return spark.createDataFrame(full, TRAFFIC_SCHEMA)


def events_df(spark, rows):
    return behavior.in_window(spark.createDataFrame(
        [(u, i, c, b, dt.datetime.fromisoformat(t)) for u, i, c, b, t in rows], EVENT_SCHEMA))


# ---- route traffic ----------------------------------------------------------------------------


def test_monthly_averages_divide_by_the_calendar_span(spark):
    # March to June are four months, though most of them have no row.
    t = traffic_rows(spark, [
        ("Mar-10", "Q", "K", "Norland", 40, 4, None, 0.0, 0.0, 0.0),
        ("Jun-10", "Q", "K", "Norland", 0, 12, 0.0, 0.0, 0.0, 0.0),
        ("Jun-10", "Q", "K", "Norland", 0, 12, 0.0, 0.0, 0.0, 0.0),
        ("Apr-10", "Q", "M", "Ostia", 2, 6, 8.0, 0.0, 0.0, 0.0),
    ])
    got = {r["country"]: (r["passengers_in_avg"], r["passengers_out_avg"], r["freight_in_avg"])
           for r in traffic.monthly_country_averages(t).collect()}
    assert got == {"Norland": (10.0, 4.0, 0.0), "Ostia": (0.5, 1.5, 2.0)}


def test_absent_months_count_in_the_span(spark):
    t = traffic_rows(spark, [("Jan-22", "P", "A", "X", 3, 0, 0.0, 0.0, 0.0, 0.0),
                             ("Mar-22", "P", "A", "X", 6, 0, 0.0, 0.0, 0.0, 0.0)])
    assert traffic.monthly_country_averages(t).first()["passengers_in_avg"] == 3.0


def test_port_seasonality_counts_only_years_inside_the_span(spark):
    t = traffic_rows(spark, [("Jan-22", "P", "A", "X", 10, 0, 0.0, 0.0, 0.0, 0.0),
                             ("Mar-22", "P", "A", "X", 5, 0, 0.0, 0.0, 0.0, 0.0),
                             ("Jan-23", "P", "A", "X", 20, 0, 0.0, 0.0, 0.0, 0.0),
                             ("Jan-23", "P", "A", "X", 20, 0, 0.0, 0.0, 0.0, 0.0)])
    got = sorted(tuple(r) for r in traffic.port_seasonality(t).collect())
    # January falls in 2022 and 2023; March only in 2022, as the span ends in January 2023.
    assert got == [("P", 1, 15.0), ("P", 3, 5.0)]


def test_multi_port_markets(spark):
    row = lambda month, port, country, out: (month, "Q", port, country, 9, out, 0.0, 0.0, 0.0, 0.0)
    rows = [row("Apr-10", "M", "Ostia", 3), row("Apr-10", "O", "Ostia", 1),
            row("May-10", "M", "Ostia", 2), row("May-10", "O", "Ostia", 7),
            row("Jun-10", "M", "Ostia", 2), row("Jun-10", "O", "Ostia", 0),  # only one port has outbound passengers
            row("Jun-10", "K", "Norland", 1), row("Jun-10", "L", "Norland", 1), row("Jun-10", "V", "Vale", 50)]
    got = [tuple(r) for r in traffic.multi_port_markets(traffic_rows(spark, rows)).collect()]
    assert got == [("Ostia", 2), ("Norland", 1)]


def test_direction_labels_treat_missing_values_as_same(spark):
    t = traffic_rows(spark, [("Jan-22", "P", "A", "X", 5, 3, None, 5.0, 2.0, 2.0),
                             ("Jan-22", "Q", "A", "X", 0, 0, 0.0, 0.0, 0.0, 0.0)])
    labels = {r["home_port"]: (r["passenger_in_out"], r["freight_in_out"], r["mail_in_out"])
              for r in traffic.flow_direction(t).collect()}
    assert labels == {"P": ("IN", "SAME", "SAME"), "Q": ("SAME", "SAME", "SAME")}
    counts = {r["home_port"]: tuple(r)[1:] for r in traffic.direction_counts(t).collect()}
    assert counts == {"P": (1, 0, 0, 0, 0, 0), "Q": (0, 0, 0, 0, 0, 0)}


def test_unreadable_month_labels_are_quarantined(spark, tmp_path):
    t = traffic_rows(spark, [("Jan-85", "P", "A", "X", 1, 2, None, 0.0, 0.0, 0.0),
                             ("Jan-85", "P", "A", "X", 1, 2, None, 0.0, 0.0, 0.0),
                             ("Foo-85", "P", "A", "X", 1, 2, 0.0, 0.0, 0.0, 0.0)])
    clean = traffic.ingest_monthly(t, traffic.TRAFFIC_COLUMNS, str(tmp_path / "t"))
    assert [(r["month"], r["freight_in"]) for r in clean.collect()] == [(dt.date(1985, 1, 1), None)]
    assert spark.read.parquet(str(tmp_path / "t" / traffic.QUARANTINE)).count() == 1


def test_revisions_in_later_deliveries_win(spark, tmp_path):
    first, second = str(tmp_path / "d1"), str(tmp_path / "d2")
    traffic_rows(spark, [("Jan-22", "P", "A", "X", 1, 1, 0.0, 0.0, 0.0, 0.0),
                         ("Jan-22", "P", "B", "X", 5, 5, 0.0, 0.0, 0.0, 0.0),
                         ("Jan-22", "P", "A", "X", 2, 2, None, 0.0, 0.0, 0.0)]).coalesce(1).write.parquet(first)
    traffic_rows(spark, [("Jan-22", "P", "B", "X", 9, 9, 0.0, 0.0, 0.0, 0.0)]).coalesce(1).write.parquet(second)
    files = spark.read.parquet(first).inputFiles() + spark.read.parquet(second).inputFiles()
    batches = traffic.delivery_batches(files, files_per_batch=1)
    assert len(batches) == 2
    merged = traffic.merge_revisions(spark, batches, traffic.TRAFFIC_COLUMNS, traffic.TRAFFIC_KEY,
                                     str(tmp_path / "target"))
    at_once = traffic.merge_all_revisions(spark.read.parquet(first, second), traffic.TRAFFIC_COLUMNS, traffic.TRAFFIC_KEY,
                                          str(tmp_path / "target-at-once"))
    for result in (merged, at_once):
        got = sorted((r["foreign_port"], r["passengers_in"], r["freight_in"]) for r in result.collect())
        assert got == [("A", 2, None), ("B", 9, 0.0)]


def test_published_csv_layouts_read_into_the_tables(spark, tmp_path):
    # Made-up rows in the published column layout; the figures are invented for the test.
    traffic_csv = tmp_path / "city_pairs.csv"
    traffic_csv.write_text(
        "Month,AustralianPort,ForeignPort,Country,Passengers_In,Freight_In_(tonnes),Mail_In_(tonnes),"
        "Passengers_Out,Freight_Out_(tonnes),Mail_Out_(tonnes),Passengers_Total\n"
        "Jan-85,Adelaide,Auckland,New Zealand,1513,46.066,0,1393,21.606,0,2906\n"
        "Feb-85,Adelaide,Auckland,New Zealand,n/a,,0,1000,1.5,0,1000\n")
    t = traffic.read_traffic_csv(spark, str(traffic_csv))
    assert t.dtypes == [(c, {"string": "string", "long": "bigint", "double": "double"}[k])
                        for c, k in traffic.TRAFFIC_TYPES.items()]
    rows = [(r["month_label"], r["passengers_in"], r["freight_in"], r["year"], r["month_num"]) for r in t.collect()]
    assert rows == [("Jan-85", 1513, 46.066, 1985, 1), ("Feb-85", None, None, 1985, 2)]
    seats_csv = tmp_path / "seats.csv"
    seats_csv.write_text(
        "Month,In_Out,Australian_City,International_City,Airline,Route,Port_Country,Stops,All_Flights,Max_Seats,"
        "Year,Month_num\nSep-03,I,Adelaide,Singapore,AL,SIN-ADL,Singapore,0,30,6000,2003,9\n")
    s = traffic.read_seats_csv(spark, str(seats_csv))
    assert [tuple(r) for r in s.collect()] == [
        ("Sep-03", "I", "Adelaide", "Singapore", "AL", "SIN-ADL", "Singapore", 0, 30, 6000, 2003, 9)]


def test_route_ends_and_orientation(spark):
    seats = spark.createDataFrame([
        ("Jan-22", None, "H", "F", "AL", "AAA-BBB-CCC", "X", 0, 1, 100, 2022, 1),
        ("Jan-22", "I", "H", "F", "AL", "AAA", "X", 0, 1, 50, 2022, 1),
        ("Jan-22", "I", "H", "F", "AL", "AAA", "X", 0, 1, 50, 2022, 1),
    ], SEAT_SCHEMA)
    ends = sorted((r["route"], r["city1"], r["city2"]) for r in traffic.nonstop_routes(seats).collect())
    assert ends == [("AAA", "AAA", None), ("AAA-BBB-CCC", "AAA", "CCC")]
    oriented = [(r["in_out"], r["source_city"], r["destination_city"]) for r in traffic.orient_seat_routes(seats).collect()]
    assert oriented == [(None, "H", "F"), ("I", "F", "H")]


# ---- shopper behaviour -------------------------------------------------------------------------


def test_conversion_with_no_views(spark):
    ev = events_df(spark, [(1, 10, 100, "cart", "2017-11-26 10:00:00")])
    r = behavior.user_conversion(behavior.behavior_matrix(ev)).first()
    assert r["pv_to_intent"] == pytest.approx(1e10, rel=1e-9)
    assert r["intent_to_buy"] == 0.0
    assert r["pv_to_buy"] == pytest.approx(1.0)


def test_funnel_counts_events_not_users(spark):
    ev = events_df(spark, [(1, 10, 100, "pv", "2017-11-26 10:00:00"), (1, 10, 100, "cart", "2017-11-26 10:00:00"),
                           (2, 11, 100, "cart", "2017-11-27 10:00:00"), (2, 11, 100, "cart", "2017-12-05 10:00:00")])
    assert [(r["stage"], r["events"], r["pct_of_first"]) for r in behavior.funnel(ev).orderBy("position").collect()] \
        == [("PageView", 1, 100.0), ("CartAndFav", 2, 200.0), ("Bought", 0, 0.0)]


def test_daily_activity_needs_views_and_purchases(spark):
    ev = events_df(spark, [(1, 10, 100, "pv", "2017-11-26 10:00:00"), (1, 10, 100, "buy", "2017-11-26 11:00:00"),
                           (2, 11, 100, "pv", "2017-11-27 10:00:00")])
    rows = behavior.daily_activity(ev).collect()
    assert [(r["date"], r["views"], r["purchases"], r["users"]) for r in rows] == [(dt.date(2017, 11, 26), 1, 1, 1)]


def test_single_buyer_is_about_to_sleep(spark):
    ev = events_df(spark, [(1, 10, 100, "buy", "2017-11-26 10:00:00"), (1, 10, 100, "buy", "2017-11-26 10:00:00")])
    r = behavior.rf_segments(ev).first()
    assert (r["recency"], r["frequency"], r["r_score"], r["f_score"], r["segment"]) == (1, 2, 6, 1, "About to Sleep")


def test_top_items_break_ties_by_smaller_id(spark):
    ev = events_df(spark, [(1, i, 1, "pv", "2017-11-26 10:00:00") for i in range(20, 9, -1)])
    got = [(r["rank"], r["item_id"]) for r in behavior.top_items(ev).orderBy("rank").collect()]
    assert got == [(i + 1, 10 + i) for i in range(10)]


def test_out_of_window_rows_are_quarantined(spark, tmp_path):
    raw = spark.createDataFrame([
        (1, 10, 100, "pv", dt.datetime(2017, 11, 25, 0, 0)), (1, 10, 100, "pv", dt.datetime(1970, 1, 1)),
        (1, 10, 100, "view", dt.datetime(2017, 11, 26)), (1, 10, 100, "buy", dt.datetime(2017, 12, 4)),
    ], EVENT_SCHEMA)
    classified = {r["status"]: r["count"] for r in behavior.classify_events(raw).groupBy("status").count().collect()}
    assert classified == {"accepted": 1, "quarantine": 3}
    written = behavior.ingest_events(raw, str(tmp_path / "events"))
    assert [r["date"] for r in written.collect()] == [dt.date(2017, 11, 25)]
    quarantined = spark.read.parquet(str(tmp_path / "events" / behavior.QUARANTINE))
    assert sorted(r["reason"] for r in quarantined.collect()) == ["outside window", "outside window",
                                                                  "unknown behavior"]


# ---- check-ins and headlines ---------------------------------------------------------------------


def test_checkin_probabilities_and_report(spark):
    # u70 is three times at l9 and once at l4; u81 four times at l4 and once at l2.
    lines = spark.createDataFrame([(x,) for x in [
        "u70,l9,t", "U70 , L9,t", "u70,l9", "u70,l4,t", *["u81,l4,t\r"] * 4, "u81,l2", "", "  ", "u90", ",l4,t"]], "line string")
    shares = checkins.checkin_probability(parse_checkin_lines(lines))
    assert sorted((r["loc_id"], r["user_id"], r["probability"]) for r in shares.collect()) == [
        ("l2", "u81", 0.2), ("l4", "u70", 0.25), ("l4", "u81", 0.8), ("l9", "u70", 0.75)]
    assert [r["line"] for r in checkins.checkin_report(shares).orderBy("line_no").collect()] == [
        '"l2"\t"u81,0.2"', '"l4"\t"u81,0.8"', '"l4"\t"u70,0.25"', '"l9"\t"u70,0.75"']


def test_headline_year_ends_at_the_comma(spark):
    lines = spark.createDataFrame([("20,ab cd",), (",x",), ("20110203,y",)], "line string")
    assert [tuple(r) for r in parse_headline_lines(lines).collect()] == [("20", "ab cd"), ("", "x"), ("2011", "y")]


def test_headline_terms_keep_text_after_the_first_comma(spark):
    lines = spark.createDataFrame([("20200101,a a b,c",), ("no comma here",), ("20200102,",)], "line string")
    heads = parse_headline_lines(lines)
    assert [tuple(r) for r in heads.collect()] == [("2020", "a a b,c"), ("2020", "")]
    stop = read_stop_words(spark.createDataFrame([(" the ",), ("",)], "word string"))
    got = sorted(tuple(r) for r in terms.document_terms(heads, stop).collect())
    assert got == [("2020", "a"), ("2020", "b,c")]


def test_top_terms_three_years(spark):
    # No term is in two years, so each weighs its number of headlines times log10(3).
    headlines = {"2011": ["harbour ferry", "harbour ferry", "harbour the"], "2012": ["kiln glaze"],
                 "2013": ["orchard", "the orchard frost"]}
    lines = [(f"{year}0704,{text}",) for year, texts in headlines.items() for text in texts]
    heads = parse_headline_lines(spark.createDataFrame(lines, "line string"))
    stop = read_stop_words(spark.createDataFrame([("the",)], "word string"))
    top = terms.top_terms(terms.raw_weights(terms.term_frequency(terms.document_terms(heads, stop))), 2)
    assert [(r["year"], r["term"], r["weight"]) for r in top.orderBy("year", "rank").collect()] == [
        ("2011", "harbour", 1.431364), ("2011", "ferry", 0.954243), ("2012", "glaze", 0.477121),
        ("2012", "kiln", 0.477121), ("2013", "orchard", 0.954243), ("2013", "frost", 0.477121)]


def test_one_year_ranks_alphabetically_with_zero_weight(spark):
    heads = parse_headline_lines(spark.createDataFrame([("20200101,b a",), ("20200102,c",)], "line string"))
    stop = read_stop_words(spark.createDataFrame([("zz",)], "word string"))
    top = terms.top_terms(terms.raw_weights(terms.term_frequency(terms.document_terms(heads, stop))), 3)
    assert [(r["term"], r["weight"]) for r in top.orderBy("rank").collect()] == [("a", 0.0), ("b", 0.0), ("c", 0.0)]


# ---- set similarity -------------------------------------------------------------------------------


def test_unsmoothed_conversion_is_null_only_without_views(spark):
    matrix = spark.createDataFrame([(1, 4, 1, 1, 1), (2, 0, 1, 0, 1)], "user_id long, pv long, cart long, fav long, buy long")
    got = {r["user_id"]: tuple(r)[1:] for r in behavior.user_conversion(matrix, eps=None).collect()}
    assert got == {1: (0.5, 0.5, 0.25), 2: (None, 1.0, None)}


def test_bad_tokens_are_quarantined(spark):
    parsed = parse_set_records(spark.createDataFrame([("r", "1 2 x"), ("r", "2 3 3 1"), ("s", "   ")],
                                                     "side string, line string"))
    assert [tuple(r) for r in parsed.rows.collect()] == [("r", 2, [1, 3])]
    assert [r["line"] for r in parsed.quarantine.collect()] == ["1 2 x"]


def test_similar_checkin_users(spark):
    c = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1"), ("b", "2"), ("b", "2"), ("c", "3")],
                              "user_id string, loc_id string")
    assert [tuple(r) for r in checkins.similar_checkin_users(c).collect()] == [("a", "b", 1.0)]


def test_similar_headlines_same_year_only(spark):
    heads = parse_headline_lines(spark.createDataFrame(
        [("20200101,x y z w",), ("20200102,x y z w v",), ("20210101,x y z w",), ("20200103,x y z w",)],
        "line string"))
    stop = read_stop_words(spark.createDataFrame([("the",)], "word string"))
    got = [tuple(r) for r in terms.similar_headlines(heads, stop, 0.8).collect()]
    assert got == [("2020", "x y z w", "x y z w v", 0.8)]
