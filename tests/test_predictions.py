"""Recommendations, purchase likelihoods, passenger forecasts and hub scores, against held-out or solved values."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.plans import forecast, network, next_day
from tidemark.plans.behavior import events, in_window
from tidemark.plans.traffic import TRAFFIC_TYPES

from test_journeys import SCHEMA


def _groups_of_shoppers(spark):
    """A made-up log: three groups of shoppers, each with its own categories; purchases of the last day stand apart."""
    draw = random.Random(3)
    rows = []
    for user in range(300):
        group = (0, 0, 0, 1, 1, 2)[user % 6]
        for _ in range(25):
            item = draw.randrange(40) ** 2 // 40 + 100 * group if draw.random() < 0.9 else draw.randrange(300)
            behavior = draw.choices(["pv", "fav", "cart", "buy"], [8, 1, 1, 2])[0]
            day = dt.datetime(2017, 11, 25) + dt.timedelta(days=draw.randrange(9), seconds=draw.randrange(86_400))
            rows.append((user, item, item // 4, behavior, day))
    return in_window(spark.createDataFrame(rows, SCHEMA))


def test_likelihood_ranks_buyers_and_ignores_the_day_itself(spark, data_root):
    log = events(spark, f"{data_root}/sf0.01")
    found = next_day.next_day_buyers(log).toPandas().set_index("user_id")
    assert found["likelihood"].between(0, 1).all() and len(found) == log.where("date < '2017-12-03'").select("user_id").distinct().count()
    earlier = log.where("date < '2017-12-03' and behavior = 'buy'").groupBy("user_id").count().toPandas().set_index("user_id")["count"]

    def pairs_in_order(score):
        ranks, bought = score.rank(), found["bought"]
        n = bought.sum()
        return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(found) - n))

    assert pairs_in_order(found["likelihood"]) > pairs_in_order(earlier.reindex(found.index).fillna(0)) + 0.05
    assert abs(found["likelihood"].mean() / found["bought"].mean() - 1) < 1 / 3
    others = next_day.next_day_buyers(log.where("date < '2017-12-03'")).toPandas().set_index("user_id")
    assert np.allclose(others["likelihood"].sort_index(), found["likelihood"].sort_index()) and not others["bought"].any()


def test_nothing_to_learn_from_gives_no_likelihood(spark):
    log = in_window(spark.createDataFrame([(1, 7, 1, "buy", dt.datetime(2017, 11, 25)), (1, 7, 1, "buy", dt.datetime(2017, 11, 26))], SCHEMA))
    assert [tuple(r) for r in next_day.next_day_buyers(log, "2017-11-26").collect()] == [(1, 0.0, True)]


def _traffic(spark, rows):
    """Traffic rows of (month label, home port, passengers)."""
    values = {"month_label": "m", "home_port": "p", "passengers_total": "n"}
    raw = spark.createDataFrame(rows, "m string, p string, n long")
    return raw.select(*[F.col(values[name]).alias(name) if name in values else F.lit(None).cast(kind).alias(name)
                        for name, kind in TRAFFIC_TYPES.items()])


def _smoothed_by_hand(history):
    level, season = np.mean(history[:12]), np.zeros(12)
    for place, passengers in enumerate(history[12:]):
        level += forecast.LEVEL_SHARE * (passengers - season[place % 12] - level)
        season[place % 12] += forecast.SEASON_SHARE * (passengers - level - season[place % 12])
    return [max(0.0, level + season[(len(history) + k) % 12]) for k in range(12)]


def test_forecasts_follow_from_earlier_months_alone(spark):
    names = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    counts = [int(100 + 3 * i + 40 * np.sin(i / 6 * np.pi)) for i in range(96)]
    rows = [(f"{names[i % 12]}-{i // 12 + 10}", "A", n) for i, n in enumerate(counts) if i != 50]
    counts[50] = 0
    rows += [rows[0], ("Dec-17", "B", 5), ("later", "B", 7)]  # a repeated row, a port seen once, an unreadable month
    found = {(r["home_port"], r["month"]): (r["passengers"], r["expected"]) for r in forecast.port_passenger_forecast(_traffic(spark, rows)).collect()}
    assert len(found) == 2 * 72 and found["B", dt.date(2017, 12, 1)] == (5, 0.0)
    for begin in range(36, 97, 12):
        for k, expected in enumerate(_smoothed_by_hand(counts[:begin])):
            passengers, got = found["A", dt.date(2010 + (begin + k) // 12, (begin + k) % 12 + 1, 1)]
            assert passengers == (counts[begin + k] if begin < 96 else None) and abs(got - expected) < 1e-6


def test_forecasts_beat_last_years_month(spark, data_root):
    rows = forecast.run_port_passenger_forecast(spark, f"{data_root}/sf0.1").toPandas()
    past = rows.dropna(subset=["passengers"]).sort_values(["home_port", "month"])
    last_year = past.groupby("home_port")["passengers"].shift(12)
    known = last_year.notna()
    assert (past["expected"] - past["passengers"]).abs()[known].sum() < 0.9 * (last_year - past["passengers"]).abs().sum()


def test_a_short_table_is_forecast_as_well(spark):
    rows = forecast.port_passenger_forecast(_traffic(spark, [("Jan-20", "A", 10), ("Feb-20", "A", 20)])).collect()
    assert len(rows) == 72 and {r["expected"] for r in rows if r["passengers"] is None} == {15.0}


def _seats(spark, routes):
    return spark.createDataFrame([(route, n, i) for i, (route, n) in enumerate(routes)], "route string, max_seats long, row long")


def _solved(legs):
    names = sorted({name for leg in legs for name in leg[:2]})
    place = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for origin, target, n in legs:
        passed[place[target], place[origin]] += n
    leaving = passed.sum(0)
    passed = np.where(leaving > 0, passed / np.where(leaving > 0, leaving, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))))


def test_hub_scores_solve_the_equations(spark):
    draw = random.Random(5)
    ring = [(f"R{i}", f"R{(i + 1) % 7}", 10) for i in range(7)]  # one way round, where nothing goes there and back
    legs = ring + [(f"A{draw.randrange(30)}", f"B{draw.randrange(30)}", draw.randrange(1, 50)) for _ in range(80)] + [("R0", "A1", 3)]
    got = {r["airport"]: r["score"] for r in network.hub_airports(_seats(spark, [(f"{a}-{b}", n) for a, b, n in legs])).collect()}
    expected = _solved(legs)
    assert got.keys() == expected.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[name] / expected[name] - 1) for name in got) < 1e-4


def test_legs_are_cut_from_routes(spark):
    routes = [("AAA-BBB-CCC", 5), ("-AAA--BBB-", 2), ("AAA-AAA", 9), ("AAA", 9), ("CCC-AAA", 0), ("BBB-AAA", None)]
    assert sorted(tuple(r) for r in network.flight_legs(_seats(spark, routes)).collect()) == [("AAA", "BBB", 7), ("BBB", "CCC", 5)]
    assert network.hub_airports(_seats(spark, routes).where("max_seats = 0")).count() == 0
