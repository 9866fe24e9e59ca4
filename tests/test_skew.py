"""One key holding a third of all rows still gives exact results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tidemark.plans import behavior, checkins
from tidemark.sources import parse_checkin_lines

EVENT_SCHEMA = "user_id long, item_id long, category_id long, behavior string, event_time timestamp_ntz"


@pytest.fixture
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _made_up_events(n: int = 3000):
    # Invented events: user 1 holds a third of the rows, the rest spread over 200 users.
    rows = []
    for i in range(n):
        user = 1 if i % 3 == 0 else 2 + i % 200
        kind = ["pv", "pv", "pv", "cart", "fav", "buy"][i % 6]
        when = dt.datetime(2017, 11, 25) + dt.timedelta(minutes=37 * i)
        rows.append((user, 100 + i % 50, 7 + i % 11, kind, when))
    return rows


def test_hot_user_matrix_and_breadth(spark, few_partitions):
    rows = _made_up_events()
    events = behavior.in_window(spark.createDataFrame(rows, EVENT_SCHEMA))
    inside = [r for r in rows if r[4] < dt.datetime(2017, 12, 4)]
    matrix = {r["user_id"]: (r["buy"], r["cart"], r["fav"], r["pv"]) for r in behavior.behavior_matrix(events).collect()}
    expected = {}
    for user, _, _, kind, _ in inside:
        b, c, f, p = expected.get(user, (0, 0, 0, 0))
        expected[user] = (b + (kind == "buy"), c + (kind == "cart"), f + (kind == "fav"), p + (kind == "pv"))
    assert matrix == expected
    breadth = {r["user_id"]: r["categories"] for r in behavior.category_breadth(events).collect()}
    cats = {}
    for user, _, cat, _, _ in inside:
        cats.setdefault(user, set()).add(cat)
    assert breadth == {u: len(c) for u, c in cats.items()}


def test_hot_user_checkin_shares(spark, few_partitions):
    # Invented check-ins: user u1 makes a third of them, over many locations.
    lines = [(f"u{1 if i % 3 == 0 else 2 + i % 40},l{i % 97},t",) for i in range(3000)]
    got = {(r["loc_id"], r["user_id"]): r["probability"]
           for r in checkins.checkin_probability(parse_checkin_lines(spark.createDataFrame(lines, "line string"))).collect()}
    pairs = Counter((line.split(",")[0], line.split(",")[1]) for (line,) in lines)
    per_user = Counter(line.split(",")[0] for (line,) in lines)
    assert got == {(loc, user): n / per_user[user] for (user, loc), n in pairs.items()}
