"""Every analysis that has reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import behavior, checkins, terms
from tidemark.streaming import incremental

from conftest import assert_same_rows


STREAM_CASES = [
    ("shop_events_stream_ingest", behavior.INGEST_SHOP_EVENTS_SQL),
    ("behavior_totals_stream", behavior.BEHAVIOR_TOTALS_SQL),
    ("item_popularity_stream", behavior.ITEM_POPULARITY_SQL),
    ("daily_activity_stream", behavior.DAILY_ACTIVITY_SQL),
    ("checkin_probability_stream", checkins.CHECKIN_PROBABILITY_SQL),
    ("term_frequency_stream", terms.TERM_FREQUENCY_SQL),
    ("viewed_then_bought_stream", behavior.VIEWED_THEN_BOUGHT_SQL),
]


@pytest.mark.parametrize(("name", "sql"), STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_drains_to_batch_result(spark, sf001, name, sql):
    df = getattr(incremental, f"run_{name}")(spark, sf001)
    assert_same_rows(df, sf001, sql)
