"""Laws that hold whatever the data: totals add up and results ignore partitioning and order."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.plans import behavior, checkins, terms
from tidemark.sources import parse_checkin_lines, parse_headline_lines, read_stop_words, read_table


def test_checkin_probabilities_sum_to_one_per_user(spark, sf001):
    probs = checkins.run_checkin_probability(spark, sf001)
    off = probs.groupBy("user_id").agg(F.sum("probability").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9)
    assert off.count() == 0


def test_behavior_matrix_adds_up_to_the_events(spark, sf001):
    events = behavior.events(spark, sf001)
    matrix = behavior.behavior_matrix(events)
    total = matrix.agg(*[F.sum(c) for c in ("buy", "cart", "fav", "pv")]).first()
    assert sum(total) == events.where(F.col("behavior").isin(*behavior.BEHAVIORS)).count()
    assert behavior.item_popularity(events).agg(F.sum("events")).first()[0] == events.count()


def test_term_frequency_never_exceeds_the_years_headlines(spark, sf001):
    heads = parse_headline_lines(read_table(spark, sf001, "headline_lines"))
    tf = terms.term_frequency(terms.document_terms(heads, read_stop_words(read_table(spark, sf001, "stop_words"))))
    per_year = heads.groupBy("year").agg(F.count(F.lit(1)).alias("headlines"))
    assert tf.join(per_year, "year").where(F.col("tf") > F.col("headlines")).count() == 0


def test_results_ignore_partitioning_and_row_order(spark, sf001):
    lines = read_table(spark, sf001, "checkin_lines")
    shuffled = lines.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    a = checkins.checkin_probability(parse_checkin_lines(lines))
    b = checkins.checkin_probability(parse_checkin_lines(shuffled))
    assert as_bag(a.collect()) == as_bag(b.collect())
    events = read_table(spark, sf001, "shop_events")
    scattered = events.repartition(11, F.rand(seed=7))
    assert as_bag(behavior.rf_segments(behavior.in_window(events)).collect()) == \
        as_bag(behavior.rf_segments(behavior.in_window(scattered)).collect())


def test_case_does_not_matter_for_checkins(spark):
    # Made-up check-in lines differing only in case and spacing.
    lower = spark.createDataFrame([("u5,l7,t",), ("u5,l8,t",)], "line string")
    upper = spark.createDataFrame([("U5 , L7,t",), ("U5,L8 ",)], "line string")
    a = checkins.checkin_probability(parse_checkin_lines(lower))
    b = checkins.checkin_probability(parse_checkin_lines(upper))
    assert as_bag(a.collect()) == as_bag(b.collect())
