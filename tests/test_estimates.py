"""Estimated results stay within their stated error bounds of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import behavior, terms


def test_distinct_estimates_within_five_percent_and_exact_when_small(spark, sf001):
    exact = behavior.run_dataset_profile(spark, sf001).first()
    approx = behavior.run_dataset_profile_approx(spark, sf001).first()
    for name in ("users", "items", "categories"):
        if exact[name] < 100:
            assert approx[name] == exact[name]
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]


def test_small_distinct_counts_are_exact(spark):
    rows = [(u, u % 7, u % 3, "pv", "2017-11-26 10:00:00") for u in range(50)]
    ev = behavior.in_window(spark.createDataFrame(rows, "user_id long, item_id long, category_id long, behavior string,"
                                                        " event_time string")
                            .withColumn("event_time", F.to_timestamp_ntz("event_time")))
    assert tuple(behavior.dataset_profile_approx(ev).first()) == (50, 7, 3)


def test_approximate_median_rank_within_one_percent(spark, sf001):
    per_user = behavior.events_per_user(behavior.events(spark, sf001))
    approx = behavior.run_interaction_stats_approx(spark, sf001).first()
    exact = behavior.run_interaction_stats(spark, sf001).first()
    assert abs(approx["mean"] - exact["mean"]) <= 1e-9 * exact["mean"]
    users = per_user.count()
    below = per_user.where(F.col("n") < approx["median"]).count()
    at_or_below = per_user.where(F.col("n") <= approx["median"]).count()
    middle = users / 2
    # Some rank of the reported value lies within 1% of the user count from the middle.
    assert below - 0.01 * users <= middle <= at_or_below + 0.01 * users


def test_estimated_year_counts_within_bound(spark, sf001):
    exact = terms.run_inverse_period_frequency(spark, sf001).select("term", F.col("years").alias("exact"))
    approx = terms.run_inverse_period_frequency_approx(spark, sf001)
    joined = approx.join(exact, "term", "full")
    assert joined.where(F.col("years").isNull() | F.col("exact").isNull()).count() == 0
    too_far = F.abs(F.col("years") - F.col("exact")) > F.greatest(F.lit(1.0), F.col("exact") * 0.05)
    assert joined.where(too_far).count() == 0
    assert approx.groupBy("term").count().where(F.col("count") > 1).count() == 0


def test_approximate_top_terms_shape(spark, sf001):
    top = terms.run_top_terms_approx(spark, sf001)
    assert top.columns == ["year", "rank", "term", "weight"]
    assert top.groupBy("year").agg(F.max("rank").alias("k")).where(F.col("k") > 3).count() == 0
