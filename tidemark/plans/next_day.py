"""How likely each shopper is to buy on the next day, learned from the days before."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.behavior import WINDOW_START, events
from tidemark.plans.common import materialize

NEXT_DAY = "2017-12-03"
FEATURES = ["views", "intents", "purchases", "active_days", "views_before", "intents_before", "purchases_before", "days_away"]


def histories(daily: DataFrame, last: date) -> DataFrame:
    """``(user_id, day, bought, *FEATURES)``: what is known of each shopper before each day, up to ``last``.

    ``daily`` holds ``(user_id, date, views, intents, purchases)``. A shopper has a row for every day after
    the first one seen. Counts are per day, on a logarithmic scale; those ending in ``before`` are of the
    day just before. ``bought`` tells whether the shopper bought on the day itself.
    """
    later = F.sequence(F.date_add("date", 1), F.lit(last))
    known = daily.where(F.col("date") < F.lit(last)).select("*", F.explode(later).alias("day"))
    just_before = F.date_diff("day", "date") == 1
    kinds = ["views", "intents", "purchases"]
    summed = known.groupBy("user_id", "day").agg(
        *[F.sum(kind).alias(kind) for kind in kinds],
        *[F.log1p(F.sum(F.when(just_before, F.col(kind)).otherwise(0))).alias(f"{kind}_before") for kind in kinds],
        F.count(F.lit(1)).alias("n_active"), F.min("date").alias("first"),
        F.min(F.date_diff("day", "date")).cast("double").alias("days_away"))
    days = F.date_diff("day", F.lit(date.fromisoformat(WINDOW_START[:10])))
    per_day = summed.withColumns({kind: F.log1p(F.col(kind) / days) for kind in kinds} | {"active_days": F.col("n_active") / days})
    buyers = daily.where("purchases > 0").select("user_id", F.col("date").alias("day"), F.lit(True).alias("bought"))
    return per_day.join(buyers, ["user_id", "day"], "left").select(
        "user_id", "day", F.coalesce("bought", F.lit(False)).alias("bought"), *FEATURES)


def next_day_buyers(events: DataFrame, day: str = NEXT_DAY) -> DataFrame:
    """``(user_id, likelihood, bought)`` for every shopper seen before ``day``.

    A logistic regression learns from each earlier day who bought, given what was known of the shoppers
    until then; events of ``day`` itself only tell who ``bought``. Shoppers are reduced to a row per
    day first, so an account with very many events weighs no more than any other. Without an earlier day
    to learn from every likelihood is 0.
    """
    last = date.fromisoformat(day)
    daily = events.where(F.col("date") <= F.lit(last)).groupBy("user_id", "date").agg(
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior").isin("cart", "fav")).alias("intents"),
        F.count_if(F.col("behavior") == "buy").alias("purchases"))
    known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(histories(daily, last)).select(
        "user_id", "day", "bought", F.col("bought").cast("double").alias("label"), "features")
    known = materialize(known, "shopper-histories")
    past, today = known.where(F.col("day") < F.lit(last)), known.where(F.col("day") == F.lit(last))
    if past.isEmpty():
        return today.select("user_id", F.lit(0.0).alias("likelihood"), "bought")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(past)
    return model.transform(today).select("user_id", vector_to_array("probability")[1].alias("likelihood"), "bought")


def run_next_day_buyers(spark, root):
    """Each shopper's likelihood of buying on the window's last day. Reads its input from the tables in ``root``."""
    return next_day_buyers(events(spark, root))
