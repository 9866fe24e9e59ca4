"""Forecasting each home port's monthly passengers by seasonal smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.months import month_from_label
from tidemark.operators.broadcast import with_scalars
from tidemark.sources.tables import read_table

YEARS_TESTED = 5
# How far a month moves the level, and its calendar month's difference from the level.
LEVEL_SHARE = 0.05
SEASON_SHARE = 0.05


def _smoothed(history: Column) -> Column:
    """The level and the twelve seasonal differences after the months of ``history``, an array from the first month on.

    The first year sets the level. Every later month then moves the level and its own difference a little.
    """
    first_year = F.slice(history, 1, 12)
    level = F.aggregate(first_year, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.size(first_year), F.lit(1))
    start = F.struct(F.lit(0).alias("place"), level.alias("level"), F.array_repeat(F.lit(0.0), 12).alias("season"))

    def follow(state: Column, passengers: Column) -> Column:
        place = state["place"] % 12
        usual = F.element_at(state["season"], place + 1)
        level = state["level"] + F.lit(LEVEL_SHARE) * (passengers - usual - state["level"])
        season = F.transform(state["season"], lambda s, i: F.when(
            i == place, s + F.lit(SEASON_SHARE) * (passengers - level - s)).otherwise(s))
        return F.struct((state["place"] + 1).alias("place"), level.alias("level"), season.alias("season"))

    # After the first year the places start again at the first calendar month.
    return F.aggregate(F.slice(history, 13, F.greatest(F.size(history), F.lit(1))), start, follow)


def port_passenger_forecast(traffic: DataFrame) -> DataFrame:
    """``(home_port, month, passengers, expected)`` for the last five years of the table and the year after it.

    Each of these six runs of twelve months is forecast from the months before it alone, so the five past
    ones show how good the forecasts are. A month without rows had no passengers; ``passengers`` is
    null in the year to come. Exact repeated rows count once, and rows without a readable month not at
    all. A port's history is one array with a number per calendar month.
    """
    rows = traffic.distinct().withColumn("month", month_from_label(F.col("month_label"))).where("month is not null")
    monthly = rows.groupBy("home_port", "month").agg(F.coalesce(F.sum("passengers_total"), F.lit(0)).alias("passengers"))
    span = traffic.select(month_from_label(F.col("month_label")).alias("month")).agg(
        F.min("month").alias("first"), F.max("month").alias("last"))
    place = lambda month: F.months_between(month, F.col("first")).cast("int")
    ports = (with_scalars(monthly, span).groupBy("home_port", "first", place(F.col("last")).alias("n"))
             .agg(F.map_from_entries(F.collect_list(F.struct(place(F.col("month")), "passengers"))).alias("known"))
             .withColumn("n", F.col("n") + 1)
             .withColumn("history", F.transform(F.sequence(F.lit(0), F.col("n") - 1),
                                                lambda i: F.coalesce(F.col("known")[i], F.lit(0)))))
    begins = F.explode(F.sequence(F.col("n") - 12 * YEARS_TESTED, F.col("n"), F.lit(12)))
    runs = ports.select("home_port", "first", "n", "history", begins.alias("begin"))
    before = F.transform(F.slice("history", 1, F.greatest("begin", F.lit(0))), lambda x: x.cast("double"))
    learned = runs.select("home_port", "first", "n", "history", "begin", _smoothed(before).alias("state"))
    months = learned.select("*", F.explode(F.sequence("begin", F.col("begin") + 11)).alias("at"))
    usual = F.element_at(F.col("state")["season"], F.pmod("at", F.lit(12)) + 1)
    passengers = F.when(F.col("at") < F.col("n"), F.coalesce(F.get("history", F.col("at")), F.lit(0)))
    return months.select("home_port", F.add_months("first", F.col("at")).alias("month"), passengers.cast("long").alias("passengers"),
                         F.greatest(F.lit(0.0), F.col("state")["level"] + usual).alias("expected"))


def run_port_passenger_forecast(spark, root):
    """Monthly passengers of each home port for five past years and the coming one. Reads its input from the
    tables in ``root``.
    """
    return port_passenger_forecast(read_table(spark, root, "city_pair_traffic"))
