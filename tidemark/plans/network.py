"""Airports ranked by the seat capacity that flows through them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.broadcast import with_scalars
from tidemark.plans.common import materialize
from tidemark.sources.tables import read_table

FOLLOWED = 0.85  # share of a score that is passed on along the legs
STEPS = 14  # in a round; enough for the scores to improve in every round, whatever the legs


def flight_legs(seats: DataFrame) -> DataFrame:
    """``(origin, target, seats)``: seats offered between neighbouring stops, in flying order.

    Exact repeated rows count once. Rows without seats, empty stop codes and legs from a stop to itself
    are left out.
    """
    stops = F.filter(F.split("route", "-"), lambda code: code != "")
    offered = seats.distinct().where("max_seats > 0").select(stops.alias("stops"), "max_seats")
    neighbours = F.arrays_zip(F.col("stops").alias("origin"), F.slice("stops", 2, F.size("stops")).alias("target"))
    legs = offered.where(F.size("stops") > 1).select("max_seats", F.inline(neighbours))
    return legs.where("origin != target").groupBy("origin", "target").agg(F.sum("max_seats").alias("seats"))


def hub_airports(seats: DataFrame, precision: float = 1e-4) -> DataFrame:
    """``(airport, score)``: the importance of each airport; scores add up to 1.

    An airport passes ``FOLLOWED`` of its score on along its outgoing legs, in proportion to their seats.
    What is not passed on, or comes from airports that no leg leaves, is spread evenly. The
    latter only scales all scores alike, so it is left out until the end.

    A step adds the last change to the scores and follows it along the legs. After some steps the
    change shrinks by ``FOLLOWED`` squared every two steps, where most seats go there and back, so the
    rest is added at once. Whether or not that fits, what is still missing is at most the sum of
    the changes divided by ``1 - FOLLOWED``; rounds end when this is within ``precision`` of every score.
    """
    legs = materialize(flight_legs(seats), "legs")
    leaving = legs.groupBy("origin").agg(F.sum("seats").alias("leaving"))
    airports = legs.select(F.explode(F.array("origin", "target")).alias("airport")).distinct()
    # Each airport is also linked to itself, by which it keeps its own numbers.
    shares = legs.join(leaving, "origin").select(
        "origin", "target", (F.lit(FOLLOWED) * F.col("seats") / F.col("leaving")).alias("share"), F.lit(0.0).alias("own"))
    itself = airports.select(F.col("airport").alias("origin"), F.col("airport").alias("target"), F.lit(0.0), F.lit(1.0))
    shares = materialize(shares.union(itself), "leg-shares")

    def follow(scores: DataFrame, column: str, into: str, **kept: Column) -> DataFrame:
        """Columns ``kept``, and as ``into`` what ``column`` of other airports passes on to each airport."""
        linked = scores.join(shares, F.col("airport") == F.col("origin"))
        values = {name: value * F.col("own") for name, value in kept.items()} | {into: F.col(column) * F.col("share")}
        return linked.groupBy(F.col("target").alias("airport")).agg(*[F.sum(value).alias(name) for name, value in values.items()])

    score, change = F.col("score"), F.col("change")
    scores = airports.select("airport", F.lit(0.0).alias("score"), F.lit(1.0).alias("change"))
    missing = math.inf
    while missing > precision / 2:  # no score is below 1 yet
        for _ in range(STEPS):
            scores = follow(scores, "change", "change", score=score + change)
        scores = follow(scores, "change", "next", score=score, change=change)
        rest = (change + F.col("next")) / (1 - FOLLOWED**2)
        scores = follow(scores, "next", "later", score=score + rest, change=change)
        scores = scores.select("airport", "score", (change - (change - F.col("later")) / (1 - FOLLOWED**2)).alias("change"))
        scores = materialize(scores, "airport-scores")
        missing = (scores.agg(F.sum(F.abs("change"))).first()[0] or 0.0) / (1 - FOLLOWED)
    return with_scalars(scores, scores.agg(F.sum("score").alias("total"))).select("airport", (score / F.col("total")).alias("score"))


def run_hub_airports(spark, root):
    """Airports by how much of the seat capacity flows through them. Reads its input from the tables in ``root``."""
    return hub_airports(read_table(spark, root, "flight_seats"))
