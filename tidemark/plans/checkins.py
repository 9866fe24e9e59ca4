"""Check-in analysis: the share of each user's check-ins made at each location, the
location-ordered text report, and users with similar sets of visited locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import decimal_text, round_half_even
from tidemark.operators.ordering import number_rows
from tidemark.operators.setjoin import jaccard_pairs
from tidemark.sources.parsers import parse_checkin_lines, parse_timed_checkins
from tidemark.sources.sinks import write_numbered_lines
from tidemark.sources.tables import read_lines, read_table


def location_counts(checkins: DataFrame) -> DataFrame:
    """``(user_id, loc_id, n)`` check-ins per user and location."""
    return checkins.groupBy("user_id", "loc_id").agg(F.count(F.lit(1)).alias("n"))


def checkin_probability(checkins: DataFrame) -> DataFrame:
    """``(loc_id, user_id, probability)`` = the user's check-ins at the location over all
    the user's check-ins, full precision; sums to 1 per user.

    The user totals are a separate, partially aggregated group-by joined back on the
    user, so a user with very many check-ins is split by adaptive skew handling rather
    than sorted in one window partition.
    """
    counts = location_counts(checkins)
    return probability_from_counts(counts)


def probability_from_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("user_id").agg(F.sum("n").alias("total"))
    return counts.join(totals, "user_id").select(
        "loc_id", "user_id", (F.col("n").cast("double") / F.col("total").cast("double")).alias("probability")
    )


def checkin_report(probabilities: DataFrame, digits: int = 4) -> DataFrame:
    """``(line_no, line)`` with ``line = "LOC"<TAB>"USER,P"``, ordered by location, probability
    descending and user; P rounded to ``digits`` places, printed without trailing zeros."""
    p = decimal_text(F.col("probability"), digits)
    line = F.concat(F.lit('"'), F.col("loc_id"), F.lit('"\t"'), F.col("user_id"), F.lit(","), p, F.lit('"'))
    staged = probabilities.select("loc_id", "user_id", "probability", line.alias("line"))
    return number_rows(staged, [F.col("loc_id"), F.col("probability").desc(), F.col("user_id")]).select(
        "line_no", "line"
    )


def similar_checkin_users(checkins: DataFrame, tau: float = 0.5) -> DataFrame:
    """``(user_a, user_b, similarity)``: users whose sets of visited locations have
    Jaccard >= tau, ``user_a < user_b``; similarity rounded to six places."""
    members = checkins.select("user_id", "loc_id")
    pairs = jaccard_pairs(members, None, tau, key="user_id", element="loc_id")
    return pairs.select(
        F.col("key_a").alias("user_a"),
        F.col("key_b").alias("user_b"),
        round_half_even(F.col("similarity"), 6).alias("similarity"),
    )


def checkin_moves(checkins: DataFrame) -> DataFrame:
    """``(from_loc, to_loc, moves, users)``: how often users went from one location straight to another.

    A user's check-ins are ordered by time, then location. They are first followed within each
    hour, and then from hour to hour through the last and first check-in of each, so not even
    a user with a large share of all check-ins is sorted in one task.
    """
    place = F.struct("time", "loc_id")
    timed = checkins.select("user_id", F.date_trunc("hour", "time").alias("hour"), place.alias("place"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("place")
    within = timed.select("user_id", F.lag("place.loc_id").over(in_hour).alias("from_loc"), F.col("place.loc_id").alias("to_loc"))
    hours = timed.groupBy("user_id", "hour").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    between = hours.select("user_id", F.lag("last.loc_id").over(by_hour).alias("from_loc"), F.col("first.loc_id").alias("to_loc"))
    moves = within.unionByName(between).where("from_loc != to_loc")
    per_user = moves.groupBy("from_loc", "to_loc", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_loc", "to_loc").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("users"))


def checkin_probability_report(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """End-to-end job: check-in text lines in, the location-ordered report out.

    Malformed lines are skipped. Returns the written ``(line_no, line)`` rows.
    """
    checkins = parse_checkin_lines(read_lines(spark, input_path))
    report = checkin_report(checkin_probability(checkins))
    write_numbered_lines(report, output_path)
    return report


# ---- whole jobs over a folder of tables -------------------------------------------------


def _checkins(spark: SparkSession, root: str) -> DataFrame:
    return parse_checkin_lines(read_table(spark, root, "checkin_lines"))


def run_parse_checkin_lines(spark: SparkSession, root: str) -> DataFrame:
    """Check-in lines parsed into (user_id, loc_id), malformed lines skipped. Reads its input from
    the tables in ``root``.
    """
    return _checkins(spark, root)


def run_checkin_probability(spark: SparkSession, root: str) -> DataFrame:
    """``(loc_id, user_id, probability)`` = the user's check-ins at the location over all the
    user's check-ins, full precision; sums to 1 per user. Reads its input from the tables in
    ``root``.
    """
    return checkin_probability(_checkins(spark, root))


def run_similar_checkin_users(spark: SparkSession, root: str, tau: float = 0.5) -> DataFrame:
    """``(user_a, user_b, similarity)``: users whose sets of visited locations have Jaccard >= tau,
    ``user_a < user_b``; similarity rounded to six places. Reads its input from the tables in
    ``root``.
    """
    return similar_checkin_users(_checkins(spark, root), tau)


def run_checkin_moves(spark: SparkSession, root: str) -> DataFrame:
    """How often users went from one location straight to another. Reads its input from the tables
    in ``root``.
    """
    return checkin_moves(parse_timed_checkins(read_table(spark, root, "checkin_lines")))


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

_CHECKINS_SQL = r"""
WITH f AS (
  SELECT string_split(lower(line), ',') AS parts FROM checkin_lines
), c AS (
  SELECT regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS user_id,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS loc_id
  FROM f WHERE len(parts) >= 2
), checkins AS (
  SELECT user_id, loc_id FROM c WHERE user_id <> '' AND loc_id <> ''
)"""

PARSE_CHECKIN_LINES_SQL = _CHECKINS_SQL + "\nSELECT user_id, loc_id FROM checkins"

CHECKIN_PROBABILITY_SQL = _CHECKINS_SQL + """,
n AS (SELECT user_id, loc_id, count(*) AS n FROM checkins GROUP BY ALL)
SELECT loc_id, user_id, n / sum(n) OVER (PARTITION BY user_id) AS probability FROM n"""

SIMILAR_CHECKIN_USERS_SQL = _CHECKINS_SQL + """,
sets AS (SELECT DISTINCT user_id, loc_id FROM checkins),
sizes AS (SELECT user_id, count(*) AS n FROM sets GROUP BY user_id),
shared AS (
  SELECT a.user_id AS ua, b.user_id AS ub, count(*) AS i
  FROM sets a JOIN sets b ON a.loc_id = b.loc_id AND a.user_id < b.user_id GROUP BY ALL
)
SELECT ua AS user_a, ub AS user_b, round_even(i / (sa.n + sb.n - i) * 1e6, 0) / 1e6 AS similarity
FROM shared JOIN sizes sa ON sa.user_id = ua JOIN sizes sb ON sb.user_id = ub
WHERE i * 2 >= sa.n + sb.n - i"""


CHECKIN_MOVES_SQL = r"""
WITH f AS (
  SELECT list_transform(string_split(lower(line), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS parts
  FROM checkin_lines
), c AS (
  SELECT parts[1] AS user_id, parts[2] AS loc_id, try_cast(upper(parts[3]) AS TIMESTAMP) AS time
  FROM f WHERE parts[1] <> '' AND parts[2] <> ''
    AND regexp_full_match(parts[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}t[0-9]{2}:[0-9]{2}:[0-9]{2}z')
), m AS (
  SELECT user_id, lag(loc_id) OVER (PARTITION BY user_id ORDER BY time, loc_id) AS from_loc, loc_id AS to_loc
  FROM c WHERE time IS NOT NULL
)
SELECT from_loc, to_loc, count(*)::BIGINT AS moves, count(DISTINCT user_id)::BIGINT AS users
FROM m WHERE from_loc <> to_loc GROUP BY ALL"""
