"""How shoppers move through the shop: visits, returning on later days, and categories bought together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.broadcast import with_scalars
from tidemark.plans.behavior import WINDOW_END, WINDOW_START, events, purchases
from tidemark.plans.common import materialize

VISIT_GAP_MINUTES = 30  # a longer pause starts a new visit
SLICE_MINUTES = 15  # divides an hour and is below the gap, so a slice of one user's time is never cut
STAGES = ["PageView", "CartAndFav", "Bought"]


def visit_stages(events: DataFrame) -> DataFrame:
    """``(user_id, started, stage)``: how far each visit got, in order.

    Stage 1 is a page view, 2 a cart or favourite after it, 3 a purchase after that, each strictly
    later than the one before; 0 is none of them. A visit is a longest run of one user's events
    with at most ``VISIT_GAP_MINUTES`` between neighbours.

    A very active user is not sorted in one task. Each quarter of an hour is first reduced to the
    stage it leads to from every stage that it may be entered at; a user's quarters, few in
    number, are then put in order and followed. First and last times of each kind of event, combined
    before the shuffle, tell this for nearly every quarter. Only where carts or favourites lie both
    before the first view and after the last purchase, those in between are looked up.
    """
    time = F.col("event_time")
    is_view, is_intent, is_buy = F.col("behavior") == "pv", F.col("behavior").isin("cart", "fav"), F.col("behavior") == "buy"
    quarter = ["user_id", "day", "slice"]
    sliced = events.select(
        "user_id", "event_time", "behavior", F.to_date(time).alias("day"),
        (F.hour(time) * (60 // SLICE_MINUTES) + F.floor(F.minute(time) / SLICE_MINUTES)).alias("slice"))
    quarters = materialize(sliced.groupBy(*quarter).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.min(F.when(is_view, time)).alias("view"),
        F.min(F.when(is_intent, time)).alias("intent"), F.max(F.when(is_intent, time)).alias("last_intent"),
        F.max(F.when(is_buy, time)).alias("buy")), "visit-quarters")
    holds = lambda condition: F.coalesce(condition, F.lit(False))
    view, intent, last_intent, buy = (F.col(name) for name in ("view", "intent", "last_intent", "buy"))
    unclear = holds((intent <= view) & (view < buy) & (buy <= last_intent))
    between = (sliced.where(is_intent).join(quarters.where(unclear).select(*quarter, "view", "buy"), quarter)
               .where((time > view) & (time < buy)).select(*quarter).distinct().withColumn("found", F.lit(True)))
    # In all other quarters the first or the last cart or favourite lies between view and purchase, or none does.
    clear = quarters.where(~unclear).withColumn("found", holds(((intent > view) & (intent < buy)) | ((last_intent > view) & (last_intent < buy))))
    steps = clear.unionByName(quarters.where(unclear).join(between, quarter, "left")).select(
        "user_id", "first", "last",
        F.when(holds(F.col("found")), 3).when(last_intent > view, 2).when(view.isNotNull(), 1).otherwise(0).alias("from_0"),
        F.when(buy > intent, 3).when(intent.isNotNull(), 2).otherwise(1).alias("from_1"),
        F.when(buy.isNotNull(), 3).otherwise(2).alias("from_2"))
    in_order = Window.partitionBy("user_id").orderBy("first")
    pause = F.expr(f"INTERVAL {VISIT_GAP_MINUTES} MINUTES")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + pause, F.lit(True))
    numbered = steps.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(in_order))
    follow = lambda stage, step: F.when(stage == 0, step["from_0"]).when(stage == 1, step["from_1"]).when(
        stage == 2, step["from_2"]).otherwise(stage)
    return (numbered.groupBy("user_id", "visit")
            .agg(F.array_sort(F.collect_list(F.struct("first", "from_0", "from_1", "from_2"))).alias("steps"))
            .select("user_id", F.col("steps")[0]["first"].alias("started"), F.aggregate("steps", F.lit(0), follow).alias("stage")))


def visit_funnel(events: DataFrame) -> DataFrame:
    """``(position, stage, visits, pct_of_first)``: visits that got at least as far as each of the three stages."""
    reached = visit_stages(events).agg(*[F.count_if(F.col("stage") >= i).alias(f"v{i}") for i in (1, 2, 3)])
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("stage"), F.col(f"v{i}").alias("visits"))
                     for i, name in enumerate(STAGES, 1)])
    return reached.select("v1", F.inline(rows)).select(
        "position", "stage", "visits", F.try_divide(F.lit(100.0) * F.col("visits"), F.col("v1")).alias("pct_of_first"))


def shopper_retention(events: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """``(first_date, days_later, shoppers, share)``: who comes back, by the day on which they were first seen.

    Each user's days are one number with a bit per day, put together before the shuffle. Users with
    equal days are then counted once. ``start`` and ``end`` are midnights at most 62 days apart;
    ``events`` lie between them.
    """
    first_day = date.fromisoformat(start[:10])
    n_days = (date.fromisoformat(end[:10]) - first_day).days
    if not 0 < n_days <= 62:
        raise ValueError("the window must have between 1 and 62 days")
    day = F.date_diff("date", F.lit(first_day))
    users = events.groupBy("user_id").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), day)).alias("days"))
    alike = users.groupBy("days").agg(F.count(F.lit(1)).alias("n"))
    seen = lambda i: F.getbit("days", i) == 1
    all_days = F.sequence(F.lit(0), F.lit(n_days - 1))
    first = alike.withColumn("first", F.filter(all_days, seen)[0])
    later = first.select("first", "n", "days", F.explode(F.sequence("first", F.lit(n_days - 1))).alias("day"))
    counted = later.groupBy("first", (F.col("day") - F.col("first")).cast("long").alias("days_later")).agg(
        F.coalesce(F.sum(F.when(seen(F.col("day")), F.col("n"))), F.lit(0)).alias("shoppers"), F.sum("n").alias("all"))
    return counted.select(F.date_add(F.lit(first_day), F.col("first")).alias("first_date"), "days_later", "shoppers",
                          (F.col("shoppers") / F.col("all")).alias("share"))


def categories_bought_together(events: DataFrame, basket_part: int = 500) -> DataFrame:
    """``(category_a, category_b, buyers, a_to_b, b_to_a, lift)`` for every two categories that a buyer has both bought from.

    ``buyers`` is their number, ``a_to_b`` the share of them among the buyers of the first category, and
    ``lift`` how many times more they are than if the two were bought independently. Only pairs that
    are asked for are formed. A basket of more than ``basket_part`` categories is paired in parts,
    so that one buyer's pairs are spread over tasks.
    """
    baskets = materialize(purchases(events).select("user_id", "category_id").distinct(), "baskets")
    sizes = baskets.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / basket_part).cast("int").alias("parts"))
    divided = baskets.join(sizes, "user_id")
    left = divided.select("user_id", F.col("category_id").alias("category_a"),
                          F.pmod(F.xxhash64("category_id"), "parts").cast("int").alias("part"))
    right = divided.select("user_id", F.col("category_id").alias("category_b"),
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (left.join(right, ["user_id", "part"]).where("category_a < category_b")
             .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("buyers")))
    holding = baskets.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("category_id").alias(f"category_{side}"), F.col("n").alias(f"n_{side}")),
                           f"category_{side}")
    counted = with_scalars(pairs, baskets.agg(F.count_distinct("user_id").alias("baskets")))
    both = F.col("buyers")
    return counted.select(
        "category_a", "category_b", "buyers", (both / F.col("n_a")).alias("a_to_b"), (both / F.col("n_b")).alias("b_to_a"),
        (both.cast("double") * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


# ---- whole jobs over a folder of tables -------------------------------------------------------


def run_visit_funnel(spark, root):
    """How far visits get: a view, then a cart or favourite, then a purchase. Reads its input from the tables in ``root``."""
    return visit_funnel(events(spark, root))


def run_shopper_retention(spark, root):
    """Who comes back on each later day, by first day. Reads its input from the tables in ``root``."""
    return shopper_retention(events(spark, root))


def run_categories_bought_together(spark, root):
    """Pairs of categories that the same shoppers buy from. Reads its input from the tables in ``root``."""
    return categories_bought_together(events(spark, root))


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

_EVENTS_SQL = """
WITH ev AS (
  SELECT *, CAST(event_time AS DATE) AS date FROM shop_events
  WHERE event_time >= TIMESTAMP '2017-11-25 00:00:00' AND event_time < TIMESTAMP '2017-12-04 00:00:00'
)"""

VISIT_FUNNEL_SQL = _EVENTS_SQL + """,
marked AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS begins
           FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
views AS (SELECT user_id, visit, min(event_time) AS t FROM numbered WHERE behavior = 'pv' GROUP BY ALL),
intents AS (SELECT user_id, visit, min(event_time) AS t FROM numbered JOIN views USING (user_id, visit)
            WHERE behavior IN ('cart', 'fav') AND event_time > t GROUP BY ALL),
buys AS (SELECT DISTINCT user_id, visit FROM numbered JOIN intents USING (user_id, visit) WHERE behavior = 'buy' AND event_time > t),
n AS (SELECT (SELECT count(*) FROM views) AS v1, (SELECT count(*) FROM intents) AS v2, (SELECT count(*) FROM buys) AS v3)
SELECT position, stage, visits, CASE WHEN v1 > 0 THEN 100.0::DOUBLE * visits / v1 END AS pct_of_first
FROM (SELECT 1 AS position, 'PageView' AS stage, v1 AS visits, v1 FROM n
      UNION ALL SELECT 2, 'CartAndFav', v2, v1 FROM n
      UNION ALL SELECT 3, 'Bought', v3, v1 FROM n)"""

SHOPPER_RETENTION_SQL = _EVENTS_SQL + """,
seen AS (SELECT DISTINCT user_id, date FROM ev),
firsts AS (SELECT user_id, min(date) AS first_date FROM seen GROUP BY user_id),
sizes AS (SELECT first_date, count(*) AS n FROM firsts GROUP BY first_date),
grid AS (SELECT first_date, n, unnest(range(0, DATE '2017-12-04' - first_date)) AS days_later FROM sizes),
back AS (SELECT first_date, date - first_date AS days_later, count(*) AS shoppers FROM seen JOIN firsts USING (user_id) GROUP BY ALL)
SELECT first_date, days_later::BIGINT AS days_later, coalesce(shoppers, 0)::BIGINT AS shoppers,
       coalesce(shoppers, 0)::DOUBLE / n AS share
FROM grid LEFT JOIN back USING (first_date, days_later)"""

CATEGORIES_BOUGHT_TOGETHER_SQL = _EVENTS_SQL + """,
b AS (SELECT DISTINCT user_id, category_id FROM ev WHERE behavior = 'buy'),
c AS (SELECT category_id, count(*) AS n FROM b GROUP BY category_id),
p AS (SELECT x.category_id AS category_a, y.category_id AS category_b, count(*) AS buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.category_id < y.category_id GROUP BY ALL)
SELECT category_a, category_b, buyers, buyers::DOUBLE / ca.n AS a_to_b, buyers::DOUBLE / cb.n AS b_to_a,
       buyers::DOUBLE * (SELECT count(DISTINCT user_id) FROM b) / (ca.n::DOUBLE * cb.n) AS lift
FROM p JOIN c ca ON ca.category_id = category_a JOIN c cb ON cb.category_id = category_b"""
