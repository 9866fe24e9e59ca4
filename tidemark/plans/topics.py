"""Topics of the headlines, and how much of each year's news they take up.

Headlines are too short to mix several topics, so topics are found from which terms occur together. Two terms are
associated if they share headlines more often than chance explains. A term is the more central, the
more associates it has and the closer these are. Each term follows its closest associate that is more
central than itself; terms that end at the same one form a topic, which is named after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import log_likelihood_ratio, round_half_even
from tidemark.functions.text import distinct_terms
from tidemark.operators.broadcast import with_scalars
from tidemark.operators.components import connected_components
from tidemark.operators.topk import top_k_per_group
from tidemark.plans.common import materialize
from tidemark.plans.terms import PHRASE_SCORE
from tidemark.sources.parsers import parse_headline_lines, read_stop_words
from tidemark.sources.tables import read_table

# Terms further apart than this do not count as occurring together, so long texts give no more pairs per word.
REACH = 20


def associated_terms(texts: DataFrame, stop_terms: DataFrame, least_shared: int, least_score: float) -> DataFrame:
    """``(term, other, closeness)``, both ways round, for terms that share texts more often than chance explains.

    ``texts`` has a column ``terms``: the distinct terms of one text. ``closeness`` is the logarithm of how
    many times more often than expected the two occur together.
    """
    counts = (texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("n"))
              .join(stop_terms.select("term"), "term", "left_anti"))
    later = F.explode(F.slice("terms", F.col("at") + 2, REACH)).alias("later")
    pairs = (texts.select("terms", F.posexplode("terms").alias("at", "term")).select("term", later)
             .groupBy(F.least("term", "later").alias("term"), F.greatest("term", "later").alias("other"))
             .agg(F.count(F.lit(1)).cast("double").alias("shared")).where(F.col("shared") >= least_shared))
    rated = with_scalars(pairs.join(counts, "term").join(counts.select(F.col("term").alias("other"), F.col("n").alias("n_other")), "other"),
                         texts.agg(F.count(F.lit(1)).cast("double").alias("total")))
    times = F.col("shared") * F.col("total") / (F.col("n") * F.col("n_other"))
    score = log_likelihood_ratio(F.col("shared"), F.col("n"), F.col("n_other"), F.col("total"))
    close = rated.where((times > 1) & (score >= least_score)).select("term", "other", F.log(times).alias("closeness"))
    return close.union(close.select("other", "term", "closeness"))


def topic_terms(associated: DataFrame, least_terms: int) -> DataFrame:
    """``(term, topic, centrality)`` for the terms of every topic with at least ``least_terms`` terms."""
    associated = materialize(associated, "associated-terms")
    central = associated.groupBy("term").agg(round_half_even(F.sum("closeness"), 6).alias("centrality"))
    central = materialize(central, "central-terms")
    others = central.select(F.col("term").alias("other"), F.col("centrality").alias("other_centrality"))
    upwards = (F.col("other_centrality") > F.col("centrality")) | (
        (F.col("other_centrality") == F.col("centrality")) & (F.col("other") > F.col("term")))
    followed = (associated.join(central, "term").join(others, "other").where(upwards)
                .groupBy("term").agg(F.max(F.struct("closeness", "other"))["other"].alias("followed")))
    groups = connected_components(followed, "term", "followed", "topics")
    members = materialize(groups.join(central, F.col("node") == F.col("term")).select("term", "component", "centrality"), "topic-terms")
    topics = (members.groupBy("component").agg(F.max(F.struct("centrality", "term"))["term"].alias("topic"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= least_terms))
    return members.join(topics, "component").select("term", "topic", "centrality")


def headline_topics(headlines: DataFrame, stop_terms: DataFrame, least_shared: int = 3, least_score: float = PHRASE_SCORE,
                    least_terms: int = 3, n_words: int = 10) -> DataFrame:
    """``(topic, words, year, headlines, share)``: the headlines about each topic per year, and their share of the year's.

    ``words`` are the topic's ``n_words`` most central terms. A headline is about the topic that most of its terms
    belong to; of equals, about that of its most central term. Headlines without such a term are about none,
    but count in the year's total. Topics are learned from different texts only, so that a text
    printed many times does not tie its terms together.
    """
    read = headlines.select("year", distinct_terms(F.col("text")).alias("terms")).withColumn("headline", F.monotonically_increasing_id())
    read = materialize(read, "headlines")
    texts = read.select("terms").distinct()
    learned = materialize(topic_terms(associated_terms(texts, stop_terms, least_shared, least_score), least_terms), "topics")
    order = [F.col("centrality").desc(), F.col("term").asc()]
    words = (top_k_per_group(learned, ["topic"], order, n_words).groupBy("topic")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "term")))["term"].alias("words")))
    fit = F.struct(F.col("n").alias("n"), F.col("best").alias("best"), F.col("topic").alias("topic"))
    about = (read.select("year", "headline", F.explode("terms").alias("term")).join(learned, "term")
             .groupBy("year", "headline", "topic").agg(F.count(F.lit(1)).alias("n"), F.max("centrality").alias("best"))
             .groupBy("year", "headline").agg(F.max(fit)["topic"].alias("topic"))
             .groupBy("year", "topic").agg(F.count(F.lit(1)).alias("headlines")))
    years = read.groupBy("year").agg(F.count(F.lit(1)).alias("total"))
    return about.join(years, "year").join(words, "topic").select(
        "topic", "words", "year", "headlines", round_half_even(F.col("headlines") / F.col("total"), 6).alias("share"))


def run_headline_topics(spark: SparkSession, root: str) -> DataFrame:
    """The topics of the headlines and their share from year to year. Reads its input from the tables in ``root``."""
    return headline_topics(parse_headline_lines(read_table(spark, root, "headline_lines")),
                           read_stop_words(read_table(spark, root, "stop_words")))
