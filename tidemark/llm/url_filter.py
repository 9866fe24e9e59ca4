"""Accepting and rejecting web addresses by host rules, and others by how their characters run.

Rules decide the addresses that they fit. What these addresses look like teaches two character models, one of
accepted and one of rejected addresses. A model gives the likelihood of each character after the up to four before it; where
these were not seen together, fewer count. An address without a rule is judged by the difference of its two
log-likelihoods per character, and a scale fitted on addresses that the models have not learned from turns it into a
probability. All of it is built from Spark's own expressions. Every gram counts: the models are tables, joined to the
places of the addresses, and may grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.stage import materialize

LONGEST = 5  # characters in a gram: one and the four before it
UNIT = 1 << 30
CHARACTERS = 256.0  # so many characters are taken to have been seen once more than they were
PRIOR = 2.0  # how many characters' worth the shorter context counts
START, END = "\x02", "\x03"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BLOCK, ALLOW = "block", "allow"
DEFAULT_RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of an address; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The verdict and text of the longest rule that fits, or null.

    A rule is a host and the start of a path. It fits the host and all hosts below it. Of equally long rules the
    first given counts.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda given: -len(given[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<verdict: string, rule: string>")


def _learn(labelled: DataFrame) -> DataFrame:
    """``(gram, n0, n1)``: how often each gram of 1 to ``LONGEST`` characters ends in accepted and in rejected addresses.

    ``labelled`` has ``(address, rejected, n)``, where ``n`` rows have the address.
    """
    at = F.explode(F.sequence(F.lit(LONGEST), F.length("address")))
    ending = labelled.select("rejected", "n", "address", at.alias("at"))
    grams = F.explode(F.array(*[F.substring("address", F.col("at") - (n - 1), F.lit(n)) for n in range(1, LONGEST + 1)]))
    seen = lambda kind: F.sum(F.when(kind, F.col("n")).otherwise(0)).cast("double")
    return materialize(ending.select("rejected", "n", grams.alias("gram")).groupBy("gram").agg(
        seen(~F.col("rejected")).alias("n0"), seen(F.col("rejected")).alias("n1")), "url-grams")


def _values(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """``(gram, value)``: the difference of the log-likelihoods, in rejected and accepted addresses, of a gram's last character.

    Only what ``grams`` need is worked out, from the shortest contexts to the longest. Values are whole numbers of
    ``1 / UNIT``, so that their sums do not depend on an order.
    """
    context = F.expr("substring(gram, 1, length(gram) - 1)")
    contexts = materialize(counts.groupBy(context.alias("context")).agg(F.sum("n0").alias("m0"), F.sum("n1").alias("m1")), "url-contexts")
    level = None
    for n in range(1, LONGEST + 1):
        needed = grams.select(F.substring("gram", LONGEST - n + 1, n).alias("gram")).distinct()
        known = (needed.join(counts, "gram", "left").withColumn("context", context).join(contexts, "context", "left")
                 .fillna(0.0, ["n0", "n1", "m0", "m1"]))
        if level is None:
            share = lambda i: (F.col(f"n{i}") + 1.0) / (F.col(f"m{i}") + CHARACTERS)
        else:
            below = level.select(F.col("gram").alias("ending"), F.col("p0").alias("q0"), F.col("p1").alias("q1"))
            known = known.withColumn("ending", F.substring("gram", 2, n)).join(below, "ending")
            share = lambda i: (F.col(f"n{i}") + PRIOR * F.col(f"q{i}")) / (F.col(f"m{i}") + PRIOR)
        level = materialize(known.select("gram", share(0).alias("p0"), share(1).alias("p1")), "url-grams")
    return level.select("gram", F.round(F.log(F.col("p1") / F.col("p0")) * UNIT).cast("long").alias("value"))


def _difference(addresses: DataFrame, counts: DataFrame) -> DataFrame:
    """``(address, x)``: log-likelihoods of different addresses among rejected ones less those among accepted ones, per character."""
    at = F.explode(F.sequence(F.lit(LONGEST), F.length("address")))
    places = addresses.select("address", at.alias("at")).select(
        "address", F.substring("address", F.col("at") - (LONGEST - 1), F.lit(LONGEST)).alias("gram"))
    values = materialize(_values(materialize(places.select("gram").distinct(), "url-grams"), counts), "url-values")
    return places.join(values, "gram").groupBy("address").agg((F.sum("value") / UNIT / F.count(F.lit(1))).alias("x"))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = DEFAULT_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``rejection``, the models' probability that the address is rejected.

    A rule's verdict is final. Other addresses are blocked if ``rejection`` is over one half. The models learn from all
    addresses with a rule but a quarter, drawn by a hash, on which the probability is calibrated. Where rules give
    no example of one kind, or nothing is left to calibrate on, ``rejection`` is null and addresses without a rule are
    allowed. Null and empty addresses are judged like others, by the little they have. Columns that are already
    called like the new ones are replaced.
    """
    host, path = split_url(F.col(url))
    # The model reads host and path alone: what follows says how a page was reached.
    address = F.concat(F.lit(START * (LONGEST - 1)), F.col("host"), F.col("path"), F.lit(END))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    parts = pages.withColumns({"host": host, "path": path}).withColumns({"_rule": rule, "_address": address})
    # Pages with one host and path share their rule and their score.
    addresses = materialize(parts.groupBy(F.col("_address").alias("address")).agg(
        F.count(F.lit(1)).alias("n"), F.first("_rule.verdict").alias("verdict")), "url-addresses")
    rejected = (F.col("verdict") == BLOCK).alias("rejected")
    apart = F.pmod(F.xxhash64("address", F.lit("calibration")), F.lit(4)) == 0
    counts = _learn(addresses.where(F.col("verdict").isNotNull() & ~apart).select("address", rejected, "n"))
    scores = materialize(_difference(addresses, counts), "url-scores")
    tested = addresses.where(F.col("verdict").isNotNull() & apart).select("address", rejected, "n").join(scores, "address")
    # For two normal distributions of one width, the log-odds are a line through the middle of their means.
    found = {row["rejected"]: row for row in tested.groupBy("rejected").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * F.col("x") * F.col("x")) / F.sum("n")).alias("square")).collect()}
    if len(found) == 2:
        spread = sum(row["n"] * max(0.0, row["square"] - row["mean"] ** 2) for row in found.values())
        width = spread / sum(row["n"] for row in found.values()) + 1e-6
        low, high = found[False]["mean"], found[True]["mean"]
        rejection = 1 / (1 + F.exp(-max(0.0, high - low) / width * (F.col("x") - (low + high) / 2)))
    else:
        rejection = F.lit(None).cast("double")
    scored = parts.join(scores.select(F.col("address").alias("_address"), rejection.alias("_rejection")), "_address")
    judged = scored.select(*parts.columns, "_rejection").withColumn("rejection", F.col("_rejection"))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("rejection") > 0.5, BLOCK).otherwise(ALLOW))
    return judged.withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_rule", "_address", "_rejection")


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Judge the address of every page, and write the verdicts once for all that read them."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return materialize(judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "rejection"), "url-verdicts")
