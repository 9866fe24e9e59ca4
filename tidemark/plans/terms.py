"""Headline term weighting: terms per headline, per-year counts, inverse year frequency,
TF-IDF weights, top terms per year, word extraction and near-duplicate headlines.

A headline is ``yyyyMMdd,text``; its terms are the distinct white-space pieces of the
text, case and punctuation kept, less exact stop-word matches. The weighting unit is
a year: ``tf`` counts the year's headlines containing a term, and
``idf = log10(N / years containing the term)`` where N counts years with any term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import decimal_text, log_likelihood_ratio, round_half_even
from tidemark.functions.sketches import approx_distinct
from tidemark.functions.text import distinct_terms, split_whitespace, words
from tidemark.operators.broadcast import with_scalars
from tidemark.operators.ordering import number_rows
from tidemark.operators.setjoin import array_pairs
from tidemark.operators.topk import top_k_per_group
from tidemark.plans.common import materialize
from tidemark.sources.parsers import parse_headline_lines, read_stop_words
from tidemark.sources.sinks import write_numbered_lines
from tidemark.sources.tables import read_lines, read_table

# Sketch size (log2 of buckets) for the year-count estimate in the approximate variant.
APPROX_YEARS_LG_K = 12

# A log-likelihood ratio that chance exceeds once in a thousand times.
PHRASE_SCORE = 10.83


def document_terms(headlines: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``(year, term)`` for every distinct non-stop-word term of every headline."""
    terms = headlines.select("year", F.explode(distinct_terms(F.col("text"))).alias("term"))
    return terms.join(stop_terms.select("term"), "term", "left_anti").select("year", "term")


def term_frequency(terms: DataFrame) -> DataFrame:
    """``(year, term, tf)``: headlines of the year containing the term."""
    return terms.groupBy("year", "term").agg(F.count(F.lit(1)).alias("tf"))


def _year_count(tf: DataFrame) -> DataFrame:
    return tf.agg(F.count_distinct("year").alias("n_years"))


def inverse_period_frequency(tf: DataFrame) -> DataFrame:
    """``(term, years, idf)`` with ``idf = log10(N / years)``, unsmoothed."""
    per_term = tf.groupBy("term").agg(F.count(F.lit(1)).alias("years"))
    return with_scalars(per_term, _year_count(tf)).select(
        "term", "years", F.log10(F.col("n_years") / F.col("years")).alias("idf")
    )


def inverse_period_frequency_approx(terms: DataFrame, lg_config_k: int = APPROX_YEARS_LG_K) -> DataFrame:
    """Like ``inverse_period_frequency`` with the years per term estimated by a sketch.

    The per-term sketches are merged map-side, so the raw term rows are shuffled once
    as compact sketches instead of being grouped twice; N stays exact.
    """
    per_term = terms.groupBy("term").agg(approx_distinct("year", lg_config_k).alias("years"))
    n_years = terms.agg(F.count_distinct("year").alias("n_years"))
    return with_scalars(per_term, n_years).select(
        "term", F.col("years").cast("long").alias("years"), F.log10(F.col("n_years") / F.col("years")).alias("idf")
    )


def raw_weights(tf: DataFrame) -> DataFrame:
    """``(year, term, tf, weight)`` with the weight unrounded.

    The years per term come from a window over the term: a term has at most one row
    per year, so each window partition is small, and no separate aggregate is joined.
    """
    years = F.count(F.lit(1)).over(Window.partitionBy("term"))
    with_years = tf.withColumn("years", years)
    return with_scalars(with_years, _year_count(tf)).select(
        "year", "term", "tf", (F.col("tf") * F.log10(F.col("n_years") / F.col("years"))).alias("weight")
    )


def term_weights(tf: DataFrame) -> DataFrame:
    """``(year, term, weight)``: tf x idf rounded to six places, half to even."""
    return raw_weights(tf).select("year", "term", round_half_even(F.col("weight"), 6).alias("weight"))


def top_terms(weights: DataFrame, k: int = 3) -> DataFrame:
    """``(year, rank, term, weight)``: the k heaviest terms per year by unrounded weight,
    ties by term in code-point order; the weight is rounded after ranking."""
    ranked = top_k_per_group(weights, ["year"], [F.col("weight").desc(), F.col("term").asc()], k)
    return ranked.select("year", "rank", "term", round_half_even(F.col("weight"), 6).alias("weight"))


def top_terms_approx(terms: DataFrame, tf: DataFrame, k: int = 3, lg_config_k: int = APPROX_YEARS_LG_K) -> DataFrame:
    """Top k terms per year with the years per term estimated."""
    idf = inverse_period_frequency_approx(terms, lg_config_k).select("term", "idf")
    weights = tf.join(idf, "term").select("year", "term", (F.col("tf") * F.col("idf")).alias("weight"))
    return top_terms(weights, k)


def term_trend(tf: DataFrame) -> DataFrame:
    """``(year, term, tf, prev_tf, change)``: each term's headline count in a year against
    the calendar year before (0 when it was absent then), to spot rising topics.

    The previous year comes from an equi-join of the counts with themselves shifted by
    one year, so no window has to hold a term's whole history.
    """
    previous = tf.select(
        (F.col("year").try_cast("int") + 1).cast("string").alias("year"), "term", F.col("tf").alias("prev_tf")
    )
    joined = tf.join(previous, ["year", "term"], "left").withColumn("prev_tf", F.coalesce("prev_tf", F.lit(0)))
    return joined.select("year", "term", "tf", "prev_tf", (F.col("tf") - F.col("prev_tf")).alias("change"))


def extract_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lower-case words of free text lines, repeats kept."""
    return lines.select(F.explode(words(F.col(line))).alias("word"))


def headline_phrases(headlines: DataFrame, stop_terms: DataFrame, least_score: float = PHRASE_SCORE) -> DataFrame:
    """``(first_word, second_word, occurrences, score)``: neighbouring words that occur together more often than
    chance explains.

    Every occurrence of a pair counts, except where one of the two is a stop word. ``score`` is
    Dunning's log-likelihood ratio of the pair's counts against those expected if the two words were
    independent. Words are counted from the pairs' counts, so only these are shuffled again.
    """
    pieces = headlines.select(split_whitespace(F.col("text")).alias("words"))
    neighbours = F.arrays_zip(F.col("words").alias("first_word"), F.slice("words", 2, F.size("words")).alias("second_word"))
    counted = (pieces.where(F.size("words") > 1).select(F.inline(neighbours)).where("second_word is not null")
               .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences")))
    for word in ("first_word", "second_word"):
        counted = counted.join(stop_terms.select(F.col("term").alias(word)), word, "left_anti")
    pairs = materialize(counted, "word-pairs")
    rated = with_scalars(pairs, pairs.agg(F.sum("occurrences").cast("double").alias("n")))
    for word in ("first_word", "second_word"):
        rated = rated.join(pairs.groupBy(word).agg(F.sum("occurrences").cast("double").alias(f"n_{word}")), word)
    n, both = F.col("n"), F.col("occurrences").cast("double")
    first, second = F.col("n_first_word"), F.col("n_second_word")
    return (rated.withColumn("score", log_likelihood_ratio(both, first, second, n))
            .where((both * n > first * second) & (F.col("score") >= least_score))
            .select("first_word", "second_word", "occurrences", "score"))


def similar_headlines(headlines: DataFrame, stop_terms: DataFrame, tau: float = 0.8) -> DataFrame:
    """Pairs of different headline texts of the same year whose term sets have Jaccard
    similarity >= tau; ``text_a < text_b``, similarity rounded to six places."""
    distinct_headlines = materialize(
        headlines.select("year", "text").distinct().withColumn("hid", F.monotonically_increasing_id()),
        "headline-keys",
    )
    members = (
        distinct_headlines.select("hid", "year", F.explode(distinct_terms(F.col("text"))).alias("term"))
        .join(stop_terms.select("term"), "term", "left_anti")
    )
    # A headline's term set is bounded by its line, so it is gathered as an array.
    sets = materialize(members.groupBy("hid", "year").agg(F.collect_set("term").alias("terms")), "headline-terms")
    names = distinct_headlines.select("hid", F.col("text").alias("name"))
    pairs = array_pairs(sets, None, tau, key="hid", elements="terms", block=["year"], names=names)
    return pairs.select(
        "year",
        F.least("name_a", "name_b").alias("text_a"),
        F.greatest("name_a", "name_b").alias("text_b"),
        round_half_even(F.col("similarity"), 6).alias("similarity"),
    )


def term_report(top: DataFrame) -> DataFrame:
    """One row per year: ``line`` is ``YEAR<TAB>t1,w1;t2,w2;...`` in rank order."""
    entries = F.concat_ws(",", F.col("term"), decimal_text(F.col("weight"), 6))
    per_year = top.groupBy("year").agg(
        F.array_sort(F.collect_list(F.struct("rank", entries.alias("entry")))).alias("entries")
    )
    return per_year.select(
        "year", F.concat(F.col("year"), F.lit("\t"), F.array_join(F.col("entries.entry"), ";")).alias("line")
    )


# ---- whole jobs over a folder of tables -------------------------------------------------


def _headlines(spark: SparkSession, root: str) -> DataFrame:
    return parse_headline_lines(read_table(spark, root, "headline_lines"))


def _stop_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_stop_words(read_table(spark, root, "stop_words"))


def _tf(spark: SparkSession, root: str) -> DataFrame:
    return term_frequency(document_terms(_headlines(spark, root), _stop_terms(spark, root)))


def run_parse_headline_lines(spark: SparkSession, root: str) -> DataFrame:
    """Headline lines split into (year, text); lines without a comma skipped. Reads its input from
    the tables in ``root``.
    """
    return _headlines(spark, root)


def run_read_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """The stop-word list as distinct trimmed terms. Reads its input from the tables in ``root``."""
    return _stop_terms(spark, root)


def run_document_terms(spark: SparkSession, root: str) -> DataFrame:
    """``(year, term)`` for every distinct non-stop-word term of every headline. Reads its input
    from the tables in ``root``.
    """
    return document_terms(_headlines(spark, root), _stop_terms(spark, root))


def run_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``(year, term, tf)``: headlines of the year containing the term. Reads its input from the
    tables in ``root``.
    """
    return _tf(spark, root)


def run_inverse_period_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``(term, years, idf)`` with ``idf = log10(N / years)``, unsmoothed. Reads its input from the
    tables in ``root``.
    """
    return inverse_period_frequency(_tf(spark, root))


def run_inverse_period_frequency_approx(spark: SparkSession, root: str) -> DataFrame:
    """Like ``inverse_period_frequency`` with the years per term estimated by a sketch. Reads its
    input from the tables in ``root``.
    """
    return inverse_period_frequency_approx(document_terms(_headlines(spark, root), _stop_terms(spark, root)))


def run_term_weights(spark: SparkSession, root: str) -> DataFrame:
    """``(year, term, weight)``: tf x idf rounded to six places, half to even. Reads its input from
    the tables in ``root``.
    """
    return term_weights(_tf(spark, root))


def run_top_terms(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """``(year, rank, term, weight)``: the k heaviest terms per year by unrounded weight, ties by
    term in code-point order; the weight is rounded after ranking. Reads its input from the
    tables in ``root``.
    """
    return top_terms(raw_weights(_tf(spark, root)), k)


def run_top_terms_approx(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top k terms per year with the years per term estimated. Reads its input from the tables in ``root``."""
    terms = document_terms(_headlines(spark, root), _stop_terms(spark, root))
    return top_terms_approx(terms, term_frequency(terms), k)


def run_term_trend(spark: SparkSession, root: str) -> DataFrame:
    """``(year, term, tf, prev_tf, change)``: each term's headline count in a year against the
    calendar year before (0 when it was absent then), to spot rising topics. Reads its input
    from the tables in ``root``.
    """
    return term_trend(_tf(spark, root))


def run_extract_words(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case words of free text lines, repeats kept. Reads its input from the tables in ``root``."""
    return extract_words(read_table(spark, root, "headline_lines"))


def run_similar_headlines(spark: SparkSession, root: str, tau: float = 0.8) -> DataFrame:
    """Pairs of different headline texts of the same year whose term sets have Jaccard similarity
    >= tau; ``text_a < text_b``, similarity rounded to six places. Reads its input from the
    tables in ``root``.
    """
    return similar_headlines(_headlines(spark, root), _stop_terms(spark, root), tau)


def run_headline_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Two-word phrases of the headlines, by log-likelihood. Reads its input from the tables in ``root``."""
    return headline_phrases(_headlines(spark, root), _stop_terms(spark, root))


def top_terms_per_year(spark: SparkSession, input_path: str, output_path: str, stopwords_path: str,
                       k: int = 3) -> DataFrame:
    """End-to-end job: headline text lines and stop-word lines in, one report line per year out.

    Lines without a comma are skipped. Returns the written ``(line_no, line)`` rows.
    """
    headlines = parse_headline_lines(read_lines(spark, input_path))
    stop_terms = read_stop_words(read_lines(spark, stopwords_path, column="word"))
    report = term_report(top_terms(raw_weights(term_frequency(document_terms(headlines, stop_terms))), k))
    numbered = number_rows(report, [F.col("year")]).select("line_no", "line")
    write_numbered_lines(numbered, output_path)
    return numbered


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

# Runs of Unicode white space, in RE2 syntax.
WHITESPACE_RE2 = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

def _headline_terms_sql(one_per_text: bool = False) -> str:
    source = (
        "SELECT row_number() OVER () AS hid, year, text FROM (SELECT DISTINCT substr(split_part(line, ',', 1), 1, 4) AS year,"
        " substr(line, strpos(line, ',') + 1) AS text FROM headline_lines WHERE strpos(line, ',') > 0)"
        if one_per_text else
        "SELECT row_number() OVER () AS hid, substr(split_part(line, ',', 1), 1, 4) AS year, substr(line, strpos(line, ',') + 1) AS text"
        " FROM headline_lines WHERE strpos(line, ',') > 0"
    )
    return f"""
WITH h AS ({source}),
pieces AS (
  SELECT hid, year, unnest(regexp_split_to_array(text, '{WHITESPACE_RE2}')) AS term FROM h
), sw AS (
  SELECT DISTINCT regexp_replace(word, '^{WHITESPACE_RE2}|{WHITESPACE_RE2}$', '', 'g') AS term FROM stop_words
), doc_terms AS (
  SELECT DISTINCT hid, year, term FROM pieces
  WHERE term <> '' AND term NOT IN (SELECT term FROM sw)
)"""


_HEADLINE_TERMS_SQL = _headline_terms_sql()


DOCUMENT_TERMS_SQL = _HEADLINE_TERMS_SQL + "\nSELECT year, term FROM doc_terms"

TERM_FREQUENCY_SQL = _HEADLINE_TERMS_SQL + "\nSELECT year, term, count(*)::BIGINT AS tf FROM doc_terms GROUP BY year, term"

_TF_IDF_SQL = _HEADLINE_TERMS_SQL + """,
tf AS (SELECT year, term, count(*)::BIGINT AS tf FROM doc_terms GROUP BY year, term),
idf AS (SELECT term, count(*)::BIGINT AS years,
               log10((SELECT count(DISTINCT year) FROM tf) / count(*)) AS idf
        FROM tf GROUP BY term),
w AS (SELECT tf.year, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term))"""

INVERSE_PERIOD_FREQUENCY_SQL = _TF_IDF_SQL + "\nSELECT term, years, idf FROM idf"

TERM_WEIGHTS_SQL = _TF_IDF_SQL + "\nSELECT year, term, round_even(weight * 1e6, 0) / 1e6 AS weight FROM w"

TOP_TERMS_SQL = _TF_IDF_SQL + """,
ranked AS (SELECT year, term, weight,
                  row_number() OVER (PARTITION BY year ORDER BY weight DESC, term ASC) AS rank FROM w)
SELECT year, rank::INTEGER AS rank, term, round_even(weight * 1e6, 0) / 1e6 AS weight FROM ranked WHERE rank <= 3"""

TERM_TREND_SQL = _HEADLINE_TERMS_SQL + """,
tf AS (SELECT year, term, count(*)::BIGINT AS tf FROM doc_terms GROUP BY year, term)
SELECT a.year, a.term, a.tf, coalesce(b.tf, 0)::BIGINT AS prev_tf, (a.tf - coalesce(b.tf, 0))::BIGINT AS change
FROM tf a LEFT JOIN tf b ON b.term = a.term AND TRY_CAST(b.year AS INTEGER) + 1 = TRY_CAST(a.year AS INTEGER)"""

PARSE_HEADLINE_LINES_SQL = """
SELECT substr(split_part(line, ',', 1), 1, 4) AS year, substr(line, strpos(line, ',') + 1) AS text
FROM headline_lines WHERE strpos(line, ',') > 0"""

READ_STOP_WORDS_SQL = f"""
SELECT DISTINCT term FROM (
  SELECT regexp_replace(word, '^{WHITESPACE_RE2}|{WHITESPACE_RE2}$', '', 'g') AS term FROM stop_words
) WHERE term <> ''"""

EXTRACT_WORDS_SQL = f"""
SELECT word FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[\\t\\n\\x{{0b}}\\f\\r \\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}*$&#/"'',.:;?!\\[\\](){{}}<>~\\-_]+')) AS word
  FROM headline_lines
) WHERE regexp_matches(word, '^[a-z]')"""

SIMILAR_HEADLINES_SQL = _headline_terms_sql(one_per_text=True) + """,
sizes AS (SELECT hid, year, count(*) AS n FROM doc_terms GROUP BY hid, year),
shared AS (
  SELECT a.hid AS ha, b.hid AS hb, count(*) AS i FROM doc_terms a
  JOIN doc_terms b ON a.year = b.year AND a.term = b.term AND a.hid < b.hid GROUP BY ALL
),
texts AS (SELECT hid, text FROM h)
SELECT sa.year, least(ta.text, tb.text) AS text_a, greatest(ta.text, tb.text) AS text_b,
       round_even(i / (sa.n + sb.n - i) * 1e6, 0) / 1e6 AS similarity
FROM shared JOIN sizes sa ON sa.hid = ha JOIN sizes sb ON sb.hid = hb
JOIN texts ta ON ta.hid = ha JOIN texts tb ON tb.hid = hb
WHERE i * 5 >= (sa.n + sb.n - i) * 4"""

HEADLINE_PHRASES_SQL = f"""
WITH stop AS (
  SELECT regexp_replace(word, '^{WHITESPACE_RE2}|{WHITESPACE_RE2}$', '', 'g') AS term FROM stop_words
), h AS (
  SELECT list_filter(regexp_split_to_array(substr(line, instr(line, ',') + 1), '{WHITESPACE_RE2}'), lambda x: x <> '') AS w
  FROM headline_lines WHERE instr(line, ',') > 0
), occurring AS (
  SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM h WHERE len(w) > 1
), pairs AS (
  SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS a FROM occurring
  WHERE p[1] NOT IN (SELECT term FROM stop) AND p[2] NOT IN (SELECT term FROM stop) GROUP BY ALL
), counts AS (
  SELECT *, sum(a) OVER (PARTITION BY first_word)::DOUBLE - a AS b, sum(a) OVER (PARTITION BY second_word)::DOUBLE - a AS c,
         sum(a) OVER ()::DOUBLE AS n FROM pairs
), cells AS (
  SELECT *, n - a - b - c AS d FROM counts
), scored AS (
  SELECT *, (a + b) * (a + c) / n AS e, 2 * (a * ln(a * n / ((a + b) * (a + c)))
    + CASE WHEN b > 0 THEN b * ln(b * n / ((a + b) * (b + d))) ELSE 0 END
    + CASE WHEN c > 0 THEN c * ln(c * n / ((c + d) * (a + c))) ELSE 0 END
    + CASE WHEN d > 0 THEN d * ln(d * n / ((c + d) * (b + d))) ELSE 0 END) AS score FROM cells
)
SELECT first_word, second_word, a AS occurrences, score FROM scored WHERE a > e AND score >= 10.83"""
