"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import decimal_text, month_from_label, percent_text, round_half_even, words
from tidemark.functions.numeric import exact_fraction, step_score
from tidemark.functions.text import distinct_terms, trim_whitespace


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_month_labels_pick_the_century(spark):
    labels = [("Dec-24",), ("Jan-25",), ("Jan-00",), ("Jan-85",), ("Sep-22",), ("may-98",), ("Foo-01",),
              ("Jan-2001",), (None,)]
    got = _one(spark, month_from_label(F.col("m")), labels, "m string")
    assert got == [dt.date(2024, 12, 1), dt.date(1925, 1, 1), dt.date(2000, 1, 1), dt.date(1985, 1, 1),
                   dt.date(2022, 9, 1), dt.date(1998, 5, 1), None, None, None]


def test_rounding_is_half_even_on_the_scaled_double(spark):
    got = _one(spark, round_half_even(F.col("x"), 6), [(1 / 128,), (0.5,), (None,)], "x double")
    assert got == [0.007812, 0.5, None]
    assert _one(spark, round_half_even(F.col("x"), 2), [(1.015,), (0.125,)], "x double") == [1.01, 0.12]


def test_decimal_text_never_uses_an_exponent(spark):
    got = _one(spark, decimal_text(F.col("x"), 6), [(0.5,), (1.0,), (0.0005,), (0.954243,), (12.0,)], "x double")
    assert got == ["0.5", "1.0", "0.0005", "0.954243", "12.0"]
    assert _one(spark, decimal_text(F.col("x"), 0), [(100.0,), (0.4,), (9.6,)], "x double") == ["100", "0", "10"]


def test_percent_text(spark):
    got = _one(spark, percent_text(F.col("x")), [(0.5,), (0.0,), (1e10,), (0.123456,)], "x double")
    assert got == ["50.00%", "0.00%", "1000000000000.00%", "12.35%"]


def test_exact_fraction_reads_the_written_decimal():
    assert exact_fraction(0.28) == (7, 25)
    assert exact_fraction(0.1) == (1, 10)
    assert exact_fraction("0.5") == (1, 2)


def test_recency_and_frequency_scores(spark):
    rows = [(i,) for i in range(1, 10)]
    r = _one(spark, step_score(F.col("v"), [1, 2, 4, 6, 8], [6, 5, 4, 3, 2], 1), rows, "v long")
    f = _one(spark, step_score(F.col("v"), [2, 4, 6, 8], [1, 2, 3, 4], 5), rows, "v long")
    assert r == [6, 5, 4, 4, 3, 3, 2, 2, 1]
    assert f == [1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_terms_split_on_unicode_white_space(spark):
    text = "a a b,c \t d  "
    got = _one(spark, distinct_terms(F.col("t")), [(text,), ("",)], "t string")
    assert got == [["a", "b,c", "d"], []]


def test_trim_removes_carriage_returns(spark):
    assert _one(spark, trim_whitespace(F.col("t")), [(" \tl1\r",)], "t string") == ["l1"]


def test_words_drop_punctuation_and_non_letters(spark):
    got = _one(spark, words(F.col("t")), [("Hello, World! 2020 it's o-k _x (y)",)], "t string")
    assert got == [["hello", "world", "it", "s", "o", "k", "x", "y"]]


def test_every_label_of_the_pivot_century_round_trips(spark):
    names = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    rows = [(f"{names[m - 1]}-{y % 100:02d}", dt.date(y, m, 1)) for y in range(1925, 2025) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "label string, expected date")
    wrong = df.where(~month_from_label(F.col("label")).eqNullSafe(F.col("expected")))
    assert df.count() == 1200 and wrong.count() == 0
