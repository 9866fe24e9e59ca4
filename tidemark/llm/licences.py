"""Finding licence phrases and notices in texts, with DataFrame operations only.

Every pair of neighbouring words of a text is joined to the places where licence templates have the
same pair. A match votes for its diagonal: the text position minus the template position. A
phrase stands in the text where all its pairs vote for one diagonal. A longer notice may have words
added or left out, which shifts the diagonal; neighbouring diagonals are merged into a span, and the
span is accepted if it covers enough of the notice.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases count wherever their words stand consecutively: (label, phrase).
PHRASES: tuple[tuple[str, str], ...] = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# Notices may differ in some words: (label, wording).
NOTICES: tuple[tuple[str, str], ...] = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
LEAST_COVERED = 0.75  # share of a notice's word pairs that a span must have
MOST_SHIFT = 4  # words by which merged diagonals may lie apart
MOST_GAP = 8  # words between two matches of one span


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _templates(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per word pair of each template; as many as the given wordings have words."""
    rows = []
    for number, (label, wording) in enumerate([*phrases, *notices]):
        words = [word for word in re.split(SEPARATORS, wording.lower()) if word]
        if len(words) < 2:
            raise ValueError(f"a template needs two words or more: {wording!r}")
        for place in range(len(words) - 1):
            rows.append(F.struct(F.lit(f"{words[place]} {words[place + 1]}").alias("pair"), F.lit(number).alias("template"),
                                 F.lit(place).alias("place"), F.lit(len(words) - 1).alias("pairs"),
                                 F.lit(label).alias("label"), F.lit(number < len(phrases)).alias("is_phrase")))
    return spark.range(1).select(F.inline(F.array(*rows))).withColumn("pair_hash", F.xxhash64("pair"))


def licence_places(docs: DataFrame, key: str, text: str, phrases: Sequence[tuple[str, str]] = PHRASES,
                   notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """(key, text_hash, label, is_phrase, first_word, last_word, covered) per phrase or notice found."""
    # explode() of a one-element array keeps the words from being split anew for every pair.
    worded = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                         F.explode(F.array(words_of(F.col(text)))).alias("words"))
    pairs = F.transform("words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1)))
    pairs = worded.select("key", "text_hash", F.posexplode(pairs).alias("at", "pair")).withColumn("pair_hash", F.xxhash64("pair"))
    # The templates are an argument of the call, so their size is known and small. Joining on the pair besides its
    # hash makes every match one of words.
    votes = pairs.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), ["pair_hash", "pair"])
    diagonals = (votes.groupBy("key", "text_hash", "template", "label", "is_phrase", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places"))
                 .where(F.when(F.col("is_phrase"), F.size("places") == F.col("pairs")).otherwise(F.size("places") > 1))
                 .withColumn("first_word", F.col("diagonal") + F.array_min("places"))
                 .withColumn("last_word", F.col("diagonal") + F.array_max("places") + 1))
    in_order = Window.partitionBy("key", "text_hash", "template").orderBy("first_word", "diagonal")
    apart = ((F.abs(F.col("diagonal") - F.lag("diagonal").over(in_order)) > MOST_SHIFT)
             | (F.col("first_word") - F.lag("last_word").over(in_order) > MOST_GAP))
    starts = F.col("is_phrase") | F.coalesce(apart, F.lit(True))  # each place of a phrase is a span of its own
    spans = (diagonals.withColumn("starts", starts.cast("int")).withColumn("span", F.sum("starts").over(in_order))
             .groupBy("key", "text_hash", "template", "label", "is_phrase", "pairs", "span")
             .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n")))
    covered = spans.withColumn("covered", F.col("n") / F.col("pairs")).where(F.col("covered") >= LEAST_COVERED)
    return covered.select("key", "text_hash", "label", "is_phrase", "first_word", "last_word", "covered")


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licence phrases and notices of each whole text, one row per row of ``docs``.

    Returns the key, n_words, n_base (places of phrases), first_word and last_word (the smallest and
    largest start of a phrase, counted from 0, or null), base_labels (of phrases), labels (of phrases
    and notices) and score (the best share of a template that the text covers; 0 without any).
    Labels are distinct, sorted and joined by commas. Null texts count as empty. Rows are told
    apart by key and text, so repeated rows and repeated or null keys each get their own result.
    """
    places = licence_places(docs, key, text, phrases, notices)
    joined = lambda labels: F.concat_ws(",", F.array_sort(labels))
    by_text = places.groupBy("key", "text_hash").agg(
        F.count_if("is_phrase").alias("n_base"),
        F.min(F.when(F.col("is_phrase"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("is_phrase"), F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("covered").alias("score"))
    rows = docs.select(F.col(key).alias("row_key"), F.xxhash64(text).alias("row_hash"),
                       F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    same = rows["row_key"].eqNullSafe(by_text["key"]) & (rows["row_hash"] == by_text["text_hash"])
    return rows.join(by_text, same, "left").select(
        F.col("row_key").alias(key), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for licence phrases and notices."""
    return scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
