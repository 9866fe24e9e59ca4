"""Bounded training samples of labelled documents, drawn by a hash so that every run agrees."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def sample_texts(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str, per_label: int,
                 max_examples: int = 19_200, max_chars: int = 50_000) -> pd.DataFrame:
    """Whole texts of at most ``per_label`` documents of every label, with what they stand for.

    ``labels`` holds (``key``, ``label``) and ``docs`` holds (``key``, ``text``); they may be
    one table. The rows are drawn on the narrow label columns by a hash of the key, so texts
    are neither sorted nor shuffled. At most ``max_examples`` keys are broadcast to fetch their
    texts, whatever the input's size: where labels are many, each has fewer examples, but at
    least one. Null labels, null texts and texts over ``max_chars`` characters (counted
    before they leave Spark, to bound the local memory) are no examples.

    Returns (label, text, weight) in a fixed order. A weight is the number of labelled rows
    that one example of its label stands for.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    known = known.select(F.col(key).alias("key"), F.col(label).alias("label"))
    counts = known.groupBy("label").count().collect()
    if not counts:
        return pd.DataFrame({"label": [], "text": [], "weight": []})
    space = 1 << 40
    draw = F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit("draw")), F.lit(space))
    per_label = max(1, min(per_label, max_examples // len(counts)))
    # Somewhat over the share wanted, so that a label rarely falls short.
    limits = [(row["label"], int(min(1.0, (1.1 * per_label + 20) / row["count"]) * space)) for row in counts]
    limits = docs.sparkSession.createDataFrame(limits, StructType([known.schema["label"], StructField("limit", LongType())]))
    in_label = Window.partitionBy("label").orderBy("draw", "key")
    drawn = (known.withColumn("draw", draw).join(F.broadcast(limits), "label").where("draw < limit").drop("limit")
             .withColumn("place", F.row_number().over(in_label)).where(F.col("place") <= per_label))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(drawn), "key").select("label", "draw", "text").toPandas()
    rows = rows.sort_values(["draw", "label", "text"], ignore_index=True)
    rows["weight"] = rows["label"].map({r["label"]: r["count"] for r in counts}) / rows.groupby("label")["label"].transform("size")
    return rows[["label", "text", "weight"]]
