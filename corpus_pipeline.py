"""From raw documents to encoded training text.

``run`` applies the stages of ``STAGES`` in order. Each takes (spark, docs, tables_dir) and works on
all documents that the stage before it kept; its result is written as Parquet in the shared folder
and read again, so a lost executor costs one stage's work at most. Every stage but the last
returns the columns of ``documents``. Every row is judged by its own text: a doc_id may be null or
stand in several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.language import UNDETERMINED, identify_language, train_language
from tidemark.llm.pieces import default_model, encode_pieces
from tidemark.llm.rules import passes, rule_ledger
from tidemark.llm.sampling import held_out
from tidemark.llm.simhash import simhash_groups
from tidemark.operators.stage import materialize

LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, or whose text is not clearly nearer to one learned language."""
    found = identify_language(docs, train_language(docs.where(~held_out())), columns=("_lang", "_score"))
    sure = (F.col("_lang") != UNDETERMINED) & (F.col("_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current quality policy."""
    judged = docs.withColumn("_document", F.struct(*docs.columns)).select("_document", F.col("text"))
    return rule_ledger(judged).where(passes("v1")).select("_document.*")


def number_documents(docs: DataFrame) -> DataFrame:
    """Add a unique number, ``_row``, to every row; it is stored, so all readers see the same one."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "pipeline-rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id, null ones last."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    numbered = number_documents(docs)
    # A group is named by its smallest key.
    groups = simhash_groups(numbered.withColumn("_key", order), key="_key", shingle_words=3, max_distance=2)
    copies = groups.where(F.col("_key._row") != F.col("component_id._row")).select("_key._row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    numbered = number_documents(docs)
    leaks = find_leaks(numbered, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), key="_row")
    return numbered.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of every document, and whether decoding them gives its text back exactly."""
    encoded = encode_pieces(docs, default_model(), column="_pieces")
    return encoded.select("doc_id", "lang", "source", "_pieces.n_tokens", "_pieces.ids",
                          F.col("_pieces.decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("reversible"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
