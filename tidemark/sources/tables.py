"""Scans: Parquet tables by name, headered CSV, raw text lines and source row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a Parquet table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None, rename: dict[str, str] | None = None,
    line_breaks_in_fields: bool = False,
) -> DataFrame:
    """Headered CSV scan, with an explicit schema when given, otherwise every column as text.

    No inference pass is made over the data; callers cast the text columns they need.
    ``rename`` maps source headers to column names, e.g. ``{"Month": "month_label"}``.
    Quotes inside quoted fields are doubled. A quoted empty field is an empty text and an unquoted
    one is null. With ``line_breaks_in_fields`` quoted fields may
    span lines; each file is then read by one task, so large data should come in many files.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks_in_fields)
    reader = reader.option("nullValue", "\0")  # by default quoted empty fields would be null as well
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    return df


def read_lines(spark: SparkSession, path: str, column: str = "line", min_partitions: int | None = None) -> DataFrame:
    """One row per text line; optionally spread over at least ``min_partitions`` partitions."""
    df = spark.read.text(path).withColumnRenamed("value", column)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def source_position(df: DataFrame | None = None) -> Column:
    """A sortable position of each row in its source, captured at the scan.

    For file scans it is (file, split start, row counter): within one file, splits
    are ordered by start offset and rows inside a split by the scan's own counter, so
    ordering by this struct restores file order. Sources without file metadata (such
    as in-memory rows) fall back to the row counter alone.
    """
    counter = F.monotonically_increasing_id().alias("row")
    if df is not None and not _has_file_metadata(df):
        return F.struct(F.lit("").alias("file"), F.lit(0).cast("long").alias("block"), counter)
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        counter,
    )


def _has_file_metadata(df: DataFrame) -> bool:
    try:
        df.select("_metadata.file_path").schema
        return True
    except Exception:
        return False


def with_source_order(df: DataFrame, column: str = "source_pos") -> DataFrame:
    """Add the row's source position; use directly on a scan."""
    return df.withColumn(column, source_position(df))
