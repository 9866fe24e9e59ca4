"""Writing an intermediate result once so later branches read it instead of recomputing it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_work_dir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    Used where several branches of a plan read the same expensive result, to cut
    lineage so a lost executor does not send recovery back to the raw input, and to
    freeze values that must not change when a branch is recomputed, such as generated
    row keys.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
