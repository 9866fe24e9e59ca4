"""Attaching global aggregates to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row.

    The aggregate runs once as a scalar subquery and its values reach every task as
    constants, so no join of any kind is planned.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("scalars")).scalar()
    return df.withColumns({c: packed.getField(c) for c in one_row.columns})
