"""Approximate distinct counts with mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: 12 gives about 1.6% relative error, 14 about 0.8%.
DEFAULT_LG_CONFIG_K = 12


def approx_distinct(col: Column | str, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> Column:
    """Estimated number of distinct values, as an aggregate.

    The compact sketches are built per partition and merged after the shuffle, so no
    distinct values travel; small counts stay exact while the sketch is in list mode.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))
