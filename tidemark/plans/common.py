"""Helpers shared by the analysis modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.stage import materialize

__all__ = ["materialize", "report_sections"]


def report_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Several results as one table of ``(section, record)``, each row as JSON text.

    Built as a single plan, so a scan or shuffle shared by several sections can be
    reused by Spark instead of being run once per section.
    """
    parts = [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("record"))
        for name, df in sections.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
