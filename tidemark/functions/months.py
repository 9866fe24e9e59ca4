"""Calendar months from ``Mon-yy`` labels such as ``Jan-85``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Two-digit years above this are read as 19xx, the others as 20xx.
DEFAULT_CENTURY_PIVOT = 24


def month_from_label(label: Column, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """First day of the month named by a ``Mon-yy`` label, or null if it cannot be read.

    Spark's own ``MMM-yy`` pattern reads ``Jan-85`` as 2085, so the century is chosen
    here: years above ``pivot`` are 19xx and the rest 20xx (``Jan-25`` is 1925-01-01,
    ``Dec-24`` is 2024-12-01).
    """
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month_no = F.array_position(names, F.lower(F.substring(label, 1, 3)))
    two_digit = F.substring(label, 5, 2).try_cast("int")
    year = F.when(two_digit > F.lit(pivot), two_digit + 1900).otherwise(two_digit + 2000)
    readable = label.rlike(r"^[A-Za-z]{3}-[0-9]{2}$") & (month_no > 0)
    return F.when(readable, F.make_date(year, month_no.cast("int"), F.lit(1)))
