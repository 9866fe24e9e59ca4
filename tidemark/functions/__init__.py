"""Column expressions shared by the analyses."""

from tidemark.functions.months import month_from_label
from tidemark.functions.numeric import (
    decimal_text,
    exact_fraction,
    percent_text,
    round_half_even,
    safe_ratio,
)
from tidemark.functions.text import distinct_terms, split_whitespace, trim_whitespace, words

__all__ = [
    "decimal_text",
    "distinct_terms",
    "exact_fraction",
    "month_from_label",
    "percent_text",
    "round_half_even",
    "safe_ratio",
    "split_whitespace",
    "trim_whitespace",
    "words",
]
