"""Text column expressions: Unicode white-space splitting, trimming and word extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s with the Unicode flag covers every Unicode white-space character,
# including the no-break space that a plain \s misses.
WHITESPACE_RUN = r"(?U)\s+"

# Characters that separate words in free text besides white space.
WORD_PUNCTUATION = "*$&#/\"',.:;?![](){}<>~-_"


def _char_class(chars: str) -> str:
    return "".join("\\" + c if c in r"\[]^-" else c for c in chars)


WORD_SEPARATORS = r"(?U)[\s" + _char_class(WORD_PUNCTUATION) + "]+"


def trim_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, carriage returns included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def split_whitespace(col: Column) -> Column:
    """Split on runs of Unicode white space and drop empty pieces."""
    return F.filter(F.split(col, WHITESPACE_RUN), lambda piece: piece != F.lit(""))


def distinct_terms(col: Column) -> Column:
    """The distinct white-space separated pieces of a text, case and punctuation kept."""
    return F.array_distinct(split_whitespace(col))


def words(col: Column) -> Column:
    """Lower-case words of free text: split on white space and punctuation, keep pieces
    that start with a letter a to z."""
    pieces = F.split(F.lower(col), WORD_SEPARATORS)
    return F.filter(pieces, lambda piece: piece.rlike("^[a-z]"))
