"""Parsers that turn raw text lines into typed rows, as distributed column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import WHITESPACE_RUN, trim_whitespace


@dataclass(frozen=True)
class Parsed:
    """Rows that parsed and the raw rows that did not."""

    rows: DataFrame
    quarantine: DataFrame


def parse_checkin_lines(lines: DataFrame, line: str = "line", delimiter: str = ",") -> DataFrame:
    """``user,location,time`` lines to ``(user_id, loc_id)``.

    Lines are lower-cased and split on the delimiter, and each field is trimmed of
    white space. Blank lines and lines whose first two fields are not both non-empty
    are skipped; the time field is ignored and may be absent.
    """
    fields = F.split(F.lower(F.col(line)), delimiter)
    parsed = lines.select(
        trim_whitespace(F.get(fields, 0)).alias("user_id"),
        trim_whitespace(F.get(fields, 1)).alias("loc_id"),
    )
    return parsed.where(
        F.col("user_id").isNotNull() & F.col("loc_id").isNotNull() & (F.col("user_id") != "") & (F.col("loc_id") != "")
    )


def parse_timed_checkins(lines: DataFrame, line: str = "line") -> DataFrame:
    """``user,location,time`` lines to ``(user_id, loc_id, time)``, read like ``parse_checkin_lines``.

    Lines whose third field is not a real time of the form ``2009-05-01T10:00:00Z`` are skipped too.
    """
    fields = F.split(F.lower(F.col(line)), ",")
    text = trim_whitespace(F.get(fields, 2))
    date_and_time = F.concat_ws(" ", F.substring(text, 1, 10), F.substring(text, 12, 8))
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}t[0-9]{2}:[0-9]{2}:[0-9]{2}z$")
    parsed = lines.select(
        trim_whitespace(F.get(fields, 0)).alias("user_id"),
        trim_whitespace(F.get(fields, 1)).alias("loc_id"),
        F.when(well_formed, date_and_time.try_cast("timestamp_ntz")).alias("time"),
    )
    return parsed.where((F.col("user_id") != "") & (F.col("loc_id") != "") & F.col("time").isNotNull())


def parse_headline_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``yyyyMMdd,text`` lines to ``(year, text)``.

    The line is cut at its first comma; the text keeps later commas, spaces and case.
    Lines without a comma are skipped. The year is the first four characters of the date
    before the comma, or all of a shorter one.
    """
    value = F.col(line)
    comma = F.instr(value, ",")
    return lines.where(comma > 0).select(
        F.substring(F.substring_index(value, ",", 1), 1, 4).alias("year"),
        F.substring(value, comma + 1, F.length(value)).alias("text"),
    )


def read_stop_words(words: DataFrame, word: str = "word") -> DataFrame:
    """Distinct stop words, trimmed of outer white space, empty values dropped, case kept."""
    term = trim_whitespace(F.col(word))
    return words.select(term.alias("term")).where(F.col("term") != "").distinct()


_INTEGER = r"^[+-]?[0-9]+$"


def parse_set_records(lines: DataFrame, line: str = "line", side: str | None = "side",
                      carry: list[str] | tuple = ()) -> Parsed:
    """``id element element ...`` lines to ``(side, id, elements)``.

    Blank lines are skipped. The line is trimmed and split on runs of white space; the
    first token is the id, the rest are integer elements, kept as the sorted distinct
    set. A line with a token that is not a 64-bit integer goes to the quarantine.
    ``carry`` names extra columns passed through unchanged, such as a row key.
    """
    trimmed = trim_whitespace(F.col(line))
    tokens = F.split(trimmed, WHITESPACE_RUN)
    keep = ([F.col(side)] if side else []) + [F.col(c) for c in carry]
    staged = lines.where(trimmed != "").select(*keep, F.col(line).alias("raw_line"), tokens.alias("tokens"))
    valid = F.forall("tokens", lambda t: t.rlike(_INTEGER) & t.try_cast("long").isNotNull())
    longs = F.transform("tokens", lambda t: t.try_cast("long"))
    good = staged.where(valid).select(
        *keep,
        F.get(longs, 0).alias("id"),
        F.array_sort(F.array_distinct(F.slice(longs, 2, F.size(longs) - 1))).alias("elements"),
    )
    bad = staged.where(~valid).select(*keep, F.col("raw_line").alias(line))
    return Parsed(good, bad)
