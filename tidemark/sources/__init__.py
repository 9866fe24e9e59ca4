"""Readers, parsers and writers for the tables and text formats the analyses use."""

from tidemark.sources.parsers import (
    Parsed,
    parse_checkin_lines,
    parse_headline_lines,
    parse_set_records,
    read_stop_words,
)
from tidemark.sources.tables import (
    read_csv_table,
    read_lines,
    read_table,
    source_position,
    table_path,
    with_source_order,
)

__all__ = [
    "Parsed",
    "parse_checkin_lines",
    "parse_headline_lines",
    "read_csv_table",
    "read_lines",
    "read_stop_words",
    "read_table",
    "source_position",
    "table_path",
    "with_source_order",
]
