"""Readers for the landed logs and typed tables, and the library's sinks."""

from clickloom.sources.tables import TABLE_SCHEMAS, read_table
from clickloom.sources.logs import (
    read_text_lines,
    parse_visit_lines,
    split_visit_lines,
    parse_ad_lines,
    ad_fields,
)

__all__ = [
    "TABLE_SCHEMAS",
    "read_table",
    "read_text_lines",
    "parse_visit_lines",
    "split_visit_lines",
    "parse_ad_lines",
    "ad_fields",
]
