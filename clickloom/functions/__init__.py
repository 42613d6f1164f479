"""Column expressions shared by the jobs."""

from clickloom.functions.text import split_pieces, tokens, first_code_point
from clickloom.functions.visits import (
    VISIT_COLUMNS,
    VISIT_SCHEMA,
    action_of,
    has_list,
    list_entries,
    touched_categories,
    non_negative_mod,
    is_long_text,
)

__all__ = [
    "split_pieces",
    "tokens",
    "first_code_point",
    "VISIT_COLUMNS",
    "VISIT_SCHEMA",
    "action_of",
    "has_list",
    "list_entries",
    "touched_categories",
    "non_negative_mod",
    "is_long_text",
]
