"""Text splitting with log-field semantics.

Log lines are split the way the upstream producers split them: on a literal
separator, keeping leading and inner empty pieces but dropping trailing empty
pieces. ``F.split`` alone keeps trailing empties, so the trailing separators
are trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = set(".$|()[]{}^?*+\\")


def _as_pattern(sep: str) -> str:
    """A regex matching ``sep`` literally; single plain characters stay bare so
    the JVM's single-character split fast path applies."""
    if len(sep) == 1 and sep not in _REGEX_META:
        return sep
    return "\\Q" + sep + "\\E"


def split_pieces(col: Column | str, sep: str) -> Column:
    """Pieces of ``col`` between occurrences of the literal ``sep``.

    Trailing empty pieces are dropped: ``"1,2,,"`` gives ``["1", "2"]``, a string
    made only of separators gives ``[]``, the empty string gives ``[""]`` and a
    leading or doubled separator gives an empty piece. A null input gives null.
    """
    value = F.col(col) if isinstance(col, str) else col
    if len(sep) == 1:
        trimmed = F.rtrim(value, F.lit(sep))
    else:
        trimmed = F.regexp_replace(value, "(" + _as_pattern(sep) + ")+\\z", "")
    pieces = F.split(trimmed, _as_pattern(sep), -1)
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(pieces)
    )


def tokens(col: Column | str) -> Column:
    """Space-separated tokens of a text line (one space is one separator)."""
    return split_pieces(col, " ")


def first_code_point(col: Column | str) -> Column:
    """The first Unicode code point of a string, as a one-character string."""
    value = F.col(col) if isinstance(col, str) else col
    return F.substring(value, 1, 1)
