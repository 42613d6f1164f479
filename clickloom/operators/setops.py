"""Set operations on whole rows, with SQL null equal to SQL null.

Bag semantics follow the key-value tradition of log processing: a union
keeps every copy, an intersection returns each common row once, and a
subtraction drops every copy of a row found on the other side while keeping
the repeats of the rows it keeps (so it is neither ``EXCEPT`` nor
``EXCEPT ALL``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of both sides, matched by column name, repeats kept."""
    return left.unionByName(right)


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each distinct row present on both sides, once.

    Both sides are deduplicated first: copies collapse in the partial
    aggregate before any shuffle, so a row repeated a great many times costs
    one row in the join."""
    return left.distinct().intersect(right.distinct())


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]):
    """Join condition: every column equal, null equal to null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def subtract_rows(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` equal to no row of ``right``, with their repeats.

    An anti join against the distinct rows of ``right``; adaptive execution
    splits a skewed partition of ``left`` (many copies of one row) across
    tasks."""
    columns = list(columns or left.columns)
    l = left.alias("_l")
    r = right.select(*columns).distinct().alias("_r")
    return l.join(r, null_safe_match(l, r, columns), "left_anti")
