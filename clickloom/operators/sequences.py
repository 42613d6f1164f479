"""Consecutive pairs and positions inside ordered groups, without one task per group.

A window over a whole group puts all its rows into one task, which a
crawler session that holds a large share of the table would overload. Here a
group is cut into buckets of time (by default the hours of its time text):
rows are counted per time and value, one window orders the entries of each
bucket, and a second one links the few edges of the buckets. The plan is the
same for every size of group, is lazy, and reads its input once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_entries(df: DataFrame, group: Sequence[str], time_col: str, value_col: str) -> DataFrame:
    """Rows counted per ``(group, time, value)`` into ``m``: the compact form of a group's ordered sequence."""
    return df.groupBy(*group, time_col, value_col).agg(F.count(F.lit(1)).alias("m"))


def _hour(time_col: str) -> Column:
    return F.substring(F.col(time_col), 1, 13)


def pair_totals(
    df: DataFrame,
    group: Sequence[str],
    time_col: str,
    value_col: str,
    keep: Sequence[str] = (),
    bucket: Column | None = None,
    entries: DataFrame | None = None,
    with_ends: bool = False,
) -> DataFrame:
    """Consecutive pairs counted over all groups: ``keep..., from_value, to_value, pairs``.

    Rows of a group are ordered by ``time_col`` and then by ``value_col``;
    equal rows are adjacent. ``keep`` names group columns that stay in the
    result. ``bucket`` is an expression over the time that never falls as it
    rises. ``entries`` may pass an already computed :func:`value_entries` of
    ``df``. With ``with_ends`` the last row of each group counts as a pair
    without a ``to_value``, so the pairs of a value add up to its rows."""
    group, keep = list(group), list(keep)
    if entries is None:
        entries = value_entries(df, group, time_col, value_col)
    value = F.col(value_col)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(time_col, value_col)
    ordered = entries.withColumn("_bucket", _hour(time_col) if bucket is None else bucket).select(
        *group, "_bucket", value, "m",
        F.lead(value).over(in_bucket).alias("_next"),
        F.lead(F.lit(1)).over(in_bucket).isNull().alias("_is_last"),
        F.first(value).over(in_bucket).alias("_first"),
    )
    # The last entry of a bucket is an edge: the next bucket tells what follows it.
    edge = F.when(F.col("_is_last"), F.struct(*group, "_bucket", "_first"))
    no_edge = F.when(F.lit(False), F.struct(*group, "_bucket", "_first"))

    def pair(to: Column, pairs: Column, at: Column) -> Column:
        return F.struct(value.alias("from_value"), to.alias("to_value"), pairs.cast("long").alias("pairs"), at.alias("_edge"))

    emitted = F.filter(
        F.array(pair(value, F.col("m") - 1, no_edge), pair(F.col("_next"), F.lit(1), edge)), lambda p: p["pairs"] > 0
    )
    summed = (
        ordered.select(*keep, F.explode(emitted).alias("_pair"))
        .select(*keep, "_pair.*")
        .groupBy(*keep, "from_value", "to_value", "_edge")
        .agg(F.sum("pairs").alias("pairs"))
    )
    # Pairs without an edge need no neighbour; spread by their own hash, they don't all meet in one task.
    alone = F.when(F.col("_edge").isNull(), F.xxhash64(*keep, "from_value", "to_value"))
    across = Window.partitionBy(*[F.col("_edge")[name] for name in group], alone).orderBy(F.col("_edge")["_bucket"])
    linked = summed.withColumn("_follows", F.lead(F.col("_edge")["_first"]).over(across)).withColumn(
        "to_value", F.when(F.col("_edge").isNull(), F.col("to_value")).otherwise(F.col("_follows"))
    )
    if not with_ends:
        linked = linked.where(F.col("to_value").isNotNull())
    return linked.groupBy(*keep, "from_value", "to_value").agg(F.sum("pairs").alias("pairs"))


def ordered_positions(
    df: DataFrame, group: Sequence[str], time_col: str, value_col: str, bucket: Column | None = None
) -> DataFrame:
    """Position of every distinct ``(group, time, value)`` in its group's order.

    Returns ``group..., time, value, copies, position``: ``copies`` equal
    rows occupy positions ``position .. position + copies - 1`` (from 1) of
    the group ordered by time, then value: the group's whole sequence in
    run-length form. A position is the entry's place in its bucket plus the
    rows of the earlier buckets."""
    group = list(group)
    entries = value_entries(df, group, time_col, value_col).withColumn(
        "_bucket", _hour(time_col) if bucket is None else bucket
    )
    before = (Window.unboundedPreceding, -1)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(time_col, value_col).rowsBetween(*before)
    in_group = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(*before)
    earlier = (
        entries.groupBy(*group, "_bucket")
        .agg(F.sum("m").alias("_rows"))
        .select(*group, "_bucket", F.coalesce(F.sum("_rows").over(in_group), F.lit(0)).alias("_earlier"))
    )
    placed = entries.withColumn("_place", F.coalesce(F.sum("m").over(in_bucket), F.lit(0)))
    return placed.join(earlier, [*group, "_bucket"]).select(
        *group, time_col, value_col, F.col("m").alias("copies"), (F.col("_earlier") + F.col("_place") + 1).alias("position")
    )
