"""Bucketed folds: aggregates whose zero value enters once per bucket.

Some keyed folds are defined per logical partition ("bucket") of the input:
a zero value that is not neutral is added once in every bucket that holds a
key, or once per bucket and once more overall. With an explicit bucket
column the answers are repeatable and independent of how Spark splits the
data; pass ``F.spark_partition_id()`` as the bucket to get the physical
behaviour. Every fold here is two hash aggregates, each combining partially
before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def max_then_sum_by_key(
    df: DataFrame, keys: Sequence[str], bucket: Column | str, value: Column | str, zero, out: str = "value"
) -> DataFrame:
    """Per key: the larger of ``zero`` and the maximum value in each bucket holding
    the key, summed over those buckets."""
    per_bucket = df.groupBy(*keys, _c(bucket).alias("_bucket")).agg(
        F.greatest(F.lit(zero), F.max(_c(value))).alias("_peak")
    )
    return per_bucket.groupBy(*keys).agg(F.sum("_peak").alias(out))


def fold_by_key(
    df: DataFrame, keys: Sequence[str], bucket: Column | str, value: Column | str, zero, out: str = "value"
) -> DataFrame:
    """Per key: the sum of its values plus ``zero`` once for every bucket holding the key."""
    per_bucket = df.groupBy(*keys, _c(bucket).alias("_bucket")).agg(
        (F.lit(zero) + F.sum(_c(value))).alias("_folded")
    )
    return per_bucket.groupBy(*keys).agg(F.sum("_folded").alias(out))


def fold_all(df: DataFrame, bucket: Column | str, n_buckets: int, value: Column | str, zero, out: str = "total") -> DataFrame:
    """One row: ``zero`` plus, for each of the ``n_buckets`` buckets (empty ones
    included), ``zero`` plus the sum of the bucket's values."""
    per_bucket = df.groupBy(_c(bucket).alias("_bucket")).agg((F.lit(zero) + F.sum(_c(value))).alias("_folded"))
    present = F.count(F.lit(1))
    empty_buckets = F.lit(n_buckets) - present
    total = F.coalesce(F.sum("_folded"), F.lit(0)) + F.lit(zero) * empty_buckets + F.lit(zero)
    return per_bucket.agg(total.cast("long").alias(out))
