"""Key-value operators: joins, grouping and keyed aggregates.

Keys compare null-safely (null equals null), as keys of a key-value bag do.
Operators that return every value of a key as one array (``group_by_key``,
``cogroup``) hold a whole group in one row, so they suit groups known to be
small; the jobs in this library use aggregates and windows instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.operators.setops import null_safe_match


def from_collection(spark: SparkSession, rows: list, schema, partitions: int | None = None) -> DataFrame:
    """Distribute a local list of rows (small, driver-side data) as a DataFrame."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(partitions) if partitions else df


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs of rows with equal keys (null equal to null); repeated keys multiply.

    Returns the keys once, then the other columns of each side."""
    l, r = left.alias("_l"), right.alias("_r")
    joined = l.join(r, null_safe_match(l, r, keys), "inner")
    left_rest = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    right_rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"_l.{k}").alias(k) for k in keys], *left_rest, *right_rest)


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, value: str, default, out: str | None = None,
) -> DataFrame:
    """Adds ``table``'s ``value`` for each row's ``key``, or ``default`` when absent."""
    lookup = table.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    joined = df.join(lookup, df[key].eqNullSafe(lookup["_k"]), "left")
    return joined.withColumn(out or value, F.coalesce(F.col("_v"), F.lit(default))).drop("_k", "_v")


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys`` (broadcast when small)."""
    return df.join(keys.select(on).distinct(), on, "left_semi")


def _values(col: str) -> Column:
    """All values of a group in ascending order, nulls kept (first)."""
    return F.transform(F.sort_array(F.collect_list(F.struct(F.col(col).alias("v")))), lambda s: s["v"])


def group_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "values") -> DataFrame:
    """Every value of each key in one sorted array, repeats and nulls kept."""
    return df.groupBy(*keys).agg(_values(value).alias(out))


def group_by_expr(df: DataFrame, key: Column, value: str, key_name: str = "key", out: str = "values") -> DataFrame:
    """Groups on a computed key (parity, first letter, ...) into sorted arrays."""
    return df.groupBy(key.alias(key_name)).agg(_values(value).alias(out))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """One row per key present on either side, with both sides' value arrays
    (an empty array for a side without the key)."""
    l = group_by_key(left, [key], left_value, "left_values").alias("_l")
    r = group_by_key(right, [key], right_value, "right_values").alias("_r")
    joined = l.join(r, F.col(f"_l.{key}").eqNullSafe(F.col(f"_r.{key}")), "full")
    empty_l = F.array().cast(T.ArrayType(left.schema[left_value].dataType))
    empty_r = F.array().cast(T.ArrayType(right.schema[right_value].dataType))
    return joined.select(
        F.when(F.col(f"_l.{key}").isNotNull() | F.col("left_values").isNotNull(), F.col(f"_l.{key}"))
        .otherwise(F.col(f"_r.{key}"))
        .alias(key),
        F.coalesce("left_values", empty_l).alias("left_values"),
        F.coalesce("right_values", empty_r).alias("right_values"),
    )


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "total") -> DataFrame:
    """Sum of values per key (partial sums combine before the shuffle)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def count_by_key(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: ``total``, ``count`` and ``mean`` of the values."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias("total"), F.count(value).alias("count"), (F.sum(value) / F.count(value)).alias("mean")
    )


def reduce_all(df: DataFrame, value: str, out: str = "total") -> DataFrame:
    """One row with the sum of all values (null for no rows)."""
    return df.agg(F.sum(value).alias(out))


def count_rows(df: DataFrame, out: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(out))


def first_rows(df: DataFrame, order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows under ``order`` (a per-task top-n, then one merge)."""
    return df.orderBy(*order).limit(n)


def observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named totals gathered while ``df`` is computed by its next action.

    Returns the observed DataFrame and an ``Observation`` whose ``get`` gives
    the totals once that action has run; nothing is computed twice."""
    observation = Observation(name)
    return df.observe(observation, *[c.alias(k) for k, c in metrics.items()]), observation
