"""Partition layout: seeing, routing and resizing partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Tags each row with the id of the physical partition holding it."""
    return df.withColumn(name, F.spark_partition_id())


def partition_arrays(
    spark: SparkSession, df: DataFrame, bucket: Column | str, n_buckets: int, value: Column | str, out: str = "values"
) -> DataFrame:
    """One row per bucket ``0..n_buckets-1`` with the sorted values it holds; empty
    buckets give an empty array. Each array holds a whole bucket, so callers
    pass data whose buckets are small (for example already deduplicated)."""
    grouped = df.groupBy(_c(bucket).cast("int").alias("bucket")).agg(F.sort_array(F.collect_list(_c(value))).alias(out))
    buckets = spark.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    empty = F.array().cast(grouped.schema[out].dataType)
    return buckets.join(grouped, "bucket", "left").select("bucket", F.coalesce(F.col(out), empty).alias(out))


def partition_max(df: DataFrame, bucket: Column | str, value: Column | str, out: str = "max_value") -> DataFrame:
    """The maximum value per bucket; buckets without rows are absent."""
    return df.groupBy(_c(bucket).cast("int").alias("bucket")).agg(F.max(_c(value)).alias(out))


def route_partitions(df: DataFrame, n: int, partition: Column | str) -> DataFrame:
    """Places each row in the partition numbered by ``partition`` (0..n-1): a
    caller-defined routing rule instead of a hash of the key."""
    return df.repartitionById(n, _c(partition))


def hash_partition(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """``n`` partitions with equal keys together (hash of the keys)."""
    return df.repartition(n, *keys)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions by merging neighbours, without a shuffle."""
    return df.coalesce(n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions of near-equal row counts (round-robin shuffle)."""
    return df.repartition(n)
