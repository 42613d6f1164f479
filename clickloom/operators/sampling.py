"""Sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 32


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (inside each
    task, no shuffle). With a seed the draw repeats only for the same
    partitioning of ``df``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample(df: DataFrame, fraction: float, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose 64-bit hash of ``columns`` (all by default) and ``seed`` falls
    below ``fraction``: the same rows are kept whatever the partitioning or
    the order of the data. Equal rows are kept or dropped together."""
    cols = list(columns or df.columns)
    draw = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_BUCKETS))
    return df.where(draw < F.lit(int(fraction * _BUCKETS)))
