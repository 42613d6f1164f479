"""Small samples of a few large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def low_hashes(rows: DataFrame, group: str, hash_col: str, n: int) -> DataFrame:
    """``rows`` whose hash is low for the size of their group: about ``4 * n`` distinct hashes of each, at least ``n`` if it has them.

    The ``n`` lowest hashes of each group are then found among few rows. For
    groups that are few by their nature, such as two labels: their sizes are
    sent to every task, so that rows are left out before any shuffle."""
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.approx_count_distinct(hash_col).alias("_size"))
    share = F.col(hash_col) / 2.0**64 + 0.5
    low = rows.join(F.broadcast(sizes), F.col(group) == F.col("_group")).where(share * F.col("_size") <= 4 * n)
    return low.drop("_group", "_size")
