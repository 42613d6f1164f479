"""Ranking: global top-k and top-n per group.

Both rank with ``row_number`` (positions are never shared; ties do not extend
the result) over a total order that callers complete with an id column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered 1..k in ``rank_col``.

    Planned as a ``TakeOrderedAndProject`` (each task keeps its own k best, the
    final merge sees at most k rows per task), so no full sort or shuffle of
    ``df`` happens; the numbering window then runs over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per ``group``, numbered 1..n in ``rank_col`` under ``order``.

    The ``row_number() <= n`` filter lets Spark insert a ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most n rows per group; a
    group holding a large share of the rows therefore costs no more in the
    shuffle than any other. Callers pass ``df`` already aggregated per
    (group, item), so each window partition holds one row per item.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
