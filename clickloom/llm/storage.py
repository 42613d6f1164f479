"""Intermediate results kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.session import fresh_work_path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read from there.

    Later branches read only the columns they need, nothing is computed
    twice, and no lost executor can take rows with it."""
    path = fresh_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
