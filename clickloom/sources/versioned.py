"""A table folder that grows by whole additions.

``root/v=<n>/`` holds the rows that addition ``n`` brought. Spark writes a
folder's ``_SUCCESS`` marker only when the writing job commits, and readers
take marked folders alone: a failed run leaves the table as it was, and
nobody sees half an addition. Rows already there are never copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import filesystem


def _number(path: str) -> int:
    """``n`` of a path that holds a folder ``v=<n>``."""
    return next(int(part[2:]) for part in path.split("/") if part.startswith("v=") and part[2:].isdigit())


def committed_additions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the additions that readers see."""
    return sorted(map(_number, filesystem.glob(spark, f"{root}/v=[0-9]*/_SUCCESS")))


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """The rows of all committed additions; none for a new folder."""
    numbers = committed_additions(spark, root)
    if not numbers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/v={n}" for n in numbers])


def add_rows(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the next addition (after every folder present, committed or not); returns its number."""
    taken = [_number(path) for path in filesystem.glob(df.sparkSession, f"{root}/v=[0-9]*")]
    number = max(taken, default=-1) + 1
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{root}/v={number}")
    return number
