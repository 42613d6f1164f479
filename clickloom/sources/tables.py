"""Typed Parquet tables, one folder or file per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickloom.functions.visits import VISIT_SCHEMA

_LINES = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("value", T.StringType())])

# Expected schema of each table this library reads. Reading with an explicit
# schema skips inference and lets Parquet prune to the projected columns.
TABLE_SCHEMAS = {
    "visit_actions": VISIT_SCHEMA,
    "visit_log_lines": _LINES,
    "ad_click_log": _LINES,
    "text_lines": _LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
