"""Sinks: text lines, Hadoop SequenceFiles and Parquet folders with a chosen layout.

Every writer refuses to write into an existing folder (Spark's
``errorifexists`` mode), so a rerun never mixes two outputs, and every writer
has a matching reader that returns what was written.
"""

from __future__ import annotations

import io
import pickle

from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.visits import VISIT_COLUMNS, VISIT_SCHEMA

DATE_PARTITION = "dt"


def write_text_lines(lines: DataFrame, path: str, value: Column | str = "value") -> None:
    """Write one text line per row (one file per partition); fails if ``path`` exists."""
    col = F.col(value) if isinstance(value, str) else value
    lines.select(col.alias("value")).write.mode("errorifexists").text(path)


def read_text_values(spark: SparkSession, path: str) -> DataFrame:
    """The values written by :func:`write_text_lines`; only its line feeds separate them, carriage returns belong to a value."""
    return spark.read.option("lineSep", "\n").text(path)


class _LongPickler(pickle._Pickler):
    """Pickles every integer as a long, whatever its size, so the JVM reads all of them as 64-bit numbers."""

    def save_long(self, number: int) -> None:
        data = pickle.encode_long(number)
        self.write(pickle.LONG1 + bytes([len(data)]) + data)

    dispatch = {**pickle._Pickler.dispatch, int: save_long}


class _LongSerializer(CPickleSerializer):
    def dumps(self, obj) -> bytes:
        out = io.BytesIO()
        _LongPickler(out, protocol=2).dump(obj)
        return out.getvalue()


def write_pairs_sequence_file(pairs: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write ``(key, value)`` rows as a Hadoop SequenceFile of Text keys and LongWritable values.

    By itself Spark hands small Python integers to the JVM as 32-bit numbers and large ones as
    64-bit numbers, and one file cannot hold both Writable types; so the pairs are pickled with
    longs only. The conversion runs on the executors, partition by partition."""
    rows = pairs.select(F.col(key).cast("string"), F.col(value).cast("long")).rdd.map(tuple)
    pickled = rows._reserialize(BatchedSerializer(_LongSerializer(), 1000))
    rows.context._jvm.PythonRDD.saveAsSequenceFile(pickled._jrdd, True, path, None)


def read_pairs_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a SequenceFile of Text keys and LongWritable values as ``key string, value long``."""
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])
    rows = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.LongWritable")
    return spark.createDataFrame(rows, schema)


def write_visits_by_date(visits: DataFrame, path: str) -> None:
    """Write visit records as Parquet partitioned by their ``date`` value.

    The folder key ``dt`` copies ``date`` while the column itself stays in the
    files, so values a folder name cannot carry exactly (the empty string)
    read back unchanged. Rows are range-partitioned on (date, session,
    time) first, so each task writes one or two dates and a large date is
    split over several tasks instead of one."""
    laid_out = visits.select(*VISIT_COLUMNS).repartitionByRange("date", "session_id", "action_time")
    laid_out.withColumn(DATE_PARTITION, F.col("date")).write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(path)


def read_visits_by_date(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(VISIT_SCHEMA.fields + [T.StructField(DATE_PARTITION, T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*VISIT_COLUMNS)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet exactly in its current partitioning (one file per
    non-empty partition and partition folder)."""
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", 0)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_visits(spark: SparkSession, path: str, extra: list[T.StructField] | None = None) -> DataFrame:
    """Read visit records written by this module's writers."""
    fields = VISIT_SCHEMA.fields + (extra or [])
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*VISIT_COLUMNS, *[f.name for f in extra or []])


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet data files under ``path`` with their row counts per file.

    Listed by Spark itself (``_metadata.file_path``), so it works on any file
    system the session can read."""
    return (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("file"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
