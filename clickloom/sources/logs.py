"""Raw log lines: reading landed text files, validating and parsing them.

Visit-log lines hold 13 fields joined by ``_``; ad-click lines hold
``click_ms province city user ad`` joined by single spaces. Parsing is
expressed with built-in column functions so it runs inside whole-stage code
generation; invalid lines are not dropped silently but returned beside the
parsed rows with a reason, for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import split_pieces
from clickloom.functions.visits import VISIT_COLUMNS, VISIT_NUMERIC_FIELDS, VISIT_SCHEMA, is_long_text

VISIT_SEPARATOR = "_"
VISIT_FIELD_COUNT = len(VISIT_COLUMNS)
AD_SEPARATOR = " "
AD_MIN_FIELDS = 5


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the text files at ``paths``: ``file_path, value``.

    Folders are read recursively, whatever their layout (``dt=...`` or plain
    subfolders); folder names are not turned into columns."""
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))


def _visit_reason(pieces: Column) -> Column:
    """Why a split visit line is invalid, or null when it is valid."""
    reason = F.when(pieces.isNull(), F.lit("null line")).when(F.size(pieces) < VISIT_FIELD_COUNT, F.lit("too few fields"))
    for i in VISIT_NUMERIC_FIELDS:
        reason = reason.when(~is_long_text(F.get(pieces, i)), F.lit(f"bad number in {VISIT_COLUMNS[i]}"))
    return reason


def split_visit_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Validate visit-log lines: adds ``pieces`` and ``reason`` (null when valid)."""
    pieces = split_pieces(value_col, VISIT_SEPARATOR)
    return lines.withColumn("pieces", pieces).withColumn("reason", _visit_reason(F.col("pieces")))


def _typed_visit(pieces: Column) -> list[Column]:
    cols = []
    for i, field in enumerate(VISIT_SCHEMA.fields):
        piece = pieces[i]
        if i in VISIT_NUMERIC_FIELDS:
            piece = piece.cast("bigint")
        cols.append(piece.alias(field.name))
    return cols


def rows_where(df: DataFrame, keep: list[str], condition: Column, fields: list[Column]) -> DataFrame:
    """The ``keep`` columns and ``fields`` of the rows meeting ``condition``.

    Emitted through ``explode`` of a one-element array rather than a filter:
    Catalyst pushes a filter below the projection that splits a line and
    inlines the split into every reference, so a line would be split once per
    field checked; a generator evaluates the split once per line."""
    one = F.explode(F.when(condition, F.array(F.struct(*fields)))).alias("_row")
    return df.select(*keep, one).select(*keep, "_row.*")


def parse_visit_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse visit-log lines into typed visit records.

    Returns ``(visits, rejected)``: ``visits`` has the 13 typed columns (plus the
    ``keep`` columns of ``lines``, first) for every valid line, repeats kept;
    ``rejected`` holds the invalid lines with their ``reason``. Pieces past the
    13th are ignored; text fields are kept exactly, the text ``null`` included.
    """
    keep = keep or []
    checked = split_visit_lines(lines.select(*keep, value_col), value_col)
    ok = F.col("reason").isNull()
    visits = rows_where(checked, keep, ok, _typed_visit(F.col("pieces")))
    rejected = rows_where(checked, keep, ~ok, [F.col(value_col), F.col("reason")])
    return visits, rejected


def ad_fields(value_col: str = "value") -> Column:
    """Fields of an ad-click line under single-space splitting."""
    return split_pieces(value_col, AD_SEPARATOR)


def parse_ad_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse ad-click lines into ``province, ad`` pairs (fields 1 and 4).

    Also exposes ``click_ms_text`` (field 0) and ``city`` (field 2). Lines with
    fewer than five fields are returned in ``rejected`` with a reason.
    Fields are kept as exact text: a doubled space shifts later fields.
    """
    keep = keep or []
    split = lines.select(*keep, value_col, ad_fields(value_col).alias("fields"))
    fields = F.col("fields")
    ok = F.coalesce(F.size(fields) >= AD_MIN_FIELDS, F.lit(False))
    clicks = rows_where(
        split, keep, ok,
        [fields[0].alias("click_ms_text"), fields[1].alias("province"), fields[2].alias("city"), fields[4].alias("ad")],
    )
    rejected = rows_where(split, keep, ~ok, [F.col(value_col), F.lit("too few fields").alias("reason")])
    return clicks, rejected
