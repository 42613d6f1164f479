"""Landed visit-log lines: parsing, validation metrics, lateness and
reconciliation against the typed visit table.

A landed line is valid when it splits on ``_`` into at least 13 pieces and
the numeric pieces (user, page, click category, click product, city) are an
optional sign followed by ASCII digits within 64-bit range. Valid lines become
typed visit rows; invalid ones are set aside with their file and a reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.times import iso_date
from clickloom.functions.visits import VISIT_COLUMNS, VISIT_NUMERIC_FIELDS, VISIT_SCHEMA
from clickloom.operators.relational import lookup_join, observed
from clickloom.operators.setops import intersect_distinct, subtract_rows, union_all
from clickloom.plans.sql_parts import PARSED_LANDED_CTE, VISIT_COLUMNS_SQL, entries_sql
from clickloom.sources import versioned
from clickloom.sources.logs import (
    AD_MIN_FIELDS,
    VISIT_FIELD_COUNT,
    ad_fields,
    parse_visit_lines,
    read_text_lines,
    split_visit_lines,
)
from clickloom.sources.sinks import DATE_PARTITION

VALID, QUARANTINE = "valid", "quarantine"


def parse_landed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(visits, rejected)``: typed rows of the valid lines (with ``file_path``) and
    the invalid lines with ``file_path``, ``value`` and ``reason``."""
    return parse_visit_lines(lines, keep=["file_path"])


def ingest_visit_log(lines: DataFrame) -> DataFrame:
    """Typed visit records of every valid landed line, repeats kept."""
    visits, _ = parse_landed(lines)
    return visits.select(*VISIT_COLUMNS)


INGEST_VISIT_LOG_SQL = f"WITH {PARSED_LANDED_CTE} SELECT {VISIT_COLUMNS_SQL} FROM landed"


def ingest_line_metrics(lines: DataFrame, totals: Observation | str = "visit_log_lines") -> DataFrame:
    """Per landed file: lines read, valid and invalid.

    The totals of the run are observed while the result is computed. Give an
    ``Observation`` to read them afterwards; under a name they reach the
    session's query listeners."""
    checked = split_visit_lines(lines)
    per_file = checked.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"),
    )
    return per_file.observe(totals, *[F.sum(name).alias(name) for name in ("lines", "valid_lines", "invalid_lines")])


INGEST_LINE_METRICS_SQL = f"""
WITH {PARSED_LANDED_CTE}
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE NOT valid) AS invalid_lines
FROM checked GROUP BY file_path
"""


def landing_day(file_path: Column) -> Column:
    """The ten characters after ``dt=`` in a landed file path (null without ``dt=``)."""
    at = F.instr(file_path, "dt=")
    return F.when(at > 0, F.substring(file_path, at + 3, 10))


def late_visit_lines(lines: DataFrame) -> DataFrame:
    """Valid landed lines whose own date is before the day their file landed."""
    visits, _ = parse_landed(lines)
    with_day = visits.withColumn("landing_day", landing_day(F.col("file_path")))
    late = with_day.where(F.col("date") < F.col("landing_day"))
    return late.select(
        "file_path", "landing_day", "date", "session_id", "action_time",
        F.datediff(iso_date(F.col("landing_day")), iso_date(F.col("date"))).cast("int").alias("days_late"),
    )


LATE_VISIT_LINES_SQL = f"""
WITH {PARSED_LANDED_CTE},
d AS (SELECT *, CASE WHEN strpos(file_path, 'dt=') > 0 THEN substr(file_path, strpos(file_path, 'dt=') + 3, 10) END
                 AS landing_day FROM landed)
SELECT file_path, landing_day, date, session_id, action_time,
       CAST(date_diff('day',
            CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(landing_day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime(landing_day, '%Y-%m-%d') AS DATE) END)
            AS INTEGER) AS days_late
FROM d WHERE date < landing_day
"""


def late_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per landed file with late lines: its landing day, how many of its valid
    lines are late, and the most days any of them is late (null when no late
    line has valid dates)."""
    late = late_visit_lines(lines)
    return late.groupBy("file_path", "landing_day").agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("days_late").alias("max_days_late")
    )


LATE_LINES_PER_FILE_SQL = f"""
SELECT file_path, landing_day, count(*) AS late_lines, max(days_late) AS max_days_late
FROM ({LATE_VISIT_LINES_SQL.strip()}) GROUP BY file_path, landing_day
"""


def all_visit_rows(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """The visit table stacked with the parsed landed rows, every copy kept."""
    return union_all(visits.select(*VISIT_COLUMNS), ingest_visit_log(lines))


ALL_VISIT_ROWS_SQL = f"""
WITH {PARSED_LANDED_CTE}
SELECT {VISIT_COLUMNS_SQL} FROM visit_actions UNION ALL SELECT {VISIT_COLUMNS_SQL} FROM landed
"""


def _met_by(visits: DataFrame, landed: DataFrame) -> DataFrame:
    """The visit rows that share session and action time with a landed row.

    Only these can equal one, so the whole-row comparison that follows
    shuffles few of the table's rows at full width. Neither column is null."""
    keys = landed.select("session_id", "action_time").distinct()
    return visits.select(*VISIT_COLUMNS).join(keys, ["session_id", "action_time"], "left_semi").select(*VISIT_COLUMNS)


def redelivered_visit_rows(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct landed row that the visit table already holds, once."""
    landed = ingest_visit_log(lines)
    return intersect_distinct(landed, _met_by(visits, landed))


REDELIVERED_VISIT_ROWS_SQL = f"""
WITH {PARSED_LANDED_CTE}
SELECT {VISIT_COLUMNS_SQL} FROM landed INTERSECT SELECT {VISIT_COLUMNS_SQL} FROM visit_actions
"""


def rows_to_add(visits: DataFrame, landed: DataFrame) -> DataFrame:
    """The ``landed`` visit records equal to no row of ``visits``, each copy kept."""
    return subtract_rows(landed, _met_by(visits, landed))


def new_visit_rows(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Parsed landed rows equal to no visit row, each copy kept."""
    return rows_to_add(visits, ingest_visit_log(lines))


NEW_VISIT_ROWS_SQL = f"""
WITH {PARSED_LANDED_CTE}
SELECT {VISIT_COLUMNS_SQL} FROM landed l
WHERE NOT EXISTS (SELECT 1 FROM visit_actions v WHERE
  v.date IS NOT DISTINCT FROM l.date AND v.user_id IS NOT DISTINCT FROM l.user_id
  AND v.session_id IS NOT DISTINCT FROM l.session_id AND v.page_id IS NOT DISTINCT FROM l.page_id
  AND v.action_time IS NOT DISTINCT FROM l.action_time AND v.search_keyword IS NOT DISTINCT FROM l.search_keyword
  AND v.click_category_id IS NOT DISTINCT FROM l.click_category_id
  AND v.click_product_id IS NOT DISTINCT FROM l.click_product_id
  AND v.order_category_ids IS NOT DISTINCT FROM l.order_category_ids
  AND v.order_product_ids IS NOT DISTINCT FROM l.order_product_ids
  AND v.pay_category_ids IS NOT DISTINCT FROM l.pay_category_ids
  AND v.pay_product_ids IS NOT DISTINCT FROM l.pay_product_ids AND v.city_id IS NOT DISTINCT FROM l.city_id)
"""


def merge_landed_visits(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """The visit table after merging the landed rows it does not hold yet.

    Rows are only added, never updated or removed; merging the same lines
    again adds nothing."""
    return union_all(visits.select(*VISIT_COLUMNS), new_visit_rows(visits, lines))


MERGE_LANDED_VISITS_SQL = f"""
SELECT {VISIT_COLUMNS_SQL} FROM visit_actions
UNION ALL
SELECT * FROM ({NEW_VISIT_ROWS_SQL.strip()})
"""


VISIT_IDENTITY = ["session_id", "action_time", "page_id"]


def changed_redeliveries(visits: DataFrame, lines: DataFrame, identity: list[str] = VISIT_IDENTITY) -> DataFrame:
    """Fields of visits that were landed again with another value than the visit table holds.

    A visit is known by its ``identity`` columns. Only visits with exactly one
    distinct row on each side are compared, since otherwise it is unclear which
    rows belong together. One row per differing field, both values as text;
    null differs from any text."""
    fields = [name for name in VISIT_COLUMNS if name not in identity]
    landed = ingest_visit_log(lines)
    keys = landed.select(*identity).distinct()

    def single(rows: DataFrame, side: str) -> DataFrame:
        return (
            rows.select(*VISIT_COLUMNS)
            .distinct()
            .groupBy(*identity)
            .agg(F.count(F.lit(1)).alias("rows"), F.any_value(F.struct(*fields)).alias(side))
            .where("rows = 1")
            .drop("rows")
        )

    both = single(visits.join(keys, identity, "left_semi"), "table").join(single(landed, "landed"), identity)
    values = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("table")[name].cast("string").alias("table_value"),
            F.col("landed")[name].cast("string").alias("landed_value"),
        )
        for name in fields
    ]
    differing = F.filter(F.array(*values), lambda v: ~v["table_value"].eqNullSafe(v["landed_value"]))
    return both.select(*identity, F.inline(differing))


CHANGED_REDELIVERIES_SQL = f"""
WITH {PARSED_LANDED_CTE},
t AS (SELECT * FROM (SELECT DISTINCT {VISIT_COLUMNS_SQL} FROM visit_actions)
      QUALIFY count(*) OVER (PARTITION BY session_id, action_time, page_id) = 1),
l AS (SELECT * FROM (SELECT DISTINCT {VISIT_COLUMNS_SQL} FROM landed)
      QUALIFY count(*) OVER (PARTITION BY session_id, action_time, page_id) = 1),
b AS (SELECT session_id, action_time, page_id, unnest([
        {", ".join(
            f"{{field: '{name}', a: CAST(t.{name} AS VARCHAR), b: CAST(l.{name} AS VARCHAR)}}"
            for name in VISIT_COLUMNS if name not in VISIT_IDENTITY)}]) AS v
      FROM t JOIN l USING (session_id, action_time, page_id))
SELECT session_id, action_time, page_id, v.field, v.a AS table_value, v.b AS landed_value
FROM b WHERE v.a IS DISTINCT FROM v.b
"""


def session_landed_counts(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Per session of the visit table: its rows there, and its valid landed lines (0 when none landed)."""
    in_table = visits.groupBy("session_id").agg(F.count(F.lit(1)).alias("table_rows"))
    landed = ingest_visit_log(lines).groupBy("session_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    return lookup_join(in_table, landed, "session_id", "landed_rows", default=0)


SESSION_LANDED_COUNTS_SQL = f"""
WITH {PARSED_LANDED_CTE},
n AS (SELECT session_id, count(*) AS landed_rows FROM landed GROUP BY session_id)
SELECT v.session_id, count(*) AS table_rows, coalesce(any_value(n.landed_rows), 0) AS landed_rows
FROM visit_actions v LEFT JOIN n ON n.session_id = v.session_id GROUP BY v.session_id
"""


def rejected_log_lines(visit_lines: DataFrame, ad_lines: DataFrame, totals: Observation | str = "rejected_log_lines") -> DataFrame:
    """Every landed visit and ad line that the loaders set aside, with its log and the reason.

    The reason is ``fields`` for too few fields, else ``number``. The lines
    read and rejected per log are observed while the result is computed. Give
    an ``Observation`` to read them afterwards; under a name they reach the
    session's query listeners."""
    few = F.lit("fields")
    visits = split_visit_lines(visit_lines).select(
        F.lit("visits").alias("log"), "file_path", "value",
        F.when(F.col("reason").isNotNull(), F.when(F.size("pieces") >= VISIT_FIELD_COUNT, F.lit("number")).otherwise(few)).alias("reason"),
    )
    enough = F.coalesce(F.size(ad_fields()) >= AD_MIN_FIELDS, F.lit(False))
    ads = ad_lines.select(F.lit("ads").alias("log"), "file_path", "value", F.when(~enough, few).alias("reason"))
    counted = union_all(visits, ads).observe(
        totals,
        *[F.count_if(F.col("log") == log).alias(f"{log}_read") for log in ("visits", "ads")],
        *[F.count_if((F.col("log") == log) & F.col("reason").isNotNull()).alias(f"{log}_rejected") for log in ("visits", "ads")],
    )
    return counted.where("reason IS NOT NULL")


REJECTED_LOG_LINES_SQL = f"""
WITH {PARSED_LANDED_CTE}
SELECT 'visits' AS log, file_path, value, CASE WHEN len(p) < 13 THEN 'fields' ELSE 'number' END AS reason
FROM checked WHERE NOT valid
UNION ALL
SELECT 'ads', file_path, value, 'fields' FROM ad_click_log WHERE len({entries_sql('value', ' ')}) < 5
"""


def checked_visit_rows(lines: DataFrame) -> DataFrame:
    """Landed lines as one frame holding both outcomes, for a single-pass write.

    Valid lines carry the 13 typed columns and ``status = 'valid'`` (with
    ``dt``, their date, for partitioning); invalid lines carry ``value`` and
    ``reason`` with ``status = 'quarantine'``. ``file_path`` is kept for both.
    """
    checked = split_visit_lines(lines)
    ok = F.col("reason").isNull()
    typed = []
    for i, field in enumerate(VISIT_SCHEMA.fields):
        piece = F.col("pieces")[i]
        if i in VISIT_NUMERIC_FIELDS:
            piece = piece.cast("bigint")
        typed.append(F.when(ok, piece).alias(field.name))
    return checked.select(
        "file_path",
        F.when(~ok, F.col("value")).alias("value"),
        "reason",
        *typed,
        F.when(ok, F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("status"),
        F.when(ok, F.col("pieces")[0]).alias(DATE_PARTITION),
    )


def ingest_visit_files(lines: DataFrame, root: str) -> dict:
    """Validate, parse and write landed visit-log lines in one pass over them.

    Writes ``root/status=valid/dt=<date>/`` (typed visit records partitioned
    by day, with their ``file_path``) and ``root/status=quarantine/`` (the
    invalid lines with ``file_path``, ``value`` and ``reason``). Returns the
    run totals ``lines``, ``valid_lines`` and ``invalid_lines``, gathered
    while the rows are written (no second pass). Rows of one day are brought
    together first, and large days split, so files are few and of even size.
    """
    valid = F.col("status") == F.lit(VALID)
    out, metrics = observed(
        checked_visit_rows(lines), "visit_log_ingest",
        lines=F.count(F.lit(1)), valid_lines=F.count_if(valid), invalid_lines=F.count_if(~valid),
    )
    by_day = out.hint("rebalance", "status", DATE_PARTITION)
    by_day.write.mode("errorifexists").partitionBy("status", DATE_PARTITION).parquet(root)
    totals = dict(metrics.get)
    logging.getLogger(__name__).info("visit log lines written to %s: %s", root, totals)
    return totals


def read_ingested_visits(spark: SparkSession, *roots: str, base_path: str | None = None) -> DataFrame:
    """The typed visit records written by :func:`ingest_visit_files` under ``roots``.

    Several roots read together need ``base_path``, their common parent."""
    schema = T.StructType(
        [T.StructField("file_path", T.StringType())]
        + VISIT_SCHEMA.fields
        + [T.StructField("status", T.StringType()), T.StructField(DATE_PARTITION, T.StringType())]
    )
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(*roots).where(F.col("status") == VALID).select(*VISIT_COLUMNS)


def read_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The invalid lines written by :func:`ingest_visit_files`: ``file_path, value, reason``."""
    schema = f"file_path string, value string, reason string, status string, {DATE_PARTITION} string"
    return spark.read.schema(schema).parquet(root).where(F.col("status") == QUARANTINE).select("file_path", "value", "reason")


def merged_visits(visits: DataFrame, root: str) -> DataFrame:
    """``visits`` with the rows that earlier merges added under ``root``."""
    return union_all(visits.select(*VISIT_COLUMNS), versioned.read_current(visits.sparkSession, root, VISIT_SCHEMA))


def merge_into_table(visits: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Merge the valid landed ``lines`` into the table made of ``visits`` and the rows added under ``root``.

    Only landed rows equal to no row of the table are written (see
    :func:`new_visit_rows`). They belong to the table once their write
    commits, so a failed run leaves it unchanged. Returns the merged table."""
    versioned.add_rows(new_visit_rows(merged_visits(visits, root), lines), root)
    return merged_visits(visits, root)


def ingest_visit_log_files(spark: SparkSession, paths: str | list[str], root: str) -> dict:
    """Read landed visit-log files one row per line and ingest them into ``root``
    (see :func:`ingest_visit_files`); returns the run totals."""
    return ingest_visit_files(read_text_lines(spark, paths), root)
