"""Streaming versions of the counting jobs.

Each ``start_*`` function starts a stream over arriving files and returns
the running query; each ``current_*`` function reads the result as of the
last completed micro-batch. Running aggregates live in the state store,
partitioned by key like any shuffle, so a hot key is one state entry, not one
task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.visits import VISIT_COLUMNS
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.sequences import pair_totals
from clickloom.plans import ads as ad_plans
from clickloom.plans import categories as category_plans
from clickloom.plans import landing as landing_plans
from clickloom.plans import sessions as session_plans
from clickloom.plans import text as text_plans
from clickloom.sources import sinks
from clickloom.streaming.common import latest_rows, run_keyed_aggregate

# Word counts ------------------------------------------------------------------


def start_word_count(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running occurrences of every token of the arriving text lines."""
    return run_keyed_aggregate(text_plans.word_count(lines), output, checkpoint, available_now)


def current_word_count(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, ["word"]).select("word", "n")


# Category counters ------------------------------------------------------------


def start_category_counters(visits: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running click, order and payment touches per category of the arriving visit rows."""
    return run_keyed_aggregate(category_plans.category_counters(visits), output, checkpoint, available_now)


def current_category_counters(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, ["category_id"]).select("category_id", "click_count", "order_count", "pay_count")


# Top ads ------------------------------------------------------------------------


def start_ad_counts(log: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running clicks per (province, ad) of the arriving ad-click lines; late lines count like any other."""
    return run_keyed_aggregate(ad_plans.ad_counts(ad_plans.ad_clicks(log)), output, checkpoint, available_now)


def current_top_ads_per_province(spark: SparkSession, output: str, n: int = ad_plans.TOP_ADS) -> DataFrame:
    """Each province's top ``n`` ads over the running counts."""
    counts = latest_rows(spark, output, ["province", "ad"]).select("province", "ad", "click_count")
    return top_n_per_group(counts, ["province"], [F.desc("click_count"), F.asc("ad")], n)


# Ad clicks per minute -------------------------------------------------------------


def start_ad_clicks_per_minute(log: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running clicks per province and UTC minute of click time.

    No watermark: a line landing hours late still counts in its own minute,
    at the price of keeping one state entry per (province, minute) seen."""
    counts = ad_plans.clicks_per_period(log, ad_plans.MINUTE_MS, "minute")
    return run_keyed_aggregate(counts, output, checkpoint, available_now)


def current_ad_clicks_per_minute(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, ["province", "minute"]).select("province", "minute", "clicks")


# Page conversion -------------------------------------------------------------------


def start_session_entries(visits: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of visit rows per (session, action time, page).

    This compact state determines every session's page sequence, so a late
    row that falls between two earlier rows changes the pairs derived from
    it, exactly as if it had arrived in order."""
    entries = visits.groupBy("session_id", "action_time", "page_id").agg(F.count(F.lit(1)).alias("m"))
    return run_keyed_aggregate(entries, output, checkpoint, available_now)


def current_page_conversion(spark: SparkSession, output: str, pages=session_plans.FUNNEL_PAGES) -> DataFrame:
    """Funnel jump rates over the running session entries."""
    entries = latest_rows(spark, output, ["session_id", "action_time", "page_id"])
    pairs = pair_totals(entries, ["session_id"], "action_time", "page_id", entries=entries)
    steps = session_plans.funnel_steps(pages)
    cond = F.lit(False)
    for a, b in steps:
        cond = cond | ((F.col("from_value") == a) & (F.col("to_value") == b))
    jumps = pairs.where(cond).groupBy(
        F.col("from_value").alias("from_page"), F.col("to_value").alias("to_page")
    ).agg(F.sum("pairs").alias("jumps"))
    visits = entries.groupBy(F.col("page_id").alias("from_page")).agg(F.sum("m").alias("visits"))
    return jumps.join(visits, "from_page").select(
        "from_page", "to_page", "jumps", "visits", (F.col("jumps") / F.col("visits")).alias("rate")
    )


# Visit-log ingestion ------------------------------------------------------------------


def start_visit_log_ingest(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving landed visit-log lines into ``table``, one query, one pass.

    Valid lines land in ``status=valid/dt=<day>/`` as typed visit records and
    invalid lines in ``status=quarantine/`` with file and reason. Spark's file
    sink commits every micro-batch in its log, so each batch appears exactly
    once, also after a restart from the checkpoint; readers go through the
    table root, where that log is kept."""
    writer = (
        landing_plans.checked_visit_rows(lines)
        .writeStream.format("parquet")
        .partitionBy("status", sinks.DATE_PARTITION)
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_INGESTED_SCHEMA = (
    "file_path string, value string, reason string, date string, user_id bigint, session_id string, "
    "page_id bigint, action_time string, search_keyword string, click_category_id bigint, "
    "click_product_id bigint, order_category_ids string, order_product_ids string, pay_category_ids string, "
    "pay_product_ids string, city_id bigint, status string, dt string"
)


def current_ingested_visits(spark: SparkSession, table: str) -> DataFrame:
    """The committed typed visit records of the ingest stream."""
    rows = spark.read.schema(_INGESTED_SCHEMA).parquet(table)
    return rows.where(F.col("status") == F.lit(landing_plans.VALID)).select(*VISIT_COLUMNS)


def current_quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """The committed invalid lines of the ingest stream: ``file_path, value, reason``."""
    rows = spark.read.schema(_INGESTED_SCHEMA).parquet(table)
    return rows.where(F.col("status") == F.lit(landing_plans.QUARANTINE)).select("file_path", "value", "reason")
