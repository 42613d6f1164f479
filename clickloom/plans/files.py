"""Jobs that write their results as files and return what reads back.

Text exports print pairs and lists the way the reports have always been
printed (``(word,3)``, ``(7,List((12,900), (31,870)))``); table rewrites change
only the file layout, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.visits import VISIT_COLUMNS
from clickloom.operators.layout import coalesce_partitions, hash_partition, rebalance
from clickloom.plans import ads, buckets, categories, text
from clickloom.plans.sql_parts import AD_CLICKS_CTE, TOKENS_CTE, TOUCHES_CTE, VISIT_COLUMNS_SQL
from clickloom.sources import sinks
from clickloom.sources.filesystem import exists

COMPACT_FILES = 8
REBALANCE_FILES = 64
SESSION_FILES = 64


def pair_text(key, value):
    """``(key,value)`` as printed text."""
    return F.concat(F.lit("("), key, F.lit(","), value.cast("string"), F.lit(")"))


def export_word_count_text(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the word counts as ``(word,n)`` text lines to ``path``; returns the lines read back."""
    counts = text.word_count(lines)
    sinks.write_text_lines(counts, path, pair_text(F.col("word"), F.col("n")))
    return sinks.read_text_values(spark, path)


EXPORT_WORD_COUNT_TEXT_SQL = f"""
WITH {TOKENS_CTE}
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS value FROM tokens GROUP BY word
"""


def top_ads_lines(log: DataFrame) -> DataFrame:
    """One printed line per province: ``(province,List((ad,clicks), ...))`` in rank order.

    Each province holds at most three ranked ads, so the per-province list is
    bounded."""
    best = ads.top_ads_per_province(log)
    per_province = best.groupBy("province").agg(
        F.sort_array(F.collect_list(F.struct("rank", "ad", "click_count"))).alias("ranked")
    )
    items = F.transform("ranked", lambda x: pair_text(x["ad"], x["click_count"]))
    return per_province.select(
        F.concat(F.lit("("), F.col("province"), F.lit(",List("), F.array_join(items, ", "), F.lit("))")).alias("value")
    )


def export_top_ads_text(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Write each province's top three ads as one printed line to ``path``; returns the lines read back."""
    sinks.write_text_lines(top_ads_lines(log), path)
    return sinks.read_text_values(spark, path)


EXPORT_TOP_ADS_TEXT_SQL = f"""
WITH {AD_CLICKS_CTE},
c AS (SELECT province, ad, count(*) AS click_count FROM ad_clicks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, ad) AS rank FROM c)
SELECT '(' || province || ',List(' || string_agg('(' || ad || ',' || CAST(click_count AS VARCHAR) || ')', ', ' ORDER BY rank)
       || '))' AS value
FROM r WHERE rank <= 3 GROUP BY province
"""


def save_category_counts_sequence_file(spark: SparkSession, visits: DataFrame, path: str) -> DataFrame:
    """Save clicks per category (every touched category, 0 for order/pay-only
    ones) as a SequenceFile; returns the pairs read back."""
    counts = categories.category_counters(visits).select(F.col("category_id").alias("key"), F.col("click_count").alias("value"))
    sinks.write_pairs_sequence_file(counts, path)
    return sinks.read_pairs_sequence_file(spark, path)


SAVE_CATEGORY_COUNTS_SEQUENCE_FILE_SQL = f"""
WITH {TOUCHES_CTE}
SELECT category_id AS key, click_count AS value FROM counters
"""


def save_visits_by_date(spark: SparkSession, visits: DataFrame, path: str) -> DataFrame:
    """Save visit records as Parquet partitioned by day; returns the rows read back."""
    sinks.write_visits_by_date(visits, path)
    return sinks.read_visits_by_date(spark, path)


ALL_VISITS_SQL = f"SELECT {VISIT_COLUMNS_SQL} FROM visit_actions"


def compact_visit_files(spark: SparkSession, visits: DataFrame, path: str, n: int = COMPACT_FILES) -> DataFrame:
    """Rewrite visit records into at most ``n`` files by merging partitions
    (no shuffle); returns the rows read back."""
    sinks.write_parquet(coalesce_partitions(visits.select(*VISIT_COLUMNS), n), path)
    return sinks.read_visits(spark, path)


def rebalance_visit_files(spark: SparkSession, visits: DataFrame, path: str, k: int = REBALANCE_FILES) -> DataFrame:
    """Rewrite visit records into exactly ``k`` files of near-equal row counts
    (round-robin, whatever the skew of any column); returns the rows read back."""
    sinks.write_parquet(rebalance(visits.select(*VISIT_COLUMNS), k), path)
    return sinks.read_visits(spark, path)


def partition_visits_by_session(spark: SparkSession, visits: DataFrame, path: str, k: int = SESSION_FILES) -> DataFrame:
    """Rewrite visit records into at most ``k`` files with every session whole in
    one file (hash of the session id); returns the rows read back.

    A session is never split, so the file holding the largest session is at
    least that session's size."""
    sinks.write_parquet(hash_partition(visits.select(*VISIT_COLUMNS), k, "session_id"), path)
    return sinks.read_visits(spark, path)


def route_users_by_parity(spark: SparkSession, visits: DataFrame, path: str) -> DataFrame:
    """Write visit rows of even and odd users to separate folders (``part=0`` and
    ``part=1``); returns the rows read back with ``part``.

    Each folder is written by itself, from its own pass over ``visits``: a single
    write to both would first sort all rows of a task by folder, in memory."""
    if exists(spark, path):
        raise FileExistsError(path)
    routed = buckets.with_user_parity(visits)
    for part in (0, 1):
        sinks.write_parquet(routed.where(F.col("part") == part).drop("part"), f"{path}/part={part}")
    return sinks.read_visits(spark, path, extra=[T.StructField("part", T.IntegerType())])
