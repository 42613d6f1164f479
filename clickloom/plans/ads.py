"""Ad-click jobs.

Every ad-click line with at least five single-space-separated fields is one
click (no de-duplication); field 1 is the province, field 2 the city and
field 4 the ad, all kept as exact text. Field 0 is the click time in epoch
milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.relational import observed
from clickloom.plans.sql_parts import AD_CLICKS_CTE, entries_sql
from clickloom.sources.logs import AD_MIN_FIELDS, ad_fields, parse_ad_lines, read_text_lines

TOP_ADS = 3


def ad_clicks(log: DataFrame) -> DataFrame:
    """Parsed clicks: ``file_path, click_ms_text, province, city, ad``."""
    clicks, _ = parse_ad_lines(log, keep=["file_path"])
    return clicks


def ingest_ad_log(log: DataFrame) -> DataFrame:
    """Province and ad of every line with at least five fields, with its file."""
    return ad_clicks(log).select("file_path", "province", "ad")


INGEST_AD_LOG_SQL = f"WITH {AD_CLICKS_CTE} SELECT file_path, province, ad FROM ad_clicks"


def ad_counts(clicks: DataFrame, by: str = "province") -> DataFrame:
    return clicks.groupBy(by, "ad").agg(F.count(F.lit(1)).alias("click_count"))


def top_ads_per_province(log: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """The ``n`` most clicked ads of each province (ties by ad text)."""
    return top_n_per_group(ad_counts(ad_clicks(log)), ["province"], [F.desc("click_count"), F.asc("ad")], n)


TOP_ADS_PER_PROVINCE_SQL = f"""
WITH {AD_CLICKS_CTE},
c AS (SELECT province, ad, count(*) AS click_count FROM ad_clicks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, ad) AS rank FROM c)
SELECT province, ad, click_count, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
"""


def top_ads_per_city(log: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """The ``n`` most clicked ads of each city (field 2; ties by ad text)."""
    return top_n_per_group(ad_counts(ad_clicks(log), "city"), ["city"], [F.desc("click_count"), F.asc("ad")], n)


TOP_ADS_PER_CITY_SQL = f"""
WITH {AD_CLICKS_CTE},
c AS (SELECT city, ad, count(*) AS click_count FROM ad_clicks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY click_count DESC, ad) AS rank FROM c)
SELECT city, ad, click_count, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
"""


def ad_click_share(log: DataFrame) -> DataFrame:
    """Clicks per (province, ad) and the ad's share of its province's clicks.

    The province total is a window over the per-(province, ad) counts, one
    row per ad, so a province holding many clicks is no hot spot."""
    counts = ad_counts(ad_clicks(log))
    total = F.sum("click_count").over(Window.partitionBy("province"))
    return counts.withColumn("share", F.col("click_count") / total)


AD_CLICK_SHARE_SQL = f"""
WITH {AD_CLICKS_CTE},
c AS (SELECT province, ad, count(*) AS click_count FROM ad_clicks GROUP BY 1, 2)
SELECT province, ad, click_count, click_count / sum(click_count) OVER (PARTITION BY province) AS share FROM c
"""


# Epoch milliseconds of the first moment after the year 9999.
_YEAR_10000_MS = 253_402_300_800_000


def click_time_floor(ms_text: Column, unit_ms: int) -> Column:
    """The UTC wall-clock start of the ``unit_ms`` period holding an epoch-ms text,
    as ``timestamp_ntz`` (independent of the session time zone); null unless
    the text is ASCII digits and its year at most 9999."""
    ms = F.when(ms_text.rlike("\\A[0-9]+\\z"), ms_text.try_cast("bigint"))
    seconds = F.when(ms < _YEAR_10000_MS, (ms - ms % F.lit(unit_ms)) / F.lit(1000))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.floor(seconds).cast("decimal(18,0)"))


def clicks_per_period(log: DataFrame, unit_ms: int, name: str) -> DataFrame:
    """Clicks per province and period of click time; lines whose time is not digits are skipped."""
    clicks = ad_clicks(log).withColumn(name, click_time_floor(F.col("click_ms_text"), unit_ms))
    return clicks.where(F.col(name).isNotNull()).groupBy("province", name).agg(F.count(F.lit(1)).alias("clicks"))


HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def ad_clicks_by_province_hour(log: DataFrame) -> DataFrame:
    """Clicks per province and UTC hour of the click time (not of landing)."""
    return clicks_per_period(log, HOUR_MS, "hour")


AD_CLICKS_BY_PROVINCE_HOUR_SQL = f"""
WITH {AD_CLICKS_CTE}
SELECT province, date_trunc('hour', make_timestamp(CAST(click_ms_text AS BIGINT) * 1000)) AS hour, count(*) AS clicks
FROM ad_clicks WHERE regexp_full_match(click_ms_text, '[0-9]+') GROUP BY 1, 2
"""


AD_CLICKS_PER_MINUTE_SQL = f"""
WITH {AD_CLICKS_CTE}
SELECT province, date_trunc('minute', make_timestamp(CAST(click_ms_text AS BIGINT) * 1000)) AS minute, count(*) AS clicks
FROM ad_clicks WHERE regexp_full_match(click_ms_text, '[0-9]+') GROUP BY 1, 2
"""


def ingest_ad_files(log: DataFrame, root: str) -> dict:
    """Parse ad-click lines and write them in one pass: ``root/status=valid/``
    holds ``file_path, province, ad`` (plus the click time text and city) and
    ``root/status=quarantine/`` the lines with fewer than five fields, with a
    reason. Returns the totals ``lines``, ``clicks`` and ``short_lines``."""
    fields = ad_fields("value")
    ok = F.coalesce(F.size(fields) >= AD_MIN_FIELDS, F.lit(False))
    out = log.select(
        "file_path",
        F.when(~ok, F.col("value")).alias("value"),
        F.when(~ok, F.lit("too few fields")).alias("reason"),
        F.when(ok, fields[0]).alias("click_ms_text"),
        F.when(ok, fields[1]).alias("province"),
        F.when(ok, fields[2]).alias("city"),
        F.when(ok, fields[4]).alias("ad"),
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )
    valid = F.col("status") == F.lit("valid")
    out, metrics = observed(
        out, "ad_log_ingest", lines=F.count(F.lit(1)), clicks=F.count_if(valid), short_lines=F.count_if(~valid)
    )
    out.write.mode("errorifexists").partitionBy("status").parquet(root)
    return dict(metrics.get)


def read_ingested_ads(spark: SparkSession, root: str) -> DataFrame:
    """``file_path, province, ad`` of the clicks written by :func:`ingest_ad_files`."""
    schema = "file_path string, province string, ad string, status string"
    return spark.read.schema(schema).parquet(root).where(F.col("status") == "valid").drop("status")


def top_ads_per_province_of_files(spark: SparkSession, paths: str | list[str], n: int = TOP_ADS) -> DataFrame:
    """Each province's top ``n`` ads from landed ad-click log files, one row per line."""
    return top_ads_per_province(read_text_lines(spark, paths), n)


def top_ads_per_province_counted(log: DataFrame, n: int = TOP_ADS):
    """:func:`top_ads_per_province` plus the count of skipped lines.

    Returns ``(result, totals)``: after an action on ``result``, ``totals()``
    gives ``lines``, ``clicks`` and ``short_lines`` (lines with fewer than
    five fields), observed while the lines are read and parsed; nothing is
    scanned twice."""
    read, lines_seen = observed(log.select("value"), "ad_lines_read", lines=F.count(F.lit(1)))
    clicks, clicks_seen = observed(parse_ad_lines(read)[0], "ad_clicks_parsed", clicks=F.count(F.lit(1)))
    result = top_n_per_group(ad_counts(clicks), ["province"], [F.desc("click_count"), F.asc("ad")], n)

    def totals() -> dict:
        lines, parsed = lines_seen.get["lines"], clicks_seen.get["clicks"]
        return {"lines": lines, "clicks": parsed, "short_lines": lines - parsed}

    return result, totals


LANDING_SPAN_START_MS = 1_772_323_200_000  # 2026-03-01 00:00:00 UTC
_HOUR_MS = 3_600_000


def click_ms(text: Column) -> Column:
    """Epoch milliseconds of a click; null unless the text is ASCII digits within 64-bit range."""
    return F.when(text.rlike("\\A[0-9]+\\z"), text.try_cast("bigint"))


def late_ad_lines(log: DataFrame, span_start_ms: int = LANDING_SPAN_START_MS) -> DataFrame:
    """Ad-click lines that landed in a later hour than their click, with both hours counted from ``span_start_ms``.

    A file's landing hour is the number after ``/h=`` in its path. Lines with
    fewer than five fields, without a readable click time or without a
    landing hour are left out; clicks dated after their landing hour are not late."""
    fields = ad_fields()
    landing_hour = F.regexp_extract("file_path", "/h=([0-9]+)", 1).try_cast("bigint")
    since_start = F.when(F.size(fields) >= AD_MIN_FIELDS, click_ms(fields[0])) - span_start_ms
    click_hour = F.floor((since_start - F.pmod(since_start, F.lit(_HOUR_MS))) / _HOUR_MS)
    hours = log.select("file_path", "value", landing_hour.alias("landing_hour"), click_hour.alias("click_hour"))
    return hours.withColumn("hours_late", F.col("landing_hour") - F.col("click_hour")).where("hours_late > 0")


LATE_AD_LINES_SQL = f"""
WITH s AS (SELECT *, {entries_sql('value', ' ')} AS f FROM ad_click_log),
h AS (SELECT file_path, value, TRY_CAST(regexp_extract(file_path, '/h=([0-9]+)', 1) AS BIGINT) AS landing_hour,
             TRY_CAST(f[1] AS BIGINT) - 1772323200000 AS ms
      FROM s WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+'))
SELECT file_path, value, landing_hour, (ms - ((ms % 3600000) + 3600000) % 3600000) // 3600000 AS click_hour,
       landing_hour - click_hour AS hours_late
FROM h WHERE hours_late > 0
"""
