"""What advertisers are charged for: clicks that don't follow a charged click too soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.reuse import computed_once
from clickloom.plans.ads import click_ms
from clickloom.plans.sql_parts import entries_sql
from clickloom.sources.logs import AD_MIN_FIELDS, ad_fields, rows_where

DAY_MS = 86_400_000
_PAIR = ["user", "ad"]


def _user_clicks(log: DataFrame) -> DataFrame:
    """``user, ad, ms`` of every line with at least five fields and a readable click time."""
    fields = F.col("fields")
    read = F.coalesce(F.size(fields) >= AD_MIN_FIELDS, F.lit(False)) & click_ms(F.get(fields, 0)).isNotNull()
    found = [fields[3].alias("user"), fields[4].alias("ad"), click_ms(fields[0]).alias("ms")]
    return rows_where(log.select(ad_fields().alias("fields")), [], read, found)


def _with_next(clicks: DataFrame, pause_ms: int) -> DataFrame:
    """``clicks`` with ``next``: the user's first click on the ad at least ``pause_ms`` later, or null.

    A click looks for its next one in the period of ``pause_ms`` that holds
    the moment its pause ends, and then in later periods, of which only the
    first click counts. So no task needs more than one period of a user's
    clicks on an ad."""
    # A pause that ends beyond the largest long has no click after it.
    pause_end = F.try_add("ms", F.lit(pause_ms))
    looked_for = F.inline(
        F.array(
            F.struct(F.col("ms").alias("at"), F.col("ms").alias("click"), F.lit(None).cast("bigint").alias("after")),
            F.struct(pause_end.alias("at"), F.lit(None).cast("bigint").alias("click"), F.col("ms").alias("after")),
        )
    )
    moments = clicks.select(*_PAIR, "opening", looked_for).withColumn("period", F.col("at") - F.col("at") % pause_ms)
    from_here = Window.partitionBy(*_PAIR, "period").orderBy(F.desc("at"), F.asc_nulls_first("after"))
    same_period = moments.withColumn("same", F.min("click").over(from_here.rowsBetween(Window.unboundedPreceding, 0)))

    later_periods = Window.partitionBy(*_PAIR).orderBy(F.desc("period")).rowsBetween(Window.unboundedPreceding, -1)
    first_clicks = moments.groupBy(*_PAIR, "period").agg(F.min("click").alias("first_click"))
    later = first_clicks.select(*_PAIR, "period", F.min("first_click").over(later_periods).alias("later"))
    return (
        same_period.where("after IS NOT NULL")
        .join(later, [*_PAIR, "period"], "left")
        .select(*_PAIR, "opening", F.col("after").alias("ms"), F.coalesce("same", "later").alias("next"))
    )


def _chain_lengths(linked: DataFrame) -> DataFrame:
    """``user, ad, length``: how many clicks follow from each opening click by ``next``, itself included.

    Each round joins every click with the one it points at and takes over
    that one's count and pointer, so the distance covered doubles."""
    counted = computed_once(linked.withColumn("length", F.lit(1).cast("bigint")))
    while not counted.where("next IS NOT NULL").isEmpty():
        reached = counted.select(*_PAIR, F.col("ms").alias("next"), F.col("next").alias("further"), F.col("length").alias("more"))
        counted = computed_once(
            counted.join(reached, [*_PAIR, "next"], "left").select(
                *_PAIR, "opening", "ms", F.col("further").alias("next"), (F.col("length") + F.coalesce("more", F.lit(0))).alias("length")
            )
        )
    return counted.where("opening").select(*_PAIR, "length")


def billable_ad_clicks(log: DataFrame, pause_ms: int = DAY_MS) -> DataFrame:
    """Per ad: all clicks, distinct users, and the clicks its advertiser pays for.

    A user's first click on an ad is billable, and so is each one at least
    ``pause_ms`` after the last billable one; free clicks don't restart the
    pause. Repeated lines, and clicks of a user on an ad in one millisecond,
    are billed once. Lines with fewer than five fields or without a readable
    click time are skipped.

    Most users never come back to an ad after the pause. They are settled by
    one aggregate, and only the clicks of the others are followed."""
    if pause_ms <= 0:
        raise ValueError("pause_ms must be positive")
    clicks = _user_clicks(log)
    pairs = computed_once(
        clicks.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("clicks"), F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))
    )
    returning = pairs.where(F.col("last_ms") - F.col("first_ms") >= pause_ms).select(*_PAIR, "first_ms")
    followed = clicks.join(returning, _PAIR).select(*_PAIR, "ms", (F.col("ms") == F.col("first_ms")).alias("opening")).distinct()
    repeats = _chain_lengths(_with_next(computed_once(followed), pause_ms)).groupBy("ad").agg(F.sum(F.col("length") - 1).alias("repeats"))
    per_ad = pairs.groupBy("ad").agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"))
    return per_ad.join(repeats, "ad", "left").select(
        "ad", "clicks", "users", (F.col("users") + F.coalesce("repeats", F.lit(0))).alias("billable_clicks")
    )


BILLABLE_AD_CLICKS_SQL = f"""
WITH RECURSIVE s AS (SELECT {entries_sql('value', ' ')} AS f FROM ad_click_log),
c AS (SELECT f[4] AS user_text, f[5] AS ad, CAST(TRY_CAST(f[1] AS BIGINT) AS HUGEINT) AS ms
      FROM s WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
b AS (SELECT user_text, ad, min(ms) AS ms FROM c GROUP BY 1, 2
      UNION ALL
      SELECT c.user_text, c.ad, min(c.ms) AS ms
      FROM b JOIN c ON c.user_text = b.user_text AND c.ad = b.ad AND c.ms >= b.ms + {DAY_MS} GROUP BY 1, 2),
n AS (SELECT ad, count(*) AS billable_clicks FROM b GROUP BY 1)
SELECT ad, count(*) AS clicks, count(DISTINCT user_text) AS users, any_value(billable_clicks) AS billable_clicks
FROM c JOIN n USING (ad) GROUP BY ad
"""
