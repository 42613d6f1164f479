"""Corrections of the published daily category counts for visits that land later.

Layout of the work folder ``root``:

* ``root/visits/v=<n>/`` - the rows that each run added to the visit table;
* ``root/report/v=<n>/dt=<day>/`` - the published report. The first version holds
  every day, later ones only the days that changed, each of them whole.

Each version also says up to which addition of visits it counts (``covers``).
A run stopped between adding visits and restating the report is therefore
made good by the next one, and no landed visit is counted twice. Nothing is
ever deleted: readers take each day from its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.visits import VISIT_SCHEMA
from clickloom.operators.reuse import computed_once
from clickloom.plans.categories import DAILY_CATEGORY_COUNTS_SQL, daily_category_counts
from clickloom.plans.landing import MERGE_LANDED_VISITS_SQL, merged_visits, new_visit_rows
from clickloom.sources import versioned
from clickloom.sources.sinks import DATE_PARTITION

KEY = ["date", "category_id"]
COUNTS = {"click_count": "clicks", "order_count": "orders", "pay_count": "pays"}
_SCHEMA = f"date string, category_id string, click_count long, order_count long, pay_count long, covers long, v int, {DATE_PARTITION} string"


def _publish(counts: DataFrame, covers: int, root: str) -> None:
    by_day = counts.select(*KEY, *COUNTS, F.lit(covers).cast("long").alias("covers"), F.col("date").alias(DATE_PARTITION))
    versioned.add_rows(by_day.hint("rebalance", DATE_PARTITION), f"{root}/report", partition_by=[DATE_PARTITION])


def _all_versions(spark: SparkSession, root: str) -> DataFrame:
    versions = [f"{root}/report/v={n}" for n in versioned.committed_additions(spark, f"{root}/report")]
    return spark.read.schema(_SCHEMA).option("basePath", f"{root}/report").parquet(*versions)


def published_report(spark: SparkSession, root: str) -> DataFrame:
    """The current daily category counts: each day as its latest version gives it."""
    versions = _all_versions(spark, root)
    latest = versions.groupBy("date").agg(F.max("v").alias("v"))
    return versions.join(latest, ["date", "v"], "left_semi").select(*KEY, *COUNTS)


def restate_category_counts(visits: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Merge landed ``lines`` into the visit table and correct the report under ``root``; returns the counts that changed.

    A new ``root`` first gets the report of ``visits`` as they are. Counts only
    add up, so a correction counts the new rows alone and rewrites the days they
    belong to. Landed lines that the table already holds change nothing, so the
    same lines can be given again."""
    spark = visits.sparkSession
    if not versioned.committed_additions(spark, f"{root}/report"):
        _publish(daily_category_counts(visits), -1, root)
    versioned.add_rows(new_visit_rows(merged_visits(visits, f"{root}/visits"), lines), f"{root}/visits")

    covered = _all_versions(spark, root).agg(F.max("covers")).first()[0]
    pending = [n for n in versioned.committed_additions(spark, f"{root}/visits") if covered is None or n > covered]
    added = spark.read.schema(VISIT_SCHEMA).parquet(*[f"{root}/visits/v={n}" for n in pending])
    more = computed_once(daily_category_counts(added)).withColumnsRenamed({name: f"{name}_more" for name in COUNTS})

    published = published_report(spark, root)
    days = published.join(more.select("date").distinct(), "date", "left_semi").join(more, KEY, "full")
    before = {name: F.coalesce(name, F.lit(0)) for name in COUNTS}
    after = {name: before[name] + F.coalesce(f"{name}_more", F.lit(0)) for name in COUNTS}
    if not more.isEmpty():
        _publish(days.select(*KEY, *[count.alias(name) for name, count in after.items()]), pending[-1], root)
    return days.where(F.greatest(*[F.coalesce(f"{name}_more", F.lit(0)) for name in COUNTS]) > 0).select(
        *KEY,
        *[count.alias(f"{COUNTS[name]}_before") for name, count in before.items()],
        *[count.alias(f"{COUNTS[name]}_after") for name, count in after.items()],
    )


_CORRECTED_SQL = DAILY_CATEGORY_COUNTS_SQL.replace("FROM visit_actions", f"FROM ({MERGE_LANDED_VISITS_SQL.strip()})")
RESTATED_CATEGORY_COUNTS_SQL = f"""
WITH a AS ({_CORRECTED_SQL.strip()}), b AS ({DAILY_CATEGORY_COUNTS_SQL.strip()})
SELECT a.date, a.category_id, coalesce(b.click_count, 0) AS clicks_before, coalesce(b.order_count, 0) AS orders_before,
       coalesce(b.pay_count, 0) AS pays_before, a.click_count AS clicks_after, a.order_count AS orders_after,
       a.pay_count AS pays_after
FROM a LEFT JOIN b ON b.date IS NOT DISTINCT FROM a.date AND b.category_id IS NOT DISTINCT FROM a.category_id
WHERE (a.click_count, a.order_count, a.pay_count) IS DISTINCT FROM (b.click_count, b.order_count, b.pay_count)
"""
