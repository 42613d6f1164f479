"""Jobs over user and city buckets: tagging, per-bucket extremes and folds.

A user bucket is ``user_id`` modulo 8 taken non-negative; a city bucket is
``city_id`` modulo 8 the same way. The folds add a fixed zero value once per
bucket (see :mod:`clickloom.operators.folds`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.visits import VISIT_COLUMNS, is_click, non_negative_mod
from clickloom.operators.folds import fold_all, fold_by_key, max_then_sum_by_key
from clickloom.operators.layout import partition_arrays, partition_max
from clickloom.operators.sampling import bernoulli_sample
from clickloom.plans.sql_parts import VISIT_COLUMNS_SQL

BUCKETS = 8
TOTAL_ZERO = 10
FOLD_ZERO = 3
PEAK_ZERO = 0


def user_bucket(n: int = BUCKETS):
    return non_negative_mod("user_id", n)


def visits_with_bucket(visits: DataFrame, n: int = BUCKETS) -> DataFrame:
    """Every visit row with its user bucket."""
    return visits.select(*VISIT_COLUMNS, user_bucket(n).alias("bucket"))


VISITS_WITH_BUCKET_SQL = f"""
SELECT {VISIT_COLUMNS_SQL}, CAST(((user_id % 8) + 8) % 8 AS INTEGER) AS bucket FROM visit_actions
"""


def bucket_max_page(visits: DataFrame, n: int = BUCKETS) -> DataFrame:
    """The highest page id per user bucket holding rows."""
    return partition_max(visits, user_bucket(n), "page_id", out="max_page")


BUCKET_MAX_PAGE_SQL = """
SELECT CAST(((user_id % 8) + 8) % 8 AS INTEGER) AS bucket, max(page_id) AS max_page FROM visit_actions GROUP BY 1
"""


def bucket_arrays(spark: SparkSession, visits: DataFrame, n: int = BUCKETS) -> DataFrame:
    """For each of ``n`` city buckets, its distinct city ids in ascending order.

    Cities are deduplicated first (a small aggregate), so each bucket's array
    holds distinct cities only, whatever the number of rows."""
    cities = visits.select("city_id").distinct()
    return partition_arrays(spark, cities, non_negative_mod("city_id", n), n, "city_id", out="city_ids")


BUCKET_ARRAYS_SQL = """
WITH c AS (SELECT DISTINCT city_id FROM visit_actions),
g AS (SELECT CAST(((city_id % 8) + 8) % 8 AS INTEGER) AS bucket, list_sort(list(city_id)) AS city_ids FROM c GROUP BY 1)
SELECT CAST(r.range AS INTEGER) AS bucket, coalesce(g.city_ids, []::BIGINT[]) AS city_ids
FROM range(8) r LEFT JOIN g ON g.bucket = r.range
"""


def _clicks(visits: DataFrame) -> DataFrame:
    return visits.where(is_click())


def bucketed_click_total(visits: DataFrame, n: int = BUCKETS, zero: int = TOTAL_ZERO) -> DataFrame:
    """Clicks counted with ``zero`` added once per user bucket (empty ones too) and once more."""
    return fold_all(_clicks(visits), user_bucket(n), n, F.lit(1), zero, out="total")


BUCKETED_CLICK_TOTAL_SQL = """
SELECT CAST(count(*) + 9 * 10 AS BIGINT) AS total FROM visit_actions WHERE click_category_id <> -1
"""


def category_bucket_peak_sum(visits: DataFrame, n: int = BUCKETS, zero: int = PEAK_ZERO) -> DataFrame:
    """Per clicked category: the highest page in each user bucket holding it
    (at least ``zero``), summed over those buckets."""
    clicks = _clicks(visits).withColumnRenamed("click_category_id", "category_id")
    return max_then_sum_by_key(clicks, ["category_id"], user_bucket(n), "page_id", zero, out="peak_sum")


CATEGORY_BUCKET_PEAK_SUM_SQL = """
WITH b AS (SELECT click_category_id AS category_id, ((user_id % 8) + 8) % 8 AS bucket, greatest(0, max(page_id)) AS peak
           FROM visit_actions WHERE click_category_id <> -1 GROUP BY 1, 2)
SELECT category_id, CAST(sum(peak) AS BIGINT) AS peak_sum FROM b GROUP BY 1
"""


def category_bucket_fold(visits: DataFrame, n: int = BUCKETS, zero: int = FOLD_ZERO) -> DataFrame:
    """Per clicked category: its clicks plus ``zero`` for every user bucket holding it."""
    clicks = _clicks(visits).withColumnRenamed("click_category_id", "category_id")
    return fold_by_key(clicks, ["category_id"], user_bucket(n), F.lit(1), zero, out="folded").select(
        "category_id", F.col("folded").cast("long").alias("folded")
    )


CATEGORY_BUCKET_FOLD_SQL = """
WITH b AS (SELECT click_category_id AS category_id, ((user_id % 8) + 8) % 8 AS bucket, 3 + count(*) AS folded
           FROM visit_actions WHERE click_category_id <> -1 GROUP BY 1, 2)
SELECT category_id, CAST(sum(folded) AS BIGINT) AS folded FROM b GROUP BY 1
"""


def user_parity() -> Column:
    """1 when the user id is odd (negative odd ids included), else 0."""
    return F.when(F.col("user_id") % 2 != 0, F.lit(1)).otherwise(F.lit(0))


def with_user_parity(visits: DataFrame) -> DataFrame:
    """Every visit row with ``part``: its user id's parity."""
    return visits.select(*VISIT_COLUMNS, user_parity().alias("part"))


ROUTE_USERS_BY_PARITY_SQL = f"""
SELECT {VISIT_COLUMNS_SQL}, CASE WHEN user_id % 2 <> 0 THEN 1 ELSE 0 END AS part FROM visit_actions
"""


def sample_visits(visits: DataFrame, fraction: float = 0.5, seed: int | None = None) -> DataFrame:
    """Each visit row kept independently with probability ``fraction`` (Bernoulli
    sampling inside each task; no shuffle)."""
    return bernoulli_sample(visits.select(*VISIT_COLUMNS), fraction, seed)
