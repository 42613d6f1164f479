"""Whole-table reports over visit records: counts, distincts, pages, cities, hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.visits import VISIT_COLUMNS, is_click
from clickloom.operators.ranking import top_k, top_n_per_group
from clickloom.plans.sql_parts import VISIT_COLUMNS_SQL

# Relative standard deviation asked of the distinct-user sketch: the error
# bound of 5% then lies five standard deviations out.
DISTINCT_USERS_RSD = 0.01


def _equal_rows_together(visits: DataFrame) -> DataFrame:
    """The rows dealt out by all 13 columns, before anything is gathered from them.

    Nearly all rows are distinct, so an aggregate in the tasks that read the
    table would hold almost every row of a file's split, which is large since
    the files are packed well, and would save no shuffling. After the shuffle
    adaptive execution sets how much one task holds. Copies of one row meet
    in one task and take the room of one row there."""
    return visits.select(*VISIT_COLUMNS).repartition(*VISIT_COLUMNS)


def count_visits(visits: DataFrame) -> DataFrame:
    """Rows and distinct rows (all 13 columns, null equal to null), with one shuffle of the table.

    Rows are first counted per distinct row, then both totals are summed."""
    per_row = _equal_rows_together(visits).groupBy(*VISIT_COLUMNS).agg(F.count(F.lit(1)).alias("m"))
    return per_row.agg(F.sum("m").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "distinct_rows"
    )


COUNT_VISITS_SQL = f"""
SELECT (SELECT count(*) FROM visit_actions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {VISIT_COLUMNS_SQL} FROM visit_actions)) AS distinct_rows
"""


def dedupe_visits(visits: DataFrame) -> DataFrame:
    """Each distinct visit row once."""
    return _equal_rows_together(visits).distinct()


DEDUPE_VISITS_SQL = f"SELECT DISTINCT {VISIT_COLUMNS_SQL} FROM visit_actions"


def search_rows(visits: DataFrame) -> DataFrame:
    """Rows carrying a search keyword (neither SQL null nor the text ``null``)."""
    kw = F.col("search_keyword")
    return visits.where(kw.isNotNull() & (kw != F.lit("null")))


SEARCH_ROWS_SQL = f"SELECT {VISIT_COLUMNS_SQL} FROM visit_actions WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'"


def page_action_counts(visits: DataFrame) -> DataFrame:
    """Rows per page."""
    return visits.groupBy("page_id").agg(F.count(F.lit(1)).alias("actions"))


PAGE_ACTION_COUNTS_SQL = "SELECT page_id, count(*) AS actions FROM visit_actions GROUP BY page_id"


def quietest_pages(visits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pages with the fewest rows (ties by page id), numbered in ``pos``."""
    return top_k(page_action_counts(visits), [F.asc("actions"), F.asc("page_id")], k, rank_col="pos")


QUIETEST_PAGES_SQL = """
SELECT page_id, count(*) AS actions, CAST(row_number() OVER (ORDER BY count(*), page_id) AS INTEGER) AS pos
FROM visit_actions GROUP BY page_id ORDER BY actions, page_id LIMIT 5
"""


def actions_by_hour(visits: DataFrame) -> DataFrame:
    """Rows and click rows per hour of day (characters 12-13 of the action time)."""
    return visits.groupBy(F.substring("action_time", 12, 2).alias("hour")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(is_click()).alias("clicks")
    )


ACTIONS_BY_HOUR_SQL = """
SELECT substr(action_time, 12, 2) AS hour, count(*) AS actions,
       count(*) FILTER (WHERE click_category_id <> -1) AS clicks
FROM visit_actions GROUP BY 1
"""


def earliest_action(visits: DataFrame) -> DataFrame:
    """The first row under (action time, session, page, user, city), as one row.

    A global ``min`` over a struct: each task keeps one candidate, so nothing
    is sorted or shuffled beyond one row per task."""
    key = F.min(F.struct("action_time", "session_id", "page_id", "user_id", "city_id")).alias("first")
    return visits.agg(key).select("first.*").where(F.col("action_time").isNotNull())


EARLIEST_ACTION_SQL = """
SELECT action_time, session_id, page_id, user_id, city_id FROM visit_actions
ORDER BY action_time, session_id, page_id, user_id, city_id LIMIT 1
"""


def city_click_totals(visits: DataFrame) -> DataFrame:
    """Click rows per city."""
    return visits.where(is_click()).groupBy("city_id").agg(F.count(F.lit(1)).alias("click_count"))


CITY_CLICK_TOTALS_SQL = "SELECT city_id, count(*) AS click_count FROM visit_actions WHERE click_category_id <> -1 GROUP BY 1"


def sorted_city_clicks(visits: DataFrame) -> DataFrame:
    """Cities ordered by click rows (descending, ties by city id), numbered in ``pos``.

    The window runs over the per-city totals, one row per city."""
    totals = city_click_totals(visits)
    order = [F.desc("click_count"), F.asc("city_id")]
    return totals.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long")).orderBy("pos")


SORTED_CITY_CLICKS_SQL = """
SELECT city_id, count(*) AS click_count, row_number() OVER (ORDER BY count(*) DESC, city_id) AS pos
FROM visit_actions WHERE click_category_id <> -1 GROUP BY 1 ORDER BY pos
"""


def distinct_users_per_city(visits: DataFrame) -> DataFrame:
    """Exact distinct users per city (the (city, user) pairs are deduplicated first,
    spread over all tasks, so a city holding many rows is no hot spot)."""
    return visits.groupBy("city_id").agg(F.count_distinct("user_id").alias("users"))


DISTINCT_USERS_PER_CITY_SQL = "SELECT city_id, count(DISTINCT user_id) AS users FROM visit_actions GROUP BY 1"


def approx_distinct_users_per_city(visits: DataFrame, rsd: float = DISTINCT_USERS_RSD) -> DataFrame:
    """Distinct users per city estimated with a HyperLogLog++ sketch (one small
    sketch per city and task, merged after the shuffle)."""
    return visits.groupBy("city_id").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def top_keywords_per_day(visits: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most searched keywords of each day (first 10 characters of the
    action time), keywords as exact text, ties by keyword."""
    kw = F.col("search_keyword")
    counts = (
        visits.where(kw.isNotNull() & (kw != F.lit("null")))
        .groupBy(F.substring("action_time", 1, 10).alias("day"), kw.alias("keyword"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    return top_n_per_group(counts, ["day"], [F.desc("searches"), F.asc("keyword")], n)


TOP_KEYWORDS_PER_DAY_SQL = """
WITH c AS (SELECT substr(action_time, 1, 10) AS day, search_keyword AS keyword, count(*) AS searches
           FROM visit_actions WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY searches DESC, keyword) AS rank FROM c)
SELECT day, keyword, searches, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""
