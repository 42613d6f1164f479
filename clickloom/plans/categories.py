"""Category jobs over visit records: who clicked, ordered and paid what.

Every visit row has one action - a click if it carries a click category,
else an order if it carries an order list, else a payment if it carries a pay
list. A click touches its click category (as decimal text); an order or a
payment touches every entry of its list, repeats included, entries kept as
untrimmed text. All counts below are counts of such touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.visits import CLICK, NONE, ORDER, PAY, action_of, has_list, is_click, list_entries, touched_categories
from clickloom.operators.ranking import top_k, top_n_per_group
from clickloom.operators.reuse import computed_once
from clickloom.plans.sql_parts import ACTION_SQL, TOUCHES_CTE, VISIT_COLUMNS_SQL, entries_sql, has_list_sql

TOP_CATEGORY_COUNT = 10
TOP_CITY_COUNT = 10
TOP_PRODUCT_COUNT = 3


def with_action(visits: DataFrame) -> DataFrame:
    """Adds ``action``: click, order, pay or none."""
    return visits.withColumn("action", action_of())


def visit_action_types(visits: DataFrame) -> DataFrame:
    """Every visit row tagged with its single action."""
    return visits.select("session_id", "user_id", "page_id", "action_time", "city_id", action_of().alias("action"))


VISIT_ACTION_TYPES_SQL = f"""
SELECT session_id, user_id, page_id, action_time, city_id, {ACTION_SQL} AS action FROM visit_actions
"""


def category_action_rows(visits: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per category touched by each visit row, tagged with the row's action."""
    acted = visits.withColumn("action", action_of()).where(F.col("action") != F.lit(NONE))
    return acted.select(
        "session_id", "action_time", "page_id", "city_id", *extra, "action",
        F.explode(touched_categories("action")).alias("category_id"),
    )


CATEGORY_ACTION_ROWS_SQL = f"""
WITH {TOUCHES_CTE}
SELECT session_id, action_time, page_id, city_id, action, category_id FROM touches
"""


def _count_actions() -> list:
    return [
        F.count_if(F.col("action") == F.lit(CLICK)).alias("click_count"),
        F.count_if(F.col("action") == F.lit(ORDER)).alias("order_count"),
        F.count_if(F.col("action") == F.lit(PAY)).alias("pay_count"),
    ]


def category_counters(visits: DataFrame) -> DataFrame:
    """Click, order and payment touches per category (one row per touched category).

    One explode and one hash aggregate; the partial aggregate before the
    shuffle collapses a hot category to one row per task."""
    touches = visits.withColumn("action", action_of()).where(F.col("action") != F.lit(NONE)).select(
        "action", F.explode(touched_categories("action")).alias("category_id")
    )
    return touches.groupBy("category_id").agg(*_count_actions())


CATEGORY_COUNTERS_SQL = f"""
WITH {TOUCHES_CTE}
SELECT * FROM counters
"""


def _top_categories_order():
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def top_categories(visits: DataFrame, k: int = TOP_CATEGORY_COUNT) -> DataFrame:
    """The ``k`` categories ranked by clicks, then orders, then payments (ties by id)."""
    return top_k(category_counters(visits), _top_categories_order(), k)


TOP_CATEGORIES_SQL = f"""
WITH {TOUCHES_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
FROM counters
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
"""


def top_categories_by_clicks(visits: DataFrame, k: int = TOP_CATEGORY_COUNT) -> DataFrame:
    """The ``k`` categories with the most clicks, ranked by clicks alone (ties by id)."""
    return top_k(category_counters(visits), [F.desc("click_count"), F.asc("category_id")], k)


TOP_CATEGORIES_BY_CLICKS_SQL = f"""
WITH {TOUCHES_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, category_id) AS INTEGER) AS rank
FROM counters ORDER BY click_count DESC, category_id LIMIT 10
"""


def category_city_counters(visits: DataFrame) -> DataFrame:
    """Touches per (category, city) and action: the one aggregate both the
    category ranking and the city drill-down are derived from, so the visit
    table is scanned once."""
    touches = visits.withColumn("action", action_of()).where(F.col("action") != F.lit(NONE)).select(
        "city_id", "action", F.explode(touched_categories("action")).alias("category_id")
    )
    return touches.groupBy("category_id", "city_id").agg(*_count_actions())


def top_cities_per_category(visits: DataFrame, k: int = TOP_CATEGORY_COUNT, n: int = TOP_CITY_COUNT) -> DataFrame:
    """For each of the top ``k`` categories, the ``n`` cities with the most clicks on it.

    The per-(category, city) aggregate is computed once (one scan of the
    visit table) and checkpointed; it is small, one row per category and
    city. The ranking of categories sums it per category, and the ``k``
    winners (a bounded, broadcast side) select the click counts of their
    cities."""
    per_city = computed_once(category_city_counters(visits))
    counters = per_city.groupBy("category_id").agg(
        F.sum("click_count").alias("click_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("pay_count").alias("pay_count"),
    )
    best = top_k(counters, _top_categories_order(), k).select("category_id")
    clicks = per_city.where(F.col("click_count") > 0).join(F.broadcast(best), "category_id", "left_semi")
    return top_n_per_group(
        clicks.select("category_id", "city_id", "click_count"),
        ["category_id"],
        [F.desc("click_count"), F.asc("city_id")],
        n,
    )


TOP_CITIES_PER_CATEGORY_SQL = f"""
WITH {TOUCHES_CTE},
best AS (SELECT category_id FROM counters
         ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
per_city AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, city_id, count(*) AS click_count
  FROM visit_actions WHERE click_category_id <> -1
    AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM best)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, city_id) AS rank FROM per_city)
SELECT category_id, city_id, CAST(click_count AS BIGINT) AS click_count, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
"""


def category_funnel_by_city(visits: DataFrame) -> DataFrame:
    """Per (category, city): click, order and payment touches and how clicks
    turn into orders and orders into payments (null when the divisor is 0)."""
    c = category_city_counters(visits)
    return c.select(
        "category_id", "city_id", "click_count", "order_count", "pay_count",
        F.when(F.col("click_count") > 0, F.col("order_count") / F.col("click_count")).alias("order_per_click"),
        F.when(F.col("order_count") > 0, F.col("pay_count") / F.col("order_count")).alias("pay_per_order"),
    )


CATEGORY_FUNNEL_BY_CITY_SQL = f"""
WITH {TOUCHES_CTE},
c AS (SELECT category_id, city_id,
             count(*) FILTER (WHERE action = 'click') AS click_count,
             count(*) FILTER (WHERE action = 'order') AS order_count,
             count(*) FILTER (WHERE action = 'pay') AS pay_count
      FROM touches GROUP BY 1, 2)
SELECT *, CASE WHEN click_count > 0 THEN order_count / click_count END AS order_per_click,
          CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_per_order
FROM c
"""


def top_category_click_rows(visits: DataFrame, k: int = TOP_CATEGORY_COUNT) -> DataFrame:
    """Click rows (all 13 columns) whose category is one of the top ``k``.

    The winners are at most ``k`` rows, so they are broadcast; the click
    filter is pushed into the Parquet scan."""
    best = top_categories(visits, k).select(F.col("category_id").alias("_best"))
    clicks = visits.where(is_click())
    return clicks.join(
        F.broadcast(best), clicks["click_category_id"].cast("string") == best["_best"], "left_semi"
    )


TOP_CATEGORY_CLICK_ROWS_SQL = f"""
WITH {TOUCHES_CTE},
best AS (SELECT category_id FROM counters
         ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10)
SELECT {VISIT_COLUMNS_SQL} FROM visit_actions
WHERE click_category_id <> -1 AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM best)
"""


def category_conversion_rates(visits: DataFrame) -> DataFrame:
    """Per category: orders per click and payments per order (null when the divisor is 0)."""
    c = category_counters(visits)
    return c.select(
        "category_id", "click_count", "order_count", "pay_count",
        F.when(F.col("click_count") > 0, F.col("order_count") / F.col("click_count")).alias("order_per_click"),
        F.when(F.col("order_count") > 0, F.col("pay_count") / F.col("order_count")).alias("pay_per_order"),
    )


CATEGORY_CONVERSION_RATES_SQL = f"""
WITH {TOUCHES_CTE}
SELECT *, CASE WHEN click_count > 0 THEN order_count / click_count END AS order_per_click,
          CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_per_order
FROM counters
"""


def daily_category_counts(visits: DataFrame) -> DataFrame:
    """Click, order and payment touches per logged day (the date column) and category."""
    touches = category_action_rows(visits, extra=("date",))
    return touches.groupBy("date", "category_id").agg(*_count_actions())


DAILY_CATEGORY_COUNTS_SQL = f"""
WITH {TOUCHES_CTE}
SELECT date, category_id,
       CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE action = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE action = 'pay') AS BIGINT) AS pay_count
FROM touches GROUP BY date, category_id
"""


def city_category_clicks(visits: DataFrame) -> DataFrame:
    """Click rows per (click category, city)."""
    return (
        visits.where(is_click())
        .groupBy(F.col("click_category_id").alias("category_id"), "city_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


CITY_CATEGORY_CLICKS_SQL = """
SELECT click_category_id AS category_id, city_id, count(*) AS clicks
FROM visit_actions WHERE click_category_id <> -1 GROUP BY 1, 2
"""


def top_products_per_category(visits: DataFrame, n: int = TOP_PRODUCT_COUNT) -> DataFrame:
    """For every clicked category, the ``n`` most clicked products (ties by product id)."""
    counts = (
        visits.where(is_click())
        .groupBy(F.col("click_category_id").alias("category_id"), F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    return top_n_per_group(counts, ["category_id"], [F.desc("click_count"), F.asc("product_id")], n)


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH c AS (SELECT click_category_id AS category_id, click_product_id AS product_id, count(*) AS click_count
           FROM visit_actions WHERE click_category_id <> -1 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, product_id) AS rank FROM c)
SELECT category_id, product_id, click_count, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
"""


def _order_rows(visits: DataFrame) -> DataFrame:
    """Visit rows whose action is order, with ``entries``: the size of the order list."""
    return visits.where(~is_click() & has_list("order_category_ids")).withColumn(
        "entries", F.size(list_entries("order_category_ids")).cast("long")
    )


def mean_order_size_by_city(visits: DataFrame) -> DataFrame:
    """Per city: order rows, ordered category entries and entries per order row."""
    return _order_rows(visits).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("entries").alias("entries"),
        (F.sum("entries") / F.count(F.lit(1))).alias("mean_entries"),
    )


MEAN_ORDER_SIZE_BY_CITY_SQL = f"""
WITH o AS (SELECT city_id, len({entries_sql('order_category_ids')}) AS n FROM visit_actions
           WHERE click_category_id = -1 AND {has_list_sql('order_category_ids')})
SELECT city_id, count(*) AS order_rows, CAST(sum(n) AS BIGINT) AS entries, sum(n) / count(*) AS mean_entries
FROM o GROUP BY city_id
"""


def total_ordered_entries(visits: DataFrame) -> DataFrame:
    """Ordered category entries summed over all order rows, and the number of order rows."""
    return _order_rows(visits).agg(F.sum("entries").alias("total_entries"), F.count(F.lit(1)).alias("order_rows"))


TOTAL_ORDERED_ENTRIES_SQL = f"""
SELECT CAST(sum(len({entries_sql('order_category_ids')})) AS BIGINT) AS total_entries, count(*) AS order_rows
FROM visit_actions WHERE click_category_id = -1 AND {has_list_sql('order_category_ids')}
"""


def explode_paid_products(visits: DataFrame) -> DataFrame:
    """One row per paid product entry of every row carrying a pay list, whatever its action."""
    return visits.where(has_list("pay_product_ids")).select(
        "session_id", "action_time", "city_id",
        F.explode(list_entries("pay_product_ids")).alias("product_id"),
    )


EXPLODE_PAID_PRODUCTS_SQL = f"""
SELECT session_id, action_time, city_id, unnest({entries_sql('pay_product_ids')}) AS product_id
FROM visit_actions WHERE {has_list_sql('pay_product_ids')}
"""


def session_click_order_counts(visits: DataFrame) -> DataFrame:
    """Per (session, category): its click rows and its order entries.

    The run-length form of the categories a session clicked and ordered,
    side by side: repeating each category ``clicks`` (or ``order_entries``)
    times and sorting gives the session's clicked (or ordered) list. One row
    per session and category touched by a click or an order, whatever the
    session's length."""
    touches = category_action_rows(visits).where(F.col("action").isin(CLICK, ORDER))
    return touches.groupBy("session_id", "category_id").agg(
        F.count_if(F.col("action") == F.lit(CLICK)).alias("clicks"),
        F.count_if(F.col("action") == F.lit(ORDER)).alias("order_entries"),
    )


SESSION_CLICK_ORDER_COUNTS_SQL = f"""
WITH {TOUCHES_CTE}
SELECT session_id, category_id, count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'order') AS order_entries
FROM touches WHERE action IN ('click', 'order') GROUP BY 1, 2
"""


def click_order_match_counts(visits: DataFrame) -> DataFrame:
    """Per (session, category): click rows, order entries and their matches.

    A click and an order entry match when they share the session and the
    category text (``' 7'`` and ``'07'`` never equal ``'7'``). ``matches`` is
    ``clicks * order_entries``, the number of (click, order entry) pairs,
    counted without producing the pairs themselves: the pair count of a
    crawler session grows with the square of its rows, the counts do not.
    Only pairs with at least one match appear.
    """
    counts = session_click_order_counts(visits)
    return counts.where((F.col("clicks") > 0) & (F.col("order_entries") > 0)).withColumn(
        "matches", F.col("clicks") * F.col("order_entries")
    )


CLICK_ORDER_MATCH_COUNTS_SQL = f"""
WITH {TOUCHES_CTE},
c AS (SELECT session_id, category_id, count(*) FILTER (WHERE action = 'click') AS clicks,
             count(*) FILTER (WHERE action = 'order') AS order_entries
      FROM touches WHERE action IN ('click', 'order') GROUP BY 1, 2)
SELECT session_id, category_id, clicks, order_entries, clicks * order_entries AS matches
FROM c WHERE clicks > 0 AND order_entries > 0
"""
