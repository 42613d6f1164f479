"""Jobs along the course of a session: how far it gets, what its searches lead to, and when it is open.

A session is all visit rows sharing a session id. A crawler session may hold
a large share of them, so each hour of a session is worked out by itself
and only what the hours hand on to each other meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from clickloom.functions.times import DAY_SECONDS, hour_text, second_number, time_text
from clickloom.functions.visits import CLICK, ORDER, PAY, action_of, has_list
from clickloom.operators.setops import union_all
from clickloom.plans.sessions import FUNNEL_PAGES
from clickloom.plans.sql_parts import ACTION_SQL, REAL_TIME_SQL, has_list_sql


def session_funnel_depth(
    visits: DataFrame, pages: Sequence[int] = FUNNEL_PAGES, shares: Observation | str = "session_funnel_depth"
) -> DataFrame:
    """How many pages of a funnel each session passes in order, other rows allowed in between.

    Every hour of a session gives an array that says, for each depth at its
    start, which depth its end has; chaining the hours' arrays gives the
    session's depth. The share of sessions that reach each page is observed
    while the result is computed (``reached_1`` and so on). Give an
    ``Observation`` to read it afterwards; under a name it reaches the
    session's query listeners. :func:`session_funnel_shares` returns it as a table."""
    funnel = F.array(*[F.lit(page) for page in pages])
    start = F.array(*[F.lit(depth) for depth in range(len(pages) + 1)])

    def after_visit(depths, visit):
        return F.transform(depths, lambda depth: depth + F.when(F.get(funnel, depth) == visit["page_id"], 1).otherwise(0))

    on_funnel = F.when(F.col("page_id").isin(*pages), F.struct("action_time", "page_id"))
    hours = visits.groupBy("session_id", hour_text("action_time").alias("hour")).agg(F.sort_array(F.collect_set(on_funnel)).alias("visited"))
    passed = hours.select("session_id", "hour", F.aggregate("visited", start, after_visit).alias("depths"))
    chained = F.sort_array(F.collect_list(F.struct("hour", "depths")))
    depth = F.aggregate(chained, F.lit(0), lambda depth, hour: F.get(hour["depths"], depth))
    depths = passed.groupBy("session_id").agg(depth.alias("depth"))
    reached = [F.avg((F.col("depth") >= step).cast("int")).alias(f"reached_{step}") for step in range(1, len(pages) + 1)]
    return depths.observe(shares, F.count(F.lit(1)).alias("sessions"), *reached)


# A session reaches page p + 1 at its first visit of that page after it reached page p.
SESSION_FUNNEL_DEPTH_SQL = """
WITH RECURSIVE reach AS (
  SELECT session_id, 0 AS depth, ('', -1::BIGINT) AS at FROM visit_actions GROUP BY session_id
  UNION ALL
  SELECT r.session_id, r.depth + 1, min((v.action_time, v.page_id))
  FROM reach r JOIN visit_actions v ON v.session_id = r.session_id AND v.page_id = r.depth + 1
       AND (v.action_time, v.page_id) > r.at
  WHERE r.depth < 7 GROUP BY r.session_id, r.depth)
SELECT session_id, max(depth) AS depth FROM reach GROUP BY session_id
"""


def session_funnel_shares(visits: DataFrame, pages: Sequence[int] = FUNNEL_PAGES) -> DataFrame:
    """Per funnel page: how many sessions reach it in order, and their share of all sessions.

    Pages that no session reaches have 0; without any session there are no rows."""
    per_depth = session_funnel_depth(visits, pages).groupBy("depth").agg(F.count(F.lit(1)).alias("sessions"))
    step = F.posexplode(F.array(*[F.lit(page).cast("bigint") for page in pages])).alias("step", "page_id")
    got_there = F.sum(F.when(F.col("depth") > F.col("step"), F.col("sessions")).otherwise(0))
    return (
        per_depth.select("depth", "sessions", step)
        .groupBy("step", "page_id")
        .agg(got_there.alias("reached_sessions"), F.sum("sessions").alias("all"))
        .select("page_id", "reached_sessions", (F.col("reached_sessions") / F.col("all")).alias("share"))
    )


SESSION_FUNNEL_SHARES_SQL = f"""
WITH d AS ({SESSION_FUNNEL_DEPTH_SQL.strip()})
SELECT p.page_id, count(*) FILTER (WHERE depth >= p.page_id) AS reached_sessions, reached_sessions / count(*) AS share
FROM d, (SELECT unnest(range(1, 8)) AS page_id) p GROUP BY p.page_id
"""


def search_attribution(visits: DataFrame) -> DataFrame:
    """Per search keyword: its searches, and the clicks, orders and payments that followed in the same session.

    Each action is credited to the session's latest search at or before its
    time (of several at one time, the first keyword in code-point order).
    Actions without an earlier search are credited to none. A search is first
    carried forward inside its hour; actions before an hour's first search
    then take the last search of the hours before."""
    is_search = has_list("search_keyword")
    action = action_of()
    kinds = {"clicks": CLICK, "orders": ORDER, "pays": PAY}
    moments = visits.groupBy("session_id", "action_time").agg(
        F.min(F.when(is_search, F.col("search_keyword"))).alias("searched"),
        *[F.count_if(action == kind).alias(name) for name, kind in kinds.items()],
    )
    in_hour = Window.partitionBy("session_id", hour_text("action_time")).orderBy("action_time")
    carried = moments.select(
        F.last("searched", ignorenulls=True).over(in_hour).alias("keyword"),
        F.lead(F.lit(True)).over(in_hour).isNull().alias("ends_hour"),
        F.struct("session_id", hour_text("action_time").alias("hour")).alias("place"),
        *kinds,
    )
    # Only actions without a search so far, and what an hour hands on, still need their place in the session.
    at = F.when(F.col("keyword").isNull() | F.col("ends_hour"), F.col("place"))
    summed = carried.groupBy("keyword", at.alias("at")).agg(*[F.sum(name).alias(name) for name in kinds])
    session = [F.col("at")["session_id"], F.when(F.col("at").isNull(), F.xxhash64("keyword"))]
    earlier = (
        Window.partitionBy(*session)
        .orderBy(F.col("at")["hour"], F.asc_nulls_first("keyword"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    credited = summed.withColumn("keyword", F.coalesce("keyword", F.last("keyword", ignorenulls=True).over(earlier)))
    searches = visits.where(is_search).groupBy(F.col("search_keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("searches"))
    both = union_all(
        searches.select("keyword", "searches", *[F.lit(0).cast("bigint").alias(name) for name in kinds]),
        credited.where("keyword IS NOT NULL").select("keyword", F.lit(0).cast("bigint").alias("searches"), *kinds),
    )
    return both.groupBy("keyword").agg(*[F.sum(name).alias(name) for name in ("searches", *kinds)])


SEARCH_ATTRIBUTION_SQL = f"""
WITH a AS (SELECT session_id, action_time, search_keyword AS keyword, {has_list_sql('search_keyword')} AS is_search,
                  {ACTION_SQL} AS action FROM visit_actions),
s AS (SELECT session_id, action_time, min(keyword) AS keyword FROM a WHERE is_search GROUP BY 1, 2),
n AS (SELECT keyword, count(*) AS searches FROM a WHERE is_search GROUP BY keyword),
c AS (SELECT s.keyword, a.action FROM a ASOF JOIN s ON s.session_id = a.session_id AND s.action_time <= a.action_time)
SELECT n.keyword, n.searches, count(*) FILTER (WHERE c.action = 'click') AS clicks,
       count(*) FILTER (WHERE c.action = 'order') AS orders, count(*) FILTER (WHERE c.action = 'pay') AS pays
FROM n LEFT JOIN c ON c.keyword = n.keyword GROUP BY n.keyword, n.searches
"""


def peak_open_sessions(visits: DataFrame) -> DataFrame:
    """Per day with visits: the most sessions open in the same second, and the first such second.

    A session is open from its first to its last action, pauses included.
    Sessions that open and close are summed per second; the balance of all
    earlier days is each day's opening balance, so days are worked through
    side by side."""
    timed = visits.select("session_id", second_number(F.col("action_time")).alias("second")).where("second IS NOT NULL")
    day_of = F.floor(F.col("second") / DAY_SECONDS)
    days = timed.select(day_of.alias("day")).distinct()
    spans = timed.groupBy("session_id").agg(F.min("second").alias("first"), F.max("second").alias("last"))

    def change(second, by: int):
        return F.struct(second.alias("second"), F.lit(by).alias("change"))

    changes = spans.select(F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, -1)))).union(
        days.select(F.col("day") * DAY_SECONDS, F.lit(0))  # midnight counts although nothing may happen then
    )
    per_second = changes.groupBy(day_of.alias("day"), "second").agg(F.sum("change").alias("change"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        per_second.groupBy("day")
        .agg(F.sum("change").alias("change"))
        .select("day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("carried"))
    )
    in_day = Window.partitionBy("day").orderBy("second")
    open_now = per_second.withColumn("so_far", F.sum("change").over(in_day)).join(opening, "day").join(days, "day", "left_semi")
    peak = F.max(F.struct((F.col("so_far") + F.col("carried")).alias("open"), (-F.col("second")).alias("earliest")))
    return open_now.groupBy("day").agg(peak.alias("peak")).select(
        F.substring(time_text(F.col("day") * DAY_SECONDS), 1, 10).alias("day"),
        F.col("peak")["open"].alias("peak_sessions"),
        time_text(-F.col("peak")["earliest"]).alias("peak_time"),
    )


# A day's peak lies at its midnight or where a session begins.
PEAK_OPEN_SESSIONS_SQL = f"""
WITH t AS (SELECT session_id, {REAL_TIME_SQL} AS moment FROM visit_actions),
r AS (SELECT * FROM t WHERE moment IS NOT NULL),
s AS (SELECT session_id, min(moment) AS b, max(moment) AS e FROM r GROUP BY session_id),
p AS (SELECT DISTINCT date_trunc('day', moment)::TIMESTAMP AS moment FROM r UNION SELECT DISTINCT b FROM s),
o AS (SELECT p.moment, count(*) FILTER (WHERE s.b IS NOT NULL) AS n FROM p LEFT JOIN s ON p.moment BETWEEN s.b AND s.e GROUP BY p.moment)
SELECT strftime(moment, '%Y-%m-%d') AS day, max(n) AS peak_sessions,
       strftime(arg_max(moment, (n, -epoch(moment))), '%Y-%m-%d %H:%M:%S') AS peak_time
FROM o GROUP BY 1
"""
