"""Session and page-flow jobs.

A session is all visit rows sharing a session id, ordered by action time (as
text) and then by page id. A jump is a pair of consecutive rows of a session;
pairs are formed over the whole session before any page filter, so a detour
1 -> 9 -> 2 is not a 1 -> 2 jump. Consecutive pairs come from
:mod:`clickloom.operators.sequences`, which never places a whole session in
one task, so a crawler session holding a large share of the rows costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.ranking import top_k
from clickloom.operators.sequences import ordered_positions, pair_totals

FUNNEL_PAGES = (1, 2, 3, 4, 5, 6, 7)
SESSION = ["session_id"]


def funnel_steps(pages: Sequence[int]) -> list[tuple[int, int]]:
    """The consecutive steps of a funnel: (p1, p2), (p2, p3), ..."""
    return list(zip(pages, pages[1:]))


def _is_step(pages: Sequence[int]):
    cond = F.lit(False)
    for a, b in funnel_steps(pages):
        cond = cond | ((F.col("from_page") == F.lit(a)) & (F.col("to_page") == F.lit(b)))
    return cond


def page_transition_counts(visits: DataFrame) -> DataFrame:
    """Occurrences of every page-to-page jump inside sessions."""
    pairs = pair_totals(visits, SESSION, "action_time", "page_id")
    return pairs.select(
        F.col("from_value").alias("from_page"), F.col("to_value").alias("to_page"), F.col("pairs").alias("jumps")
    )


PAGE_TRANSITION_COUNTS_SQL = """
WITH s AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt
           FROM visit_actions)
SELECT page_id AS from_page, nxt AS to_page, count(*) AS jumps FROM s WHERE nxt IS NOT NULL GROUP BY 1, 2
"""


def _conversion(visits: DataFrame, group: list[str], keep: list[str], pages: Sequence[int]) -> DataFrame:
    """Every row of a page starts one pair (the last of a session without a next page),
    so one set of pair counts gives both the jumps and the visits."""
    pairs = pair_totals(visits, group, "action_time", "page_id", keep=keep, with_ends=True)
    visits_of_page = F.sum("pairs").over(Window.partitionBy(*keep, "from_value"))
    return (
        pairs.select(
            *keep,
            F.col("from_value").alias("from_page"),
            F.col("to_value").alias("to_page"),
            F.col("pairs").alias("jumps"),
            visits_of_page.alias("visits"),
        )
        .where(_is_step(pages))
        .select(*keep, "from_page", "to_page", "jumps", "visits", (F.col("jumps") / F.col("visits")).alias("rate"))
    )


def page_conversion(visits: DataFrame, pages: Sequence[int] = FUNNEL_PAGES) -> DataFrame:
    """Jump rates along a page funnel.

    For each step (a, b): jumps a -> b over all sessions, divided by every
    visit row on page a (any action, session ends included). Steps without
    jumps are absent. Both counts come from one aggregate of the visit table.
    """
    return _conversion(visits, SESSION, [], pages)


PAGE_CONVERSION_SQL = """
WITH s AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt
           FROM visit_actions),
j AS (SELECT page_id AS from_page, nxt AS to_page, count(*) AS jumps FROM s
      WHERE page_id BETWEEN 1 AND 6 AND nxt = page_id + 1 GROUP BY 1, 2),
v AS (SELECT page_id, count(*) AS visits FROM visit_actions GROUP BY 1)
SELECT from_page, to_page, jumps, visits, jumps / visits AS rate FROM j JOIN v ON v.page_id = j.from_page
"""


def page_conversion_by_day(visits: DataFrame, pages: Sequence[int] = FUNNEL_PAGES) -> DataFrame:
    """Funnel jump rates per day (first 10 characters of the action time).

    Sessions are split per day: rows of one session on two days form two
    sequences, and visits count the rows of that day."""
    with_day = visits.withColumn("day", F.substring("action_time", 1, 10))
    return _conversion(with_day, ["session_id", "day"], ["day"], pages)


PAGE_CONVERSION_BY_DAY_SQL = """
WITH d AS (SELECT *, substr(action_time, 1, 10) AS day FROM visit_actions),
s AS (SELECT day, page_id, lead(page_id) OVER (PARTITION BY session_id, day ORDER BY action_time, page_id) AS nxt
      FROM d),
j AS (SELECT day, page_id AS from_page, nxt AS to_page, count(*) AS jumps FROM s
      WHERE page_id BETWEEN 1 AND 6 AND nxt = page_id + 1 GROUP BY 1, 2, 3),
v AS (SELECT day, page_id, count(*) AS visits FROM d GROUP BY 1, 2)
SELECT j.day, from_page, to_page, jumps, visits, jumps / visits AS rate
FROM j JOIN v ON v.page_id = j.from_page AND v.day = j.day
"""


def session_entry_exit_pages(visits: DataFrame) -> DataFrame:
    """First and last page of every session (ties on time broken by page id).

    A plain aggregate: ``min``/``max`` of ``(action_time, page_id)`` combine
    partially before the shuffle, so a large session is no hot spot."""
    key = F.struct("action_time", "page_id")
    return visits.groupBy("session_id").agg(
        F.min(key)["page_id"].alias("entry_page"), F.max(key)["page_id"].alias("exit_page")
    )


SESSION_ENTRY_EXIT_PAGES_SQL = """
SELECT session_id, arg_min(page_id, (action_time, page_id)) AS entry_page,
       arg_max(page_id, (action_time, page_id)) AS exit_page
FROM visit_actions GROUP BY session_id
"""


def session_summary(visits: DataFrame) -> DataFrame:
    """Per session: rows, distinct pages, distinct users, first and last action time."""
    return visits.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("page_id").alias("distinct_pages"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
    )


SESSION_SUMMARY_SQL = """
SELECT session_id, count(*) AS actions, count(DISTINCT page_id) AS distinct_pages,
       count(DISTINCT user_id) AS distinct_users, min(action_time) AS first_time, max(action_time) AS last_time
FROM visit_actions GROUP BY session_id
"""


def session_length_histogram(visits: DataFrame) -> DataFrame:
    """How many sessions have each number of rows."""
    lengths = visits.groupBy("session_id").agg(F.count(F.lit(1)).alias("length"))
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("sessions"))


SESSION_LENGTH_HISTOGRAM_SQL = """
SELECT length, count(*) AS sessions FROM (SELECT count(*) AS length FROM visit_actions GROUP BY session_id)
GROUP BY length
"""


def top_sessions_by_actions(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the most rows (ties by session id)."""
    counts = visits.groupBy("session_id").agg(F.count(F.lit(1)).alias("actions"))
    return top_k(counts, [F.desc("actions"), F.asc("session_id")], k)


TOP_SESSIONS_BY_ACTIONS_SQL = """
SELECT session_id, count(*) AS actions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, session_id) AS INTEGER) AS rank
FROM visit_actions GROUP BY session_id ORDER BY actions DESC, session_id LIMIT 10
"""


def top_users_by_actions(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rows, with their distinct sessions (ties by user id)."""
    counts = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("session_id").alias("sessions")
    )
    return top_k(counts, [F.desc("actions"), F.asc("user_id")], k)


TOP_USERS_BY_ACTIONS_SQL = """
SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank
FROM visit_actions GROUP BY user_id ORDER BY actions DESC, user_id LIMIT 10
"""


def session_page_sequence(visits: DataFrame) -> DataFrame:
    """Every session's time-ordered page path in run-length form.

    One row per distinct (session, action time, page): ``copies`` equal rows
    sit at positions ``position`` to ``position + copies - 1`` of the session
    (ordered by action time, then page). Ordering the rows of a session by
    ``position`` and repeating each page ``copies`` times gives its full
    path; no row grows with the session's length."""
    positions = ordered_positions(visits, SESSION, "action_time", "page_id")
    return positions.select("session_id", "position", "action_time", "page_id", "copies")


SESSION_PAGE_SEQUENCE_SQL = """
WITH e AS (SELECT session_id, action_time, page_id, count(*) AS copies FROM visit_actions GROUP BY ALL)
SELECT session_id,
       sum(copies) OVER (PARTITION BY session_id ORDER BY action_time, page_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - copies + 1 AS position,
       action_time, page_id, copies
FROM e
"""
