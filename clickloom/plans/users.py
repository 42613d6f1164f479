"""Jobs that follow users over days: daily figures, retention, visits by pauses, and their cities.

A crawler's user may hold a large share of all rows. Its rows are first
brought down to one per second or day, hours are worked through side by side,
and only their few edges meet in one window, so the work in one task is
bounded by the calendar and not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import HOUR_SECONDS, hour_text, iso_date, second_number
from clickloom.functions.visits import CLICK, ORDER, PAY, action_of
from clickloom.plans.sql_parts import ACTION_SQL, REAL_DAY_SQL, REAL_TIME_SQL

INACTIVITY_SECONDS = 30 * 60
ACTIVE_DAYS = 7


def inactivity_sessions(visits: DataFrame, timeout: int = INACTIVITY_SECONDS) -> DataFrame:
    """Visits rebuilt from pauses: a row more than ``timeout`` seconds after the user's previous one begins a new visit.

    The logged session id plays no part. Rows without a real action time are
    left out; repeated rows change only ``actions``. Each hour of a user is
    first cut at its own pauses; then the stretches of all hours are joined
    wherever the pause between them is short."""
    seconds = (
        visits.groupBy("user_id", "action_time")
        .agg(F.count(F.lit(1)).alias("actions"))
        .withColumn("second", second_number(F.col("action_time")))
        .where("second IS NOT NULL")
        .withColumn("hour", F.floor(F.col("second") / HOUR_SECONDS))
    )
    in_hour = Window.partitionBy("user_id", "hour").orderBy("second")
    long_pause = F.col("second") - F.lag("second").over(in_hour) > timeout
    stretches = (
        seconds.withColumn("begins", F.coalesce(long_pause, F.lit(False)).cast("int"))
        .withColumn("stretch", F.sum("begins").over(in_hour))
        .groupBy("user_id", "hour", "stretch")
        .agg(
            F.min("action_time").alias("start_time"), F.max("action_time").alias("end_time"),
            F.min("second").alias("from_second"), F.max("second").alias("to_second"), F.sum("actions").alias("actions"),
        )
    )
    of_user = Window.partitionBy("user_id").orderBy("from_second")
    apart = F.col("from_second") - F.lag("to_second").over(of_user) > timeout
    return (
        stretches.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("visit", F.sum("begins").over(of_user))
        .groupBy("user_id", "visit")
        .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("actions").alias("actions"))
        .drop("visit")
    )


INACTIVITY_SESSIONS_SQL = f"""
WITH t AS (SELECT user_id, action_time, {REAL_TIME_SQL} AS moment FROM visit_actions),
g AS (SELECT *, CASE WHEN moment - lag(moment) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM t WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY moment)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS actions
FROM v GROUP BY user_id, visit
"""


def _with_day(visits: DataFrame) -> DataFrame:
    """Visit rows with the ``day`` of their action time as a date; rows without a real date are left out."""
    return visits.withColumn("day", iso_date(F.substring("action_time", 1, 10))).where("day IS NOT NULL")


def _day_text(day: str = "day"):
    return F.date_format(day, "yyyy-MM-dd").alias(day)


def daily_site_kpis(visits: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Per day with visits: active and new users, users active in the last ``days`` days, sessions, clicks, orders and payments.

    A user counts as recently active from each of their days until ``days - 1``
    days later or until their next day, whichever comes first, so nobody
    counts twice on one day. These few marks per user and day are summed
    before anything is shuffled by day."""
    dated = _with_day(visits)
    action = action_of()
    of_user = Window.partitionBy("user_id").orderBy("day")
    user_days = (
        dated.groupBy("user_id", "day")
        .agg(*[F.count_if(action == kind).alias(name) for kind, name in ((CLICK, "clicks"), (ORDER, "orders"), (PAY, "pays"))])
        .withColumn("is_new", F.lag("day").over(of_user).isNull())
        .withColumn("next_day", F.lead("day").over(of_user))
    )
    last_mark = F.least(F.date_add("day", days - 1), F.date_sub("next_day", 1))
    marks = user_days.select(
        F.explode(F.sequence("day", last_mark)).alias("on_day"), "day", "is_new", "clicks", "orders", "pays"
    )
    own = F.col("day") == F.col("on_day")
    users = marks.groupBy("on_day").agg(
        F.count_if(own).alias("active_users"),
        F.count(F.lit(1)).alias(f"active_users_{days}d"),
        F.count_if(own & F.col("is_new")).alias("new_users"),
        *[F.sum(F.when(own, F.col(name))).alias(name) for name in ("clicks", "orders", "pays")],
    )
    sessions = dated.groupBy("day").agg(F.count_distinct("session_id").alias("sessions"))
    return users.join(sessions, users["on_day"] == sessions["day"]).select(
        _day_text(), "active_users", f"active_users_{days}d", "new_users", "sessions", "clicks", "orders", "pays"
    )


DAILY_SITE_KPIS_SQL = f"""
WITH v AS (SELECT *, {REAL_DAY_SQL} AS day, {ACTION_SQL} AS action FROM visit_actions),
d AS (SELECT * FROM v WHERE day IS NOT NULL),
u AS (SELECT DISTINCT user_id, day FROM d),
f AS (SELECT user_id, min(day) AS day FROM u GROUP BY user_id)
SELECT strftime(d.day, '%Y-%m-%d') AS day, count(DISTINCT user_id) AS active_users,
       (SELECT count(DISTINCT u.user_id) FROM u WHERE u.day BETWEEN d.day - 6 AND d.day) AS active_users_7d,
       (SELECT count(*) FROM f WHERE f.day = d.day) AS new_users, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE action = 'click') AS clicks, count(*) FILTER (WHERE action = 'order') AS orders,
       count(*) FILTER (WHERE action = 'pay') AS pays
FROM d GROUP BY d.day
"""


def user_retention(visits: DataFrame) -> DataFrame:
    """Per first-visit day and number of days since: how many of that day's new users came back.

    Rows whose action time names no real date are left out; combinations
    without users are absent."""
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    user_days = _with_day(visits).select("user_id", "day").distinct().withColumn("cohort_day", first_day)
    returned = user_days.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_since")).agg(
        F.count(F.lit(1)).alias("returned_users")
    )
    # Everybody is there on day 0, so that day's count is the size of the cohort.
    cohort_users = F.max(F.when(F.col("days_since") == 0, F.col("returned_users"))).over(Window.partitionBy("cohort_day"))
    return returned.withColumn("cohort_users", cohort_users).select(
        _day_text("cohort_day"), "days_since", "cohort_users", "returned_users",
        (F.col("returned_users") / F.col("cohort_users")).alias("retention"),
    )


USER_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, {REAL_DAY_SQL} AS day FROM visit_actions),
u AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort FROM v WHERE day IS NOT NULL),
c AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM u GROUP BY cohort)
SELECT strftime(u.cohort, '%Y-%m-%d') AS cohort_day, CAST(u.day - u.cohort AS INTEGER) AS days_since, cohort_users,
       count(*) AS returned_users, count(*) / cohort_users AS retention
FROM u JOIN c ON c.cohort = u.cohort GROUP BY u.cohort, u.day, cohort_users
"""


def user_city_history(visits: DataFrame) -> DataFrame:
    """Each user's cities as periods ``valid_from`` to ``valid_to`` (null for the latest), for matching any past visit.

    At each action time the user's city is the lowest one of their rows
    there. A period begins wherever the city differs from the time before;
    changes are found inside each hour first, then between hours."""
    at_time = visits.groupBy("user_id", "action_time").agg(F.min("city_id").alias("city_id"))
    in_hour = Window.partitionBy("user_id", hour_text("action_time")).orderBy("action_time")
    of_user = Window.partitionBy("user_id").orderBy("action_time")

    def where_it_changes(df: DataFrame, window) -> DataFrame:
        before = F.lag("city_id").over(window)
        return df.withColumn("before", before).where("before IS NULL OR before <> city_id").drop("before")

    changes = where_it_changes(where_it_changes(at_time, in_hour), of_user)
    return changes.select(
        "user_id", "city_id", F.col("action_time").alias("valid_from"), F.lead("action_time").over(of_user).alias("valid_to")
    )


USER_CITY_HISTORY_SQL = """
WITH t AS (SELECT user_id, action_time, min(city_id) AS city_id FROM visit_actions GROUP BY ALL),
c AS (SELECT *, lag(city_id) OVER (PARTITION BY user_id ORDER BY action_time) AS before FROM t)
SELECT user_id, city_id, action_time AS valid_from, lead(action_time) OVER (PARTITION BY user_id ORDER BY action_time) AS valid_to
FROM c WHERE before IS NULL OR before <> city_id
"""
