"""Shared fragments of the DuckDB SQL that states what the jobs return.

The SQL beside each job is a second, independent statement of its result,
used by the tests to check the Spark plans on the sample tables.
"""


def entries_sql(col: str, sep: str = ",") -> str:
    """DuckDB expression for the pieces of ``col`` split on ``sep``, trailing empty pieces dropped."""
    return (
        f"(CASE WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, '{sep}'), '{sep}') END)"
    )


def has_list_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> 'null')"


ACTION_SQL = (
    "CASE WHEN click_category_id <> -1 THEN 'click' "
    f"WHEN {has_list_sql('order_category_ids')} THEN 'order' "
    f"WHEN {has_list_sql('pay_category_ids')} THEN 'pay' ELSE 'none' END"
)

# Visit rows with their action, and one row per category each row touches.
TOUCHES_CTE = f"""
acts AS (SELECT *, {ACTION_SQL} AS action FROM visit_actions),
touches AS (
  SELECT date, session_id, action_time, page_id, city_id, action,
         unnest(CASE action
                  WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                  WHEN 'order' THEN {entries_sql('order_category_ids')}
                  WHEN 'pay' THEN {entries_sql('pay_category_ids')} END) AS category_id
  FROM acts WHERE action <> 'none'),
counters AS (
  SELECT category_id,
         CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE action = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE action = 'pay') AS BIGINT) AS pay_count
  FROM touches GROUP BY category_id)
"""

# The day and the time of a visit row; null where its text names no real one.
REAL_DAY_SQL = (
    "CASE WHEN regexp_full_match(substr(action_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(action_time, 1, 10), '%Y-%m-%d') AS DATE) END"
)
REAL_TIME_SQL = (
    "CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END"
)

VISIT_COLUMNS_SQL = (
    "date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, "
    "order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id"
)

# Valid landed visit lines parsed into the 13 typed columns.
PARSED_LANDED_CTE = f"""
split_lines AS (
  SELECT file_path, value, {entries_sql('value', '_')} AS p FROM visit_log_lines),
checked AS (
  SELECT *, len(p) >= 13
     AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
     AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
     AND regexp_full_match(p[7], '[+-]?[0-9]+') AND TRY_CAST(p[7] AS BIGINT) IS NOT NULL
     AND regexp_full_match(p[8], '[+-]?[0-9]+') AND TRY_CAST(p[8] AS BIGINT) IS NOT NULL
     AND regexp_full_match(p[13], '[+-]?[0-9]+') AND TRY_CAST(p[13] AS BIGINT) IS NOT NULL AS valid
  FROM split_lines),
landed AS (
  SELECT p[1] AS date, CAST(p[2] AS BIGINT) AS user_id, p[3] AS session_id, CAST(p[4] AS BIGINT) AS page_id,
         p[5] AS action_time, p[6] AS search_keyword, CAST(p[7] AS BIGINT) AS click_category_id,
         CAST(p[8] AS BIGINT) AS click_product_id, p[9] AS order_category_ids, p[10] AS order_product_ids,
         p[11] AS pay_category_ids, p[12] AS pay_product_ids, CAST(p[13] AS BIGINT) AS city_id,
         file_path
  FROM checked WHERE valid)
"""

# Ad-click lines with at least five single-space-separated fields.
AD_CLICKS_CTE = f"""
ad_split AS (SELECT file_path, {entries_sql('value', ' ')} AS f FROM ad_click_log),
ad_clicks AS (
  SELECT file_path, f[1] AS click_ms_text, f[2] AS province, f[3] AS city, f[5] AS ad
  FROM ad_split WHERE len(f) >= 5)
"""

# Space-separated tokens of every text line.
TOKENS_CTE = f"""
tokens AS (SELECT file_path, unnest({entries_sql('value', ' ')}) AS word FROM text_lines)
"""
