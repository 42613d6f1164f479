"""Every job with a SQL statement of its result, checked on the smallest tables
and on the tables with nulls, repeated rows and repeated keys."""

import pytest

from clickloom import jobs
from clickloom.plans import (
    ads,
    billing,
    buckets,
    categories,
    files,
    journeys,
    landing,
    overview,
    products,
    restating,
    sessions,
    text,
    users,
)
from tests.sqlcheck import assert_same, duck

CASES = {
    "visit_action_types": categories.VISIT_ACTION_TYPES_SQL,
    "category_action_rows": categories.CATEGORY_ACTION_ROWS_SQL,
    "category_counters": categories.CATEGORY_COUNTERS_SQL,
    "top_categories": categories.TOP_CATEGORIES_SQL,
    "top_categories_by_clicks": categories.TOP_CATEGORIES_BY_CLICKS_SQL,
    "top_cities_per_category": categories.TOP_CITIES_PER_CATEGORY_SQL,
    "top_category_click_rows": categories.TOP_CATEGORY_CLICK_ROWS_SQL,
    "category_conversion_rates": categories.CATEGORY_CONVERSION_RATES_SQL,
    "daily_category_counts": categories.DAILY_CATEGORY_COUNTS_SQL,
    "city_category_clicks": categories.CITY_CATEGORY_CLICKS_SQL,
    "top_products_per_category": categories.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "mean_order_size_by_city": categories.MEAN_ORDER_SIZE_BY_CITY_SQL,
    "total_ordered_entries": categories.TOTAL_ORDERED_ENTRIES_SQL,
    "explode_paid_products": categories.EXPLODE_PAID_PRODUCTS_SQL,
    "page_transition_counts": sessions.PAGE_TRANSITION_COUNTS_SQL,
    "page_conversion": sessions.PAGE_CONVERSION_SQL,
    "page_conversion_by_day": sessions.PAGE_CONVERSION_BY_DAY_SQL,
    "session_entry_exit_pages": sessions.SESSION_ENTRY_EXIT_PAGES_SQL,
    "session_summary": sessions.SESSION_SUMMARY_SQL,
    "session_length_histogram": sessions.SESSION_LENGTH_HISTOGRAM_SQL,
    "top_sessions_by_actions": sessions.TOP_SESSIONS_BY_ACTIONS_SQL,
    "top_users_by_actions": sessions.TOP_USERS_BY_ACTIONS_SQL,
    "count_visits": overview.COUNT_VISITS_SQL,
    "dedupe_visits": overview.DEDUPE_VISITS_SQL,
    "search_rows": overview.SEARCH_ROWS_SQL,
    "page_action_counts": overview.PAGE_ACTION_COUNTS_SQL,
    "quietest_pages": overview.QUIETEST_PAGES_SQL,
    "actions_by_hour": overview.ACTIONS_BY_HOUR_SQL,
    "earliest_action": overview.EARLIEST_ACTION_SQL,
    "city_click_totals": overview.CITY_CLICK_TOTALS_SQL,
    "sorted_city_clicks": overview.SORTED_CITY_CLICKS_SQL,
    "distinct_users_per_city": overview.DISTINCT_USERS_PER_CITY_SQL,
    "top_keywords_per_day": overview.TOP_KEYWORDS_PER_DAY_SQL,
    "click_order_match_counts": categories.CLICK_ORDER_MATCH_COUNTS_SQL,
    "session_page_sequence": sessions.SESSION_PAGE_SEQUENCE_SQL,
    "session_click_order_counts": categories.SESSION_CLICK_ORDER_COUNTS_SQL,
    "category_funnel_by_city": categories.CATEGORY_FUNNEL_BY_CITY_SQL,
    "late_lines_per_file": landing.LATE_LINES_PER_FILE_SQL,
    "inactivity_sessions": users.INACTIVITY_SESSIONS_SQL,
    "daily_site_kpis": users.DAILY_SITE_KPIS_SQL,
    "user_retention": users.USER_RETENTION_SQL,
    "user_city_history": users.USER_CITY_HISTORY_SQL,
    "session_funnel_depth": journeys.SESSION_FUNNEL_DEPTH_SQL,
    "session_funnel_shares": journeys.SESSION_FUNNEL_SHARES_SQL,
    "search_attribution": journeys.SEARCH_ATTRIBUTION_SQL,
    "peak_open_sessions": journeys.PEAK_OPEN_SESSIONS_SQL,
    "related_products": products.RELATED_PRODUCTS_SQL,
    "recommended_products": products.RECOMMENDED_PRODUCTS_SQL,
    "unpaid_orders": products.UNPAID_ORDERS_SQL,
    "restated_category_counts": restating.RESTATED_CATEGORY_COUNTS_SQL,
    "changed_redeliveries": landing.CHANGED_REDELIVERIES_SQL,
    "session_landed_counts": landing.SESSION_LANDED_COUNTS_SQL,
    "rejected_log_lines": landing.REJECTED_LOG_LINES_SQL,
    "late_ad_lines": ads.LATE_AD_LINES_SQL,
    "text_search_index": text.TEXT_SEARCH_INDEX_SQL,
    "word_count": text.WORD_COUNT_SQL,
    "prefix_word_count": text.PREFIX_WORD_COUNT_SQL,
    "words_by_initial": text.WORDS_BY_INITIAL_SQL,
    "top_words_per_file": text.TOP_WORDS_PER_FILE_SQL,
    "search_text_lines": text.SEARCH_TEXT_LINES_SQL,
    "ingest_ad_log": ads.INGEST_AD_LOG_SQL,
    "top_ads_per_province": ads.TOP_ADS_PER_PROVINCE_SQL,
    "top_ads_per_city": ads.TOP_ADS_PER_CITY_SQL,
    "ad_click_share": ads.AD_CLICK_SHARE_SQL,
    "billable_ad_clicks": billing.BILLABLE_AD_CLICKS_SQL,
    "ad_clicks_by_province_hour": ads.AD_CLICKS_BY_PROVINCE_HOUR_SQL,
    "ingest_visit_log": landing.INGEST_VISIT_LOG_SQL,
    "ingest_line_metrics": landing.INGEST_LINE_METRICS_SQL,
    "late_visit_lines": landing.LATE_VISIT_LINES_SQL,
    "all_visit_rows": landing.ALL_VISIT_ROWS_SQL,
    "redelivered_visit_rows": landing.REDELIVERED_VISIT_ROWS_SQL,
    "new_visit_rows": landing.NEW_VISIT_ROWS_SQL,
    "merge_landed_visits": landing.MERGE_LANDED_VISITS_SQL,
    "visits_with_bucket": buckets.VISITS_WITH_BUCKET_SQL,
    "bucket_max_page": buckets.BUCKET_MAX_PAGE_SQL,
    "bucketed_click_total": buckets.BUCKETED_CLICK_TOTAL_SQL,
    "category_bucket_peak_sum": buckets.CATEGORY_BUCKET_PEAK_SUM_SQL,
    "category_bucket_fold": buckets.CATEGORY_BUCKET_FOLD_SQL,
    "bucket_arrays": buckets.BUCKET_ARRAYS_SQL,
    "route_users_by_parity": buckets.ROUTE_USERS_BY_PARITY_SQL,
    "export_word_count_text": files.EXPORT_WORD_COUNT_TEXT_SQL,
    "export_top_ads_text": files.EXPORT_TOP_ADS_TEXT_SQL,
    "save_category_counts_sequence_file": files.SAVE_CATEGORY_COUNTS_SEQUENCE_FILE_SQL,
    "save_visits_by_date": files.ALL_VISITS_SQL,
    "compact_visit_files": files.ALL_VISITS_SQL,
    "rebalance_visit_files": files.ALL_VISITS_SQL,
    "partition_visits_by_session": files.ALL_VISITS_SQL,
}


@pytest.fixture(scope="module")
def small_con(small_tables):
    return duck(small_tables)


@pytest.fixture(scope="module")
def odd_con(odd_tables):
    return duck(odd_tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_small_tables(spark, small_tables, small_con, name):
    assert_same(getattr(jobs, name)(spark, small_tables), small_con, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_tables(spark, odd_tables, odd_con, name):
    assert_same(getattr(jobs, name)(spark, odd_tables), odd_con, CASES[name])
