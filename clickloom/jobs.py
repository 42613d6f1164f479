"""One entry point per job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(``visit_actions``, ``visit_log_lines``, ``ad_click_log``, ``text_lines``).
Each function reads what it needs with explicit schemas and returns the lazy
result; nothing is collected. Jobs that write files write them to a fresh
folder under the session's shared checkpoint folder and return what they
read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans import (
    ads,
    billing,
    buckets,
    categories,
    files,
    journeys,
    landing,
    loading,
    overview,
    products,
    reports,
    restating,
    sessions,
    text,
    users,
)
from clickloom.streaming import common as stream_common
from clickloom.streaming import jobs as streams
from clickloom.session import fresh_work_path
from clickloom.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_click_log")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_log_lines")


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_actions")


# Category jobs ---------------------------------------------------------------

def visit_action_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit row tagged with its single action."""
    return categories.visit_action_types(_visits(spark, tables_dir))


def category_action_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per category touched by each visit row, tagged with the row's action."""
    return categories.category_action_rows(_visits(spark, tables_dir))


def category_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and payment touches per category (one row per touched category)."""
    return categories.category_counters(_visits(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten categories ranked by clicks, then orders, then payments (ties by id)."""
    return categories.top_categories(_visits(spark, tables_dir))


def top_categories_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten categories with the most clicks, ranked by clicks alone (ties by id)."""
    return categories.top_categories_by_clicks(_visits(spark, tables_dir))


def top_cities_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of the ten top categories, the ten cities with the most clicks on it."""
    return categories.top_cities_per_category(_visits(spark, tables_dir))


def top_category_click_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows (all 13 columns) whose category is one of the ten top categories."""
    return categories.top_category_click_rows(_visits(spark, tables_dir))


def category_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: orders per click and payments per order (null when the divisor is 0)."""
    return categories.category_conversion_rates(_visits(spark, tables_dir))


def daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and payment touches per logged day (the date column) and category."""
    return categories.daily_category_counts(_visits(spark, tables_dir))


def city_category_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows per (click category, city)."""
    return categories.city_category_clicks(_visits(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every clicked category, the three most clicked products (ties by product id)."""
    return categories.top_products_per_category(_visits(spark, tables_dir))


def mean_order_size_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: order rows, ordered category entries and entries per order row."""
    return categories.mean_order_size_by_city(_visits(spark, tables_dir))


def total_ordered_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered category entries summed over all order rows, and the number of order rows."""
    return categories.total_ordered_entries(_visits(spark, tables_dir))


def explode_paid_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per paid product entry of every row carrying a pay list, whatever its action."""
    return categories.explode_paid_products(_visits(spark, tables_dir))


def category_funnel_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (category, city): click, order and payment touches, orders per click and payments per order."""
    return categories.category_funnel_by_city(_visits(spark, tables_dir))


def session_click_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (session, category): its click rows and its order entries."""
    return categories.session_click_order_counts(_visits(spark, tables_dir))


def click_order_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (session, category): click rows, order entries and their matches."""
    return categories.click_order_match_counts(_visits(spark, tables_dir))


# Session and page-flow jobs ----------------------------------------------------

def page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every page-to-page jump inside sessions."""
    return sessions.page_transition_counts(_visits(spark, tables_dir))


def session_page_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session's time-ordered page path in run-length form."""
    return sessions.session_page_sequence(_visits(spark, tables_dir))


def page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump rates along a page funnel."""
    return sessions.page_conversion(_visits(spark, tables_dir))


def page_conversion_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel jump rates per day (first 10 characters of the action time)."""
    return sessions.page_conversion_by_day(_visits(spark, tables_dir))


def session_entry_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last page of every session (ties on time broken by page id)."""
    return sessions.session_entry_exit_pages(_visits(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: rows, distinct pages, distinct users, first and last action time."""
    return sessions.session_summary(_visits(spark, tables_dir))


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions have each number of rows."""
    return sessions.session_length_histogram(_visits(spark, tables_dir))


def top_sessions_by_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sessions with the most rows (ties by session id)."""
    return sessions.top_sessions_by_actions(_visits(spark, tables_dir))


def top_users_by_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most rows, with their distinct sessions (ties by user id)."""
    return sessions.top_users_by_actions(_visits(spark, tables_dir))


# Whole-table reports -------------------------------------------------------------

def count_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct rows (all 13 columns, null equal to null), in one aggregate."""
    return overview.count_visits(_visits(spark, tables_dir))


def dedupe_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct visit row once."""
    return overview.dedupe_visits(_visits(spark, tables_dir))


def search_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying a search keyword (neither SQL null nor the text ``null``)."""
    return overview.search_rows(_visits(spark, tables_dir))


def page_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per page."""
    return overview.page_action_counts(_visits(spark, tables_dir))


def quietest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five pages with the fewest rows (ties by page id), numbered in ``pos``."""
    return overview.quietest_pages(_visits(spark, tables_dir))


def actions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and click rows per hour of day (characters 12-13 of the action time)."""
    return overview.actions_by_hour(_visits(spark, tables_dir))


def earliest_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row under (action time, session, page, user, city), as one row."""
    return overview.earliest_action(_visits(spark, tables_dir))


def city_click_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows per city."""
    return overview.city_click_totals(_visits(spark, tables_dir))


def sorted_city_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ordered by click rows (descending, ties by city id), numbered in ``pos``."""
    return overview.sorted_city_clicks(_visits(spark, tables_dir))


def distinct_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per city."""
    return overview.distinct_users_per_city(_visits(spark, tables_dir))


def approx_distinct_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per city estimated with a HyperLogLog++ sketch (within 5%)."""
    return overview.approx_distinct_users_per_city(_visits(spark, tables_dir))


def top_keywords_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most searched keywords of each day (ties by keyword)."""
    return overview.top_keywords_per_day(_visits(spark, tables_dir))


# Text jobs ----------------------------------------------------------------------

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token, the empty token included."""
    return text.word_count(_lines(spark, tables_dir))


def prefix_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of the tokens that start with ``H`` (case-sensitive)."""
    return text.prefix_word_count(_lines(spark, tables_dir))


def words_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first character of the non-empty tokens: occurrences and distinct words."""
    return text.words_by_initial(_lines(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent non-empty tokens of each file (ties by word)."""
    return text.top_words_per_file(_lines(spark, tables_dir))


def search_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines containing ``ren`` as a substring, compared exactly."""
    return text.search_text_lines(_lines(spark, tables_dir))


# Ad-click jobs ------------------------------------------------------------------

def ingest_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write province and ad of every line with at least five fields, and shorter lines apart; returns the former."""
    root = fresh_work_path(spark, "ingest_ad_log")
    ads.ingest_ad_files(_ad_log(spark, tables_dir), root)
    return ads.read_ingested_ads(spark, root)


def top_ads_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most clicked ads of each province (ties by ad text); read and skipped lines are counted on the way."""
    result, _ = ads.top_ads_per_province_counted(_ad_log(spark, tables_dir))
    return result


def top_ads_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most clicked ads of each city (field 2; ties by ad text)."""
    return ads.top_ads_per_city(_ad_log(spark, tables_dir))


def ad_click_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per (province, ad) and the ad's share of its province's clicks."""
    return ads.ad_click_share(_ad_log(spark, tables_dir))


def ad_clicks_by_province_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per province and UTC hour of the click time (not of landing)."""
    return ads.ad_clicks_by_province_hour(_ad_log(spark, tables_dir))


def billable_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad, the clicks its advertiser pays for when a user's repeated clicks within a day are free."""
    return billing.billable_ad_clicks(_ad_log(spark, tables_dir))


# Landed visit-log jobs -------------------------------------------------------------

def ingest_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid landed lines as typed visit records by day, and invalid ones with a reason; returns the records."""
    root = fresh_work_path(spark, "ingest_visit_log")
    landing.ingest_visit_files(_landed(spark, tables_dir), root)
    return landing.read_ingested_visits(spark, root)


def ingest_line_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines read, valid and invalid."""
    return landing.ingest_line_metrics(_landed(spark, tables_dir))


def late_visit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed lines whose own date is before the day their file landed."""
    return landing.late_visit_lines(_landed(spark, tables_dir))


def late_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file with late lines: landing day, late lines and most days late."""
    return landing.late_lines_per_file(_landed(spark, tables_dir))


def all_visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit table stacked with the parsed landed rows, every copy kept."""
    return landing.all_visit_rows(_visits(spark, tables_dir), _landed(spark, tables_dir))


def redelivered_visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed row that the visit table already holds, once."""
    return landing.redelivered_visit_rows(_visits(spark, tables_dir), _landed(spark, tables_dir))


def new_visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed landed rows equal to no visit row, each copy kept."""
    return landing.new_visit_rows(_visits(spark, tables_dir), _landed(spark, tables_dir))


def merge_landed_visits(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add the landed rows that the visit table lacks; returns the merged table.

    The added rows stay in ``work_dir``, and a later merge there counts them as part of the table."""
    root = work_dir or fresh_work_path(spark, "merge_landed_visits")
    return landing.merge_into_table(_visits(spark, tables_dir), _landed(spark, tables_dir), root)


# Bucket jobs ----------------------------------------------------------------------

def visits_with_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit row with its user bucket."""
    return buckets.visits_with_bucket(_visits(spark, tables_dir))


def bucket_max_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest page id per user bucket holding rows."""
    return buckets.bucket_max_page(_visits(spark, tables_dir))


def bucketed_click_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks counted with 10 added once per user bucket (empty ones too) and once more."""
    return buckets.bucketed_click_total(_visits(spark, tables_dir))


def category_bucket_peak_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicked category: the highest page in each user bucket holding it."""
    return buckets.category_bucket_peak_sum(_visits(spark, tables_dir))


def category_bucket_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicked category: its clicks plus 3 for every user bucket holding it."""
    return buckets.category_bucket_fold(_visits(spark, tables_dir))


def sample_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit row kept independently with probability one half."""
    return buckets.sample_visits(_visits(spark, tables_dir))


def bucket_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of eight city buckets, its distinct city ids in ascending order."""
    return buckets.bucket_arrays(spark, _visits(spark, tables_dir))


# Users, journeys and products ---------------------------------------------------------

def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits rebuilt from each user's pauses of more than 30 minutes."""
    return users.inactivity_sessions(_visits(spark, tables_dir))


def daily_site_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily users, new users, users of the last week, sessions, clicks, orders and payments."""
    return users.daily_site_kpis(_visits(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-visit day's users that come back, by days since."""
    return users.user_retention(_visits(spark, tables_dir))


def user_city_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's cities as periods from one change to the next."""
    return users.user_city_history(_visits(spark, tables_dir))


def session_funnel_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each session gets through the funnel of pages 1 to 7."""
    return journeys.session_funnel_depth(_visits(spark, tables_dir))


def session_funnel_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that reach each page of the funnel, and their share."""
    return journeys.session_funnel_shares(_visits(spark, tables_dir))


def search_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per keyword and the clicks, orders and payments that followed them."""
    return journeys.search_attribution(_visits(spark, tables_dir))


def peak_open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions open at one moment of each day, and when."""
    return journeys.peak_open_sessions(_visits(spark, tables_dir))


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the five products clicked in the most of its sessions."""
    return products.related_products(_visits(spark, tables_dir))


def recommended_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the five products to show next."""
    return products.recommended_products(_visits(spark, tables_dir))


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered products that no later payment of their user settled."""
    return products.unpaid_orders(_visits(spark, tables_dir))


def order_category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ordered together, as rules with confidence and lift."""
    return products.order_category_rules(_visits(spark, tables_dir))


def changed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of visits that landed again with another value than the visit table holds."""
    return landing.changed_redeliveries(_visits(spark, tables_dir), _landed(spark, tables_dir))


def session_landed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and landed lines of every session of the visit table."""
    return landing.session_landed_counts(_visits(spark, tables_dir), _landed(spark, tables_dir))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed visit and ad lines that the loaders set aside, with the reason."""
    return landing.rejected_log_lines(_landed(spark, tables_dir), _ad_log(spark, tables_dir))


def late_ad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-click lines that landed in a later hour than their click."""
    return ads.late_ad_lines(_ad_log(spark, tables_dir))


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the text files with their occurrences and weight per file."""
    return text.text_search_index(_lines(spark, tables_dir))


# File-writing jobs: each writes to a fresh folder under the shared checkpoint folder

def export_word_count_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word counts as ``(word,n)`` text lines; returns the lines read back."""
    return files.export_word_count_text(
        spark,
        _lines(spark, tables_dir),
        fresh_work_path(spark, "export_word_count_text"),
    )


def export_top_ads_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each province's top three ads as one printed line; returns the lines read back."""
    return files.export_top_ads_text(
        spark,
        _ad_log(spark, tables_dir),
        fresh_work_path(spark, "export_top_ads_text"),
    )


def save_category_counts_sequence_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save clicks per category (0 for order- or pay-only ones) as a SequenceFile; returns the pairs read back."""
    return files.save_category_counts_sequence_file(
        spark,
        _visits(spark, tables_dir),
        fresh_work_path(spark, "save_category_counts_sequence_file"),
    )


def save_visits_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save visit records as Parquet partitioned by day; returns the rows read back."""
    return files.save_visits_by_date(
        spark,
        _visits(spark, tables_dir),
        fresh_work_path(spark, "save_visits_by_date"),
    )


def compact_visit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite visit records into at most eight files by merging partitions."""
    return files.compact_visit_files(
        spark,
        _visits(spark, tables_dir),
        fresh_work_path(spark, "compact_visit_files"),
    )


def rebalance_visit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite visit records into exactly 64 files of near-equal row counts."""
    return files.rebalance_visit_files(
        spark,
        _visits(spark, tables_dir),
        fresh_work_path(spark, "rebalance_visit_files"),
    )


def partition_visits_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite visit records into at most 64 files with every session whole in one file."""
    return files.partition_visits_by_session(
        spark,
        _visits(spark, tables_dir),
        fresh_work_path(spark, "partition_visits_by_session"),
    )


def route_users_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write visit rows of even and odd users to separate folders (``part=0`` and ``part=1``)."""
    return files.route_users_by_parity(
        spark,
        _visits(spark, tables_dir),
        fresh_work_path(spark, "route_users_by_parity"),
    )



# Incremental loading and the all-reports run ------------------------------------------


def load_new_visit_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the landed files that the table in ``work_dir`` lacks; returns the whole loaded table."""
    root = work_dir or fresh_work_path(spark, "load_new_visit_files")
    loading.load_new_files(spark, _landed(spark, tables_dir), root)
    return loading.read_loaded(spark, root)


def restated_category_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Correct the daily category counts in ``work_dir`` for newly landed visits; returns the counts that changed."""
    root = work_dir or fresh_work_path(spark, "restated_category_counts")
    return restating.restate_category_counts(_visits(spark, tables_dir), _landed(spark, tables_dir), root)


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed visit lines, merge them into the visit records, and write six reports over them."""
    return reports.run_all_reports(
        spark,
        _visits(spark, tables_dir),
        _landed(spark, tables_dir),
        _ad_log(spark, tables_dir),
        _lines(spark, tables_dir),
        fresh_work_path(spark, "run_all_reports"),
    )


# Streaming jobs: each streams the table's files to the end (available-now
# trigger), then reads the current result. Progress stays in ``work_dir`` (a new
# folder by default), so a later run there takes only the files that are new --------------


def _stream(spark: SparkSession, tables_dir: str, table: str, start: Callable, root: str) -> str:
    """Run the stream that ``start`` makes over the files of ``table``; returns its output folder."""
    rows = stream_common.stream_table(spark, tables_dir, table, max_files_per_trigger=stream_common.FILES_PER_TRIGGER)
    stream_common.run_to_end(start(rows, f"{root}/output", f"{root}/checkpoint"))
    return f"{root}/output"


def word_count_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Word counts kept by a stream over the text lines."""
    root = work_dir or fresh_work_path(spark, "word_count_stream")
    return streams.current_word_count(spark, _stream(spark, tables_dir, "text_lines", streams.start_word_count, root))


def category_counters_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Category counters kept by a stream over the visit rows."""
    root = work_dir or fresh_work_path(spark, "category_counters_stream")
    return streams.current_category_counters(spark, _stream(spark, tables_dir, "visit_actions", streams.start_category_counters, root))


def top_ads_per_province_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each province's top three ads over click counts kept by a stream."""
    root = work_dir or fresh_work_path(spark, "top_ads_per_province_stream")
    return streams.current_top_ads_per_province(spark, _stream(spark, tables_dir, "ad_click_log", streams.start_ad_counts, root))


def ad_clicks_per_minute_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clicks per province and minute kept by a stream, late lines included."""
    root = work_dir or fresh_work_path(spark, "ad_clicks_per_minute_stream")
    return streams.current_ad_clicks_per_minute(spark, _stream(spark, tables_dir, "ad_click_log", streams.start_ad_clicks_per_minute, root))


def page_conversion_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Funnel jump rates over session entries kept by a stream."""
    root = work_dir or fresh_work_path(spark, "page_conversion_stream")
    return streams.current_page_conversion(spark, _stream(spark, tables_dir, "visit_actions", streams.start_session_entries, root))


def ingest_visit_log_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed visit records written by a stream over landed visit-log lines."""
    root = work_dir or fresh_work_path(spark, "ingest_visit_log_stream")
    return streams.current_ingested_visits(spark, _stream(spark, tables_dir, "visit_log_lines", streams.start_visit_log_ingest, root))
