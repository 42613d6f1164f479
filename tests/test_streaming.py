"""Streams fed file by file, stopped and restarted, must end at the batch result."""

from pyspark.sql import functions as F

from clickloom.plans import ads, categories, landing, sessions, text
from clickloom.sources.tables import read_table
from clickloom.streaming import common, jobs as streams
from tests.sqlcheck import rows_of

PARTS = 4


def _land(df, folder, part):
    """Write the rows of one slice (by a hash of all columns) as one landed file."""
    key = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    df.where(key == part).coalesce(1).write.parquet(f"{folder}/part={part}")


def _run_in_two_sessions(spark, tmp_path, table, start, name):
    """Land half the files, run to the end, land the rest, restart from the checkpoint."""
    landing_dir = tmp_path / "landing"
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for part in range(PARTS // 2):
        _land(table, str(landing_dir), part)
    stream = common.stream_folder(spark, str(landing_dir), name, max_files_per_trigger=1)
    common.run_to_end(start(stream, output, checkpoint))
    for part in range(PARTS // 2, PARTS):
        _land(table, str(landing_dir), part)
    stream = common.stream_folder(spark, str(landing_dir), name, max_files_per_trigger=1)
    common.run_to_end(start(stream, output, checkpoint))
    return output


def test_word_count_stream_equals_batch(spark, odd_tables, tmp_path):
    lines = read_table(spark, odd_tables, "text_lines")
    out = _run_in_two_sessions(spark, tmp_path, lines, streams.start_word_count, "text_lines")
    assert rows_of(streams.current_word_count(spark, out)) == rows_of(text.word_count(lines))


def test_category_counters_stream_equals_batch(spark, odd_tables, tmp_path):
    visits = read_table(spark, odd_tables, "visit_actions")
    out = _run_in_two_sessions(spark, tmp_path, visits, streams.start_category_counters, "visit_actions")
    assert rows_of(streams.current_category_counters(spark, out)) == rows_of(categories.category_counters(visits))


def test_top_ads_stream_equals_batch(spark, odd_tables, tmp_path):
    log = read_table(spark, odd_tables, "ad_click_log")
    out = _run_in_two_sessions(spark, tmp_path, log, streams.start_ad_counts, "ad_click_log")
    assert rows_of(streams.current_top_ads_per_province(spark, out)) == rows_of(ads.top_ads_per_province(log))


def test_clicks_per_minute_stream_counts_late_lines(spark, odd_tables, tmp_path):
    log = read_table(spark, odd_tables, "ad_click_log")
    out = _run_in_two_sessions(spark, tmp_path, log, streams.start_ad_clicks_per_minute, "ad_click_log")
    expected = ads.clicks_per_period(log, ads.MINUTE_MS, "minute")
    assert rows_of(streams.current_ad_clicks_per_minute(spark, out)) == rows_of(expected)


def test_page_conversion_stream_with_rows_arriving_out_of_order(spark, odd_tables, tmp_path):
    visits = read_table(spark, odd_tables, "visit_actions")
    out = _run_in_two_sessions(spark, tmp_path, visits, streams.start_session_entries, "visit_actions")
    assert rows_of(streams.current_page_conversion(spark, out)) == rows_of(sessions.page_conversion(visits))


def test_visit_log_ingest_stream_writes_each_line_once(spark, odd_tables, tmp_path):
    lines = read_table(spark, odd_tables, "visit_log_lines")
    table = str(tmp_path / "table")

    def start(stream, output, checkpoint):
        return streams.start_visit_log_ingest(stream, table, checkpoint)

    _run_in_two_sessions(spark, tmp_path, lines, start, "visit_log_lines")
    assert rows_of(streams.current_ingested_visits(spark, table)) == rows_of(landing.ingest_visit_log(lines))
    rejected = streams.current_quarantined_lines(spark, table)
    invalid = landing.ingest_line_metrics(lines).agg(F.sum("invalid_lines")).collect()[0][0]
    assert rejected.count() == invalid
    assert rejected.where(F.col("reason").isNull() | F.col("file_path").isNull()).count() == 0


def test_compacted_updates_read_the_same(spark, odd_tables, tmp_path):
    lines = read_table(spark, odd_tables, "text_lines")
    landing_dir = tmp_path / "landing"
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for part in range(PARTS):
        _land(lines, str(landing_dir), part)
        if part == 2:
            stream = common.stream_folder(spark, str(landing_dir), "text_lines", max_files_per_trigger=1)
            common.run_to_end(streams.start_word_count(stream, output, checkpoint))
            assert common.compact_updates(spark, output, ["word"]) is not None
    stream = common.stream_folder(spark, str(landing_dir), "text_lines", max_files_per_trigger=1)
    common.run_to_end(streams.start_word_count(stream, output, checkpoint))
    assert rows_of(streams.current_word_count(spark, output)) == rows_of(text.word_count(lines))
    common.compact_updates(spark, output, ["word"])
    assert rows_of(streams.current_word_count(spark, output)) == rows_of(text.word_count(lines))


def test_a_replayed_batch_is_read_once(spark, tmp_path):
    out = str(tmp_path / "updates")
    write = common.keyed_updates_writer(out)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n long")
    write(first, 0)
    write(first, 0)
    write(spark.createDataFrame([("a", 5)], "word string, n long"), 1)
    got = sorted(tuple(r) for r in common.latest_rows(spark, out, ["word"]).collect())
    assert got == [("a", 5), ("b", 2)]
    assert common.compact_updates(spark, out, ["word"]) == 1
    assert sorted(tuple(r) for r in common.latest_rows(spark, out, ["word"]).collect()) == got
