"""Incremental loading: every landed file exactly once, across runs and failed runs."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickloom import jobs
from clickloom.plans import landing, loading, restating
from clickloom.plans.categories import daily_category_counts
from clickloom.sources.tables import read_table
from tests.sqlcheck import rows_of


def test_files_load_once_across_runs(spark, odd_tables, tmp_path):
    lines = read_table(spark, odd_tables, "visit_log_lines")
    root = str(tmp_path / "table")
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    first = lines.where(F.col("file_path").isin(files[: len(files) // 2]))
    assert loading.load_new_files(spark, first, root)["run"] is not None
    assert loading.load_new_files(spark, lines, root)["run"] is not None
    assert loading.load_new_files(spark, lines, root)["run"] is None
    assert rows_of(loading.read_loaded(spark, root)) == rows_of(landing.ingest_visit_log(lines))
    assert loading.loaded_files(spark, root).count() == len(files)


def test_uncommitted_run_is_invisible_and_reloaded(spark, odd_tables, tmp_path):
    lines = read_table(spark, odd_tables, "visit_log_lines")
    root = str(tmp_path / "table")
    stopped, _ = landing.parse_landed(lines)
    stopped.drop("file_path").withColumn("dt", F.col("date")).write.partitionBy("dt").parquet(f"{root}/runs/run=stopped")
    assert loading.read_loaded(spark, root).count() == 0
    loading.load_new_files(spark, lines, root)
    assert rows_of(loading.read_loaded(spark, root)) == rows_of(landing.ingest_visit_log(lines))


def test_single_pass_ingest_writes_table_quarantine_and_totals(spark, odd_tables, tmp_path):
    lines = read_table(spark, odd_tables, "visit_log_lines")
    root = str(tmp_path / "ingest")
    totals = landing.ingest_visit_files(lines, root)
    per_file = landing.ingest_line_metrics(lines).agg(
        F.sum("lines").alias("lines"), F.sum("valid_lines").alias("valid"), F.sum("invalid_lines").alias("invalid")
    ).collect()[0]
    assert totals == {"lines": per_file["lines"], "valid_lines": per_file["valid"], "invalid_lines": per_file["invalid"]}
    assert rows_of(landing.read_ingested_visits(spark, root)) == rows_of(landing.ingest_visit_log(lines))
    quarantined = landing.read_quarantined_lines(spark, root)
    assert quarantined.count() == per_file["invalid"]
    assert quarantined.where(F.col("reason").isNull() | F.col("file_path").isNull()).count() == 0


def test_merge_writes_only_new_rows_and_is_idempotent(spark, odd_tables, tmp_path):
    from clickloom.sources import versioned

    visits = read_table(spark, odd_tables, "visit_actions")
    lines = read_table(spark, odd_tables, "visit_log_lines")
    root = str(tmp_path / "visits")
    # An addition left without its commit marker (a stopped run) stays invisible.
    os.makedirs(f"{root}/v=0")
    pq.write_table(pa.table({"x": [1, 2, 3]}), f"{root}/v=0/part-00000.parquet")
    merged = landing.merge_into_table(visits, lines, root)
    assert versioned.committed_additions(spark, root) == [1]
    assert rows_of(merged) == rows_of(landing.merge_landed_visits(visits, lines))
    assert versioned.read_current(spark, root, visits.schema).count() == landing.new_visit_rows(visits, lines).count()
    assert landing.merge_into_table(visits, lines, root).count() == merged.count()


def test_line_metrics_expose_run_totals(spark, odd_tables):
    lines = read_table(spark, odd_tables, "visit_log_lines")
    totals = Observation()
    rows = landing.ingest_line_metrics(lines, totals).collect()
    assert totals.get == {name: sum(r[name] for r in rows) for name in ("lines", "valid_lines", "invalid_lines")}
    assert totals.get["lines"] == lines.count()


def test_jobs_continue_in_their_work_folder(spark, tmp_path):
    # Log and text lines made up for the test.
    visit = "2026-03-01_1_s{}_2_2026-03-01 10:00:00_null_-1_-1_null_null_null_null_3"
    tables, loads, words = (str(tmp_path / name) for name in ("tables", "loads", "words"))
    for run in (1, 2):
        for table, line in (("visit_log_lines", visit.format(run)), ("text_lines", "one more")):
            one = spark.createDataFrame([(f"f{run}", line)], "file_path string, value string")
            one.coalesce(1).write.mode("append").parquet(f"{tables}/{table}.parquet")
        assert jobs.load_new_visit_files(spark, tables, loads).count() == run
        assert {r.n for r in jobs.word_count_stream(spark, tables, words).collect()} == {run}
    assert loading.loaded_files(spark, loads).select("run").distinct().count() == 2


def test_ad_ingest_totals(spark, odd_tables, tmp_path):
    from clickloom.plans import ads

    log = read_table(spark, odd_tables, "ad_click_log")
    totals = ads.ingest_ad_files(log, str(tmp_path / "ads"))
    assert totals["clicks"] == ads.ingest_ad_log(log).count()
    assert totals["lines"] == log.count() == totals["clicks"] + totals["short_lines"]


def test_runs_with_lines_of_one_kind_stay_readable(spark, tmp_path):
    from clickloom.plans import landing

    # Log lines made up for the test.
    valid = "2026-03-01_1_s_2_2026-03-01 10:00:00_null_-1_-1_null_null_null_null_3"
    for name, line in (("good", valid), ("bad", "no visit")):
        root = str(tmp_path / name)
        landing.ingest_visit_files(spark.createDataFrame([("f", line)], "file_path string, value string"), root)
        assert landing.read_ingested_visits(spark, root).count() == (name == "good")
        assert landing.read_quarantined_lines(spark, root).count() == (name == "bad")


def test_click_times_of_any_length(spark):
    from clickloom.plans import ads

    # Click lines made up for the test.
    times = ["1772323200123", "1772323200123456", "9223372036854775807"]
    log = spark.createDataFrame([("f", f"{ms} 1 2 3 4") for ms in times], "file_path string, value string")
    assert [r["clicks"] for r in ads.clicks_per_period(log, 3_600_000, "hour").collect()] == [1]


def test_report_is_restated_once_for_landed_visits(spark, small_tables, tmp_path):
    root = str(tmp_path / "report")
    visits, lines = (read_table(spark, small_tables, name) for name in ("visit_actions", "visit_log_lines"))
    first = restating.restate_category_counts(visits, lines, root)
    assert first.count() > 0
    report = rows_of(restating.published_report(spark, root))
    assert report == rows_of(daily_category_counts(landing.merge_landed_visits(visits, lines)))
    days = {r["dt"] for r in spark.read.parquet(f"{root}/report/v=1").select("dt").distinct().collect()}
    assert {str(day) for day in days} == {r["date"] for r in first.collect()}
    assert restating.restate_category_counts(visits, lines, root).count() == 0
    assert rows_of(restating.published_report(spark, root)) == report


def test_report_counts_visits_whose_run_stopped_early(spark, small_tables, tmp_path, monkeypatch):
    root = str(tmp_path / "report")
    visits, lines = (read_table(spark, small_tables, name) for name in ("visit_actions", "visit_log_lines"))
    with monkeypatch.context() as patch:
        patch.setattr(restating, "published_report", lambda *_: 1 / 0)  # stops after the visits are added
        with pytest.raises(ZeroDivisionError):
            restating.restate_category_counts(visits, lines, root)
    assert restating.restate_category_counts(visits, lines, root).count() > 0
    report = rows_of(restating.published_report(spark, root))
    assert report == rows_of(daily_category_counts(landing.merge_landed_visits(visits, lines)))
