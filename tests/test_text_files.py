"""Jobs fed from landed text files, read one row per line."""

import os

from pyspark.sql import functions as F

from clickloom.plans import ads, landing, text
from clickloom.sources.tables import read_table
from tests.sqlcheck import rows_of


def _land(table, folder):
    """Write every line of a table back into the file its ``file_path`` names."""
    by_file = {}
    for r in table.select("file_path", "value").collect():
        by_file.setdefault(r["file_path"], []).append(r["value"])
    for name, values in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(values) + "\n")


def test_word_count_of_files_equals_the_table(spark, small_tables, tmp_path):
    lines = read_table(spark, small_tables, "text_lines")
    _land(lines, str(tmp_path))
    got = text.word_count_of_files(spark, str(tmp_path / "corpus"))
    assert rows_of(got) == rows_of(text.word_count(lines))


def test_top_ads_of_files_equals_the_table(spark, small_tables, tmp_path):
    log = read_table(spark, small_tables, "ad_click_log")
    _land(log, str(tmp_path))
    got = ads.top_ads_per_province_of_files(spark, str(tmp_path / "landing" / "ads"))
    assert rows_of(got) == rows_of(ads.top_ads_per_province(log))


def test_visit_log_files_ingest_with_file_names(spark, small_tables, tmp_path):
    lines = read_table(spark, small_tables, "visit_log_lines")
    _land(lines, str(tmp_path / "in"))
    totals = landing.ingest_visit_log_files(spark, str(tmp_path / "in" / "landing" / "visits"), str(tmp_path / "out"))
    assert totals["lines"] == lines.count()
    assert rows_of(landing.read_ingested_visits(spark, str(tmp_path / "out"))) == rows_of(landing.ingest_visit_log(lines))
    quarantined = landing.read_quarantined_lines(spark, str(tmp_path / "out"))
    assert quarantined.where(~F.col("file_path").contains("landing/visits/dt=")).count() == 0
