"""The all-reports run writes exactly what the single jobs compute."""

from clickloom.plans import ads, categories, landing, reports, sessions, text
from clickloom.sources.tables import read_table
from tests.sqlcheck import rows_of


def test_reports_equal_the_single_jobs(spark, odd_tables, tmp_path):
    visits = read_table(spark, odd_tables, "visit_actions")
    lines = read_table(spark, odd_tables, "visit_log_lines")
    log = read_table(spark, odd_tables, "ad_click_log")
    words = read_table(spark, odd_tables, "text_lines")
    out = str(tmp_path / "reports")
    summary = {r["report"]: r for r in reports.run_all_reports(spark, visits, lines, log, words, out).collect()}
    merged = landing.merge_landed_visits(visits, lines)
    expected = {
        "word_count": text.word_count(words),
        "top_ads_per_province": ads.top_ads_per_province(log),
        "top_categories": categories.top_categories(merged),
        "top_categories_by_clicks": categories.top_categories_by_clicks(merged),
        "top_cities_per_category": categories.top_cities_per_category(merged),
        "page_conversion": sessions.page_conversion(merged),
    }
    assert set(summary) == set(expected) | {"landed"}
    for name, df in expected.items():
        written = spark.read.parquet(summary[name]["path"])
        assert rows_of(written) == rows_of(df), name
        assert summary[name]["rows"] == df.count()
    assert summary["landed"]["rows"] == landing.ingest_visit_log(lines).count()
