"""The physical plans the headline jobs are written for."""

import pytest

from clickloom import jobs
from clickloom.plans import categories
from clickloom.sources.tables import read_table


def _plan(df):
    """The executed physical plan; after a run, only adaptive execution's final plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


HEADLINE = [
    "word_count", "top_ads_per_province", "top_categories", "top_categories_by_clicks",
    "top_cities_per_category", "page_conversion",
]


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_jobs_run_no_python(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_cities_broadcasts_only_the_top_categories(spark, small_tables):
    df = jobs.top_cities_per_category(spark, small_tables)
    df.collect()
    plan = _plan(df)
    assert "BroadcastExchange" in plan
    assert "visit_actions.parquet" not in plan


def test_drill_down_pushes_the_click_filter_into_the_scan(spark, small_tables):
    plan = _plan(jobs.top_category_click_rows(spark, small_tables))
    assert "PushedFilters: [IsNotNull(click_category_id), Not(EqualTo(click_category_id,-1))]" in plan


def test_page_conversion_scans_the_visits_once(spark, small_tables):
    df = jobs.page_conversion(spark, small_tables)
    df.collect()
    assert _plan(df).count("visit_actions.parquet") <= 1


def test_word_count_prunes_to_the_text_column(spark, small_tables):
    plan = _plan(jobs.word_count(spark, small_tables))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_results_do_not_depend_on_partitioning(spark, small_tables, partitions):
    visits = read_table(spark, small_tables, "visit_actions").repartition(partitions)
    baseline = read_table(spark, small_tables, "visit_actions")
    assert categories.top_categories(visits).collect() == categories.top_categories(baseline).collect()
    assert sorted(categories.top_cities_per_category(visits).collect()) == sorted(
        categories.top_cities_per_category(baseline).collect()
    )


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_words_and_funnel_do_not_depend_on_partitioning(spark, small_tables, partitions):
    from clickloom.plans import sessions, text

    lines = read_table(spark, small_tables, "text_lines")
    visits = read_table(spark, small_tables, "visit_actions")
    assert sorted(text.word_count(lines.repartition(partitions)).collect()) == sorted(text.word_count(lines).collect())
    got = sessions.page_conversion(visits.repartition(partitions)).collect()
    assert sorted(got) == sorted(sessions.page_conversion(visits).collect())


@pytest.mark.parametrize("name", ["count_visits", "dedupe_visits"])
def test_distinct_visits_are_gathered_only_after_one_shuffle_of_the_table(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    reading = plan[plan.rindex("Exchange hashpartitioning(date") :]
    assert plan.count("Exchange hashpartitioning(") == 1 and "Aggregate" not in reading and "FileScan" in reading
