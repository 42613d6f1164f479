"""A hand-written visit log exercising the action rule, ties, detours and repeats."""

import pytest

from clickloom.plans import categories, landing, sessions

# Made-up visit-log lines for this test.
LINES = [
    "2024-01-01_1_s1_1_2024-01-01 10:00:00_phone_-1_-1_null_null_null_null_1",
    "2024-01-01_1_s1_2_2024-01-01 10:00:05_null_5_50_null_null_null_null_1",
    "2024-01-01_1_s1_3_2024-01-01 10:00:09_null_-1_-1_5,6,6_50,60,61_null_null_1",
    "2024-01-01_1_s1_4_2024-01-01 10:00:09_null_-1_-1_null_null_5,6,_50,60_1",
    "2024-01-01_2_s2_2_2024-01-01 11:00:20_null_6_60_7_70_7_70_2",
    "2024-01-01_2_s2_1_2024-01-01 11:00:00_null_5_51_null_null_null_null_2",
    "2024-01-01_2_s2_9_2024-01-01 11:00:10_null_6_61_null_null_null_null_2",
    "2024-01-01_3_s3_1_2024-01-01 12:00:00_null_-1_-1_8_80_9_90_3_extra",
]


@pytest.fixture(scope="module")
def visits(spark):
    lines = spark.createDataFrame([("hand.log", v) for v in LINES], "file_path string, value string")
    return landing.ingest_visit_log(lines)


def test_all_lines_parse(visits):
    assert visits.count() == 8


def test_top_categories_in_order(visits):
    got = [tuple(r) for r in categories.top_categories(visits).collect()]
    assert got == [("6", 2, 2, 1, 1), ("5", 2, 1, 1, 2), ("8", 0, 1, 0, 3)]


def test_top_categories_by_clicks(visits):
    got = [r["category_id"] for r in categories.top_categories_by_clicks(visits).orderBy("rank").collect()]
    assert got == ["5", "6", "8"]


def test_top_cities_per_category(visits):
    got = sorted(tuple(r)[:3] for r in categories.top_cities_per_category(visits).collect())
    assert got == [("5", 1, 1), ("5", 2, 1), ("6", 2, 2)]


def test_page_conversion(visits):
    result = sessions.page_conversion(visits)
    got = sorted((r["from_page"], r["to_page"], r["rate"]) for r in result.collect())
    assert got == [(1, 2, pytest.approx(1 / 3)), (2, 3, pytest.approx(1 / 2)), (3, 4, 1.0)]


def test_page_conversion_counts_detours_and_ties(visits):
    counts = sessions.page_transition_counts(visits)
    pairs = {(r["from_page"], r["to_page"]): r["jumps"] for r in counts.collect()}
    assert pairs == {(1, 2): 1, (2, 3): 1, (3, 4): 1, (1, 9): 1, (9, 2): 1}
    assert sum(pairs.values()) == 8 - 3
