"""Jobs without an exact answer: checked statistically or against a brute-force count."""

import math
import os

from pyspark.sql import functions as F

from clickloom import jobs
from clickloom.plans import buckets, overview
from clickloom.sources.tables import read_table
from tests.sqlcheck import duck


def test_sample_keeps_about_half_of_every_copy(spark, data_root):
    visits = read_table(spark, os.path.join(data_root, "sf0.01"), "visit_actions")
    n = visits.count()
    p = 0.5
    sample = buckets.sample_visits(visits, p)
    kept = sample.count()
    assert abs(kept - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    by_city = {r[0]: r[1] for r in visits.groupBy("city_id").count().collect()}
    kept_by_city = {r[0]: r[1] for r in sample.groupBy("city_id").count().collect()}
    for city, m in by_city.items():
        if m >= 1000:
            assert abs(kept_by_city.get(city, 0) - m * p) <= 5 * math.sqrt(m * p * (1 - p))
    # No row appears more often than in the input.
    cols = visits.columns
    over = sample.groupBy(*cols).count().alias("s").join(
        visits.groupBy(*cols).count().alias("v"), [F.col(f"s.{c}").eqNullSafe(F.col(f"v.{c}")) for c in cols]
    ).where(F.col("s.count") > F.col("v.count"))
    assert over.count() == 0


def test_distinct_user_estimate_within_bound(spark, odd_tables):
    visits = read_table(spark, odd_tables, "visit_actions")
    exact = {r[0]: r[1] for r in overview.distinct_users_per_city(visits).collect()}
    est = {r[0]: r[1] for r in overview.approx_distinct_users_per_city(visits).collect()}
    assert est.keys() == exact.keys()
    for city, users in exact.items():
        assert abs(est[city] - users) <= max(0.05 * users, 2)
    doubled = overview.approx_distinct_users_per_city(visits.unionByName(visits)).collect()
    assert {r[0]: r[1] for r in doubled} == est


def test_match_counts_equal_brute_force_pairs(spark, small_tables):
    con = duck(small_tables)
    pairs = con.execute(
        """
        WITH clicks AS (SELECT session_id, CAST(click_category_id AS VARCHAR) AS c FROM visit_actions
                        WHERE click_category_id <> -1),
        orders AS (SELECT session_id, unnest(string_split(rtrim(order_category_ids, ','), ',')) AS c
                   FROM visit_actions WHERE click_category_id = -1 AND order_category_ids IS NOT NULL
                     AND order_category_ids <> 'null' AND rtrim(order_category_ids, ',') <> ''
                   UNION ALL
                   SELECT session_id, '' FROM visit_actions
                   WHERE click_category_id = -1 AND order_category_ids = '')
        SELECT count(*) FROM clicks JOIN orders USING (session_id, c)
        """
    ).fetchone()[0]
    got = jobs.click_order_match_counts(spark, small_tables).agg(F.sum("matches")).collect()[0][0] or 0
    assert got == pairs


def test_keyed_sample_ignores_partitioning(spark, small_tables):
    from clickloom.operators.sampling import keyed_sample

    visits = read_table(spark, small_tables, "visit_actions")
    a = keyed_sample(visits.repartition(1), 0.5, seed=7)
    b = keyed_sample(visits.repartition(7), 0.5, seed=7)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(a) == rows(b)
    n, kept = visits.count(), a.count()
    assert abs(kept - n / 2) <= 5 * math.sqrt(n / 4)
    assert rows(keyed_sample(visits, 0.5, seed=8)) != rows(a)


def test_top_ads_count_the_skipped_lines(spark, odd_tables):
    from clickloom.plans import ads

    log = read_table(spark, odd_tables, "ad_click_log")
    result, totals = ads.top_ads_per_province_counted(log)
    assert sorted(result.collect()) == sorted(ads.top_ads_per_province(log).collect())
    clicks = ads.ingest_ad_log(log).count()
    assert totals() == {"lines": log.count(), "clicks": clicks, "short_lines": log.count() - clicks}
