"""Jobs over users, sessions and products against plain Python versions, on small made-up logs with a crawler session."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickloom.functions.times import second_number, time_text
from clickloom.functions.visits import VISIT_SCHEMA, VISIT_COLUMNS
from clickloom.plans import ads, journeys, landing, products, text, users

START = datetime(2026, 2, 27, 22, 0, 0)


def _visit(user=1, session="s", page=1, at=START, keyword="null", product=-1, orders="null", pays="null", city=1):
    time = at if isinstance(at, str) else at.strftime("%Y-%m-%d %H:%M:%S")
    return (time[:10], user, session, page, time, keyword, 1 if product != -1 else -1, product,
            orders, orders, pays, pays, city)


@pytest.fixture(scope="module")
def rows():
    """Made-up visits: few seconds per session, so that times tie, and a crawler with a third of all rows."""
    rng = random.Random(7)
    made = []
    for i in range(900):
        crawler = i % 3 == 0
        user, session = (0, "crawler") if crawler else (rng.randint(1, 12), f"s{rng.randint(1, 40)}")
        at = START + timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 60, 600, 1441, 5000]), seconds=rng.randint(0, 3))
        if crawler:
            at += timedelta(hours=rng.randint(0, 60))
        kind = rng.random()
        made.append(_visit(
            user, session, rng.randint(1, 9), at,
            keyword=rng.choice(["null", "null", None, "a", "B", "é"]),
            product=rng.randint(1, 25) if kind < 0.5 else -1,
            orders=rng.choice(["1,2", "2,2,", "", "3", "3,2,1", "07,3"]) if 0.4 < kind < 0.8 else "null",
            pays=rng.choice(["2", "1,3", "2,,2"]) if kind > 0.7 else None,
            city=rng.randint(1, 2),
        ))
    return made + made[:40] + [_visit(3, "odd time", 1, "2026-02-30 10:00:00"), _visit(3, "odd time", 2, "2026-02-27 24:00:00")]


@pytest.fixture(scope="module")
def visits(spark, rows):
    return spark.createDataFrame(rows, VISIT_SCHEMA).repartition(5)


def _dicts(rows):
    return [dict(zip(VISIT_COLUMNS, row)) for row in rows]


def _by(rows, key):
    groups = defaultdict(list)
    for row in _dicts(rows):
        groups[row[key]].append(row)
    return groups


def _tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _real(time):
    try:
        return datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.mark.parametrize("broad", [3, 10, 200])
def test_related_products_count_every_session_once(visits, rows, broad):
    clicked = {s: {r["click_product_id"] for r in of} - {-1} for s, of in _by(rows, "session_id").items()}
    shared = Counter((a, b) for found in clicked.values() for a in found for b in found if a != b)
    expected = []
    for a in {a for a, _ in shared}:
        best = sorted((-n, b) for (x, b), n in shared.items() if x == a)[:5]
        expected += [(a, b, -n, rank) for rank, (n, b) in enumerate(best, 1)]
    assert _tuples(products.related_products(visits, broad=broad)) == sorted(expected, key=repr)


def test_unpaid_orders_settle_the_oldest_first(visits, rows):
    events = defaultdict(list)
    for r in _dicts(rows):
        if r["click_category_id"] != -1:
            continue
        kind, listed = (0, r["order_product_ids"]) if r["order_product_ids"] != "null" else (1, r["pay_product_ids"])
        if listed is None or listed == "null":
            continue
        for product in listed.rstrip(",").split(","):
            events[r["user_id"], product].append((r["action_time"], kind))
    expected = []
    for (user, product), found in events.items():
        waiting = []
        for time, kind in sorted(found):
            if kind == 0:
                waiting.append(time)
            elif waiting:
                waiting.pop(0)
        ordered = Counter(time for time, kind in found if kind == 0)
        expected += [(user, product, time, ordered[time], n) for time, n in Counter(waiting).items()]
    assert expected and _tuples(products.unpaid_orders(visits)) == sorted(expected, key=repr)


@pytest.mark.parametrize("min_support", [0.02, 0.5])
def test_category_rules_of_all_sizes(visits, rows, min_support):
    orders = [
        set(r["order_category_ids"].rstrip(",").split(",")) for r in _dicts(rows)
        if r["click_category_id"] == -1 and r["order_category_ids"] not in (None, "null")
    ]
    holding = Counter(part for order in orders for size in range(1, len(order) + 1) for part in combinations(sorted(order), size))
    expected = {}
    for found, n in holding.items():
        if len(found) > 1 and n >= min_support * len(orders):
            for then in found:
                given = tuple(c for c in found if c != then)
                confidence = n / holding[given]
                expected[",".join(given), then] = (n, confidence, confidence / (holding[then,] / len(orders)))
    got = {(r[0], r[1]): tuple(r)[2:] for r in products.order_category_rules(visits, min_support).collect()}
    assert got.keys() == expected.keys() and all(got[rule] == pytest.approx(expected[rule]) for rule in got)


def _depth(pages):
    depth = 0
    for page in pages:
        if depth < 7 and page == depth + 1:
            depth += 1
    return depth


def test_funnel_depth_is_the_longest_prefix_in_order(spark, visits, rows):
    expected = {
        s: _depth([r["page_id"] for r in sorted(of, key=lambda r: (r["action_time"], r["page_id"]))])
        for s, of in _by(rows, "session_id").items()
    }
    shares = Observation()
    got = {r["session_id"]: r["depth"] for r in journeys.session_funnel_depth(visits, shares=shares).collect()}
    assert got == expected
    assert shares.get["reached_1"] == pytest.approx(sum(d >= 1 for d in got.values()) / len(got))
    assert shares.get["reached_7"] == pytest.approx(sum(d >= 7 for d in got.values()) / len(got))


@pytest.mark.parametrize("pages, depth", [([1, 9, 2, 3], 3), ([2, 1, 3], 1), ([3, 1, 2, 1, 3], 3), ([5, 6], 0)])
def test_funnel_depth_over_hours(spark, pages, depth):
    made = [_visit(page=p, at=START + timedelta(minutes=50 * i)) for i, p in enumerate(pages)]
    assert journeys.session_funnel_depth(spark.createDataFrame(made, VISIT_SCHEMA)).first()["depth"] == depth


def test_visits_are_cut_at_long_pauses(visits, rows):
    expected = []
    for user, of in _by(rows, "user_id").items():
        times = sorted(r["action_time"] for r in of if _real(r["action_time"]))
        current = []
        for time in times:
            if current and _real(time) - _real(current[-1]) > timedelta(minutes=30):
                expected.append((user, current[0], current[-1], len(current)))
                current = []
            current.append(time)
        expected.append((user, current[0], current[-1], len(current)))
    assert _tuples(users.inactivity_sessions(visits)) == sorted(expected, key=repr)


def test_searches_get_the_credit_of_later_actions(visits, rows):
    credit = {r["search_keyword"]: [0, 0, 0, 0] for r in _dicts(rows) if r["search_keyword"] not in (None, "null")}
    for of in _by(rows, "session_id").values():
        searches = [(r["action_time"], r["search_keyword"]) for r in of if r["search_keyword"] in credit]
        for r in of:
            if r["search_keyword"] in credit:
                credit[r["search_keyword"]][0] += 1
            lists = [r["order_category_ids"], r["pay_category_ids"]]
            has = [r["click_category_id"] != -1] + [value not in (None, "null") for value in lists]
            earlier = [time for time, _ in searches if time <= r["action_time"]]
            if any(has) and earlier:
                keyword = min(k for time, k in searches if time == max(earlier))
                credit[keyword][1 + has.index(True)] += 1
    expected = [(keyword, *counts) for keyword, counts in credit.items()]
    assert _tuples(journeys.search_attribution(visits)) == sorted(expected, key=repr)


def test_peak_counts_open_sessions_of_earlier_days(spark):
    made = [
        _visit(session="long", at="2026-03-01 23:59:59"), _visit(session="long", at="2026-03-03 00:00:01"),
        _visit(session="one", at="2026-03-03 00:00:01"), _visit(session="two", at="2026-03-03 00:00:02"),
    ]
    got = _tuples(journeys.peak_open_sessions(spark.createDataFrame(made, VISIT_SCHEMA)))
    assert got == [("2026-03-01", 1, "2026-03-01 23:59:59"), ("2026-03-03", 2, "2026-03-03 00:00:01")]


def test_daily_users_look_back_over_days_without_visits(spark):
    made = [_visit(1, at="2026-03-01 10:00:00"), _visit(1, at="2026-03-05 10:00:00"), _visit(2, at="2026-03-08 10:00:00")]
    got = users.daily_site_kpis(spark.createDataFrame(made, VISIT_SCHEMA)).orderBy("day")
    assert [tuple(r)[:4] for r in got.collect()] == [("2026-03-01", 1, 1, 1), ("2026-03-05", 1, 1, 0), ("2026-03-08", 1, 2, 1)]


def test_changed_fields_of_visits_landed_again(spark):
    seen = [_visit(session="a", keyword=None), _visit(session="b"), _visit(session="c"), _visit(session="c", city=2)]
    landed = [
        _visit(session="a", keyword="null", city=5), _visit(session="a", keyword="null", city=5), _visit(session="b"),
        _visit(session="c", city=9),  # two different rows in the table: nothing to compare with
    ]
    lines = spark.createDataFrame([("f", "_".join(map(str, row))) for row in landed], "file_path string, value string")
    got = landing.changed_redeliveries(spark.createDataFrame(seen, VISIT_SCHEMA), lines).drop("action_time", "page_id")
    assert _tuples(got) == [("a", "city_id", "1", "5"), ("a", "search_keyword", None, "null")]


def test_rejected_lines_are_counted_per_log(spark):
    schema = "file_path string, value string"
    visit_lines = spark.createDataFrame([("v", "a_b"), ("v", ""), ("v", "_".join(map(str, _visit())))], schema)
    ad_lines = spark.createDataFrame([("a", "1 2 3 4 5"), ("a", "1 2 3  ")], schema)
    totals = Observation()
    got = _tuples(landing.rejected_log_lines(visit_lines, ad_lines, totals))
    assert got == [("ads", "a", "1 2 3  ", "fields"), ("visits", "v", "", "fields"), ("visits", "v", "a_b", "fields")]
    assert totals.get == {"visits_read": 3, "ads_read": 2, "visits_rejected": 2, "ads_rejected": 1}


def test_clicks_before_the_span_start_count_as_earlier_hours(spark):
    start = ads.LANDING_SPAN_START_MS
    made = [(f"/h=0{h}/x.log", f"{start + ms} 1 2 3 4") for h, ms in ((0, -1), (0, 0), (1, 3_599_999), (1, 3_600_000))]
    got = ads.late_ad_lines(spark.createDataFrame(made, "file_path string, value string"))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(0, -1, 1), (1, 0, 1)]


def test_index_finds_files_by_their_rare_words(spark):
    lines = [("a", "common rare rare"), ("b", "common"), ("c", ""), ("c", "common other")]
    index = text.text_search_index(spark.createDataFrame(lines, "file_path string, value string")).cache()
    weights = {(r["word"], r["file_path"]): r["weight"] for r in index.collect()}
    assert weights["common", "a"] == 0 and weights["rare", "a"] == pytest.approx(2 * 1.0986122886681098)
    best = text.search_index(index, "rare common rare").orderBy(F.desc("score")).first()
    assert (best["file_path"], best["words"]) == ("a", 2)


def test_second_numbers_of_real_times_only(spark):
    times = ["1970-01-01 00:00:00", "2026-03-01 23:59:59", "1969-12-31 23:59:59", "2026-02-29 00:00:00", "2026-03-01 24:00:00", "2026-3-1 1:1:1", "", None]
    seconds = spark.createDataFrame([(t,) for t in times], "t string").select("t", second_number(F.col("t")).alias("s"))
    assert [r["s"] for r in seconds.collect()] == [0, 1772409599, -1, None, None, None, None, None]
    back = seconds.where("s IS NOT NULL").select("t", time_text(F.col("s")).alias("again"))
    assert all(r["t"] == r["again"] for r in back.collect())
