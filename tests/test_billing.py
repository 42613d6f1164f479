"""Billable ad clicks against a plain walk along each user's clicks."""

import random

import pytest

from clickloom.plans.billing import billable_ad_clicks

LARGEST = 2**63 - 1


def _walked(lines, pause):
    clicks = {}
    for line in lines:
        ms, _, _, user, ad = line.split(" ")[:5]
        clicks.setdefault(ad, []).append((user, int(ms)))
    out = []
    for ad, of_ad in clicks.items():
        billable, last = 0, {}
        for user, ms in sorted(of_ad):
            if user not in last or ms >= last[user] + pause:
                billable, last[user] = billable + 1, ms
        out.append((ad, len(of_ad), len(last), billable))
    return sorted(out)


def _billed(spark, lines, **options):
    log = spark.createDataFrame([("f", line) for line in lines], "file_path string, value string")
    return sorted(map(tuple, billable_ad_clicks(log, **options).collect()))


@pytest.mark.parametrize("pause", [1, 7, 100, 5_000])
def test_equals_a_walk_in_time_order(spark, pause):
    made = random.Random(pause)
    lines = [f"{made.randrange(2_000)} 1 2 {made.choice(['', 'a', 'a', 'a', 'b'])} {made.choice('xxxy')}" for _ in range(600)]
    lines += lines[:50] + [f"{LARGEST} 1 2 a x", f"{LARGEST - pause} 1 2 a x", "0 1 2 late y"]
    assert _billed(spark, lines, pause_ms=pause) == _walked(lines, pause)


def test_free_clicks_do_not_restart_the_pause(spark):
    hour = 3_600_000
    assert _billed(spark, [f"{h * hour} 1 2 a x" for h in (0, 20, 30, 54)]) == [("x", 4, 1, 3)]


def test_unreadable_lines_are_skipped_and_a_pause_is_needed(spark):
    assert _billed(spark, ["", "1 2 3 4", "x 1 2 a x", f"{LARGEST + 1} 1 2 a x", None]) == []
    with pytest.raises(ValueError, match="positive"):
        _billed(spark, [], pause_ms=0)
