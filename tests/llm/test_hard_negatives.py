"""Hard negatives against a comparison of all vectors. All vectors are made up for the tests."""

import math
import random

import pytest

from clickloom.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def vectors(n=260, width=6, labels=3):
    """Clustered vectors, some of them equal, and some that cannot take part."""
    rng = random.Random(9)
    centres = [[rng.gauss(0, 0.4) for _ in range(width)] for _ in range(5)]
    made = [(i, [x + rng.gauss(0, 0.15) for x in rng.choice(centres)], rng.randrange(labels), "x") for i in range(n)]
    made += [(1000 + i, made[i][1], rng.randrange(labels), "x") for i in range(30)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [0.0] * width]
    return made + [(2000 + i, vector, 1, "x") for i, vector in enumerate(odd)] + [(2010, made[0][1], None, "x")]


def by_comparing_all(rows, anchors):
    able = {
        i: ([math.floor(256 * x) for x in vector], label)
        for i, vector, label, _ in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for anchor in anchors:
        if anchor not in able:
            continue
        own, own_label = able[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, vector)), i, label) for i, (vector, label) in able.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == own_label][:5]:
            fits = [(s, i) for s, i, label in scores if label != own_label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_negatives_are_those_of_comparing_all(spark, block_rows):
    # Single-precision numbers, so both versions see the same values.
    rows = [tuple(r) for r in spark.createDataFrame(vectors(), SCHEMA).collect()]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = table.where("vec_id % 7 = 0 OR vec_id >= 2000")
    expected = by_comparing_all(rows, [r["vec_id"] for r in anchors.collect()])
    assert expected and set(map(tuple, hard_negatives(table, anchors, block_rows=block_rows).collect())) == expected


def test_few_or_no_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(nothing, nothing).count() == 0
    one = spark.createDataFrame([(1, [0.5, 0.5], 1, "x")], SCHEMA)
    assert hard_negatives(one, one).count() == 0
    assert hard_negatives(one, nothing).count() == 0
