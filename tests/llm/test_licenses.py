"""Licence scans against a plain version, and licence expressions. All texts are made up for the tests."""

import random
import re

import pytest

from clickloom.llm.licenses import BASE_PHRASES, evaluate, find_licenses

COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def plain(text):
    """Base phrases found by comparing the words at every place."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def texts():
    rng = random.Random(3)
    parts = ["MIT", "License", "license", "apache", "General", "Public", "lİcense", "é", "x1", "\n", ", ", "-", "\x00", "K", "mit license"]
    made = ["".join(rng.choice(parts) + rng.choice([" ", " ", "_", ""]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "MIT", "MIT-License", "mit licenses", "the general\npublic LICENSE " * 3000, *made, *made[:5]]


def test_base_phrases_like_the_plain_version(spark):
    rows = [(i, text, "x", 1.0) for i, text in enumerate(texts())]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string, score double")).collect()
    assert {r["doc_id"]: tuple(r[name] for name in COLUMNS) for r in found} == {i: plain(text) for i, text, *_ in rows}
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found)


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert find_licenses(spark.createDataFrame([(1, "mit license")] * 2, schema)).count() == 2
    assert find_licenses(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize(
    "expression, labels, reach",
    [
        ("mit", {"mit"}, 1),
        ("mit or gpl-2.0-only", {"mit", "gpl"}, 1),
        ("mit and gpl-2.0-only", {"mit", "gpl"}, 3),
        ("gpl-2.0+ with classpath-exception-2.0", {"gpl"}, 2),
        ("mit or apache-2.0 and agpl-3.0", {"mit", "apache", "agpl"}, 1),
        ("(mit or apache-2.0) and agpl-3.0", {"mit", "apache", "agpl"}, 4),
        ("((mit)) */ and gpl-2.0", {"mit"}, 1),
        ("mit. the rest", {"mit"}, 1),
        ("(mit and (bsd-3-clause or", {"mit", "bsd"}, 1),
        ("mit and (", {"mit"}, 1),
        ("licenseref-own", {"other"}, 5),
    ],
)
def test_expressions(expression, labels, reach):
    assert evaluate(expression.encode()) == (labels, reach)


@pytest.mark.parametrize("nothing", ["", "and", ")", "(((", "; mit"])
def test_what_is_no_expression(nothing):
    assert evaluate(nothing.encode()) is None


def test_deep_brackets_take_no_recursion():
    assert evaluate(b"(" * 50_000 + b"mit" + b")" * 50_000) == ({"mit"}, 1)


def test_tags_and_notices_add_labels(spark):
    rows = [
        (1, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND MPL-2.0\nint x;"),
        (2, "Redistribution and use in source and binary forms, with or without modification"),
        (3, "We talked about a license and the public."),
    ]
    found = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(found[i]["labels"], found[i]["reach"], found[i]["score"]) for i in (1, 2, 3)] == [("gpl,mit,mpl", 2, 1.0), ("bsd", 1, 0.9), ("", None, 0.0)]
