from pyspark.sql import functions as F

from clickloom.functions import action_of, is_long_text, list_entries, split_pieces, tokens, touched_categories
from clickloom.functions.visits import VISIT_SCHEMA


def _split(spark, values, sep):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(split_pieces("x", sep)).collect()]


def test_split_drops_trailing_empty_pieces(spark):
    assert _split(spark, ["1,2,,", ",", "", ",1", "a,,b", None], ",") == [
        ["1", "2"], [], [""], ["", "1"], ["a", "", "b"], None,
    ]


def test_split_multi_character_and_regex_separators(spark):
    assert _split(spark, ["a..b....", "....", "x"], "..") == [["a", "b"], [], ["x"]]
    assert _split(spark, ["a|b||"], "|") == [["a", "b"]]


def test_tokens_keep_leading_and_doubled_spaces(spark):
    df = spark.createDataFrame([(" Hello  world\tx ",), ("   ",), ("",)], "value string")
    assert [r[0] for r in df.select(tokens("value")).collect()] == [["", "Hello", "", "world\tx"], [], [""]]


def test_long_text_accepts_sign_and_zero_pads_only(spark):
    values = ["+5", "007", "-9223372036854775808", "9223372036854775808", " 12", "p3", "+-1", "", "1.0", "١٢"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    assert [r[0] for r in df.select(is_long_text("x")).collect()] == [
        True, True, True, False, False, False, False, False, False, False,
    ]


def _visit(click=-1, order="null", pay="null"):
    return ("2024-01-01", 1, "s", 1, "2024-01-01 10:00:00", "null", click, -1, order, "null", pay, "null", 1)


def test_one_action_per_row_click_then_order_then_pay(spark):
    rows = [
        _visit(click=5, order="7", pay="7"),
        _visit(order="5,6,6", pay="9"),
        _visit(pay="5,"),
        _visit(),
        _visit(order=None, pay=""),
        _visit(order=""),
    ]
    df = spark.createDataFrame(rows, VISIT_SCHEMA).withColumn("action", action_of())
    got = df.select("action", touched_categories("action").alias("c")).collect()
    assert [(r[0], r[1]) for r in got] == [
        ("click", ["5"]), ("order", ["5", "6", "6"]), ("pay", ["5"]), ("none", None), ("pay", [""]), ("order", [""]),
    ]


def test_list_entries_keep_untrimmed_text(spark):
    df = spark.createDataFrame([("07, 7,7",), ("null",), (None,)], "x string")
    assert [r[0] for r in df.select(list_entries("x")).collect()] == [["07", " 7", "7"], None, None]
    assert df.select(F.size(list_entries("x"))).collect()[0][0] == 3
