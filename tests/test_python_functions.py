"""Python logic on the library's DataFrames gives the same answers as the built-in
expressions the jobs use (vectorized pandas functions, run on executors)."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from clickloom.functions import tokens
from clickloom.plans import text
from clickloom.sources.tables import read_table
from tests.sqlcheck import rows_of


def test_scalar_pandas_function_matches_column_expression(spark, small_tables):
    @pandas_udf("long")
    def doubled(v: pd.Series) -> pd.Series:
        return v * 2

    visits = read_table(spark, small_tables, "visit_actions")
    assert rows_of(visits.select(doubled("page_id"))) == rows_of(visits.select(F.col("page_id") * 2))


def test_table_function_matches_explode(spark, small_tables):
    @udtf(returnType="word: string")
    class SpaceTokens:
        def eval(self, line: str):
            if line is None:
                return
            pieces = line.split(" ")
            while pieces and pieces[-1] == "" and len(pieces) > 1:
                pieces.pop()
            if pieces == [""] and line != "":
                return
            for p in pieces:
                yield (p,)

    lines = read_table(spark, small_tables, "text_lines")
    via_udtf = lines.lateralJoin(SpaceTokens(F.col("value").outer())).select("word")
    assert rows_of(via_udtf) == rows_of(lines.select(F.explode(tokens("value")).alias("word")))


def test_grouped_aggregate_matches_built_in_mean(spark, small_tables):
    @pandas_udf("double")
    def mean_of(v: pd.Series) -> float:
        return float(v.mean())

    visits = read_table(spark, small_tables, "visit_actions")
    got = {r[0]: round(r[1], 9) for r in visits.groupBy("city_id").agg(mean_of("page_id")).collect()}
    want = {r[0]: round(r[1], 9) for r in visits.groupBy("city_id").agg(F.avg("page_id")).collect()}
    assert got == want


def test_partition_function_matches_filter(spark, small_tables):
    def clicks_only(batches):
        for b in batches:
            yield b[b["click_category_id"] != -1]

    visits = read_table(spark, small_tables, "visit_actions")
    assert rows_of(visits.mapInPandas(clicks_only, visits.schema)) == rows_of(visits.where("click_category_id <> -1"))


def test_group_function_matches_word_count(spark, small_tables):
    def count_words(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"word": [group["word"].iloc[0]], "n": [len(group)]})

    lines = read_table(spark, small_tables, "text_lines")
    words = text.line_tokens(lines)
    via_groups = words.groupBy("word").applyInPandas(count_words, "word string, n long")
    assert rows_of(via_groups) == rows_of(text.word_count(lines))
