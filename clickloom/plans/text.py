"""Word jobs over text lines.

A line's tokens are its pieces between single spaces (tabs and punctuation
stay inside tokens; a leading or doubled space gives an empty token; trailing
spaces give none). Words compare as exact text: case, accents and Unicode
form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import first_code_point, tokens
from clickloom.operators.ranking import top_n_per_group
from clickloom.plans.sql_parts import TOKENS_CTE
from clickloom.sources.logs import read_text_lines

DEFAULT_PREFIX = "H"
DEFAULT_QUERY = "ren"
TOP_WORDS_PER_FILE = 5


def line_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (``word``) of every line, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token, the empty token included.

    A hash aggregate with a partial step per task, so frequent words reach
    the shuffle once per task."""
    return line_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS n FROM tokens GROUP BY word
"""


def prefix_word_count(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Occurrences of the tokens that start with ``prefix`` (case-sensitive).

    The prefix filter runs before the aggregation, so only matching tokens
    are shuffled."""
    words = line_tokens(lines).where(F.col("word").startswith(prefix))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


PREFIX_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS n FROM tokens WHERE starts_with(word, 'H') GROUP BY word
"""


def words_by_initial(lines: DataFrame) -> DataFrame:
    """Per first character of the non-empty tokens: occurrences and distinct words."""
    words = line_tokens(lines).where(F.col("word") != F.lit(""))
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return per_word.groupBy(first_code_point("word").alias("initial")).agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words")
    )


WORDS_BY_INITIAL_SQL = f"""
WITH {TOKENS_CTE}
SELECT substr(word, 1, 1) AS initial, count(*) AS occurrences, count(DISTINCT word) AS distinct_words
FROM tokens WHERE word <> '' GROUP BY 1
"""


def top_words_per_file(lines: DataFrame, n: int = TOP_WORDS_PER_FILE) -> DataFrame:
    """The ``n`` most frequent non-empty tokens of each file (ties by word)."""
    words = line_tokens(lines, keep=("file_path",)).where(F.col("word") != F.lit(""))
    counts = words.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_n_per_group(counts, ["file_path"], [F.desc("n"), F.asc("word")], n)


TOP_WORDS_PER_FILE_SQL = f"""
WITH {TOKENS_CTE},
c AS (SELECT file_path, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY n DESC, word) AS rank FROM c)
SELECT file_path, word, n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""


def search_text_lines(lines: DataFrame, query: str = DEFAULT_QUERY) -> DataFrame:
    """Lines containing ``query`` as a substring, compared exactly."""
    if not query:
        raise ValueError("query must be a non-empty string")
    return lines.where(F.col("value").contains(query)).select("file_path", "value")


SEARCH_TEXT_LINES_SQL = "SELECT file_path, value FROM text_lines WHERE contains(value, 'ren')"


def text_search_index(lines: DataFrame) -> DataFrame:
    """Where each word occurs: per word and file its occurrences ``n``, the word's number of ``files``, and its ``weight``.

    The weight is ``n`` times the natural logarithm of all files over the
    word's files: 0 for a word found everywhere. Files without any word count
    among all files; empty tokens are left out. A word's number of files is
    joined back rather than counted in a window, so a word that stands in
    every file is spread over several tasks."""
    words = line_tokens(lines, keep=("file_path",)).where(F.col("word") != F.lit(""))
    postings = words.groupBy("word", "file_path").agg(F.count(F.lit(1)).alias("n"))
    # Counting n rather than rows lets both branches read one shuffle of the postings.
    files = postings.groupBy("word").agg(F.count("n").alias("files"))
    total = lines.agg(F.count_distinct("file_path").alias("total"))
    return postings.join(files, "word").crossJoin(F.broadcast(total)).select(
        "word", "file_path", "n", "files", (F.col("n") * F.ln(F.col("total") / F.col("files"))).alias("weight")
    )


TEXT_SEARCH_INDEX_SQL = f"""
WITH {TOKENS_CTE},
p AS (SELECT word, file_path, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM p)
SELECT *, n * ln((SELECT count(DISTINCT file_path) FROM text_lines) / files) AS weight FROM f
"""


def search_index(index: DataFrame, query: str) -> DataFrame:
    """Files of a :func:`text_search_index` that hold any word of ``query``, with the number of words found and their ``score``.

    The score is the sum of the found words' weights; repeated words of the query count once."""
    words = sorted({word for word in query.split(" ") if word})
    found = index.where(F.col("word").isin(words))
    return found.groupBy("file_path").agg(F.count(F.lit(1)).alias("words"), F.sum("weight").alias("score"))


def word_count_of_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Word counts of plain-text files, one row per line (``spark.read.text``)."""
    return word_count(read_text_lines(spark, paths))
