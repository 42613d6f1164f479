"""Quality rules whose limits come from quantile sketches of each language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.llm.storage import written

_SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\x0b\x0c\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")

# Each measure is a rate of a text's counts. A text fails if a rate lies
# further from its group's median than SPREADS times the distance from the
# median to the quantile on that side, plus the slack given here. The slack
# keeps groups of nearly equal texts from rejecting harmless differences.
MEASURES = {
    "word_length": ("word_chars / n_words", 1.0),
    "symbols": ("n_symbols / n_words", 0.1),
    "dup_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.5),
    "repeats": ("n_repeat_words / n_words", 0.4),
}
SPREADS = 4.0
LOW, MIDDLE, HIGH = 0.25, 0.5, 0.75


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by a window of three words that the text holds more than once."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) > 2_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(codes) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, np.unique(twice))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(found)] |= found
    return int(covered.sum())


def _count(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return (
        len(words),
        len(text) - sum(map(text.count, _WHITE)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len(lines),
        _repeated_words(words),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts over whole texts; a null text counts as empty.

    Words are runs of characters other than the ASCII white space. Lines
    without a word are not counted."""
    counts = np.array([_count(text.as_py()) for text in texts], dtype=np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in counts.T], names=list(COUNTS))


def base_failed(counts: str) -> Column:
    """Too short, or more than half its words in repeated three-word windows."""
    return F.expr(f"{counts}.n_words < 50 OR 100 * {counts}.n_repeat_words > 50 * {counts}.n_words")


def group_limits(counted: DataFrame, prior_texts: int = 200) -> DataFrame:
    """Lowest and highest accepted value of each measure for every language and source.

    ``counted`` holds ``lang``, ``source`` and the struct ``counts``. One
    quantile sketch is built per group and measure, over all its texts that
    pass the base rule, and merged for each language and for all texts.

    A language's limits are drawn towards those of all texts, and a source's
    towards those of its language, as if ``prior_texts`` further texts stood
    there. So small groups lean on their surroundings, and one more text
    moves a limit only a little. A source is also held to the limits of its
    surroundings, so one full of junk does not set its own standard. Word
    lengths differ by language and are held to those of the language alone."""
    sketches = counted.groupBy("lang", "source").agg(
        F.count_if(~base_failed("counts")).alias("n"),
        *[F.kll_sketch_agg_double(F.when(~base_failed("counts"), F.expr(_rate(name)))).alias(name) for name in MEASURES],
    )
    sketches = written(sketches, "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]
    languages = sketches.groupBy("lang").agg(*merged).select(F.col("lang").alias("of"), *_limits("by_lang"))
    everything = sketches.agg(*merged).select(*_limits("overall"))
    chosen = (
        sketches.select("lang", "source", *_limits("own"))
        .join(languages, F.col("lang").eqNullSafe(F.col("of")))
        .join(F.broadcast(everything))
    )
    limits = []
    for name in MEASURES:
        for side, narrower in (("low", F.greatest), ("high", F.least)):
            own, by_lang, overall = (F.col(f"{level}.{name}_{side}") for level in ("own", "by_lang", "overall"))
            language = _drawn(by_lang, F.col("by_lang.n"), overall, prior_texts)
            source = _drawn(own, F.col("own.n"), language, prior_texts)
            bounds = [language] if name == "word_length" else [language, overall]
            limits.append(narrower(source, *bounds).alias(f"{name}_{side}"))
    return chosen.select("lang", "source", F.when(F.col("overall.n") > 0, F.struct(*limits)).alias("limits"))


def _drawn(limit: Column, n: Column, towards: Column, prior_texts: int) -> Column:
    """``limit`` of ``n`` texts, averaged with ``prior_texts`` times the limit ``towards``; the latter alone without texts."""
    return F.when(n > 0, (limit * n + towards * prior_texts) / (n + prior_texts)).otherwise(towards)


def _limits(level: str) -> list[Column]:
    """The struct ``level``: the number of texts and both limits of each measure, from the sketches of a row."""
    ends = []
    for name, (_, slack) in MEASURES.items():
        low, middle, high = (F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))) for q in (LOW, MIDDLE, HIGH))
        ends += [
            (middle - SPREADS * (middle - low) - slack).alias(f"{name}_low"),
            (middle + SPREADS * (high - middle) + slack).alias(f"{name}_high"),
        ]
    return [F.struct("n", *ends).alias(level)]


def _rate(name: str) -> str:
    rate = MEASURES[name][0]
    for count in COUNTS:
        rate = rate.replace(count, f"counts.{count}")
    return f"CASE WHEN counts.n_words > 0 THEN {rate} END"


def _within_limits() -> Column:
    return F.expr(" AND ".join(f"({_rate(m)}) BETWEEN limits.{m}_low AND limits.{m}_high" for m in MEASURES))


def _judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    limits = limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    same_group = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    return (
        counted.join(limits, same_group, "left")
        .withColumn("base_failed", base_failed("counts"))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(_within_limits(), F.lit(False)))
    )


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", prior_texts: int = 200) -> DataFrame:
    """One row per document of ``docs`` (``text``, ``lang``, ``source``) with its counts and verdict.

    Returns ``doc_id``, the counts, ``base_failed`` and ``kept``. A null or
    empty text fails the base rule. Null languages and sources are groups of
    their own. Repeated rows are judged alike and all returned; other
    columns are ignored. An empty table gives no rows.
    """
    counted = written(
        docs.select(F.col(id_col).alias("doc_id"), "lang", "source", text_counts(F.col("text")).alias("counts")), "quality"
    )
    judged = _judged(counted, written(group_limits(counted, prior_texts), "quality-limits"))
    return judged.select("doc_id", "counts.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame, prior_texts: int = 200) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns."""
    counted = written(
        docs.select(F.struct("*").alias("row"), "lang", "source", text_counts(F.col("text")).alias("counts")), "quality"
    )
    limits = written(group_limits(counted, prior_texts), "quality-limits")
    return _judged(counted, limits).where("kept").select("row.*")
