"""Sampling a corpus to target shares of its sources, languages and topics.

Only DataFrame functions and Spark ML run here, all of them in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.storage import written

DIMENSIONS = ("source", "lang", "topic")

# Target shares by dimension and value.
Targets = dict[str, dict[str | None, float]]


def _words(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "[ \\t-\\r]+")


def train_topics(docs: DataFrame, topics: int = 8) -> PipelineModel | None:
    """Clusters of the words that texts use, from all texts that are not null; None without any."""
    hashed = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="counts", numFeatures=256),
            Normalizer(inputCol="counts", outputCol="vector"),
        ]
    )
    texts = docs.where(F.col("text").isNotNull()).select(_words(F.col("text")).alias("words"))
    vectorizer = hashed.fit(texts)
    vectors = written(vectorizer.transform(texts).select("vector"), "topic-vectors")
    if vectors.isEmpty():
        return None
    clusters = KMeans(k=topics, featuresCol="vector", predictionCol="cluster", seed=1, maxIter=10).fit(vectors)
    return PipelineModel([*vectorizer.stages, clusters])


def with_topics(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``docs`` as ``row``, with ``source``, ``lang``, ``topic`` and the number of ``tokens`` (words, at least 1).

    Topics are clusters within a language, as words hardly cross languages."""
    described = docs.select(F.struct("*").alias("row"), "source", "lang", _words(F.col("text")).alias("words"))
    clustered = described.withColumn("cluster", F.lit(0)) if model is None else model.transform(described)
    return clustered.select(
        "row",
        "source",
        "lang",
        F.concat_ws("/", F.coalesce("lang", F.lit("none")), F.col("cluster").cast("string")).alias("topic"),
        F.size("words").cast("double").alias("tokens"),
    )


def _wanted(name: str, share: Column, given: dict[str | None, float] | None, power: float) -> tuple[Column, Column]:
    """What the caller asks for a value of ``name`` (null if nothing), and its flattened share otherwise."""
    flat = F.pow(share, F.lit(power))
    if not given:
        return F.lit(None).cast("double"), flat
    if min(given.values()) < 0 or sum(given.values()) > 1 + 1e-9 and name != "topic":
        raise ValueError(f"target shares of {name} must be at least 0 and sum to at most 1")
    (first, wanted), *others = given.items()
    asked = F.when(F.col(name).eqNullSafe(F.lit(first)), F.lit(float(wanted)))
    for value, wanted in others:
        asked = asked.when(F.col(name).eqNullSafe(F.lit(value)), F.lit(float(wanted)))
    return asked, F.when(asked.isNull(), flat).otherwise(0.0)


def target_shares(cells: DataFrame, targets: Targets | None = None, power: float = 0.7) -> DataFrame:
    """``cells`` with a target share for each dimension's value.

    ``targets`` names shares by dimension and value, ``{"source": {"web": 0.2}}``
    say; a topic's share is the one within its language, so the targets agree.
    All other values divide what is left in proportion to their present shares
    raised to ``power``: large ones shrink, small ones grow."""
    total = F.sum("tokens").over(Window.partitionBy())
    for name in DIMENSIONS:
        group = Window.partitionBy("lang") if name == "topic" else Window.partitionBy()
        # Each value counts once in the sums, whatever the number of its cells.
        copies = F.count("*").over(Window.partitionBy(name))
        asked, flat = _wanted(name, F.sum("tokens").over(Window.partitionBy(name)) / total, (targets or {}).get(name), power)
        cells = cells.withColumn("asked", asked).withColumn("flat", flat).withColumn("copies", copies)
        cells = cells.withColumn("all_asked", F.coalesce(F.sum(F.col("asked") / F.col("copies")).over(group), F.lit(0.0)))
        cells = cells.withColumn("all_flat", F.sum(F.col("flat") / F.col("copies")).over(group))
        left = F.greatest(1 - F.col("all_asked"), F.lit(0.0))
        # Without other values, those asked for fill the whole; so they do where they ask for more.
        scale = F.when((F.col("all_flat") == 0) | (F.col("all_asked") > 1), F.try_divide(F.lit(1.0), "all_asked")).otherwise(1.0)
        share = F.coalesce(F.col("asked") * scale, F.try_divide(F.col("flat") * left, "all_flat"), F.lit(0.0))
        cells = cells.withColumn(f"target_{name}", share).drop("asked", "flat", "copies", "all_asked", "all_flat")
    return cells.withColumn("target_topic", F.col("target_lang") * F.col("target_topic"))


def _with_gap(cells: DataFrame, total: float) -> DataFrame:
    """``cells`` with ``target_gap``: the largest distance of its source's, language's and topic's share from the target."""
    weighted = F.col("weight") * F.col("tokens")
    gaps = [
        F.abs(F.try_divide(F.sum(weighted).over(Window.partitionBy(name)), F.lit(total)) - F.col(f"target_{name}"))
        for name in DIMENSIONS
    ]
    return cells.withColumn("target_gap", F.greatest(*gaps))


def _raked_once(cells: DataFrame, total: float, highest: float) -> DataFrame:
    weighted, everything = F.col("weight") * F.col("tokens"), Window.partitionBy()
    for name in DIMENSIONS:
        now = F.sum(weighted).over(Window.partitionBy(name))
        scaled = F.try_divide(F.col("weight") * F.col(f"target_{name}") * F.lit(total), now)
        cells = cells.withColumn("weight", F.least(F.coalesce(scaled, F.lit(0.0)), F.lit(highest)))
    free = F.col("weight") < highest
    missing = F.lit(total) - F.sum(F.when(~free, weighted).otherwise(0.0)).over(everything)
    filled = F.try_divide(F.col("weight") * missing, F.sum(F.when(free, weighted).otherwise(0.0)).over(everything))
    return cells.withColumn("weight", F.when(free, F.least(F.coalesce(filled, "weight"), F.lit(highest))).otherwise(F.col("weight")))


def rake(cells: DataFrame, highest: float, tolerance: float = 0.002) -> DataFrame:
    """A ``weight`` for each cell, so that weighted tokens meet the targets of every dimension.

    Iterative proportional fitting: the weights are scaled to one
    dimension's targets after the other. No weight exceeds ``highest``; what
    cells at that weight lack, the others make up for, so the weighted total
    stays the same. Rounds end once one of them moves no more than the part
    ``tolerance`` of all tokens, or hardly less than the round before.

    The bound, or the cells at hand, can rule out some targets.
    ``target_gap`` says how far a cell's shares have stayed from theirs."""
    cells = cells.withColumn("weight", F.lit(1.0))
    total = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0.0))).first()[0]
    moved, before = (1.0, float("inf")) if total else (0.0, 0.0)
    while tolerance < moved < 0.98 * before:
        raked = _raked_once(cells.withColumn("was", F.col("weight")), total, highest)
        cells, before = written(raked, "raking"), moved
        moved = cells.agg(F.sum(F.abs(F.col("weight") - F.col("was")) * F.col("tokens"))).first()[0] / total
        cells = cells.drop("was")
    return written(_with_gap(cells, total), "raking")


def _sampled(described: DataFrame, key: Column, share: float, targets: Targets | None) -> DataFrame:
    cells = described.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    weights = rake(target_shares(written(cells, "cells"), targets), 1 / share).select(
        *[F.col(name).alias(f"of_{name}") for name in DIMENSIONS], "weight", "target_gap"
    )
    same_cell = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in DIMENSIONS]
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), key), 11) / F.lit(float(1 << 53))
    return (
        described.join(weights, same_cell[0] & same_cell[1] & same_cell[2], "left")
        .withColumn("probability", F.least(F.col("weight") * F.lit(share), F.lit(1.0)))
        .withColumn("sampled", drawn < F.col("probability"))
    )


def mixture(docs: DataFrame, id_col: str = "doc_id", share: float = 0.6, targets: Targets | None = None) -> DataFrame:
    """Every document's cell, weight and probability, whether it is in the sample, and how far its cell's shares miss their targets.

    ``share`` is the part of all tokens to keep, and ``targets`` the shares
    wanted in the sample (``target_shares``). A document is drawn by the
    hash of its id, so the same ones are drawn each time. Null sources and
    languages are values of their own; null and empty texts count one token.
    Repeated rows share their fate; other columns are ignored. An empty table
    gives no rows."""
    narrow = docs.select(F.col(id_col).alias("doc_id"), "source", "lang", "text")
    described = with_topics(narrow, train_topics(docs)).withColumn("doc_id", F.col("row.doc_id")).drop("row")
    sampled = _sampled(written(described, "described"), F.col("doc_id"), share, targets)
    return sampled.select("doc_id", *DIMENSIONS, F.col("tokens").cast("long").alias("tokens"), "weight", "probability", "sampled", "target_gap")


def sample_to_targets(docs: DataFrame, id_col: str = "doc_id", share: float = 0.6, targets: Targets | None = None) -> DataFrame:
    """The rows of ``docs`` that ``mixture`` draws, with all their columns."""
    described = with_topics(docs, train_topics(docs))
    return _sampled(described, F.col("row")[id_col], share, targets).where("sampled").select("row.*")
