"""Hard negatives for contrastive training: vectors close to an anchor, yet with another label.

An inverted multi-index finds them. The two halves of a vector are coded by
a codebook each, and a cell holds the vectors that share both codes. For an
anchor, each code bounds the half scores of its vectors, so cells can be
visited from the highest bound on, until no other cell can matter.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.storage import written
from clickloom.operators.ranking import top_n_per_group

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# Negatives score between these percentages of the positive's score.
LOWEST, HIGHEST = 50, 95

CODES = 8
SAMPLE_ROWS = 4096
BLOCK_ROWS = 16_384
PART_ANCHORS = 4096


def integer_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (each component times 256, rounded down) of the rows that can take part.

    Rows with a null label or vector, or with a component that is null or not finite, are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, short ones filled up with zeros. Inner products stay exact up to 2**53."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def _codebook(points: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Centres of up to ``CODES`` clusters (k-means, started at evenly spaced points)."""
    centres = points[np.linspace(0, len(points) - 1, min(CODES, len(points))).astype(int)]
    for _ in range(rounds):
        codes = _nearest(points, centres)
        centres = np.array([points[codes == c].mean(0) if (codes == c).any() else centres[c] for c in range(len(centres))])
    return centres


class MultiIndex:
    """The vectors of one block, in cells of two half-space codes, with each code's radius around its centre."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        half = vectors.shape[1] // 2
        self.halves = (slice(0, half), slice(half, None))
        self.codebooks, self.radii, codes = codebooks, [], []
        for part, centres in zip(self.halves, codebooks):
            code = _nearest(vectors[:, part], centres)
            away = np.sqrt(((vectors[:, part] - centres[code]) ** 2).sum(1))
            radii = np.full(len(centres), -np.inf)  # a code without vectors bounds nothing
            np.maximum.at(radii, code, away)
            self.radii.append(radii)
            codes.append(code)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cells))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Upper bound of the score and place of each filled cell, the highest bound first.

        The codes of both halves are sorted by their bounds. A heap holds the
        frontier of pairs, so each next cell is found without sorting all."""
        bounds = []
        for part, centres, radii in zip(self.halves, self.codebooks, self.radii):
            own = anchor[part]
            bounds.append(np.where(radii >= 0, centres @ own + np.sqrt(own @ own) * np.maximum(radii, 0), -np.inf))
        orders = [np.argsort(-bound, kind="stable") for bound in bounds]
        first, second = [bound[order].tolist() for bound, order in zip(bounds, orders)]
        frontier = [(-first[0] - second[0], 0, 0)]
        while frontier:
            bound, i, j = heapq.heappop(frontier)
            if bound == np.inf:
                return
            cell = orders[0][i] * len(second) + orders[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, slice(self.starts[cell], self.starts[cell + 1])
            if j + 1 < len(second):
                heapq.heappush(frontier, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(frontier, (-first[i + 1] - second[0], i + 1, 0))

    def best(
        self, anchor: np.ndarray, allowed: Callable[[slice], np.ndarray], windows: list[tuple[float, float]], n: int
    ) -> list[list[tuple[int, int]]]:
        """For each window of scores, the ``n`` allowed vectors that score highest in it, as (score, id); ties by id.

        A window is certified once the next bound lies below its lowest score, or below the ``n``-th best
        score found in it. Found scores are looked through whenever their number of cells has doubled."""
        scores, ids = np.empty(0), np.empty(0, np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        floor = min(low for low, _ in windows)
        visited, look_at, enough = 0, 1, floor

        def ranked() -> list[np.ndarray]:
            found = []
            for low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > n:
                    inside = inside[scores[inside] >= -np.partition(-scores[inside], n - 1)[n - 1]]
                found.append(inside[np.lexsort((ids[inside], -scores[inside]))][:n])
            return found

        for bound, cell in self.cells(anchor):
            if bound + 0.5 < enough:  # scores are whole numbers, so half of one covers any rounding
                break
            score = self.vectors[cell] @ anchor
            chosen = allowed(cell) & (score >= enough)
            parts.append((score[chosen], self.ids[cell][chosen]))
            visited += 1
            if visited == look_at:
                look_at *= 2
                scores = np.concatenate([scores, *(part for part, _ in parts)])
                ids = np.concatenate([ids, *(part for _, part in parts)])
                parts.clear()
                settled = [scores[found[-1]] if len(found) == n else low for found, (low, _) in zip(ranked(), windows)]
                enough = min(settled)
        scores = np.concatenate([scores, *(part for part, _ in parts)])
        ids = np.concatenate([ids, *(part for _, part in parts)])
        return [[(int(scores[i]), int(ids[i])) for i in found] for found in ranked()]


_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"
_FOUND_ARROW = pa.schema([(field.split()[0], pa.int64()) for field in _FOUND.split(", ")])


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Hard negatives of every anchor among all ``rows`` (``vec_id``, ``embedding``, ``label``).

    ``anchors`` names them by ``vec_id``. An anchor's positives are the ``positives`` other rows of its label
    with the highest inner products. Negatives of a positive are the ``negatives`` highest-scoring rows with
    another label whose score lies between 50 and 95 percent of the positive's. Ties go to the smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; fewer rows where
    there are fewer. Rows that cannot take part (see :func:`integer_vectors`) are left out, other columns are
    ignored, and an empty table gives no rows. A row repeated with its id is no positive of itself.

    The result is exact. Codebooks are fitted on up to ``SAMPLE_ROWS`` vectors; they decide how many cells are
    visited, never what is found. All rows are dealt by a hash of their id over blocks of about ``block_rows``,
    each with an index of its own, so a frequent label or vector is spread over all of them; anchors
    come to the blocks in parts of bounded size."""
    spark = rows.sparkSession
    vectors = written(integer_vectors(rows), "vectors")
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    if not size["rows"]:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    width = size["width"]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    points = _matrix(sample.column(0).combine_chunks(), width)
    codebooks = (_codebook(points[:, : width // 2]), _codebook(points[:, width // 2 :]))

    chosen = vectors.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    blocks = -(-size["rows"] // block_rows)
    parts = -(-chosen.count() // PART_ANCHORS) or 1
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = vectors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every_part.alias("part"))

    def in_blocks(asked: DataFrame, search: Callable) -> DataFrame:
        """``search(index, row)`` for each row of ``asked`` in every block."""

        def run(block: pa.Table, queries: pa.Table) -> pa.Table:
            found: list[tuple] = []
            if block.num_rows and queries.num_rows:
                ids, labels = (block.column(name).to_numpy() for name in ("vec_id", "label"))
                index = MultiIndex(ids, labels, _matrix(block.column("vector").combine_chunks(), width), codebooks)
                own = _matrix(queries.column("vector").combine_chunks(), width)
                for query, anchor in zip(queries.drop_columns(["vector"]).to_pylist(), own):
                    found += search(index, query, anchor)
            return pa.Table.from_arrays([pa.array(values, pa.int64()) for values in zip(*found)] or [[]] * 5, schema=_FOUND_ARROW)

        # Renamed columns are new ones to Spark, as both sides come from one table.
        own_part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        dealt_queries = asked.toDF(*asked.columns).withColumn("part", own_part).select("*", every_block.alias("block"))
        return dealt.groupBy("block", "part").cogroup(dealt_queries.groupBy("block", "part")).applyInArrow(run, _FOUND)

    def same_label(index: MultiIndex, query: dict, anchor: np.ndarray) -> list[tuple]:
        def allowed(cell: slice) -> np.ndarray:
            return (index.labels[cell] == query["label"]) & (index.ids[cell] != query["vec_id"])

        (found,) = index.best(anchor, allowed, [(-np.inf, np.inf)], positives)
        return [(query["vec_id"], None, None, other, score) for score, other in found]

    order = [F.desc("score"), F.asc("other_id")]
    best = top_n_per_group(in_blocks(chosen, same_label), ["anchor_id"], order, positives)
    pairs = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives")
    )
    asked = written(chosen.join(pairs, "vec_id"), "anchors")

    def other_label(index: MultiIndex, query: dict, anchor: np.ndarray) -> list[tuple]:
        # 50 and 95 percent of a score below 0 leave nothing between them.
        wanted = [(p["id"], p["score"]) for p in query["positives"] if p["score"] >= 0]
        if not wanted:
            return []
        windows = [(-(-LOWEST * score // 100), HIGHEST * score // 100) for _, score in wanted]
        found = index.best(anchor, lambda cell: index.labels[cell] != query["label"], windows, negatives)
        return [(query["vec_id"], *pair, other, score) for pair, scores in zip(wanted, found) for score, other in scores]

    ranked = top_n_per_group(in_blocks(asked, other_label), ["anchor_id", "positive_id"], order, negatives)
    return ranked.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
