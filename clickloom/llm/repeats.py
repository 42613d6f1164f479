"""Removal of long repeated passages with a family of sparse suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.storage import written

# Passages looked at together while a long text is scanned.
_SEGMENT = 1 << 19
_PLACE_BITS = 20

# Different runs around one head that one task holds and compares. The passages of more are counted by Spark.
_RUNS_PER_TASK = 3_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    found = np.full(_SEGMENT + (1 << 12), base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class _Hashes:
    """Hashes of any stretch of a few bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _UP[: len(data)])])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * _DOWN[starts])

    def of_length(self, length: int) -> np.ndarray:
        sums = self._sums
        return _mixed((sums[length:] - sums[:-length]) * _DOWN[: len(sums) - length])


def _sampled_suffixes(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Suffixes that stand for all passages of ``length`` bytes of a text.

    A passage is represented by the suffix in its first half whose first
    ``length // 2`` bytes have the smallest hash, so equal passages have equal
    representatives. Neighbouring passages mostly share one: each row is a
    hash of the suffix's head, a hash of all bytes those passages cover, the
    first passage's start and their number."""
    head = length // 2
    width = length - head + 1
    for start in range(0, len(data) - length + 1, _SEGMENT):
        part = data[start : start + _SEGMENT + length - 1]
        hashes = _Hashes(part)
        heads = hashes.of_length(head)
        ranked = (heads >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(heads), dtype=np.uint64)
        padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(ranked)] = ranked
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        passages = len(part) - length + 1
        least = np.minimum(behind[:passages], ahead[width - 1 : width - 1 + passages])
        chosen = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        firsts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        counts = np.diff(np.append(firsts, passages))
        whole = hashes.between(firsts, firsts + counts - 1 + length) + counts.astype(np.uint64)
        yield heads[chosen[firsts]].view(np.int64), whole.view(np.int64), firsts + start, counts


class SuffixIndex:
    """Sorted suffix heads in levels of 1, 2, 4, ... batches.

    ``add`` scans a new batch's array against every level by a merge join.
    Levels of equal size are merged first, when the next batch arrives, so a
    suffix is rewritten only as often as the number of batches doubles."""

    def __init__(self):
        self._levels: list[tuple[int, DataFrame]] = []

    def add(self, heads: DataFrame) -> list[DataFrame]:
        """Index a batch (column ``head``); returns the heads it repeats, in itself and in each level."""
        while len(self._levels) > 1 and self._levels[-1][0] == self._levels[-2][0]:
            (size, newer), (_, older) = self._levels.pop(), self._levels.pop()
            self._levels.append((2 * size, written(newer.union(older).distinct(), "suffixes")))
        array = written(heads.groupBy("head").agg((F.count("*") > 1).alias("twice")), "suffixes")
        repeated = [array.join(level.hint("merge"), "head", "left_semi").select("head") for _, level in self._levels]
        self._levels.append((1, array.select("head")))
        return [array.where("twice").select("head"), *repeated]


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, batches: int = 4, with_text: bool = False
) -> DataFrame:
    """Remove every byte inside a passage of ``length`` bytes that also starts elsewhere, in any text.

    Texts are UTF-8 bytes and passages never cross texts. Batches of texts
    are indexed one after the other (``SuffixIndex``). Runs of passages
    around a repeated suffix that are equal as a whole are repeats at once;
    of the other runs, which lie at the edges of repeats, every passage is
    compared by itself.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` and, with ``with_text``, ``kept`` (bytes). A null
    text is empty. Rows that share an id count as different texts of equal
    content only if their texts are equal; ids should be unique. Other
    columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("data")
    )

    def suffixes(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "head", "whole", "first", "passages"]
        for batch in batches_:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                for found in _sampled_suffixes(np.frombuffer(data.as_buffer(), np.uint8), length):
                    columns = [np.full(len(found[0]), doc_id), *found]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    entries = written(texts.mapInArrow(suffixes, "doc_id long, head long, whole long, first long, passages long"), "entries")
    index, repeated = SuffixIndex(), []
    for batch in range(batches):
        repeated += index.add(entries.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch).select("head"))
    heads = repeated[0]
    for more in repeated[1:]:
        heads = heads.union(more)
    found = written(entries.join(heads.distinct(), "head", "left_semi"), "repeated")

    runs = written(
        found.groupBy("head", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "passages")).alias("at")), "runs"
    )
    whole = found.join(runs.where("copies > 1").select("head", "whole"), ["head", "whole"], "left_semi")
    differing = written(runs.groupBy("head").agg(F.count("*").alias("n")).where("n > 1"), "differing")
    few, many = (differing.where(F.col("n") <= _RUNS_PER_TASK), differing.where(F.col("n") > _RUNS_PER_TASK))
    edges = lambda heads: runs.join(heads.select("head"), "head").select("head", "copies", "at.*")
    single = _repeated_passages(texts, edges(few), length)
    if not many.isEmpty():
        single = single.union(_counted_passages(texts, edges(many), length))
    spans = whole.select("doc_id", "first", (F.col("passages") - 1 + length).alias("size")).union(
        single
    )
    return _without(texts, spans, with_text)


def _with_runs(texts: DataFrame, edges: DataFrame) -> DataFrame:
    by_text = edges.groupBy("doc_id").agg(F.collect_list(F.struct("head", "first", "passages", "copies")).alias("runs"))
    return texts.join(by_text, "doc_id")


def _repeated_passages(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Spans (``doc_id``, ``first``, ``size``) of the passages in ``edges`` that more than one of them holds.

    The bytes of the runs around one head meet in a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "head", "first", "settled", "bytes"]
        for batch in batches:
            rows = []
            for doc_id, data, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = memoryview(data.as_buffer())
                for run in runs:
                    end = run["first"] + run["passages"] - 1 + length
                    rows.append((doc_id, run["head"], run["first"], run["copies"] > 1, bytes(data[run["first"] : end])))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["head"] != key:
                    yield from _passages_held_twice(held, length)
                    key, held = row["head"], []
                held.append(row)
        yield from _passages_held_twice(held, length)

    return (
        _with_runs(texts, edges)
        .mapInArrow(cut, "doc_id long, head long, first long, settled boolean, bytes binary")
        .repartition("head")
        .sortWithinPartitions("head")
        .mapInArrow(compare, "doc_id long, first long, size long")
    )


def _counted_passages(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """The same spans as ``_repeated_passages``, one for each passage, for heads with any number of runs.

    Each passage is a row with its hash, so no task holds the runs of a head. Equal passages have equal
    heads, so their hashes are enough to find them."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer(data.as_buffer(), np.uint8)
                for run in runs:
                    first, count = run["first"], run["passages"]
                    hashes = _Hashes(data[first : first + count - 1 + length]).of_length(length).view(np.int64)
                    columns = [np.full(count, doc_id), hashes, np.arange(first, first + count)]
                    arrays = [*[pa.array(c, pa.int64()) for c in columns], pa.array(np.full(count, run["copies"] > 1))]
                    yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "hash", "first", "settled"])

    each = written(
        _with_runs(texts, edges).mapInArrow(passages, "doc_id long, hash long, first long, settled boolean"), "passages"
    )
    twice = each.groupBy("hash").count().where("count > 1").select("hash")
    return each.where("NOT settled").join(twice, "hash", "left_semi").select("doc_id", "first", F.lit(length).cast("long").alias("size"))


def _passages_held_twice(runs: list[dict], length: int) -> Iterator[pa.RecordBatch]:
    if len(runs) < 2:
        return
    hashed = [_Hashes(np.frombuffer(run["bytes"], np.uint8)).of_length(length) for run in runs]
    sizes = list(map(len, hashed))
    _, inverse, counts = np.unique(np.concatenate(hashed), return_inverse=True, return_counts=True)
    twice = counts[inverse] > 1
    rows = []
    for run, found in zip(runs, np.split(twice, np.cumsum(sizes)[:-1])):
        if not run["settled"] and found.any():
            changes = np.flatnonzero(np.diff(np.concatenate([[0], found, [0]]).astype(np.int8)))
            rows += [(run["doc_id"], run["first"] + int(a), int(b - a) - 1 + length) for a, b in zip(changes[::2], changes[1::2])]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "first", "size"])


def _without(texts: DataFrame, spans: DataFrame, with_text: bool) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, firsts, sizes in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                data = np.frombuffer(data.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if firsts.is_valid:
                    starts = firsts.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + sizes.values.to_numpy(), -1)
                removed = np.cumsum(change[:-1]) > 0
                spans_ = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
                kept = data[~removed].tobytes()
                rows.append((doc_id, len(data), int(removed.sum()), spans_, sha256(kept).hexdigest(), kept if with_text else None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                )

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    by_text = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "size")).alias("spans"))
    result = (
        texts.join(by_text, "doc_id", "left")
        .select("doc_id", "data", F.col("spans.first").alias("firsts"), F.col("spans.size").alias("sizes"))
        .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
    return result if with_text else result.drop("kept")
