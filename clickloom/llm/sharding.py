"""Splitting a corpus into shards of nearly equal bytes by histogram sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.llm.storage import written
from clickloom.operators.layout import route_partitions
from clickloom.session import fresh_work_path

# Sort keys are 62-bit numbers: 38 bits of the text's hash, then 24 bits of the row's own.
_ROW_BITS = 24
_KEY_END = 1 << 62

# Rows and bytes of text sorted by one task after the exchange, and written to one file, about.
_SLICE_ROWS = 2_000_000
_SLICE_BYTES = 128 << 20

# monotonically_increasing_id counts a partition's rows in its lower 33 bits.
_PLACE = (1 << 33) - 1


def shard_documents(
    docs: DataFrame,
    shards: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 0.001,
    probes: int = 64,
    path: str | None = None,
) -> DataFrame:
    """Sort whole documents into shards of nearly equal bytes and write every shard to its own folder.

    Documents are sorted by a key made of the text's hash and the row's own
    hash, so equal texts lie side by side and a group of copies of any size
    can still be cut. The boundaries are found without moving documents:
    each round counts the exact bytes below ``probes`` candidate keys per
    open boundary, and narrows its range, until every boundary is within
    ``tolerance`` of a shard's mean size or no key lies between. Then the
    documents are exchanged once, sorted and written as Parquet under
    ``path`` (a new folder in the session's shared folder if not given; it
    must not exist): folders ``shard=0``, ``shard=1``, ..., whose rows hold
    ``slot`` and ``document``, in the order of their slots.

    Returns the shards as written: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 8, for the id), ``text_crc32``, ``shard``, ``slot`` (gapless
    from 0 in each shard) and ``document``, a struct of all columns of
    ``docs``. A null text stays null, counts no bytes and has the checksum
    of the empty text. Identical rows are kept, side by side. An empty table
    gives no rows. ``docs`` is computed twice and must give the same rows
    both times.
    """
    path = path or fresh_work_path(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 26), _ROW_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(1)), 64 - _ROW_BITS)
    )
    keyed = docs.select(F.struct("*").alias("document"), _size(text).alias("size"), key.alias("key"))
    rows = written(keyed.select("key", "size"), "sharding")
    total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    slices = max(1, -(-total[0] // (shards * _SLICE_ROWS)), -(-total[1] // (shards * _SLICE_BYTES)))
    # Slices only share out the work, but none may grow far beyond the others.
    allowed = min(tolerance, 0.1 / slices) * total[1] / shards
    bounds, before = _boundaries(rows, total[0], total[1], shards * slices, allowed, probes)
    placed = _exchange(keyed.select("document", "key"), id_col, bounds, before, shards, slices)
    # The texts have just crossed the network in a light format; their files are kept, so they are packed well.
    placed.write.option("compression", "zstd").partitionBy("shard").parquet(path)

    stored = docs.sparkSession.read.schema(placed.schema).parquet(path)
    text = F.coalesce(F.col("document")[text_col].cast("string"), F.lit(""))
    return stored.select(
        F.col("document")[id_col].cast("long").alias("doc_id"),
        _size(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        "shard",
        "slot",
        "document",
    )


def _size(text: Column) -> Column:
    return (F.octet_length(text) + F.lit(8)).cast("long")


def _boundaries(
    rows: DataFrame, total_rows: int, total_bytes: int, parts: int, allowed: float, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``parts - 1`` inner boundary keys and the exact number of rows below each."""
    goal = np.arange(1, parts) * (total_bytes / parts)
    low, high = np.zeros(parts - 1, np.int64), np.full(parts - 1, _KEY_END, np.int64)
    best, error, below = low.copy(), goal.copy(), np.zeros(parts - 1, np.int64)
    low_rows, high_rows = np.zeros(parts - 1, np.int64), np.full(parts - 1, total_rows, np.int64)
    while True:
        # With one row between them, both ends of a range have been weighed already.
        is_open = (error > allowed) & (high - low > 1) & ((high_rows - low_rows > 1) | (high == _KEY_END))
        if not is_open.any():
            return best, below
        steps = np.linspace(0, 1, probes + 2)[1:-1]
        width = (high - low)[is_open]
        candidates = np.unique((low[is_open, None] + np.maximum(1, (width[:, None] * steps)).astype(np.int64)).ravel())
        counted_bytes, counted_rows = _below(rows, candidates)
        for i in np.flatnonzero(is_open):
            at = int(np.searchsorted(counted_bytes, goal[i]))
            for j in (at - 1, at):
                if 0 <= j < len(candidates) and abs(counted_bytes[j] - goal[i]) < error[i]:
                    best[i], error[i], below[i] = candidates[j], abs(counted_bytes[j] - goal[i]), counted_rows[j]
            if at > 0 and candidates[at - 1] > low[i]:
                low[i], low_rows[i] = candidates[at - 1], counted_rows[at - 1]
            if at < len(candidates) and candidates[at] < high[i]:
                high[i], high_rows[i] = candidates[at], counted_rows[at]


def _below(rows: DataFrame, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each candidate, summed over all partitions."""

    def histogram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, counts = np.zeros(len(candidates) + 1, np.int64), np.zeros(len(candidates) + 1, np.int64)
        for frame in frames:
            bins = np.searchsorted(candidates, frame["key"].to_numpy(), side="right")
            np.add.at(sizes, bins, frame["size"].to_numpy())
            counts += np.bincount(bins, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bin": used, "bytes": sizes[used], "rows": counts[used]})

    found = (
        rows.select("key", "size")
        .mapInPandas(histogram, "bin long, bytes long, rows long")
        .groupBy("bin")
        .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        .toPandas()
    )
    sizes, counts = np.zeros(len(candidates) + 1, np.int64), np.zeros(len(candidates) + 1, np.int64)
    sizes[found["bin"]], counts[found["bin"]] = found["bytes"], found["rows"]
    return np.cumsum(sizes)[:-1], np.cumsum(counts)[:-1]


def _among(bounds: np.ndarray, key: Column) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.lit(0)
    held = F.lit(bounds.tolist()).cast(T.ArrayType(T.LongType()))
    return F.reduce(
        F.lit(steps), F.lit(0), lambda found, step: F.when(F.get(held, found + step - 1) <= key, found + step).otherwise(found)
    )


def _exchange(
    keyed: DataFrame, id_col: str, bounds: np.ndarray, before: np.ndarray, shards: int, slices: int
) -> DataFrame:
    """Bring each slice of a shard into a partition of its own and sort it; a row's slot counts from the first row of its shard."""
    bounds = np.maximum.accumulate(bounds)
    before = np.maximum.accumulate(before)
    starts = np.concatenate([[0], before])
    starts = starts - np.repeat(starts[::slices], slices)
    first = F.get(F.lit(starts.tolist()).cast(T.ArrayType(T.LongType())), F.col("part"))
    return (
        route_partitions(keyed.withColumn("part", _among(bounds, F.col("key"))), shards * slices, "part")
        .withColumn("shard", F.floor(F.col("part") / slices).cast("int"))
        .sortWithinPartitions("shard", "key", F.col("document")[id_col].cast("long"))
        .select("document", (first + F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE))).alias("slot"), "shard")
    )
