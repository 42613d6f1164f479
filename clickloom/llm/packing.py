"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.storage import written
from clickloom.llm.tokens import WordTokenizer

# Leftover windows that one merge task takes.
_MERGE_WINDOWS = 50_000

_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
    "ids": pa.binary(),
}
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)
_ROWS_PER_BATCH = 20_000


class _OpenWindows:
    """Partly filled sequences in order of free space, at most ``limit`` of them (None: no limit)."""

    def __init__(self, length: int, limit: int | None = None):
        self._length, self._limit = length, limit
        self._free: list[tuple[int, int]] = []  # (free tokens, sequence id), ascending

    def place(self, size: int, new_id: int) -> tuple[int, int]:
        """Sequence and offset for ``size`` tokens: the fullest window that still takes them,
        else a new one, for which the fullest window is closed if all places are taken."""
        at = bisect_left(self._free, (size, -1))
        if at < len(self._free):
            free, sequence = self._free.pop(at)
        else:
            if self._limit is not None and len(self._free) >= self._limit:
                self._free.pop(0)
            free, sequence = self._length, new_id
        if free > size:
            insort(self._free, (free - size, sequence))
        return sequence, self._length - free

    def fills(self) -> Iterator[tuple[int, int]]:
        for free, sequence in self._free:
            yield sequence, self._length - free


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 1,
    open_windows: int = 64,
    with_ids: bool = False,
) -> DataFrame:
    """Cut documents into pieces and place every piece in a sequence of at most ``length`` tokens.

    Each document is its tokens followed by ``end_id``. Whole multiples of
    ``length`` become sequences of their own; the rest is placed best-fit
    among ``open_windows`` open sequences per partition, and the fullest is
    closed when none has room. The sequences still open at the end of each
    partition are merged with those of other partitions, longest first.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence; with ``with_ids`` also ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text is the
    single ``end_id``. Repeated rows are packed once each. Other columns of
    ``docs`` are ignored. An empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(definition.value).encode  # released with the task
        windows = _OpenWindows(length, open_windows)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    size, sequence = len(piece) // 4, sequence + 1
                    target, offset = (sequence, 0) if size == length else windows.place(size, sequence)
                    kept = piece if with_ids else None
                    rows.append((doc_id, start, size, zlib.crc32(piece), total, target, offset, kept))
                if len(rows) >= _ROWS_PER_BATCH:
                    yield _batch(rows)
                    rows = []
        # A row without a start tells how full a sequence was left.
        rows += [(None, None, filled, None, None, target, None, None) for target, filled in windows.fills()]
        if rows:
            yield _batch(rows)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    placed = written(texts.mapInArrow(pack, _PIECE_SCHEMA), "packing")
    merged = _merge_leftovers(placed.where("start IS NULL").select("sequence_id", "length"), length)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return (
        placed.where("start IS NOT NULL")
        .join(merged, "sequence_id", "left")
        .withColumn("sequence_id", F.coalesce("merged_id", "sequence_id"))
        .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
        .select(*columns, *["ids"] * with_ids)
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows), _PIECE_FIELDS.values())]
    return pa.RecordBatch.from_arrays(arrays, names=list(_PIECE_FIELDS))


def _merge_leftovers(leftovers: DataFrame, length: int) -> DataFrame:
    """Where each leftover sequence goes: ``merged_id`` and the ``shift`` of its pieces there.

    A merged sequence keeps the id of its first member. There are at most
    ``open_windows`` leftovers per partition of the documents."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sorted(
            (-size, own) for batch in batches for own, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        )
        windows = _OpenWindows(length)
        places = [(own, *windows.place(-size, own)) for size, own in items]
        if places:
            columns = [pa.array(values, pa.int64()) for values in zip(*places)]
            yield pa.RecordBatch.from_arrays(columns, names=["sequence_id", "merged_id", "shift"])

    tasks = -(-max(leftovers.count(), 1) // _MERGE_WINDOWS)
    return leftovers.repartition(tasks, "sequence_id").mapInArrow(merge, "sequence_id long, merged_id long, shift long")
