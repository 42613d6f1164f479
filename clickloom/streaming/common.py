"""Shared pieces of the streaming jobs: sources, exactly-once keyed output, runs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.sources import filesystem
from clickloom.sources.tables import TABLE_SCHEMAS

BATCH_COLUMN = "batch_id"

# Files taken per micro-batch by the library's stream jobs: large enough that
# a backlog of landed files is worked off in few batches, small enough that
# one batch stays a bounded amount of work.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they arrive.

    ``<folder>/<name>.parquet`` may be one file or a folder of files; new files
    appearing there are picked up by later micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``folder`` with the schema of table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def keyed_updates_writer(path: str):
    """A ``foreachBatch`` function writing each batch's changed rows to
    ``<path>/batch_id=<id>/attempt=<random>``.

    Nothing is overwritten or deleted: a replayed batch writes a second
    attempt of the same rows (a batch's input offsets and state are fixed by
    the checkpoint), and readers take one committed attempt per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/{BATCH_COLUMN}={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)

    return write


def _committed_batches(spark: SparkSession, path: str, upto: int | None = None) -> list[str]:
    """One committed attempt folder per batch (the first by name), in batch order."""
    chosen: dict[int, str] = {}
    for marker in filesystem.glob(spark, f"{path}/{BATCH_COLUMN}=*/attempt=*/_SUCCESS"):
        attempt = marker.rsplit("/", 1)[0]
        batch = int(attempt.rsplit("/", 2)[-2][len(BATCH_COLUMN) + 1:])
        if upto is not None and batch > upto:
            continue
        if batch not in chosen or attempt < chosen[batch]:
            chosen[batch] = attempt
    return [chosen[b] for b in sorted(chosen)]


def read_updates(spark: SparkSession, path: str, after: int | None = None, upto: int | None = None) -> DataFrame | None:
    """The changed rows of the committed batches in ``(after, upto]``, with ``batch_id``."""
    attempts = _committed_batches(spark, path, upto)
    if after is not None:
        attempts = [a for a in attempts if int(a.rsplit("/", 2)[-2][len(BATCH_COLUMN) + 1:]) > after]
    if not attempts:
        return None
    return spark.read.option("basePath", path).parquet(*attempts).drop("attempt")


def _snapshot_root(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id covered by the newest committed snapshot of ``path``, if any."""
    markers = filesystem.glob(spark, f"{_snapshot_root(path)}/upto=*/_SUCCESS")
    ids = [int(m.rsplit("/", 2)[-2][len("upto="):]) for m in markers]
    return max(ids) if ids else None


def _latest_with_batch(spark: SparkSession, path: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """Latest row of every key with the batch id it came from, optionally only
    from batches up to ``upto``."""
    snap = _latest_snapshot(spark, path)
    if snap is not None and upto is not None and snap > upto:
        snap = None
    updates = read_updates(spark, path, after=snap, upto=upto)
    if snap is not None:
        snapshot = spark.read.parquet(f"{_snapshot_root(path)}/upto={snap}")
        updates = snapshot if updates is None else snapshot.unionByName(updates)
    if updates is None:
        raise FileNotFoundError(f"no committed batch under {path}")
    values = [c for c in updates.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest written row of every key across all committed batches under ``path``.

    Starts from the newest committed snapshot (see :func:`compact_updates`)
    and only reads the batches after it. A ``max_by`` aggregate on the batch
    id combines partially before the shuffle, so a key updated in every
    batch costs one row per task."""
    return _latest_with_batch(spark, path, keys).drop(BATCH_COLUMN)


def compact_updates(spark: SparkSession, path: str, keys: Sequence[str]) -> int | None:
    """Write the latest row of every key, as of the last committed batch, as a
    snapshot beside ``path``; later reads skip the batches it covers.

    The snapshot becomes visible when its write commits, so a stopped
    compaction changes nothing. Returns the batch id it covers (``None``
    when there are no batches). Batch folders are left in place."""
    attempts = _committed_batches(spark, path)
    if not attempts:
        return None
    upto = int(attempts[-1].rsplit("/", 2)[-2][len(BATCH_COLUMN) + 1:])
    if upto == _latest_snapshot(spark, path):
        return upto
    snapshot = _latest_with_batch(spark, path, keys, upto)
    snapshot.write.mode("errorifexists").parquet(f"{_snapshot_root(path)}/upto={upto}")
    return upto


def run_keyed_aggregate(aggregated: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stateful aggregate writing its changed rows per batch to ``output``.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it keeps running until stopped."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(keyed_updates_writer(output))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
