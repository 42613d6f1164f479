"""The jobs kept up to date as data arrives, with Structured Streaming.

Each stream reads a folder of arriving Parquet files, keeps its running
aggregate in Spark's state store, and records progress in a checkpoint
folder, so a stopped stream restarts where it left off. Keyed results are
written per micro-batch (only the keys that changed) into a write-once
attempt folder under the batch id; a replayed batch writes the same rows
again as another attempt, and readers take one committed attempt per batch,
which makes the output exactly-once without deleting anything.
:func:`clickloom.streaming.common.latest_rows` reads the current value of
every key.
"""
