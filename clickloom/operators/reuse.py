"""Computing an intermediate result once when several branches of a plan read it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from clickloom.session import checkpoint_root


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there.

    Spark re-plans every branch of a query on its own, and column pruning
    can make two branches over one intermediate differ, so each would scan
    and shuffle its input again. A reliable checkpoint runs the intermediate
    once (when this is called), cuts its lineage, and survives the loss of
    any executor. The rows are persisted while the checkpoint is written, so
    writing them does not compute them a second time; the persisted copy is
    released once the checkpoint holds them."""
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
