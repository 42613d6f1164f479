"""Incremental loading of landed visit-log files, each file exactly once.

Layout of a loaded table folder ``root``:

* ``root/runs/run=<id>/status=valid/dt=<day>/`` - typed visit rows loaded by
  one run, and ``root/runs/run=<id>/status=quarantine/`` - that run's invalid
  lines with file and reason (both written in one pass over the lines);
* ``root/ledger/run=<id>/`` - the files that run loaded. Spark writes the
  ``_SUCCESS`` marker of a folder only when its job commits, so a run counts
  as loaded exactly when its ledger folder has that marker.

A run writes its rows first and its ledger entry last. A run stopped before
its ledger commit leaves rows that no reader sees; the next run loads those
files again under a new id. Nothing is ever deleted, and running again with
no new files writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.visits import VISIT_SCHEMA
from clickloom.operators.reuse import computed_once
from clickloom.plans.landing import ingest_visit_files, read_ingested_visits
from clickloom.sources import filesystem

LEDGER_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("run", T.StringType())])


def _committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Ids of the runs whose ledger entry committed (one marker file per run)."""
    markers = filesystem.glob(spark, f"{root}/ledger/run=*/_SUCCESS")
    return sorted(m.rsplit("/", 2)[-2][len("run="):] for m in markers)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_path, run`` of every file loaded by a committed run."""
    runs = _committed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{root}/ledger/run={r}" for r in runs])


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The loaded table: the rows of every committed run."""
    runs = _committed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], VISIT_SCHEMA)
    return read_ingested_visits(spark, *[f"{root}/runs/run={r}" for r in runs], base_path=f"{root}/runs")


def load_new_files(spark: SparkSession, lines: DataFrame, root: str) -> dict:
    """Load the files of ``lines`` (``file_path, value``) not loaded yet into ``root``.

    The new files are found from the file names alone (one small, checkpointed
    list), their lines are parsed and written in one pass, and the ledger
    entry is written last. Returns the run's id and totals; ``None`` as id
    when nothing was new."""
    done = loaded_files(spark, root).select("file_path")
    new_files = computed_once(lines.select("file_path").distinct().join(done, "file_path", "left_anti"))
    if new_files.isEmpty():
        return {"run": None}
    run = uuid.uuid4().hex
    totals = ingest_visit_files(lines.join(new_files, "file_path", "left_semi"), f"{root}/runs/run={run}")
    new_files.withColumn("run", F.lit(run)).write.mode("errorifexists").parquet(f"{root}/ledger/run={run}")
    return {"run": run, **totals}
