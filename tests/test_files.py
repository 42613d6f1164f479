"""File layouts and text sinks."""

import os

import pytest
from pyspark.sql import functions as F

from clickloom.plans import files
from clickloom.sources import sinks
from clickloom.sources.tables import read_table
from tests.sqlcheck import rows_of


def _parquet_files(path):
    out = []
    for folder, _, names in os.walk(path):
        out += [os.path.join(folder, n) for n in names if n.endswith(".parquet")]
    return out


@pytest.fixture(scope="module")
def visits(spark, odd_tables):
    return read_table(spark, odd_tables, "visit_actions")


def test_compact_writes_at_most_n_files(spark, visits, tmp_path):
    got = files.compact_visit_files(spark, visits, str(tmp_path / "t"), n=3)
    assert len(_parquet_files(tmp_path / "t")) <= 3
    assert rows_of(got) == rows_of(visits)


def test_rebalance_writes_k_even_files(spark, visits, tmp_path):
    k = 8
    files.rebalance_visit_files(spark, visits, str(tmp_path / "t"), k=k)
    counts = [r["rows"] for r in sinks.data_files(spark, str(tmp_path / "t")).collect()]
    n = visits.count()
    assert len(counts) == k and sum(counts) == n
    assert all(0.9 * n / k <= c <= 1.1 * n / k for c in counts)


def test_sessions_stay_whole_in_one_file(spark, visits, tmp_path):
    got = files.partition_visits_by_session(spark, visits, str(tmp_path / "t"), k=6)
    assert len(_parquet_files(tmp_path / "t")) <= 6
    per_session = got.select("session_id", F.col("_metadata.file_path").alias("f")).groupBy("session_id")
    assert per_session.agg(F.count_distinct("f").alias("n")).where("n > 1").count() == 0
    assert rows_of(got.select(*visits.columns)) == rows_of(visits)


def test_visits_by_date_sit_in_their_own_day(spark, visits, tmp_path):
    got = files.save_visits_by_date(spark, visits, str(tmp_path / "t"))
    assert rows_of(got) == rows_of(visits)
    placed = spark.read.parquet(str(tmp_path / "t")).where(F.col("dt") != F.col("date"))
    assert placed.count() == 0


def test_parity_routes_to_separate_folders(spark, visits, tmp_path):
    got = files.route_users_by_parity(spark, visits, str(tmp_path / "t"))
    assert sorted(n for n in os.listdir(tmp_path / "t") if n.startswith("part=")) == ["part=0", "part=1"]
    assert got.where((F.col("user_id") % 2 != 0) != (F.col("part") == 1)).count() == 0


def test_parity_folders_are_written_without_sorting(spark, visits, tmp_path, monkeypatch):
    folders, write = [], sinks.write_parquet

    def record(rows, path, partition_by=None):
        folders.append((os.path.basename(path), partition_by))
        write(rows, path, partition_by)

    monkeypatch.setattr(sinks, "write_parquet", record)
    got = files.route_users_by_parity(spark, visits, str(tmp_path / "t"))
    assert folders == [("part=0", None), ("part=1", None)]
    assert rows_of(got.drop("part")) == rows_of(visits)
    with pytest.raises(FileExistsError):
        files.route_users_by_parity(spark, visits, str(tmp_path / "t"))


def test_text_export_refuses_an_existing_folder(spark, odd_tables, tmp_path):
    lines = read_table(spark, odd_tables, "text_lines")
    files.export_word_count_text(spark, lines, str(tmp_path / "t"))
    with pytest.raises(Exception):
        files.export_word_count_text(spark, lines, str(tmp_path / "t"))


def test_sequence_file_round_trip(spark, tmp_path):
    path = str(tmp_path / "s")
    pairs = spark.createDataFrame([("a", 0), ("b", 3), ("", -1), ("é", 2**40), ("m", -(2**63))], "key string, value long")
    sinks.write_pairs_sequence_file(pairs, path)
    assert rows_of(sinks.read_pairs_sequence_file(spark, path)) == rows_of(pairs)


def test_sequence_file_holds_long_writables(spark, tmp_path):
    path = str(tmp_path / "s")
    pairs = spark.createDataFrame([("a", 0), ("b", 3), ("c", 2**40)], "key string, value long")
    sinks.write_pairs_sequence_file(pairs.coalesce(1), path)
    part = next(os.path.join(path, name) for name in os.listdir(path) if name.startswith("part-"))
    with open(part, "rb") as file:
        header = file.read(100)
    assert b"org.apache.hadoop.io.Text" in header and b"org.apache.hadoop.io.LongWritable" in header


def test_exported_text_keeps_carriage_returns_in_one_row(spark, tmp_path):
    lines = spark.createDataFrame([("f", "a\rb c"), ("f", "c")], "file_path string, value string")
    got = files.export_word_count_text(spark, lines, str(tmp_path / "t"))
    assert sorted(r[0] for r in got.collect()) == ["(a\rb,1)", "(c,2)"]
