"""Test atomic table writes and scratch storage in the shared checkpoint directory."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows, run_sql, store
from wreckoner.errors import InputError
from wreckoner.sources import scratch, storage
from wreckoner.sources.tables import (
    append_rows,
    expire_superseded_writes,
    read_table,
    write_table,
)


def test_failed_write_preserves_existing_data_and_rerun_succeeds(spark, tmp_path):
    base_dir = str(tmp_path)
    write_table(spark.range(2), base_dir, "numbers")
    failing_df = spark.range(10, 20).selectExpr(
        "if(id = 19, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException):
        write_table(failing_df, base_dir, "numbers")
    assert_rows(read_table(spark, base_dir, "numbers"), [(0,), (1,)])
    assert_rows(spark.read.parquet(f"{base_dir}/numbers.parquet"), [(0,), (1,)])

    write_table(
        read_table(spark, base_dir, "numbers").selectExpr("id + 5 AS id"),
        base_dir,
        "numbers",
    )
    assert_rows(read_table(spark, base_dir, "numbers"), [(5,), (6,)])


def simulate_crash_before_publish(monkeypatch, df, base_dir: str) -> None:
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(storage, "rename", lambda *_: 1 / 0)
        write_table(df, base_dir, "numbers")


def test_files_without_success_marker_are_ignored(spark, tmp_path, monkeypatch):
    simulate_crash_before_publish(monkeypatch, spark.range(2), str(tmp_path))
    next(tmp_path.glob("numbers.parquet/_writes/*/_SUCCESS")).unlink()
    with pytest.raises(InputError, match="lacks table numbers"):
        read_table(spark, str(tmp_path), "numbers")


def test_committed_write_is_visible_after_interrupted_publish(
    spark, tmp_path, monkeypatch
):
    base_dir = str(tmp_path)
    write_table(spark.range(2), base_dir, "numbers")
    simulate_crash_before_publish(monkeypatch, spark.range(5, 7), base_dir)
    assert_rows(read_table(spark, base_dir, "numbers"), [(5,), (6,)])
    append_rows(spark.range(7, 8), base_dir, "numbers")
    assert_rows(spark.read.parquet(f"{base_dir}/numbers.parquet"), [(5,), (6,), (7,)])


def test_external_readers_see_only_current_snapshot(spark, tmp_path):
    base_dir = str(tmp_path)
    for write, value in (
        (write_table, 1),
        (append_rows, 2),
        (write_table, 3),
        (append_rows, 4),
    ):
        write(spark.range(value, value + 1), base_dir, "numbers")
    for reader in (spark.read, spark.read.option("recursiveFileLookup", "true")):
        assert_rows(reader.parquet(f"{base_dir}/numbers.parquet"), [(3,), (4,)])
    assert_rows(run_sql(base_dir, "FROM numbers"), [(3,), (4,)])
    assert_rows(pq.read_table(f"{base_dir}/numbers.parquet"), [(3,), (4,)])


def test_expires_only_superseded_writes_from_current_run(spark, tmp_path):
    base_dir = str(tmp_path)
    writes_dir = tmp_path / "numbers.parquet" / "_writes"
    spark.range(1).write.parquet(str(writes_dir / "version-0000000000-0a"))
    for num_rows in (2, 3, 4):
        write_table(spark.range(num_rows), base_dir, "numbers")
    expire_superseded_writes(spark, base_dir, "numbers", as_of=2)
    assert sorted(int(path.name.split("-")[1]) for path in writes_dir.iterdir()) == [
        0,
        2,
        3,
    ]
    assert read_table(spark, base_dir, "numbers", as_of=2).count() == 3


def test_versioned_writes_are_idempotent_and_support_time_travel(spark, tmp_path):
    base_dir = str(tmp_path)
    for version in (0, 1, 1):
        append_rows(spark.range(version, version + 1), base_dir, "log", number=version)
    write_table(spark.range(7, 8), base_dir, "log", number=2)
    append_rows(spark.range(8, 9), base_dir, "log")
    assert_rows(read_table(spark, base_dir, "log", as_of=1), [(0,), (1,)])
    assert_rows(read_table(spark, base_dir, "log"), [(7,), (8,)])


def test_refuses_to_overwrite_externally_written_table(spark, tmp_path):
    base_dir = store(tmp_path)
    spark.range(1).write.parquet(f"{base_dir}/plain.parquet")
    for name in ("units", "plain"):
        with pytest.raises(InputError, match="choose another output"):
            write_table(spark.range(1), base_dir, name)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        scratch.get_checkpoint_dir(spark) in file
        for file in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_discard_intermediates_preserves_output_tables(spark):
    intermediate_df = scratch.materialize(spark.range(3), "numbers")
    output_dir = scratch.new_scratch_path(spark, "output")
    write_table(intermediate_df, output_dir, "numbers")
    scratch.discard_intermediates(spark)
    assert not any(storage.exists(spark, file) for file in intermediate_df.inputFiles())
    assert read_table(spark, output_dir, "numbers").count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"
