"""Test that streaming results match batch results regardless of batching, restarts and replays."""

from __future__ import annotations

import os
import time
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support import (
    LARGE_SCALE_CONF,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    new_session_with_conf,
    side_by_side,
)
from wreckoner.errors import InputError
from wreckoner.operators.pruning import build_range_filter
from wreckoner.schema import CHARGES
from wreckoner.sources.tables import append_rows, read_table, write_table
from wreckoner.streaming import jobs, queries, sinks
from wreckoner.streaming.runner import read_stream, start

STREAMED_TABLES = {
    "stream_csv_ingest": ["csv_files"],
    "stream_dedupe_charges": ["charges"],
    "stream_crashes_by_gender_state": ["persons"],
    "stream_daily_casualties": ["units"],
    "stream_alcohol_zips": ["units", "persons"],
    "stream_speeding_charges": ["charges"],
    "stream_latest_amendments": ["unit_amendments"],
}
NUM_DELIVERIES = 4
BACKDATED_DELIVERY = 2
FREQUENT_COMPACTION_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.wreckoner.bytesPerBatch": "1",
    "spark.wreckoner.batchesPerCompaction": "2",
}


def write_delivery(
    input_dir: Path, table: str, delivery_id: int, rows: list[dict]
) -> None:
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    file = input_dir / f"{table}.parquet" / f"{delivery_id}.parquet"
    pq.write_table(make_arrow_table(table, rows), file)
    if delivery_id == BACKDATED_DELIVERY:
        one_year_ago = time.time() - 365 * 24 * 3600
        os.utime(file, (one_year_ago, one_year_ago))


def simulate_crash_before_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a failure just after the micro-batch write."""
    last_commit = max(
        output_dir.glob("progress/*/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def simulate_crash_during_write(output_dir: Path) -> None:
    """Simulate a failure partway through writing the last micro-batch's output."""
    simulate_crash_before_commit(output_dir)
    table = next(output_dir.glob("progress/*")).name
    markers = output_dir.glob(f"{table}.parquet/_writes/*/_SUCCESS")
    for marker in sorted(markers, key=os.path.getmtime)[-1:]:
        for file in [
            marker,
            *output_dir.glob(f"{table}.parquet/{marker.parent.name}-*"),
        ]:
            file.unlink()


def run_with_restarts(
    spark: SparkSession, tables: dict, work_dir: Path, name: str
) -> None:
    """Stream shuffled rows in deliveries, one backdated, failing before each of the last two."""
    input_dir = work_dir / "in"
    output_dir = work_dir / "out"
    shuffled = {
        table: Random(6).sample(rows, len(rows)) for table, rows in tables.items()
    }
    for table in tables.keys() - STREAMED_TABLES[name]:
        write_delivery(input_dir, table, 0, tables[table])

    def deliver_and_verify(*delivery_ids: int) -> None:
        for delivery_id in delivery_ids:
            for table in STREAMED_TABLES[name]:
                write_delivery(
                    input_dir,
                    table,
                    delivery_id,
                    shuffled[table][delivery_id::NUM_DELIVERIES],
                )
        result_df = getattr(queries, name)(
            spark, str(input_dir), output=str(output_dir)
        )
        assert_matches_sql(result_df, str(input_dir), name)
        table = next(output_dir.glob("progress/*")).name
        assert_rows(
            spark.read.parquet(f"{output_dir}/{table}.parquet"),
            collect_sorted_rows(result_df),
        )

    deliver_and_verify(0, 1)
    simulate_crash_before_commit(output_dir)
    deliver_and_verify(2)
    simulate_crash_during_write(output_dir)
    deliver_and_verify(3)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.fixture(scope="module")
def recovery(request, spark, awkward, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("streams")

    def check_recovery(name: str) -> None:
        run_with_restarts(
            new_session_with_conf(spark, FREQUENT_COMPACTION_CONF),
            awkward,
            work_dir / name,
            name,
        )

    with side_by_side(request, check_recovery) as get_result:
        yield get_result


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_without_data_loss_or_duplicates(recovery, name):
    recovery(name=name)


def test_late_report_updates_daily_totals_when_batches_are_too_large_to_broadcast(
    spark, tmp_path
):
    day = datetime(2023, 1, 1)
    base_row = {
        "crash_id": 1,
        "unit_nbr": 1,
        "crash_ts": day,
        "filed_ts": datetime(2023, 3, 1),
    }
    deliveries = [
        [{**base_row, "death_cnt": 1}, {**base_row, "unit_nbr": 2, "tot_injry_cnt": 4}],
        [{"crash_id": 2}],
        [{**base_row, "death_cnt": 3, "filed_ts": day}],
    ]
    session = new_session_with_conf(spark, LARGE_SCALE_CONF)
    for delivery_id, rows in enumerate(deliveries):
        write_delivery(tmp_path / "in", "units", delivery_id, rows)
        daily_df = queries.stream_daily_casualties(
            session, f"{tmp_path}/in", output=str(tmp_path)
        )
    assert_rows(daily_df, [(day.date(), 2, 3, 4, 1)])


def test_amendments_with_null_keys_are_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    queries.stream_latest_amendments(spark, awkward_dir, output=str(tmp_path))
    null_key_rows = [
        r for r in awkward["unit_amendments"] if None in (r["crash_id"], r["unit_nbr"])
    ]
    assert read_table(spark, str(tmp_path), "amended_units_rejected").count() == len(
        null_key_rows
    )


def test_stream_reads_current_snapshot_of_library_written_table(spark, tmp_path):
    input_dir = str(tmp_path)
    with pytest.raises(InputError, match="lacks table charges"):
        queries.stream_dedupe_charges(spark, input_dir)
    for write, crash_id in ((write_table, 1), (write_table, 2), (append_rows, 3)):
        write(
            make_dataframe(spark, "charges", {"crash_id": crash_id}),
            input_dir,
            "charges",
        )
    assert_rows(
        queries.stream_dedupe_charges(spark, input_dir).select("crash_id"), [(2,), (3,)]
    )


def test_running_stream_processes_appended_rows(spark, tmp_path):
    session = new_session_with_conf(spark, {"spark.sql.shuffle.partitions": "2"})
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_table(
        make_dataframe(session, "charges", {"crash_id": 1}), input_dir, "charges"
    )
    charges = read_stream(session, input_dir, "charges", CHARGES.columns)
    job = jobs.pass_on_once(charges, output_dir, "seen")
    query = start(session, job, output_dir, "seen", every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_rows(
            make_dataframe(session, "charges", {"crash_id": 2}), input_dir, "charges"
        )
        # Wait twice: the first call may return based on a file listing started before the append.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(read_table(spark, output_dir, "seen").select("crash_id"), [(1,), (2,)])


def test_append_changelog_returns_only_current_batch_after_compaction(spark, tmp_path):
    session = new_session_with_conf(spark, FREQUENT_COMPACTION_CONF)
    output_dir = str(tmp_path)
    for batch_id in range(3):
        batch_df = session.range(batch_id, batch_id + 2)
        appended_df = sinks.append_changelog(
            batch_df, lambda df: df.distinct(), output_dir, "log", batch_id
        )
    assert_rows(appended_df, [(2,), (3,)])
    assert_rows(
        sinks.read_changelog_before(session, output_dir, "log", 2), [(0,), (1,), (2,)]
    )


def test_ids_are_pushed_down_as_narrow_range_filters(spark, tmp_path):
    ids_df = spark.range(50_000, 51_000).union(
        spark.sql("VALUES (7L), (9999999999L), (NULL)")
    )
    stored_df = write_table(spark.range(100_000), str(tmp_path), "ids")
    filtered_df = stored_df.filter(build_range_filter(ids_df, "id"))
    assert filtered_df.count() == 1_001
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
