"""Streaming jobs. Each takes input streams and an output location and returns a stream writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, rank
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.functions import conditions
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.operators.combining import union_all
from wreckoner.operators.pruning import build_range_filter
from wreckoner.operators.skew import (
    prefilter_by_broadcast,
    skew_join,
    semi_join,
    anti_join,
)
from wreckoner.plans.amendments import feed
from wreckoner.plans.questions.common import filter_charges_by_licence
from wreckoner.schema import CHARGES, CRASH_KEY, PERSON_KEY, UNIT_KEY, Table
from wreckoner.sources.csv import DeliveredFiles, cast_columns
from wreckoner.sources.tables import read_tables
from wreckoner.streaming import sinks
from wreckoner.streaming.runner import deduplicate_stream

_VEHICLE_DAY_KEY = ["crash_date", *UNIT_KEY]
_LATE_THRESHOLD_DAYS = 30


def ingest_csv(
    deliveries: DataFrame, output: str, name: str, table: Table = CHARGES
) -> DataStreamWriter:
    """Parse delivered CSV files using ``table``'s schema and append the rows with ``file_id``."""
    raw_df = (
        DeliveredFiles(deliveries, table)
        .records()
        .selectExpr("file_id", *table.columns)
    )
    return sinks.build_append_writer(cast_columns(raw_df, table.columns), output, name)


def pass_on_once(rows: DataFrame, output: str, name: str) -> DataStreamWriter:
    """Deduplicate the stream, appending only the first occurrence of each row."""
    return sinks.build_append_writer(deduplicate_stream(rows), output, name)


def count_crashes_by_gender_state(
    persons: DataFrame, output: str, name: str
) -> DataStreamWriter:
    """Maintain exact crash counts per gender and licence state, ranked within each gender."""
    keys = ["gender", "state"]
    crashes = drop_nulls(persons, CRASH_KEY).selectExpr(
        "prsn_gndr_id AS gender", "drvr_lic_state_id AS state", "crash_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.selectExpr(*keys, "1L AS crash_count")
        counts = sinks.compute_running_totals(deltas, keys, output, name, batch_id)
        rank_window = Window.partitionBy("gender").orderBy(desc("crash_count"))
        ranked = counts.withColumn(
            "state_rank", rank().over(rank_window).cast("bigint")
        )
        sinks.replace(ranked, output, name, batch_id)

    return sinks.build_stateful_batch_writer(
        deduplicate_stream(crashes), process_batch, output, name
    )


def count_alcohol_crashes_by_zip(
    units: DataFrame, persons: DataFrame, output: str, name: str
) -> DataStreamWriter:
    """Maintain alcohol-related crash counts per driver ZIP code, regardless of arrival order.

    Both streams are deduplicated before the join so duplicates cause no state growth or fan-out.
    """
    vehicles = drop_nulls(units.filter(conditions.involves_alcohol()).select(*UNIT_KEY))
    driver_zips = drop_nulls(persons.selectExpr(*UNIT_KEY, "drvr_zip AS zip"))
    matches = deduplicate_stream(driver_zips).join(
        deduplicate_stream(vehicles), UNIT_KEY, "inner"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.selectExpr("zip", "1L AS crash_count")
        counts = sinks.compute_running_totals(deltas, ["zip"], output, name, batch_id)
        sinks.replace(counts, output, name, batch_id)

    new_crashes = deduplicate_stream(matches.select("zip", "crash_id"))
    return sinks.build_stateful_batch_writer(new_crashes, process_batch, output, name)


def report_speeding_charges(
    charges: DataFrame, stored_dir: str, output: str, name: str
) -> DataStreamWriter:
    """Append licensed persons' new speeding charges, one row per distinct vehicle description.

    Each micro-batch reads the latest ``units`` and ``persons`` from ``stored_dir`` and prunes both
    scans with a range filter on the batch's crash IDs.
    """
    speeding = drop_nulls(charges.filter(conditions.is_speeding_charge()), PERSON_KEY)
    staging_table = f"{name}_arrivals"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be re-read and has size statistics for join planning.
        staged_df = sinks.replace(batch_df, output, staging_table, batch_id)
        units, persons = read_tables(
            batch_df.sparkSession, stored_dir, "units", "persons"
        )
        range_filter = build_range_filter(staged_df, "crash_id")
        enriched_df = _join_charges_with_vehicles(
            staged_df, units.filter(range_filter), persons.filter(range_filter)
        )
        sinks.append_changelog(enriched_df, _rebalance, output, name, batch_id)

    new_charges = deduplicate_stream(speeding.select(*PERSON_KEY, "charge"))
    return sinks.build_stateful_batch_writer(
        new_charges, process_batch, output, staging_table
    )


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


def _join_charges_with_vehicles(
    charges: DataFrame, units: DataFrame, persons: DataFrame
) -> DataFrame:
    """Left join charges against licensed persons to their distinct vehicle descriptions."""
    unit_keys = charges.select(*UNIT_KEY)
    vehicles = prefilter_by_broadcast(units, unit_keys).selectExpr(
        *UNIT_KEY,
        "veh_make_id AS make",
        "veh_color_id AS colour",
        "veh_lic_state_id AS state",
    )
    licensed_charges = filter_charges_by_licence(
        charges, prefilter_by_broadcast(persons, unit_keys)
    )
    return skew_join(
        licensed_charges, vehicles.distinct(), UNIT_KEY, "left", sample_from=charges
    )


def _aggregate_vehicle_days(reports: DataFrame) -> DataFrame:
    """Aggregate to one row per vehicle and day, sorting partitions by date for data skipping."""
    return (
        reports.groupBy(*_VEHICLE_DAY_KEY)
        .agg(
            expr("max(death_cnt) AS death_cnt"),
            expr("max(tot_injry_cnt) AS tot_injry_cnt"),
            expr("min(filed_date) AS filed_date"),
        )
        .sortWithinPartitions("crash_date")
    )


def _compact_vehicle_days(reports: DataFrame) -> DataFrame:
    """Apply ``_aggregate_vehicle_days`` and repartition so each file covers one date range."""
    partitioned_df = _aggregate_vehicle_days(reports).repartitionByRange(
        *_VEHICLE_DAY_KEY
    )
    return partitioned_df.sortWithinPartitions("crash_date")


def _get_revision_candidates(
    history_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return a superset of the incoming vehicles' prior rows. Deltas for extra rows cancel out."""
    # Distinct dates are few enough to collect, and literals allow predicate pushdown.
    date_literals = [
        f"DATE '{day}'"
        for (day,) in incoming_df.select("crash_date").distinct().collect()
    ]
    pruned_df = history_df.filter(
        f"crash_date IN ({', '.join(date_literals) or 'NULL'})"
    )
    return prefilter_by_broadcast(pruned_df, incoming_df.select(*_VEHICLE_DAY_KEY))


def _get_daily_deltas(vehicle_days: DataFrame, sign: int) -> DataFrame:
    is_late = f"datediff(filed_date, crash_date) > {_LATE_THRESHOLD_DAYS}"
    return vehicle_days.selectExpr(
        "crash_date",
        f"{sign}L AS vehicle_count",
        f"{sign}L * coalesce(death_cnt, 0) AS deaths",
        f"{sign}L * coalesce(tot_injry_cnt, 0) AS injuries",
        f"if({is_late}, {sign}L, 0) AS late_count",
    )


def total_daily_casualties(
    units: DataFrame, output: str, name: str
) -> DataStreamWriter:
    """Maintain totals of vehicles, deaths, injuries and late-filed vehicles per crash date.

    A state table stores each vehicle's counts. When a later report increases them, the vehicle's
    previous contribution is retracted and the new one added, regardless of the crash's age.
    """
    state_table = f"{name}_vehicles"
    reports = drop_nulls(units, [*UNIT_KEY, "crash_ts"]).selectExpr(
        "CAST(crash_ts AS date) AS crash_date",
        *UNIT_KEY,
        "death_cnt",
        "tot_injry_cnt",
        "CAST(filed_ts AS date) AS filed_date",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        vehicle_days = _aggregate_vehicle_days(batch_df)
        incoming_df = sinks.append_changelog(
            vehicle_days, _compact_vehicle_days, output, state_table, batch_id
        )
        deltas = _get_daily_deltas(incoming_df, 1)
        if batch_id > 0:
            history_df = sinks.read_changelog_before(
                batch_df.sparkSession, output, state_table, batch_id
            )
            previous_df = _aggregate_vehicle_days(
                _get_revision_candidates(history_df, incoming_df)
            )
            updated_df = _aggregate_vehicle_days(previous_df.unionByName(incoming_df))
            deltas = _get_daily_deltas(updated_df, 1).union(
                _get_daily_deltas(previous_df, -1)
            )
        totals = sinks.compute_running_totals(
            deltas, ["crash_date"], output, name, batch_id
        )
        sinks.replace(totals, output, name, batch_id)

    return reports.writeStream.foreachBatch(process_batch)


def track_amendments(amendments: DataFrame, output: str, name: str) -> DataStreamWriter:
    """Maintain the latest record for each amended vehicle, excluding deleted vehicles.

    Tombstones are stored in ``<name>_deleted`` so an older, late-arriving amendment can't undo a
    delete. Amendments with missing keys go to ``<name>_rejected``. Only vehicles in the current
    micro-batch are merged; all others are copied unchanged.
    """
    tombstone_table = f"{name}_deleted"

    def merge_amendments(incoming_df: DataFrame, batch_id: int) -> DataFrame:
        existing_df = incoming_df.filter("false")
        if batch_id > 0:
            active_df, tombstones = read_tables(
                existing_df.sparkSession,
                output,
                name,
                tombstone_table,
                as_of=batch_id - 1,
            )
            existing_df = union_all(
                [
                    existing_df,
                    active_df.withColumn("change_type", lit("UPSERT")),
                    tombstones,
                ]
            )
        latest_df = feed.get_latest_amendments(
            incoming_df.unionByName(semi_join(existing_df, incoming_df, UNIT_KEY))
        )
        return latest_df.unionByName(anti_join(existing_df, incoming_df, UNIT_KEY))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = sinks.replace(batch_df, output, f"{name}_arrivals", batch_id)
        rejected_df = feed.filter_missing_keys(staged_df)
        sinks.append_changelog(
            rejected_df, _rebalance, output, f"{name}_rejected", batch_id
        )
        tombstones = merge_amendments(staged_df, batch_id).filter(~feed.is_upsert())
        sinks.replace(tombstones, output, tombstone_table, batch_id)
        vehicles = (
            merge_amendments(staged_df, batch_id)
            .filter(feed.is_upsert())
            .drop("change_type")
        )
        sinks.replace(vehicles, output, name, batch_id)

    return amendments.writeStream.foreachBatch(process_batch)
