"""Tests for CSV ingestion from storage and the delivery table, the manifest, and the CLI.

The malformed headers and lines are synthetic.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
import yaml

from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    collect_sorted_rows,
    store,
)
from wreckoner import cli
from wreckoner.errors import InputError
from wreckoner.functions.labels import MISSING_TOKENS
from wreckoner.plans.ingest import queries, refresh
from wreckoner.schema import DAMAGES, PERSONS, TABLES, UNITS
from wreckoner.session import settings
from wreckoner.sources.csv import DeliveredFiles, StoredFiles, header_faults, read_typed
from wreckoner.sources.manifest import open_inputs
from wreckoner.sources.tables import read_dataset, read_table

HEADERS = {table.source_name: ",".join(table.columns).upper() for table in TABLES}


def write_manifest(
    folder: Path, files: list[tuple[str, str]], by_name: bool = False
) -> str:
    """Write (source name, text) files and a manifest; other sources get a header-only file."""
    names = {source for source, _ in files}
    files = files + [
        (source, header) for source, header in HEADERS.items() if source not in names
    ]
    for file_id, (source, text) in enumerate(files):
        (folder / source).mkdir(parents=True, exist_ok=True)
        (folder / source / f"{file_id}.csv").write_bytes(text.encode())
    locations = {source: str(folder / source) for source in HEADERS}
    manifest = {"INPUT_FILENAME": locations, "COLUMNS_BY_NAME": by_name}
    (folder / "inputs.yaml").write_text(yaml.safe_dump(manifest))
    return str(folder / "inputs.yaml")


def delivered(*files: tuple[str, str]) -> list[dict]:
    return [
        {"file_id": file_id, "source_name": source, "csv_text": text}
        for file_id, (source, text) in enumerate(files)
    ]


@pytest.fixture(scope="module")
def awkward_manifest(tmp_path_factory, awkward) -> str:
    files = [(file["source_name"], file["csv_text"]) for file in awkward["csv_files"]]
    return write_manifest(tmp_path_factory.mktemp("files"), files)


def test_cli_builds_report_from_csv_files(
    spark, awkward_dir, awkward_manifest, tmp_path, capsys
):
    assert cli.main(["report", awkward_manifest, "--output", str(tmp_path)]) == 0
    assert "top_speeding_makes" in capsys.readouterr().out
    report = read_table(spark, str(tmp_path), "crash_report")
    assert_matches_sql(report, awkward_dir, "crash_report_from_csv")


def test_files_split_across_partitions_match_delivered_files(
    spark, awkward_dir, awkward_manifest
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        loaded = queries.dataset_load(spark, awkward_dir, manifest=awkward_manifest)
    assert_matches_sql(loaded, awkward_dir, "dataset_load")


def test_by_name_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffDamaged_Property,"OWNER, IF ANY",CRASH_ID\nGATE,NA,1\n'
    )
    (tmp_path / "b.csv").write_text("CRASH_ID\n2\n")
    files = StoredFiles(spark, str(tmp_path), DAMAGES, by_name=True)
    df = read_typed(files)
    assert df.columns == ["crash_id", "damaged_property", "owner, if any"]
    assert_rows(df, [(1, "GATE", "NA"), (2, None, None)])
    assert_rows(
        header_faults(files),
        [("Damages", f"file:{tmp_path}/b.csv", "damaged_property")],
    )


def test_null_token_parsing_is_opt_in(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'DRVR_ZIP,PRSN_GNDR_ID,PRSN_AGE\n01234,"NA",NA\n,NA ,+07\n'
    )
    files = StoredFiles(spark, str(tmp_path / "a.csv"), PERSONS, by_name=True)
    columns = ["drvr_zip", "prsn_gndr_id", "prsn_age"]
    assert_rows(
        read_typed(files).select(columns), [("01234", "NA", None), (None, "NA ", 7)]
    )
    with_null_tokens = read_typed(files, null_tokens=MISSING_TOKENS).select(columns)
    assert_rows(with_null_tokens, [("01234", None, None), (None, "NA ", 7)])


def test_vehicle_deduplication_includes_undeclared_columns(spark, tmp_path):
    header = ",".join([*list(UNITS.columns)[:15], "trailer.count"]).upper()
    lines = [f"1,1,MOTORCYCLE{',' * 13}{trailers}" for trailers in (0, 1, 1)]
    manifest = write_manifest(
        tmp_path, [("Units", "\n".join([header, *lines]))], by_name=True
    )
    report = queries.crash_report_from_csv(spark, "", manifest=manifest)
    assert ("vehicles_by_body_style", None, None, 2) in collect_sorted_rows(report)


def test_report_raises_on_missing_required_column(spark, tmp_path):
    manifest = write_manifest(tmp_path, [("Damages", "CRASH_ID\n1\n")], by_name=True)
    with pytest.raises(InputError, match="Damages file.* DAMAGED_PROPERTY.*0.csv"):
        queries.crash_report_from_csv(spark, "", manifest=manifest)


def test_invalid_header_is_reported_and_rerun_overwrites_output(
    spark, tmp_path, caplog
):
    folder = store(
        tmp_path / "in", csv_files=delivered(("Damages", "CRASH_ID,NOTE\r\n1,GATE"))
    )
    output = str(tmp_path / "out")
    for _ in range(2):
        queries.dataset_load(spark, folder, output=output)
    assert "lack column DAMAGED_PROPERTY" in caplog.text
    assert_rows(
        read_table(spark, output, "header_faults"),
        [("Damages", "0", "damaged_property")],
    )
    assert_rows(read_table(spark, output, "damages"), [(1, "GATE")])


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            "INPUT_FILENAME: {Charges: a, Damages: b, Endorse: c}",
            "Units, Primary_Person, Restrict",
        ),
        ("- not a mapping", "INPUT_FILENAME"),
        ("INPUT_FILENAME: {", "not valid YAML"),
        (
            yaml.safe_dump({"INPUT_FILENAME": dict.fromkeys(HEADERS, "/absent")}),
            "no files.*Units",
        ),
    ],
)
def test_invalid_manifest_raises_descriptive_error(spark, tmp_path, text, complaint):
    (tmp_path / "inputs.yaml").write_text(text)
    with pytest.raises(InputError, match=complaint):
        open_inputs(spark, str(tmp_path / "inputs.yaml"))


@pytest.mark.parametrize(
    ("values", "inferred", "first"),
    [
        (["01234", "-2147483648"], "int", 1234),
        (["1", "2147483648"], "bigint", 1),
        (["1", "-.5", "9223372036854775808"], "double", 1.0),
        (["2023-03-12 02:30:00", ""], "timestamp", datetime(2023, 3, 12, 2, 30)),
        (["1", "2023-03-12 02:30:00"], "string", "1"),
        (["1", "NA"], "string", "1"),
        (['""'], "string", None),
    ],
)
def test_schema_inference_picks_narrowest_type(
    spark, tmp_path, values, inferred, first
):
    lines = [HEADERS["Damages"], *(f"{n},{value}" for n, value in enumerate(values))]
    folder = store(tmp_path / "in", csv_files=delivered(("Damages", "\n".join(lines))))
    types = queries.csv_scan_inferred(spark, folder, output=str(tmp_path))
    assert dict(row[1:3] for row in types.collect())["DAMAGED_PROPERTY"] == inferred
    stored = collect_sorted_rows(read_table(spark, str(tmp_path), "damages"))[0][1]
    assert stored == first and type(stored) is type(first)


def test_every_data_line_is_either_loaded_or_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    quarantined = queries.csv_quarantine(spark, awkward_dir, output=str(tmp_path))
    valid = read_dataset(spark, str(tmp_path))
    for table in TABLES:
        files = [
            file
            for file in awkward["csv_files"]
            if file["source_name"] == table.source_name
        ]
        texts = [file["csv_text"] for file in files]
        line_count = sum(
            bool(line.strip(" \r")) for text in texts for line in text.split("\n")[1:]
        )
        invalid_count = quarantined.filter(
            quarantined.source_name == table.source_name
        ).count()
        assert (
            valid[table.name].filter("crash_id IS NOT NULL").count() + invalid_count
            == line_count
        )
        assert dict(valid[table.name].dtypes) == table.columns


def test_quarantine_validates_very_long_lines(spark, tmp_path):
    note = 'GATE, "OLD" ' * 30_000
    quoted = '"' + note.replace('"', '""') + '"'
    lines = [HEADERS["Damages"], f"1,{quoted}", f"2,{quoted}" + ",x" * 30_000]
    folder = store(tmp_path / "in", csv_files=delivered(("Damages", "\n".join(lines))))
    quarantined = queries.csv_quarantine(spark, folder, output=str(tmp_path))
    assert_rows(quarantined, [(0, 3, "Damages", "field_count", None, lines[2])])
    assert_rows(read_table(spark, str(tmp_path), "damages"), [(1, note)])


def test_delivered_file_without_line_feeds_is_parsed_as_invalid_header(spark, tmp_path):
    text = "\r".join([HEADERS["Damages"], *['1,"GATE, OLD"'] * 100_000])
    folder = store(tmp_path, csv_files=delivered(("Damages", text)))
    files = DeliveredFiles(read_table(spark, folder, "csv_files"), DAMAGES)
    assert_rows(header_faults(files), [("Damages", "0", "damaged_property")])


def test_stored_and_delivered_files_parse_identically_and_preserve_values(
    spark, tmp_path
):
    lines = [
        "CRASH_ID,NOTE",
        "1,a\uffffb",
        '2,""""""',
        "3,a\rb",
        "4,\0x\r",
        '5,"open',
        "6,#",
    ]
    lines += ["7,wide" + ",x" * 21_000, "\t", "  ", "CRASH_ID,NOTE"]
    notes = ["a\uffffb", '""', "a\rb", "\0x", "open", "#", "wide"]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    folder = store(tmp_path, csv_files=delivered(("Damages", "\n".join(lines))))
    for files in (
        DeliveredFiles(read_table(spark, folder, "csv_files"), DAMAGES),
        StoredFiles(spark, str(tmp_path / "a.csv"), DAMAGES),
    ):
        assert_rows(
            read_typed(files),
            [*enumerate(notes, start=1), (None, None), (None, "NOTE")],
        )
        assert_rows(
            header_faults(files).select("missing_column"), [("damaged_property",)]
        )


def test_files_with_many_different_headers_are_read_once(spark, tmp_path):
    for n in range(60):
        (tmp_path / f"{n}.csv").write_text(f"EXTRA_{n},CRASH_ID\nx,{n}\n")
    df = read_typed(StoredFiles(spark, str(tmp_path), DAMAGES, by_name=True))
    assert not any(file.endswith(".csv") for file in df.inputFiles())
    expected = [(n, "x" if n == 7 else None) for n in range(60)]
    assert_rows(df.select("crash_id", "extra_7"), expected)


@pytest.mark.parametrize(
    ("tokens_as_null", "ages"), [(False, ["NA", "07"]), (True, [None, 7])]
)
def test_single_path_is_read_with_inferred_schema(
    spark, tmp_path, tokens_as_null, ages
):
    (tmp_path / "a.csv").write_text("Name,Age\nA,NA\nB,07\n")
    options = {"path": str(tmp_path / "a.csv"), "tokens_as_null": tokens_as_null}
    schema = queries.csv_file_schemas(spark, "", output=str(tmp_path), **options)
    assert collect_sorted_rows(schema.drop("file"))[1] == (
        2,
        "Age",
        0,
        1,
        "string",
        "int",
    )
    assert_rows(read_table(spark, str(tmp_path), "csv_rows"), zip("AB", ages))
    assert queries.csv_scan_inferred(spark, "", **options).count() == 2


def test_null_tokens_apply_to_any_input_table(spark, tmp_path):
    manifest = write_manifest(
        tmp_path, [("Damages", f"{HEADERS['Damages']}\n1,N/A\n2,NONE")]
    )
    df = queries.csv_scan_null_tokens(spark, "", manifest=manifest, table="damages")
    assert_rows(df, [(1, None), (2, "NONE")])


def test_failed_refresh_preserves_previous_report(
    spark, awkward_dir, tmp_path, monkeypatch
):
    changes = queries.crash_report_refresh(spark, awkward_dir, output=str(tmp_path))
    published = changes.filter("status != 'left'").drop(
        "status", "detail_before", "measure_before"
    )
    published = collect_sorted_rows(published)
    monkeypatch.setattr(refresh, "compare_reports", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        queries.crash_report_refresh(spark, data_dir("sf0.001"), output=str(tmp_path))
    assert_rows(spark.read.parquet(f"{tmp_path}/crash_report.parquet"), published)


def test_delivery_append_is_idempotent(spark, awkward_dir, awkward_manifest, tmp_path):
    output = str(tmp_path)
    first_run = queries.delivery_append(spark, awkward_dir, output=output)
    assert_matches_sql(first_run, awkward_dir, "delivery_append")
    rerun = queries.delivery_append(
        spark, output, manifest=awkward_manifest, output=output
    )
    expected = [
        (source, existing + inserted, incoming, 0, crashes)
        for source, existing, incoming, inserted, crashes in collect_sorted_rows(
            first_run
        )
    ]
    assert_rows(rerun, expected)


def test_delivery_append_evolves_schema_for_new_column(spark, tmp_path):
    folder = store(
        tmp_path / "in", damages=[{"crash_id": 1, "damaged_property": "GATE"}] * 2
    )
    text = "OWNER,CRASH_ID,DAMAGED_PROPERTY\n,1,GATE\nCITY,1,GATE\n"
    manifest = write_manifest(tmp_path / "files", [("Damages", text)], by_name=True)
    queries.delivery_append(spark, folder, manifest=manifest, output=str(tmp_path))
    merged = read_table(spark, str(tmp_path), "damages")
    assert_rows(merged, [(1, "GATE", None), (1, "GATE", None), (1, "GATE", "CITY")])


def test_cli_runs_query_and_saves_result(spark, tmp_path):
    command = ["run", "top_vehicle_colours", data_dir("sf0.001"), "--set", "n=3"]
    assert cli.main([*command, "--save", str(tmp_path)]) == 0
    assert read_table(spark, str(tmp_path), "top_vehicle_colours").count() == 3


def test_cli_lists_queries_and_reports_errors(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "crash_report: Answer all eight questions" in capsys.readouterr().out
    assert (
        cli.main(["load", str(tmp_path / "absent.yaml"), "--output", str(tmp_path)])
        == 1
    )
    assert "no manifest" in capsys.readouterr().err
