"""Read and write WARC archives that store each payload once and duplicates as revisit records.

Only headers are shuffled by payload digest. Files go through Spark's own writer and reader, so
any storage that Spark supports works, and a failed task leaves no partially written archive.

A *capture* is a row of ``page_id``, ``url``, ``captured_at`` and ``payload``. To deduplicate
existing archives, pass the result of ``read_captures`` to ``write_deduplicated``.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wreckoner.errors import InputError
from wreckoner.llm.arrays import Batches, split_batches_by_bytes
from wreckoner.llm.frames import null_as_empty, repartition_if_small, store
from wreckoner.llm.warc_format import RESPONSE, REVISIT, format_record, parse_archive
from wreckoner.operators.skew import skew_join
from wreckoner.session import run_in_parallel
from wreckoner.sources import storage

_BUNDLE_BYTES = 2**20
_ROWS_PER_BATCH = 2_000
_GZIP_LEVEL = 3
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "archive": pa.string(),
        "stated_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to captures; ``captured_at`` defaults to now.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Other columns are ignored.
    """
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    captures = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        null_as_empty("html").cast("binary").alias("payload"),
    )
    return repartition_if_small(captures)


def write_deduplicated(
    captures: DataFrame,
    folder: str,
    min_bytes: int = 100,
    archive_bytes: int = 32 * 2**20,
) -> list[str]:
    """Write a record per capture to ``.warc.gz`` files in the new ``folder``; return their paths.

    Among captures with identical payloads of at least ``min_bytes``, the one with the smallest
    ``page_id`` becomes the response and the rest become revisits. Shorter payloads take less space
    than a revisit's headers, so they are always written as responses. Payloads are never truncated.

    Null page ids sort last, and ties are broken by record id. Exact duplicate rows count as one
    capture, whose record is written once per row. A null URL reads back as null; spaces and control
    characters in a URL are percent-encoded. Empty input produces no records.
    """
    records = _add_record_metadata(captures)
    revisits = store(_find_revisits(records.drop("payload"), min_bytes), "revisits")
    responses = records.join(revisits.select("record_id"), "record_id", "left_anti")
    output_records = responses.withColumn("record_type", lit(RESPONSE)).unionByName(
        revisits.withColumn("record_type", lit(REVISIT)), allowMissingColumns=True
    )
    (
        output_records.mapInArrow(_gzip_bundles, "bundle binary")
        .select(col("bundle").cast("string"))
        .write.option("maxRecordsPerFile", max(1, archive_bytes // _BUNDLE_BYTES))
        .text(folder, compression="none", lineSep="\0")
    )
    spark = captures.sparkSession
    part_files = storage.glob(spark, storage.child(folder, "part-*.txt"))
    return run_in_parallel(spark, partial(_rename_to_archive, spark), part_files)


def _add_record_metadata(captures: DataFrame) -> DataFrame:
    """Add the payload's size and digest, and a record id that is deterministic across retries."""
    payload = coalesce("payload", lit(b""))
    with_metadata = captures.select(
        "page_id",
        "url",
        "captured_at",
        payload.alias("payload"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    record_hash = md5(
        to_json(struct("page_id", "url", "captured_at", "payload_digest"))
    )
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return with_metadata.withColumn(
        "record_id", concat(lit("<urn:uuid:"), uuid, lit(">"))
    )


def _find_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the headers of captures with a duplicate payload, joined to those of the original."""
    headers = store(headers, "headers").where(col("payload_bytes") >= min_bytes)
    first_capture = F.min(
        struct(isnull("page_id"), "page_id", "record_id", "url", "captured_at")
    )
    originals = (
        headers.groupBy("payload_digest")
        .agg(first_capture.alias("original"), count("*").alias("captures"))
        .where("captures > 1")
        .selectExpr(
            "payload_digest",
            "original.record_id AS original_id",
            "original.url AS original_url",
            "original.captured_at AS original_captured_at",
        )
    )
    with_original = skew_join(
        headers, store(originals, "originals"), ["payload_digest"]
    )
    return with_original.where("record_id != original_id")


def _gzip_bundles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member and yield bundles with their last byte removed.

    Spark's text writer appends a separator to each row. A gzip member ends with its uncompressed
    size, whose last byte is zero below 16 MiB, so a NUL separator restores the removed byte.
    """

    def finalize_bundle(bundle: bytearray) -> pa.RecordBatch:
        if bundle[-1]:
            bundle += gzip.compress(b"", mtime=0)
        return pa.record_batch({"bundle": pa.array([bytes(bundle[:-1])], pa.binary())})

    bundle = bytearray()
    for chunk in split_batches_by_bytes(batches, "payload", _BUNDLE_BYTES):
        for record in chunk.to_pylist():
            bundle += gzip.compress(format_record(record), _GZIP_LEVEL, mtime=0)
            if len(bundle) >= _BUNDLE_BYTES:
                yield finalize_bundle(bundle)
                bundle = bytearray()
    if bundle:
        yield finalize_bundle(bundle)


def _rename_to_archive(spark: SparkSession, part: str) -> str:
    archive_path = part.removesuffix(".txt") + ".warc.gz"
    storage.rename(spark, part, archive_path)
    return archive_path


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files at ``path``.

    A revisit references its response by ``original_id`` and has no payload or size. Each task holds
    one compressed file at a time. A corrupt file fails the job with an error naming the file.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORD_SCHEMA
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    parse = partial(_parse_files, schema=schema)
    return files.select("path", "content").mapInArrow(parse, from_arrow_schema(schema))


def _parse_files(batches: Batches, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for record in parse_archive(content.as_py()):
                    records.append({**record, "archive": path})
                    buffered_bytes += record.get("payload_bytes", 0)
                    if (
                        buffered_bytes >= _BUNDLE_BYTES
                        or len(records) >= _ROWS_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(records, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size, digest and payload from its response, and add ``refers_to``.

    A revisit without an ``original_id`` matches the earliest response with the same
    ``stated_digest``. ``refers_to`` is the matched response's ``page_id``, and null for responses.
    Revisits with no match in ``records`` are kept, with nulls in all of these columns.
    """
    records = store(records, "records")
    payload_columns = [
        column for column in records.columns if column.startswith("payload")
    ]
    responses = records.where(col("record_type") == RESPONSE)
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["original_id"])
    revisits = records.where(col("record_type") == REVISIT).drop(*payload_columns)
    revisits = _fill_original_ids(revisits, responses)
    resolved = skew_join(revisits, originals, ["original_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _fill_original_ids(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill null ``original_id`` values by joining on ``stated_digest``, shuffling only headers."""
    unresolved = revisits.where(isnull("original_id")).drop("original_id")
    if unresolved.isEmpty():
        return revisits
    earliest_id = F.min(struct(isnull("captured_at"), "captured_at", "record_id"))[
        "record_id"
    ]
    lookup = responses.groupBy("stated_digest").agg(earliest_id.alias("original_id"))
    filled = store(
        skew_join(unresolved, lookup, ["stated_digest"], "left"), "found-by-digest"
    )
    return revisits.dropna(subset="original_id").unionByName(filled)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read all captures from the archives at ``path``, resolving revisits to their payloads.

    Raises ``InputError`` if a revisit has no matching response, as it would otherwise be mistaken
    for an empty page.
    """
    records = resolve_revisits(read_archives(spark, path))
    orphan = (
        records.where(isnull("payload_bytes")).select("record_id", "archive").first()
    )
    if orphan:
        raise InputError(
            f"{path} has no response for {orphan.record_id} of {orphan.archive}"
        )
    return records.select("page_id", "url", "captured_at", "payload")
