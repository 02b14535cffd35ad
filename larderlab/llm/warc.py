"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

Conversion parses the files twice. The first pass extracts record metadata, and only that narrow
table is shuffled to find duplicate payloads. The second writes one WARC file per ARC file.
"""

import gzip
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from larderlab.llm import arc
from larderlab.llm.batches import batch_rows
from larderlab.llm.corpus import write_scratch
from larderlab.llm.warc_records import Conversion, digest, read_records, split_http
from larderlab.operators.joins import broadcast_if_small, join_skewed
from larderlab.runtime import materialize, materialize_with_count, resolve_output_dir
from larderlab.sources.folders import Folder
from larderlab.sources.store import StoredTable, overwrite_table

GZIP_LEVEL = 4

# Mapping from column name to WARC header field.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_RECORD_TYPES = dict.fromkeys(["path", *_FIELDS, "http_headers"], pa.string())
_RECORD_TYPES |= {"payload_bytes": pa.int64()}
_LISTING_SCHEMA = pa.schema(
    _RECORD_TYPES | {"offset": pa.int64(), "problem": pa.string()}
)
_READ_SCHEMA = pa.schema(_RECORD_TYPES | {"intact": pa.bool_(), "payload": pa.binary()})
_FILE_SCHEMA = pa.schema({"content": pa.binary()})


class ConversionResult(NamedTuple):
    """The WARC output folder, and the ``path``, ``offset`` and ``problem`` of each corrupt span."""

    folder: str
    damage: DataFrame


def read_archive_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read the ``path`` and ``content`` of each file in a folder that matches a glob pattern."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(folder).select("path", "content")


def write_gzip_files(contents: DataFrame, folder: str, suffix: str) -> None:
    """Write each gzipped ``content`` value to a separate file in a new folder.

    Uses Spark's text writer to support any filesystem and commit only one attempt per task. That
    writer appends a line separator, so each row is padded with an empty gzip member minus its final
    zero byte, which the separator supplies. Gzip readers ignore the empty member.
    """
    padded = concat("content", lit(gzip.compress(b"", mtime=0)[:-1])).cast("string")
    contents.select(padded).write.option("maxRecordsPerFile", 1).text(
        folder, lineSep="\0"
    )
    output_folder = Folder(contents.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.move(name, f"{folder}/{name.removesuffix('.txt')}{suffix}")


def _map_files(
    files: DataFrame,
    map_fn: Callable[[dict], Iterator[tuple[dict, int]]],
    schema: pa.Schema,
) -> DataFrame:
    """Flat-map files one at a time with ``map_fn``, which yields (row, size in bytes) pairs."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return batch_rows((row for file in file_rows for row in map_fn(file)), schema)

    return files.mapInArrow(map_partition, from_arrow_schema(schema))


def _list_records(file: dict) -> Iterator[tuple[dict, int]]:
    for record in arc.read_arc(file["content"]):
        row = {"path": file["path"], "offset": record.offset}
        if isinstance(record, arc.CorruptSpan):
            yield row | {"problem": record.problem}, 0
            continue
        fields, headers, payload = Conversion.of(file["path"], record)
        row |= {column: fields.get(field) for column, field in _FIELDS.items()}
        row |= {
            "http_headers": headers.decode("latin-1"),
            "payload_bytes": len(payload),
        }
        yield row, len(record.header_line) + len(headers)


def _convert_file(file: dict) -> Iterator[tuple[dict, int]]:
    originals = {
        revisit["offset"]: revisit["original"] for revisit in file["revisits"] or ()
    }
    content = bytearray()
    for record in arc.read_arc(file["content"]):
        if isinstance(record, arc.Record):
            converted = Conversion.of(file["path"], record)
            if record.offset in originals:
                converted = converted.as_revisit(**originals[record.offset])
            content += gzip.compress(converted.serialise(), GZIP_LEVEL, mtime=0)
    if content:
        yield {"content": content}, len(content)


def _find_revisits(
    records: DataFrame, least_bytes: int, order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the offsets of duplicate payloads and their ``original`` records, per ``path``."""
    responses = records.where(
        (col("record_type") == "response") & (col("payload_bytes") >= least_bytes)
    )
    original = struct("record_id", "target_uri", "date").alias("original")
    first_record = F.min(struct(struct(*order_by, "path", "offset"), original))[
        "original"
    ]
    payloads = responses.groupBy("payload_digest").agg(
        first_record.alias("original"), count("*").alias("n")
    )
    duplicates = materialize(payloads.where(col("n") > 1).drop("n"))
    revisits, revisit_count = materialize_with_count(
        join_skewed(responses, duplicates, ["payload_digest"], ["record_id"], bulk=5)
        .where(col("record_id") != col("original.record_id"))
        .select("path", struct("offset", "original").alias("revisit"))
    )
    revisits_by_file = revisits.groupBy("path").agg(
        collect_list("revisit").alias("revisits")
    )
    return broadcast_if_small(revisits_by_file, 5 * revisit_count)


def convert_arc(
    files: DataFrame,
    output_dir: str | None = None,
    least_bytes: int = 0,
    order_by: Sequence[str | Column] = ("date",),
) -> ConversionResult:
    """Convert ARC ``files`` (version 1 or 2, plain or gzipped) to ``.warc.gz`` files.

    The file description becomes a ``warcinfo`` record, HTTP and DNS responses become ``response``,
    and other captures ``resource``. Responses with identical payloads of at least ``least_bytes``
    are deduplicated: the first is kept and the rest become ``revisit`` records. ``order_by`` sorts
    them using ``read_warc`` columns, with ties broken by path and offset. Each task holds a few
    files in memory at a time, as compressed. A rerun replaces the output only once it completes.

    Corrupt spans are reported and skipped, and conversion resumes at the next record. Null or empty
    ``content`` yields no records, and a null ``path`` becomes an empty string. Duplicate paths are
    converted once, using the maximum content value. Input without records produces empty output.
    """
    spark = files.sparkSession
    folder = resolve_output_dir(spark, output_dir)
    files = files.select(
        coalesce("path", lit("")).alias("path"),
        coalesce("content", lit(b"")).alias("content"),
    )
    if not files.groupBy("path").count().where(col("count") > 1).isEmpty():
        files = files.groupBy("path").agg(F.max("content").alias("content"))
    records = write_scratch(_map_files(files, _list_records, _LISTING_SCHEMA))
    files_with_revisits = files.join(
        _find_revisits(records, least_bytes, order_by), "path", "left"
    )
    contents = _map_files(files_with_revisits, _convert_file, _FILE_SCHEMA)
    warc_dir = StoredTable(spark, f"{folder}/warc").replace_with(
        lambda target: write_gzip_files(contents, target, ".warc.gz")
    )
    corrupt_spans = records.where(col("problem").isNotNull()).select(
        "path", "offset", "problem"
    )
    return ConversionResult(warc_dir, overwrite_table(corrupt_spans, folder, "damage"))


def read_warc(files: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped WARC ``files`` into one row per record.

    Each row has the ``path``, the main WARC fields, ``http_headers``, ``payload_bytes`` (as stored
    in the record itself), ``intact`` (whether its SHA-1 digests match) and, if ``include_payloads``
    is set, the ``payload``. Null or empty files yield no records; malformed framing fails the job.
    """

    def parse_file(file: dict) -> Iterator[tuple[dict, int]]:
        for fields, block in read_records(file["content"] or b""):
            row = {
                column: fields.get(field.lower()) for column, field in _FIELDS.items()
            }
            is_http = (row["content_type"] or "").startswith("application/http")
            headers, payload = split_http(block) if is_http else (b"", block)
            digest_checks = [(fields.get("warc-block-digest", ""), block)]
            if row["record_type"] != "revisit":
                digest_checks.append((row["payload_digest"] or "", payload))
            row |= {
                "path": file["path"],
                "http_headers": headers.decode("latin-1"),
                "payload_bytes": len(payload),
                "intact": all(
                    expected == digest(data)
                    for expected, data in digest_checks
                    if expected.startswith("sha1:")
                ),
                "payload": payload if include_payloads else None,
            }
            yield row, len(block if include_payloads else headers)

    records = _map_files(files.select("path", "content"), parse_file, _READ_SCHEMA)
    return records if include_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct containing ``columns`` from the referenced record.

    The struct is null if ``refers_to`` is null or has no match in ``records``.
    """
    staged = write_scratch(records.drop("original"))
    revisits = staged.where(col("refers_to").isNotNull())
    targets = staged.select("record_id", struct(*columns)).toDF("refers_to", "target")
    originals = materialize(
        revisits.select("refers_to")
        .distinct()
        .join(targets, "refers_to", "left")
        .groupBy("refers_to")
        .agg(F.min("target").alias("original"))
    )
    # Payload size is unbounded, so inflate the size estimate to prevent a broadcast.
    row_weight = 1_000_000 if "payload" in columns else 10
    resolved = join_skewed(
        revisits, originals, ["refers_to"], ["record_id"], row_weight
    )
    return staged.where(col("refers_to").isNull()).unionByName(
        resolved, allowMissingColumns=True
    )
