"""Parallel reader for CSV files of any size, with support for multiline fields.

Spark divides files into line-aligned input splits. A task cannot know whether its split starts
inside a quoted field, so a first pass computes each split's final quote state for both cases.
Chaining those results gives every split's initial state. Each task then assembles its own lines
into records, and only fragments of records that cross a split boundary are shuffled and merged.
"""

import csv
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnotnull,
    isnull,
    left,
    length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from larderlab.functions.csv_text import ends_in_quotes

# An input split, identified by file path and starting byte offset.
Split = tuple[str, int]

_BLANK_LINES = (b"", b"\r")
_MAX_HEADER_BYTES = 1 << 16

_SPLIT_FIELDS = {"file": pa.string(), "start": pa.int64()}
_QUOTE_STATE_FIELDS = dict.fromkeys(
    ("open_if_outside", "open_if_inside", "closes"), pa.bool_()
)
_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_FIELDS | _QUOTE_STATE_FIELDS | {"header": pa.binary()}
)
_FRAGMENT_SCHEMA = pa.schema(
    _SPLIT_FIELDS
    | {
        "layout": pa.int32(),
        "begun_at": pa.int64(),
        "closed": pa.bool_(),
        "record": pa.binary(),
    }
)


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.RecordBatch]]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        split_changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_FIELDS)
        )
        boundaries = [
            0,
            *(np.flatnonzero(split_changed.to_numpy(zero_copy_only=False)) + 1),
            len(batch),
        ]
        return (batch[start:end] for start, end in pairwise(boundaries))

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["start"][0].as_py())
    )


def _quote_open_after(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field, given the initial quote state.

    Each line resets the state to a fixed value, preserves it or toggles it. The current state is
    therefore the value at the last reset, inverted once for each toggle since.
    """
    if_outside, if_inside = (
        np.append(starts_in_quotes, lines[name].to_numpy(zero_copy_only=False))
        for name in ("open_if_outside", "open_if_inside")
    )
    last_reset = np.maximum.accumulate(
        np.arange(len(lines) + 1) * (if_outside == if_inside)
    )
    toggle_parity = np.logical_xor.accumulate(if_outside & ~if_inside)
    return (if_outside[last_reset] ^ toggle_parity ^ toggle_parity[last_reset])[1:]


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, chunks in _group_by_split(batches):
        if_outside = False
        if_inside = True
        closes_quote = False
        header = None
        for lines in chunks:
            quote_open = _quote_open_after(lines, if_inside)
            if_outside = bool(_quote_open_after(lines, if_outside)[-1])
            if_inside = bool(quote_open[-1])
            closes_quote = closes_quote or not quote_open.all()
            if header is None and split[1] == 0:
                texts = (line.as_py() for line in lines["line"])
                header = next(
                    (t[:_MAX_HEADER_BYTES] for t in texts if t not in _BLANK_LINES),
                    None,
                )
        row = *split, if_outside, if_inside, closes_quote, header
        yield pa.record_batch([[value] for value in row], schema=_SUMMARY_SCHEMA)


def _join_lines(lines: Sequence[pa.Array], record_ends: Sequence[int]) -> pa.Array:
    lines_by_record = pa.ListArray.from_arrays(
        np.append(0, record_ends), pa.concat_arrays(lines)
    )
    return pc.binary_join(lines_by_record, pa.scalar(b"\n"))


def _build_fragment_batch(
    split: Split,
    layout: int | None,
    texts: pa.Array,
    begun_at: int | None,
    closed: bool = True,
) -> pa.RecordBatch:
    typed_values = zip((*split, layout, begun_at, closed), _FRAGMENT_SCHEMA.types)
    constant_cols = (
        pa.repeat(pa.scalar(value, dtype), len(texts)) for value, dtype in typed_values
    )
    return pa.record_batch([*constant_cols, texts], schema=_FRAGMENT_SCHEMA)


def _assemble_records(
    layouts: Mapping[str, int],
    continued: Mapping[Split, int],
    unclosed: set[Split],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield complete records and fragments of records that span splits.

    For a fragment, ``begun_at`` is the offset of the split in which its record starts.
    """
    for (file, start), chunks in _group_by_split(batches):
        build_batch = partial(_build_fragment_batch, (file, start), layouts.get(file))
        begun_at = continued.get((file, start))
        has_header = start == 0 and file in layouts
        in_quotes = begun_at is not None
        pending_lines = []
        for lines in chunks:
            quote_open = _quote_open_after(lines, in_quotes)
            in_quotes = quote_open[-1]
            record_ends = np.flatnonzero(~quote_open) + 1
            if not len(record_ends):
                pending_lines.append(lines["line"])
                continue
            records = _join_lines(
                [*pending_lines, lines["line"]],
                sum(map(len, pending_lines)) + record_ends,
            )
            pending_lines = [lines["line"][record_ends[-1] :]]
            if begun_at is not None:
                yield build_batch(records[:1], begun_at)
                records, begun_at = records[1:], None
            while has_header and len(records):
                has_header = records[0].as_py() in _BLANK_LINES
                records = records[1:]
            yield build_batch(records, None)
        begun_at = start if begun_at is None else begun_at
        if in_quotes and (file, begun_at) in unclosed:
            yield build_batch(pa.concat_arrays(pending_lines), None, closed=False)
        elif in_quotes:
            yield build_batch(
                _join_lines(pending_lines, [sum(map(len, pending_lines))]), begun_at
            )


class CsvFiles:
    """Reader for the CSV files at a path. ``headers`` maps each file to its column names."""

    def __init__(self, spark: SparkSession, path: str):
        line = col("value")
        self._lines = spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            ends_in_quotes(line, starts_inside=False).alias("open_if_outside"),
            ends_in_quotes(line, starts_inside=True).alias("open_if_inside"),
            line.cast("binary").alias("line"),
        )
        flags_df = self._lines.withColumn("line", when(col("start") == 0, col("line")))
        # Safe to collect: one row per split is no more than the driver holds to plan the scan.
        splits = sorted(
            flags_df.mapInArrow(
                _summarise_splits, from_arrow_schema(_SUMMARY_SCHEMA)
            ).collect()
        )
        self.headers: dict[str, tuple[str, ...]] = {}
        self._continued: dict[Split, int] = {}
        self._unclosed: set[Split] = set()
        for file, file_splits in groupby(splits, lambda split: split.file):
            begun_at = None
            for split in file_splits:
                if split.header is not None:
                    header_text = (
                        bytes(split.header).decode(errors="replace").replace("\r", "")
                    )
                    self.headers[file] = tuple(next(csv.reader([header_text])))
                if begun_at is None:
                    begun_at = split.start if split.open_if_outside else None
                    continue
                self._continued[file, split.start] = begun_at
                if split.closes:
                    begun_at = split.start if split.open_if_inside else None
            if begun_at is not None:
                self._unclosed.add((file, begun_at))

    def records(self, layouts: Mapping[str, int]) -> DataFrame:
        """Return each raw ``record``, without its line ending, with its ``file`` and ``layout``.

        Headers are dropped for files in ``layouts``; other files have a null layout. Empty lines
        are skipped. Starting at a record with an unclosed quote, each line is returned as a
        separate record with ``closed`` set to false.
        """
        assemble = partial(
            _assemble_records, dict(layouts), self._continued, self._unclosed
        )
        fragments_df = self._lines.mapInArrow(
            lambda batches: assemble(batches), from_arrow_schema(_FRAGMENT_SCHEMA)
        )
        fragments_df = fragments_df.withColumn("record", col("record").cast("string"))
        records_df = fragments_df.where(isnull("begun_at"))
        if self._continued:
            sorted_fragments = sort_array(collect_list(struct("start", "record")))
            merged_df = (
                fragments_df.where(isnotnull("begun_at"))
                .groupBy("file", "layout", "begun_at", "closed")
                .agg(array_join(sorted_fragments["record"], "\n").alias("record"))
            )
            records_df = records_df.unionByName(merged_df, allowMissingColumns=True)
        text = col("record")
        stripped_text = when(
            text.endswith("\r"), left(text, length(text) - 1)
        ).otherwise(text)
        non_empty_df = records_df.where(
            ~text.isin([line.decode() for line in _BLANK_LINES])
        )
        return non_empty_df.select(
            "file", "layout", "closed", stripped_text.alias("record")
        )
