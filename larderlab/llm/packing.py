"""Pack tokenised documents into training sequences by solving a cutting-stock problem.

Only the histogram of piece lengths is collected to the driver. The resulting plan is a list of
numbered slots, and each piece is assigned to the slot matching its rank by length.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from larderlab.llm.batches import (
    counts_to_offsets,
    from_byte_buffer,
    expand_runs,
    slice_batches,
    with_spooled_output,
    with_memory_release,
)
from larderlab.llm.byte_pairs import TextEncoder
from larderlab.llm.corpus import sanitized_text, write_scratch
from larderlab.llm.cutting_stock import solve_cutting_stock, size_classes
from larderlab.operators.ranking import number_rows
from larderlab.sources.literals import literal_table

CAPACITY = 2048
END_ID = 1

# Number of constraints in the linear programme. Lengths are rounded up to the next size class.
SIZE_CLASSES = 256

# Fraction of extra sequences allowed in order to avoid splitting documents.
SLACK = 0.01

# Bytes of text encoded per batch. Larger batches have a higher share of repeated words.
_ENCODE_BATCH_BYTES = 2 << 20

_TOKEN_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = CAPACITY,
    eos_id: int = END_ID,
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``eos_id``, and split long documents.

    Documents are split only at multiples of ``capacity``. Returns one row per piece: ``doc_id``, its
    token offset in the document as ``start``, its ``length``, the document's ``doc_tokens``, and the
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json)
            encoded = encoder.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy().view(_TOKEN_DTYPE), offsets[1:], eos_id
            )
            doc_tokens = np.diff(offsets) + 1
            doc_idx, piece_idx = expand_runs(-(-doc_tokens // capacity))
            lengths = np.minimum(doc_tokens[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": from_byte_buffer(
                        ids,
                        _TOKEN_DTYPE.itemsize * counts_to_offsets(lengths),
                        pa.binary(),
                    ),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), sanitized_text())
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(
        with_memory_release(with_spooled_output(tokenize_batches)), schema
    )


class _SlotRange(NamedTuple):
    """A range of ranks assigned, ``per_sequence`` at a time, starting at ``first_sequence``."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int

    def end_sequence(self) -> int:
        """Return the exclusive upper bound of this range's sequence ids."""
        return (
            self.first_sequence
            + (self.last_rank - self.first_rank) // self.per_sequence
            + 1
        )


def _slots(
    histogram: np.ndarray, capacity: int, n_classes: int
) -> Iterator[_SlotRange]:
    """Yield rank ranges that map to consecutive sequences, once per piece length in the range.

    Each range is one size class in one pattern, so ``capacity`` and ``n_classes`` bound their count.
    """
    lengths, counts = histogram.T
    sizes, demands = size_classes(lengths, counts, n_classes)
    cumulative_counts = np.cumsum(counts)
    next_rank = counts_to_offsets(demands).tolist()
    sequence_id = 0
    for pattern, n_sequences in solve_cutting_stock(sizes, demands, capacity):
        for size_class in np.flatnonzero(pattern):
            first_rank = next_rank[size_class] + 1
            per_sequence = int(pattern[size_class])
            next_rank[size_class] = last_rank = (
                next_rank[size_class] + per_sequence * n_sequences
            )
            first_idx, last_idx = np.searchsorted(
                cumulative_counts, [first_rank, last_rank]
            )
            for length in lengths[first_idx : last_idx + 1].tolist():
                yield _SlotRange(
                    length, first_rank, last_rank, sequence_id, per_sequence
                )
        sequence_id += n_sequences


def _split_histogram(
    histogram: np.ndarray, split_size: int, capacity: int
) -> np.ndarray:
    """Return the length histogram of the pieces that ``_split_pieces`` would produce."""
    lengths, counts = histogram.T
    step = np.where(lengths == capacity, capacity, split_size)
    split_counts = np.zeros(capacity + 1, np.int64)
    np.add.at(split_counts, step, lengths // step * counts)
    np.add.at(split_counts, lengths % step, counts)
    split_lengths = np.flatnonzero(split_counts[1:]) + 1
    return np.column_stack([split_lengths, split_counts[split_lengths]])


def _split_pieces(pieces: DataFrame, split_size: int, capacity: int) -> DataFrame:
    """Split pieces shorter than ``capacity`` at multiples of ``split_size``."""
    total_length = col("length")
    offset = col("skipped")
    step = when(total_length == capacity, capacity).otherwise(split_size)
    length = least(total_length - offset, step)
    first_byte, n_bytes = (
        (_TOKEN_DTYPE.itemsize * n_tokens).cast("int") for n_tokens in (offset, length)
    )
    ids = substring("ids", first_byte + 1, n_bytes)
    return (
        pieces.withColumn("skipped", explode(sequence(lit(0), total_length - 1, step)))
        .withColumns({"start": col("start") + offset, "length": length, "ids": ids})
        .drop("skipped")
    )


def _find_coarsest_plan(
    histogram: np.ndarray, capacity: int, slack: float
) -> tuple[int, list[_SlotRange]]:
    """Halve the split size from ``capacity`` until the plan is within ``slack``; return both."""
    min_sequences = max(1, -(-int(histogram[:, 0] @ histogram[:, 1]) // capacity))
    split_size = capacity
    while True:
        slots = list(
            _slots(
                _split_histogram(histogram, split_size, capacity),
                capacity,
                SIZE_CLASSES,
            )
        )
        n_sequences = max(
            (slot_range.end_sequence() for slot_range in slots), default=0
        )
        if split_size == 1 or n_sequences <= (1 + slack) * min_sequences + 1:
            return split_size, slots
        split_size //= 2


def _materialize_pieces(
    pieces: DataFrame, capacity: int
) -> tuple[DataFrame, np.ndarray]:
    """Materialize the pieces with unique ids, and return them with their length histogram."""
    materialized = write_scratch(
        pieces.withColumn("_piece", monotonically_increasing_id())
    )
    is_valid = isnotnull("start") & col("length").between(1, capacity)
    counts = materialized.groupBy(when(is_valid, col("length")).otherwise(0)).count()
    histogram = np.array(sorted(counts.collect()), np.int64).reshape(-1, 2)
    if 0 in histogram[:, 0]:
        raise ValueError(
            f"Every piece needs a start, and a length from 1 to {capacity}"
        )
    return materialized, histogram


def _assign_slots(slots: Iterable[_SlotRange], pieces: DataFrame) -> DataFrame:
    """Assign each materialized piece to the slot matching its rank."""
    schema = ", ".join(f"{name} long" for name in _SlotRange._fields)
    sort_keys = ["length", "doc_id", "start", "_piece"]
    sequence_id = expr("first_sequence + (rank - first_rank) div per_sequence")
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    )
    assignments = (
        number_rows(pieces.select(sort_keys), sort_keys, "rank")
        .join(broadcast(literal_table(pieces.sparkSession, slots, schema)), "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn("sequence_id", sequence_id)
        .select(
            "_piece",
            "start",
            "sequence_id",
            (end_offset - col("length")).alias("offset"),
        )
    )
    # Hash the narrow assignments and stream the wide pieces, which a sort-merge join would sort.
    unassigned = pieces.drop("sequence_id", "offset").withColumn("_start", col("start"))
    assignments = assignments.withColumnRenamed("start", "_start").hint("shuffle_hash")
    return unassigned.join(assignments, ["_piece", "_start"]).drop("_piece", "_start")


def assign_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, n_classes: int = SIZE_CLASSES
) -> DataFrame:
    """Assign each piece, unsplit, a 0-based ``sequence_id`` and a contiguous ``offset`` within it.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; other columns pass
    through. Pieces of equal length are ranked by id and start in slices of bounded size, so the
    result is independent of input partitioning and frequent lengths do not cause skew.
    """
    materialized, histogram = _materialize_pieces(pieces, capacity)
    return _assign_slots(_slots(histogram, capacity, n_classes), materialized)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = CAPACITY,
    eos_id: int = END_ID,
    slack: float = SLACK,
) -> DataFrame:
    """Pack the pieces from ``tokenize_and_split`` into sequences, as ``assign_sequences`` does.

    Every token belongs to exactly one piece. If lengths pack poorly, e.g. when all are just over
    half a sequence, documents are split at multiples of half the capacity, then a quarter and so
    on, until the plan uses at most ``(1 + slack) * minimum + 1`` sequences. With infinite slack, a
    document that fits in a sequence is never split. Each piece also has an ``ids_crc32`` checksum.

    A null or empty text encodes to just the EOS token. Every row is packed, including duplicates
    and rows with a null id, and texts are never truncated. Empty input returns no rows.
    """
    materialized, histogram = _materialize_pieces(
        tokenize_and_split(documents, tokenizer_path, capacity, eos_id), capacity
    )
    split_size, slots = _find_coarsest_plan(histogram, capacity, slack)
    return _assign_slots(
        slots,
        _split_pieces(materialized, split_size, capacity).withColumn(
            "ids_crc32", crc32("ids")
        ),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``length``, ``doc_ids``, ``offsets``, ``ids``.

    The ids are padded to ``capacity``, unless their count is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    padding = lit(np.array(pad_id, _TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        call_function(
            "rpad", ids, (_TOKEN_DTYPE.itemsize * padded_length).cast("int"), padding
        ).alias("ids"),
    )
