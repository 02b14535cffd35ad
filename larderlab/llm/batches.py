"""Arrow and NumPy helpers for processing a partition in slices of bounded size."""

import gc
import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text processed at once. Per-byte and per-word arrays are many times larger.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 64

Strings = pa.Array | pa.ChunkedArray
Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def to_byte_buffer(texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = texts.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    array = array.fill_null(b"") if array.null_count else array
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(np.asarray(counts, np.int64), include_initial=True)


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_bounds(texts: Strings, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. An oversized text gets its own slice, unsplit."""
    cum_bytes = to_byte_buffer(texts)[1] + ROW_BYTES * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_bytes, cum_bytes[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with at most ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"], max_bytes):
            yield batch[row_slice]


def with_memory_release(task: Task) -> Task:
    """Wrap a task to release unused memory on completion, as a reused worker would retain it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def with_spooled_output(task: Task) -> Task:
    """Wrap a task to spool its output to a temporary file until all input has been read.

    A worker uses one socket for input and output. Writing large results while unread input fills
    that socket can deadlock, leaving the task hanging without an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as spool_file:
            num_batches = 0
            for result in task(batches):
                with pa.ipc.new_stream(spool_file, result.schema) as stream:
                    stream.write_batch(result)
                num_batches += 1
            spool_file.seek(0)
            for _ in range(num_batches):
                yield from pa.ipc.open_stream(spool_file)

    return run


def batch_rows(
    rows: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group (row, size in bytes) pairs into record batches of about ``SLICE_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row, size in rows:
        buffer.append(row)
        buffered_bytes += size + ROW_BYTES
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
