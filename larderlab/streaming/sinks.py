"""Streaming sinks that process all available input and then stop."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable


def _run_available_now(writer: DataStreamWriter, base_dir: str, name: str) -> None:
    checkpoint_dir = f"{base_dir}/checkpoints/{name}"
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the whole table."""
    path = f"{base_dir}/{name}"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_available_now(writer, base_dir, name)
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def apply_batches(
    stream: DataFrame,
    base_dir: str,
    name: str,
    mode: str,
    batch_fn: Callable[[DataFrame], object],
) -> None:
    """Call ``batch_fn`` on each micro-batch. It must be idempotent, as batches can be replayed."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda df, _: batch_fn(df)
    )
    _run_available_now(writer, base_dir, name)


def write_batches(
    stream: DataFrame,
    base_dir: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Transform each micro-batch, write it to a table exactly once, and return the table.

    Rows are appended by default. If ``merge`` is given, it is applied to the union of existing and
    new rows, and the result overwrites the table. Each batch is one commit, so the table version
    identifies batches replayed after a restart.
    """
    table = StoredTable(stream.sparkSession, f"{base_dir}/{name}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() > batch_id:
            return
        if merge and table.exists():
            table.replace(merge(table.read().unionByName(transform(batch_df))))
        else:
            table.append(transform(batch_df))

    _run_available_now(stream.writeStream.foreachBatch(write_batch), base_dir, name)
    if table.exists():
        return table.read()
    return transform(literal_table(stream.sparkSession, [], stream.schema))
