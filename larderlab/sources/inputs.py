"""Batch and streaming access to the input tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from larderlab.schemas import INPUT_TABLES
from larderlab.sources.folders import Folder
from larderlab.sources.store import StoredTable


class Inputs:
    """Input tables looked up by name. DataFrames passed as keywords override stored tables.

    Each table is either the file or directory ``<name>.parquet``, or a table written to ``<name>``
    by an ingestion job, including later appends and updates. Tables are opened lazily, so a job
    needs only those it uses. A missing table or column raises an error.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._given = overrides
        self._checked: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        self.check_columns([name])
        schema = INPUT_TABLES[name]
        table = self._stored(name)
        if table.exists():
            return table.read().select(*(col(f.name).cast(f.dataType) for f in schema))
        return self.spark.read.schema(schema).parquet(f"{table.path}.parquet")

    def stream(
        self, name: str, output_dir: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream for a job that checkpoints under ``output_dir``.

        A stored table must be append-only to be streamed. If it was overwritten since the job first
        ran, resuming would double-count its rows, so ``ValueError`` is raised.
        """
        self.check_columns([name])
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        table = self._stored(name)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if not table.exists():
            # File streams require a directory or a glob; the glob also matches a single file.
            return reader.parquet(f"{self._data_dir}/{{{name}}}.parquet")
        writes = table.additions()
        marker_dir = Folder(self.spark, f"{output_dir}/checkpoints/of_{name}")
        if marker_dir.names() not in ([], writes[:1]):
            raise ValueError(
                f"{table.path} was replaced; stream it into a new output folder"
            )
        marker_dir.mark(writes[0])
        return reader.parquet(f"{table.path}/{{{','.join(writes)}}}")

    def check_columns(self, table_names: Iterable[str]) -> None:
        """Raise if a table is missing a declared column, which Spark would read as all nulls."""
        unchecked = [
            name
            for name in table_names
            if name not in self._checked | self._given.keys()
        ]
        if missing_cols := [
            f"{name}.{column}" for name in unchecked for column in self._absent(name)
        ]:
            raise ValueError(
                f"The input lacks these columns: {', '.join(missing_cols)}"
            )
        self._checked.update(unchecked)

    def fingerprint(self, table_names: Iterable[str]) -> str:
        """Hash the tables' file metadata to detect changes without reading file contents."""
        paths = [path for name in table_names for path in self[name].inputFiles()]
        files_df = self.spark.read.format("binaryFile").load(paths)
        (combined_hash,) = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{(combined_hash or 0) % 2**64:016x}"

    def _stored(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self._data_dir}/{name}", key=INPUT_TABLES[name].names[0]
        )

    def _absent(self, name: str) -> list[str]:
        schema = INPUT_TABLES[name]
        table = self._stored(name)
        if table.exists():
            actual_cols = table.read().columns
        elif (
            self.spark.read.schema(schema).parquet(f"{table.path}.parquet").inputFiles()
        ):
            actual_cols = self.spark.read.parquet(f"{table.path}.parquet").columns
        else:
            return []
        return [
            column
            for column in schema.names
            if column not in map(str.lower, actual_cols)
        ]
