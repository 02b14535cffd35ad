"""Versioned output tables with atomic commits.

Each write goes to a new numbered directory under the table path and is committed by adding a marker
file once it completes, so readers never see a partial write. Nothing is deleted: directories older
than the latest ``full`` snapshot are no longer read and can be left to the storage retention
policy. Each table supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from larderlab.operators.joins import KeySet
from larderlab.sources.folders import Folder
from larderlab.sources.literals import literal_table

# Number of change sets that triggers compaction into a new full snapshot.
MOST_CHANGE_SETS = 32

_FULL = "full"
_ADDED = "added"
_CHANGED = "changed"
_VERSION, _DELETED = "_version", "_deleted"
_MARKER, _DECLARED = "_COMMITTED", "_SCHEMA"

# Primary key: a single column, or a list of columns for a composite key.
Key = str | list[str] | None

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    version: int
    kind: str
    tag: str
    folder: str


class StoredTable:
    """A Parquet table that supports overwrite, append and, if it has a ``key``, upsert."""

    def __init__(self, spark: SparkSession, path: str, key: Key = None):
        self.spark = spark
        self.path = path
        self.key = key
        self._schema: StructType | None = None
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return max((commit.version for commit in self._commits()), default=0)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def has_tag(self, tag: str) -> bool:
        """Return whether the current contents were committed with this tag."""
        return any(commit.tag == tag for commit in self._commits())

    def folder(self) -> str:
        """Return the directory of the latest full snapshot, which any tool can read directly."""
        return self._existing_commits()[0].folder

    def additions(self) -> list[str]:
        """Return the directory names of the latest snapshot and later appends, oldest first."""
        commits = self._existing_commits()
        if any(commit.kind == _CHANGED for commit in commits):
            raise ValueError(f"{self.path} has rows that were changed by key")
        return [commit.folder.rpartition("/")[2] for commit in commits]

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._rows_in(lambda commit_dir: [commit_dir])

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there are no commits."""
        return self.read() if self.exists() else literal_table(self.spark, [], schema)

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self.replace_with(self._writer(rows), tag)
        self._schema = rows.schema
        return self.read()

    def replace_with(self, write_fn: Callable[[str], None], tag: str = "") -> str:
        """Overwrite the table using a callback that writes any format to the given directory."""
        return self._commit(_FULL, write_fn, tag)

    def adopt(self, staging: Folder, partition: str, schema: StructType) -> DataFrame:
        """Overwrite the table by moving a staged partition into place, read with ``schema``."""
        if not staging.has(partition):
            return self.replace(literal_table(self.spark, [], schema))
        staging.mark(f"{partition}/{_DECLARED}", schema.json())
        self.replace_with(lambda commit_dir: staging.move(partition, commit_dir))
        self._schema = schema
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append rows to a table that has no key."""
        if self.key:
            raise ValueError("A table with a key takes new rows through upsert")
        self._commit(_ADDED if self.exists() else _FULL, self._writer(rows))
        self._schema = rows.schema

    def upsert(self, rows: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Upsert ``rows`` and delete ``deleted_keys``, writing only these changes."""
        if not self.key:
            raise ValueError("Only a table with a key can be updated")
        if not self.exists():
            self.replace(rows)
            return
        changes = rows.withColumn(_DELETED, lit(False))
        if deleted_keys is not None:
            common_columns = [
                name for name in deleted_keys.columns if name in rows.columns
            ]
            tombstones = deleted_keys.select(*common_columns, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(
            _CHANGED, self._writer(changes.withColumn(_VERSION, lit(self.version())))
        )
        if len(self._commits()) > MOST_CHANGE_SETS:
            self.replace(self.read())

    def _writer(self, rows: DataFrame) -> Callable[[str], None]:
        return rows.write.parquet

    def _rows_in(self, get_paths: Callable[[str], list[str]]) -> DataFrame:
        """Read the paths ``get_paths`` selects in each commit directory, merging changes by key."""
        commits = self._existing_commits()
        known_schema = self._schema
        snapshot_dir = Folder(self.spark, commits[0].folder)
        if not known_schema and snapshot_dir.has(_DECLARED):
            known_schema = StructType.fromJson(json.loads(snapshot_dir.note(_DECLARED)))
        reader = (
            self.spark.read.schema(known_schema) if known_schema else self.spark.read
        )
        base_paths = (
            path for c in commits if c.kind != _CHANGED for path in get_paths(c.folder)
        )
        base_df = reader.parquet(*base_paths)
        change_paths = [
            path for c in commits if c.kind == _CHANGED for path in get_paths(c.folder)
        ]
        if not change_paths:
            return base_df
        if not self.key:
            raise ValueError(f"{self.path} is updated by key; name the key to read it")
        schema = (
            StructType(list(base_df.schema))
            .add(_DELETED, "boolean")
            .add(_VERSION, "integer")
        )
        changes = self.spark.read.schema(schema).parquet(*change_paths)
        unchanged = KeySet(changes.select(self.key), changes.count()).without(base_df)
        if len(change_paths) > 1:
            latest = max_by(struct(*changes.columns), _VERSION).alias("latest")
            changes = changes.groupBy(self.key).agg(latest).select("latest.*")
        return unchanged.unionByName(
            changes.filter(~col(_DELETED)).select(*base_df.columns)
        )

    def _commit(self, kind: str, write_fn: Callable[[str], None], tag: str = "") -> str:
        # The random suffix prevents a retry from reusing an interrupted attempt's directory.
        name = f"{self.version() + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        name = f"{name}-{tag}" if tag else name
        write_fn(commit_dir := f"{self.path}/{name}")
        self._folder.mark(f"{name}/{_MARKER}")
        _log.info("Stored %s", commit_dir)
        return commit_dir

    def _existing_commits(self) -> list[_Commit]:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"No finished write under {self.path}")
        return commits

    def _commits(self) -> list[_Commit]:
        """Return the latest full snapshot commit and all later commits, oldest first."""
        commits = []
        for name in reversed(self._folder.names()):
            match = re.fullmatch(r"(\d+)-([a-z]+)-\w+-?(.*)", name)
            if match and self._folder.has(f"{name}/{_MARKER}"):
                commits.append(
                    _Commit(int(match[1]), match[2], match[3], f"{self.path}/{name}")
                )
                if match[2] == _FULL:
                    break
        return commits[::-1]


def overwrite_table(rows: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Overwrite table ``name`` under ``base_dir`` with ``rows`` and return the stored result."""
    return StoredTable(rows.sparkSession, f"{base_dir}/{name}").replace(rows)
