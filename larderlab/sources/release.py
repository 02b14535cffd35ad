"""Parse a release delivered as a table of CSV files (``file_id``, ``table_name``, ``content``).

Only built-in row-level expressions are used, so the same code works for batch and streaming, and
any number of tables can be parsed in a single scan.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from larderlab.functions import csv_text
from larderlab.functions.labels import recode
from larderlab.schemas import RELEASE_TABLES

BAD_HEADER = "bad_header"
UNKNOWN_TABLE = "unknown_table"

# Columns retained for rejected records. An invalid file is quarantined whole, as record 0.
QUARANTINE_COLUMNS = ("table_name", "file_id", "record_no", "problem", "record")


def split_files(files_df: DataFrame, tables: Collection[str]) -> DataFrame:
    """Explode files into one row per record, with its ``record_no`` and string ``fields``.

    Each file also yields a row 0 that has no fields and holds any file-level ``problem``. File
    sizes are heavily skewed, so records are repartitioned before their fields are parsed.
    """
    content = col("content")
    table_name = col("table_name")
    header_checks = {
        name: csv_text.has_header(content, RELEASE_TABLES[name].names)
        for name in tables
    }
    file_error = when(~table_name.isin(*tables), UNKNOWN_TABLE).when(
        ~recode(table_name, header_checks), BAD_HEADER
    )
    records = when(isnull("problem"), csv_text.split_records(content))
    numbered_records = posexplode(records.otherwise(array(content))).alias(
        "record_no", "record"
    )
    fields = when(col("record_no") > 0, csv_text.split_fields(col("record")))
    return (
        files_df.withColumn("problem", file_error)
        .select("table_name", "file_id", "problem", numbered_records)
        .repartition("file_id", "record_no")
        .withColumn("fields", fields)
    )


def parse_files(files_df: DataFrame, tables: Collection[str]) -> DataFrame:
    """Parse each record into a typed struct column named after its table.

    Returns one row per record and one per invalid file. ``problem`` is null for valid rows;
    invalid rows retain their raw ``record``.
    """
    fields = col("fields")
    typed_records = {
        name: csv_text.cast_record(fields, RELEASE_TABLES[name]) for name in tables
    }
    rejection_reasons = {
        name: csv_text.get_rejection_reason(fields, col(name), RELEASE_TABLES[name])
        for name in tables
    }
    return (
        split_files(files_df, tables)
        .filter((col("record_no") > 0) | isnotnull("problem"))
        .withColumns(
            {
                name: when(col("table_name") == name, typed_records[name])
                for name in tables
            }
        )
        .withColumn(
            "problem", coalesce("problem", recode(col("table_name"), rejection_reasons))
        )
        .withColumn("record", when(isnotnull("problem"), col("record")))
        .drop("fields")
    )


def flatten(parsed_df: DataFrame) -> DataFrame:
    """Flatten all table structs into one column per field name, null where a table lacks it."""
    paths_by_field: dict[str, list[str]] = {}
    for table, schema in RELEASE_TABLES.items():
        for name in schema.names:
            paths_by_field.setdefault(name, []).append(f"{table}.{name}")
    fields = (coalesce(*paths).alias(name) for name, paths in paths_by_field.items())
    return parsed_df.select(*QUARANTINE_COLUMNS, *fields)


def parse_table(files_df: DataFrame, table: str) -> DataFrame:
    """Run ``parse_files`` on the files of one table, ignoring all others."""
    return parse_files(files_df.filter(col("table_name") == table), [table])
