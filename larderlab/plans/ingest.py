"""Jobs that ingest a release from raw CSV and quarantine records that fail to parse."""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType

from larderlab.functions.csv_text import get_field_text
from larderlab.functions.labels import recode
from larderlab.functions.numbers import sum_columns
from larderlab.operators.inference import infer_types
from larderlab.operators.joins import (
    join_many_to_many,
    join_skewed,
    union_all,
    union_tagged,
)
from larderlab.operators.statistics import count_by
from larderlab.plans import catalogue
from larderlab.runtime import (
    materialize,
    materialize_partitioned,
    resolve_output_dir,
    run_concurrently,
)
from larderlab.schemas import INPUT_TABLES, RELEASE_TABLES
from larderlab.sources import release
from larderlab.sources.csv_files import (
    ERROR_COLUMN,
    read_csv_checked,
    read_csv_inferred,
)
from larderlab.sources.csv_splits import CsvFiles
from larderlab.sources.folders import Folder
from larderlab.sources.inputs import Inputs
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable, overwrite_table

QUARANTINE = "quarantine"
FOLDER_TABLES = (*RELEASE_TABLES, "category_map")

_FAULT_COLUMNS = "table_name string, file string, problem string, record string"
_PROFILE_COLUMNS = """
    table_name string, column_name string, column_position int, inferred_type string,
    row_count long, null_count long, text_chars long, lowest double, highest double
"""


def _with_destination(parsed: DataFrame) -> DataFrame:
    destination = when(isnull("problem"), col("table_name")).otherwise(QUARANTINE)
    return parsed.withColumn("destination", destination)


def _new_staging_path(folder: str) -> str:
    """Return a unique staging path next to the tables, so staged files can be moved into them."""
    return f"{folder}/_loading/{uuid.uuid4().hex}"


def _write_release(parsed: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write a parsed release once, partitioned by destination; commit each partition as a table."""
    spark = parsed.sparkSession
    staging_path = _new_staging_path(folder)
    flattened = release.flatten(parsed)
    _with_destination(flattened).write.partitionBy("destination").parquet(staging_path)
    staged_dir = Folder(spark, staging_path)
    schemas = {
        QUARANTINE: flattened.select(*release.QUARANTINE_COLUMNS).schema,
        **RELEASE_TABLES,
    }
    return {
        name: StoredTable(spark, f"{folder}/{name}").adopt(
            staged_dir, f"destination={name}", schema
        )
        for name, schema in schemas.items()
    }


def _quarantine_invalid_records(
    parsed: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Parse once and write invalid records to the quarantine table.

    Returns all rows partitioned by ``destination``, and the quarantine table.
    """
    routed = materialize_partitioned(_with_destination(parsed), "destination")
    invalid = routed.filter(col("destination") == QUARANTINE).select(
        *release.QUARANTINE_COLUMNS
    )
    return routed, overwrite_table(invalid, folder, QUARANTINE)


def _select_table_rows(
    routed: DataFrame, table_name: str, *lineage_cols: str
) -> DataFrame:
    return routed.filter(col("destination") == table_name).select(
        *lineage_cols, f"{table_name}.*"
    )


def _control_totals(df: DataFrame) -> DataFrame:
    """Return one row of control totals to verify that a load preserved blanks, nulls and text."""
    string_cols = [col(f.name) for f in df.schema if isinstance(f.dataType, StringType)]
    return df.agg(
        count("*").alias("loaded"),
        sum_columns(count_if(isnull(name)) for name in df.columns).alias("null_fields"),
        sum_columns(count_if(column == "") for column in string_cols).alias(
            "blank_fields"
        ),
        F.sum(length(concat_ws("", *string_cols))).alias("text_chars"),
    )


def load_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a release's CSV files into five typed tables and a quarantine; return load metrics."""
    files = Inputs(spark, data_dir)["release_files"]
    folder = resolve_output_dir(spark, output_dir)
    stored = _write_release(release.parse_files(files, RELEASE_TABLES), folder)
    quarantine = stored.pop(QUARANTINE)
    totals = union_tagged(
        {name: _control_totals(stored[name]) for name in stored}, "table_name"
    )
    is_file_error = col("record_no") == 0
    error_counts = quarantine.groupBy("table_name").agg(
        count_if(is_file_error).alias("bad_files"),
        count_if(~is_file_error).alias("rejected"),
    )
    count_cols = ("files", "bad_files", "loaded", "rejected")
    return (
        count_by(files, ["table_name"], "files")
        .join(error_counts, "table_name", "left")
        .join(totals, "table_name", "left")
        .fillna(0)
        .select("table_name", *count_cols, "null_fields", "blank_fields", "text_chars")
    )


def _write_tables_and_quarantine(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    usable: Collection[str],
    folder: str,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the valid rows of the ``usable`` tables and quarantine invalid rows from all tables.

    Each table is parsed and staged once, partitioned by validity, and its valid partition is then
    committed. Nothing is committed until all tables are staged, so a failed read overwrites none.
    Returns the written tables and the quarantine table.
    """
    staging_path = _new_staging_path(folder)

    def stage(name: str) -> DataFrame:
        flagged = tables[name].withColumn("sound", isnull(ERROR_COLUMN))
        flagged.write.partitionBy("sound").parquet(f"{staging_path}/{name}")
        staged = spark.read.schema(flagged.schema).parquet(f"{staging_path}/{name}")
        return staged.filter(~col("sound")).select(
            lit(name).alias("table_name"), f"{ERROR_COLUMN}.*"
        )

    def commit(name: str) -> DataFrame:
        table = StoredTable(spark, f"{folder}/{name}")
        staged_dir = Folder(spark, f"{staging_path}/{name}")
        return table.adopt(
            staged_dir, "sound=true", tables[name].drop(ERROR_COLUMN).schema
        )

    invalid = union_all(
        [
            literal_table(spark, [], _FAULT_COLUMNS),
            *run_concurrently(spark, stage, tables),
        ]
    )
    quarantine = overwrite_table(invalid, folder, QUARANTINE)
    return {name: commit(name) for name in usable}, quarantine


def load_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a release and its category map from ``<table>.csv`` files or folders.

    Every record is either loaded or quarantined. If a file lacks the table's columns, all of its
    records are quarantined. The output folder can be used as ``data_dir`` for every other job.
    """

    def read_table(name: str) -> tuple[str, DataFrame]:
        return name, read_csv_checked(
            spark, f"{data_dir}/{name}.csv", INPUT_TABLES[name]
        )

    tables = dict(run_concurrently(spark, read_table, FOLDER_TABLES))
    stored, quarantine = _write_tables_and_quarantine(
        spark, tables, tables, resolve_output_dir(spark, output_dir)
    )
    loaded_counts = {
        name: df.agg(count("*").alias("loaded")) for name, df in stored.items()
    }
    rejected_counts = count_by(quarantine, ["table_name"], "rejected")
    return (
        union_tagged(loaded_counts, "table_name")
        .join(rejected_counts, "table_name", "left")
        .fillna(0)
    )


def _profile_columns(
    name: str, rows: DataFrame, inferred_types: Mapping[str, str]
) -> DataFrame:
    def profile_column(position: int, column: str) -> Column:
        dtype = inferred_types[column]
        numeric_value = (
            col(column) if dtype in ("bigint", "double") else lit(None)
        ).cast("double")
        return struct(
            *map(lit, (name, column, position, dtype)),
            count("*"),
            count_if(isnull(column)),
            F.sum(length(column)) if dtype == "string" else lit(0).cast("long"),
            F.min(numeric_value),
            F.max(numeric_value),
        )

    profiles = array(
        *(profile_column(*column) for column in enumerate(inferred_types, start=1))
    )
    return rows.agg(profiles.alias("profiles")).select(inline("profiles"))


def load_csv_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``<table>.csv`` files with types inferred from all values, and profile the columns.

    No record is rejected for its values. A file whose header does not exactly match the table's
    columns is quarantined, and a table with no valid files is not written.
    """
    available_tables = [
        name for name in FOLDER_TABLES if Folder(spark, data_dir).has(f"{name}.csv")
    ]
    tables, inferred_types = {}, {}

    def read_table(name: str) -> None:
        files = CsvFiles(spark, f"{data_dir}/{name}.csv")
        expected_header = tuple(INPUT_TABLES[name].names)
        tables[name], types = read_csv_inferred(files, expected_header)
        if expected_header in files.headers.values():
            inferred_types[name] = types

    run_concurrently(spark, read_table, available_tables)
    stored, _ = _write_tables_and_quarantine(
        spark, tables, sorted(inferred_types), resolve_output_dir(spark, output_dir)
    )
    empty_df = literal_table(spark, [], _PROFILE_COLUMNS)
    profiles = (
        _profile_columns(name, df, inferred_types[name]) for name, df in stored.items()
    )
    return union_all(
        [empty_df, *(profile.toDF(*empty_df.columns) for profile in profiles)]
    )


def read_product_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read a release's product files into typed rows, and quarantine invalid records."""
    parsed = release.parse_table(
        Inputs(spark, data_dir)["release_files"], "branded_food"
    )
    routed, _ = _quarantine_invalid_records(
        parsed, resolve_output_dir(spark, output_dir)
    )
    return _select_table_rows(routed, "branded_food", "file_id")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column of a release's CSV files from all of its values."""
    records = release.split_files(
        Inputs(spark, data_dir)["release_files"], RELEASE_TABLES
    )
    headers = {table: lit(schema.names) for table, schema in RELEASE_TABLES.items()}
    header = recode(col("table_name"), headers)
    field_index = col("place")
    values = (
        records.filter(isnull("problem"))
        .select(
            "table_name", "fields", posexplode(header).alias("place", "column_name")
        )
        .withColumns(
            {
                "column_position": field_index + 1,
                "text": get_field_text(col("fields"), field_index),
            }
        )
    )
    return infer_types(
        values, ["table_name", "column_name", "column_position"], col("text")
    )


def curate_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate a release directly from its CSV files, and write the catalogue and quarantine tables.

    Raw files can contain duplicate keys. Each product-description match then produces its own row
    and counts towards the median. The joins split hot keys to mitigate skew.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    parsed = release.parse_files(inputs["release_files"], RELEASE_TABLES)
    routed, _ = _quarantine_invalid_records(parsed, folder)
    lineage_cols = ("file_id", "record_no")
    descriptions = catalogue.select_descriptions(
        _select_table_rows(routed, "food", *lineage_cols), *lineage_cols
    )
    products = _select_table_rows(routed, "branded_food", *lineage_cols)
    means = catalogue.food_means(
        _select_table_rows(routed, "food_nutrient"),
        _select_table_rows(routed, "nutrient"),
    )
    measured = join_skewed(products, materialize(means), ["fdc_id"], lineage_cols)
    classified = catalogue.with_median_calorie_class(
        join_many_to_many(measured, descriptions, "fdc_id", "left", lineage_cols)
    )
    curated = catalogue.select_catalogue_columns(classified, inputs["category_map"])
    return overwrite_table(curated, folder, "catalogue")
