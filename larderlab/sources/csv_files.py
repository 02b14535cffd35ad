"""Read CSV files with headers without dropping records, and export with Spark's CSV writer."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from larderlab.functions.csv_text import (
    get_field_text,
    get_rejection_reason,
    split_fields,
    cast_record,
)
from larderlab.functions.numbers import nested_literal
from larderlab.operators.cleaning import fill_missing
from larderlab.operators.inference import infer_columns, build_schema
from larderlab.sources.csv_splits import CsvFiles
from larderlab.sources.release import BAD_HEADER
from larderlab.sources.store import StoredTable

# Column holding the error details for a rejected record.
ERROR_COLUMN = "_fault"

UNCLOSED_QUOTE = "unclosed_quote"

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_fields(files: CsvFiles, columns: Sequence[str], exact: bool) -> DataFrame:
    """Parse ``columns`` from each record into string ``fields``, or set ``problem`` on failure.

    If ``exact`` is set, the header must equal ``columns``. Otherwise it must contain them, in any
    order, and may have extra columns.
    """
    indices_by_file = {
        file: tuple(map(header.index, columns))
        for file, header in files.headers.items()
        if (header == tuple(columns) if exact else set(columns) <= set(header))
    }
    layouts = sorted(set(indices_by_file.values()))
    records_df = files.records(
        {file: layouts.index(indices) for file, indices in indices_by_file.items()}
    )
    fields = split_fields(col("record"))
    if any(layout != tuple(range(len(columns))) for layout in layouts):
        field_indices = nested_literal(layouts, "array<array<int>>")[col("layout")]

        def reorder_fields(raw_fields: Column) -> Column:
            return transform(
                field_indices, lambda index: get_field_text(raw_fields, index)
            )

        # Bind the array to a lambda variable so the record is split once, not once per field.
        fields = transform(array(fields), reorder_fields)[0]
    error = when(isnull("layout"), BAD_HEADER).when(~col("closed"), UNCLOSED_QUOTE)
    return records_df.withColumns(
        {"problem": error, "fields": when(error.isNull(), fields)}
    )


def _cast_records(
    records_df: DataFrame, schema: StructType, error: Column
) -> DataFrame:
    error_details = when(isnotnull("problem"), struct("file", "problem", "record"))
    return (
        records_df.withColumn("row", cast_record(col("fields"), schema))
        .withColumn("problem", coalesce("problem", error))
        .select("row.*", error_details.alias(ERROR_COLUMN))
    )


def read_csv_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read and validate records against ``schema``, matching columns by name in each file's header.

    Invalid rows have an ``ERROR_COLUMN`` struct of ``file``, ``problem`` and ``record``. If a file
    is missing a declared column, all of its records are invalid.
    """
    records_df = _read_fields(CsvFiles(spark, path), schema.names, exact=False)
    return _cast_records(
        records_df, schema, get_rejection_reason(col("fields"), col("row"), schema)
    )


def read_csv_inferred(
    files: CsvFiles, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Infer column types from all values and return the typed records and the inferred types.

    Records from files whose header is not exactly ``columns`` are excluded from inference and have
    ``ERROR_COLUMN`` set. ``NA`` is read as null, as are blanks unless the column has other text.
    """
    records_df = _read_fields(files, columns, exact=True)
    inferred_types = infer_columns(records_df, columns)
    null_string = lit(None).cast("string")
    empty_cols = {
        name: null_string for name, dtype in inferred_types.items() if dtype == "empty"
    }
    return (
        _cast_records(
            records_df, build_schema(inferred_types), null_string
        ).withColumns(empty_cols),
        inferred_types,
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header, inferring types. Any invalid record fails the job."""
    files = CsvFiles(spark, path)
    if not files.headers:
        raise ValueError(f"No file at {path} has a header")
    df, _ = read_csv_inferred(
        files, Counter(files.headers.values()).most_common(1)[0][0]
    )
    return df.filter(
        assert_true(isnull(ERROR_COLUMN), to_json(ERROR_COLUMN)).isNull()
    ).drop(ERROR_COLUMN)


def export_csv(df: DataFrame, path: str, tag: str = "") -> str:
    """Overwrite the export at ``path`` with ``df`` and return the directory of its CSV files."""
    writer = df.write.options(**CSV_OPTIONS, quoteAll=True, lineSep="\n")
    return StoredTable(df.sparkSession, path).replace_with(writer.csv, tag)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    view: str | None = None,
    cache: bool = False,
) -> DataFrame:
    """Read an export with ``schema``, optionally caching it and registering a temporary view.

    Strings round-trip unchanged, including ``NA``, except that nulls become empty strings.
    """
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    df = fill_missing(reader.csv(StoredTable(spark, path).folder()), text=string_cols)
    if view:
        df.createOrReplaceTempView(view)
    return df.cache() if cache else df
