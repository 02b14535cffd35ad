"""Test CSV ingestion against Python's csv module, using synthetic malformed files."""

import csv
import io
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from larderlab.plans import curation, ingest
from larderlab.plans.curation_sql import CURATE_CATALOGUE
from larderlab.runtime import get_shared_dir
from larderlab.schemas import INPUT_TABLES, RELEASE_TABLES
from larderlab.sources.csv_files import (
    ERROR_COLUMN,
    export_csv,
    read_csv,
    read_csv_checked,
    read_export,
)
from larderlab.sources.folders import Folder
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable
from larderlab.streaming.final_results_sql import STREAM_PRODUCT_NUTRIENTS
from larderlab.streaming.measurements import (
    stream_csv_measurements,
    stream_product_nutrients,
)
from tests.catalogues import (
    EDGE_CASE_TEXT,
    ENERGY,
    NUTRIENTS,
    make_product,
    ten_products,
)
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    write_tables,
)

EDGE_CASE_NUMBERS = [
    *(
        "",
        "NA",
        "7",
        "+7",
        "-007",
        " 7 ",
        "7.",
        ".5",
        "7.0",
        "1e3",
        "-1.5E-2",
        "3000000000",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "1,5",
        "trace",
        "7 g",
        "NaN",
        "Infinity",
    ),
    *("1d", "0x10", "٣", " ", "7\n", "-", ".", "e5", "na"),
]


def as_csv(table, rows, **dialect):
    """Serialize rows (dicts or lists of fields) to CSV text with a header."""
    buffer = io.StringIO()
    columns = INPUT_TABLES[table].names
    fields = (
        [row.get(name) for name in columns] if isinstance(row, dict) else row
        for row in rows
    )
    records = (["NA" if field is None else field for field in row] for row in fields)
    csv.writer(buffer, **dialect).writerows([columns, *records])
    return buffer.getvalue()


def make_file_rows(files):
    return [
        dict(file_id=i, table_name=name, content=text)
        for i, (name, text) in enumerate(files)
    ]


def malformed_files():
    products = [
        make_product(i, text, brand_owner=text, short_description=text)
        for i, text in enumerate([*EDGE_CASE_TEXT, 'long, "list" ' * 20_000])
    ]
    measurements = [
        row
        for number in EDGE_CASE_NUMBERS
        for row in (
            [number, 1, 1, 2.5],
            [1, 1, 1, number],
            [1, 1, 1, 2.5, number, "NA"],
        )
    ]
    ragged_rows = [
        [1, "short"],
        ["", "no key"],
        [*range(25)],
        [""],
        [2, "", ","],
        [3, "x", ""],
    ]
    return [
        ("branded_food", as_csv("branded_food", ragged_rows, quoting=1)),
        ("branded_food", as_csv("branded_food", products * 2)),
        (
            "branded_food",
            as_csv("branded_food", products, quoting=1, lineterminator="\n")[:-1],
        ),
        ("branded_food", as_csv("branded_food", ragged_rows)),
        ("food_nutrient", "\n\r\n" + as_csv("food_nutrient", measurements) + "\r\n\n"),
        ("food_nutrient", as_csv("food_nutrient", [])),
        ("food_nutrient", as_csv("food", [[1, "wrong table"]])),
        ("food_nutrient", ""),
        ("food", "Export not ready."),
        ("nutrient", as_csv("nutrient", []).strip()),
        ("nutrient", as_csv("nutrient", [[1, "Energy"]]).replace("rank", "rank,extra")),
        ("measure_unit", as_csv("measure_unit", [["007", " 1.5e3 "], [2**63 - 1, 2]])),
        ("recipes", "id,name\n1,soup\n"),
    ]


def reference_split_files(data_dir):
    """Yield (file ID, table name, padded records) per file; records is None for invalid files."""
    csv.field_size_limit(10**7)
    for file in run_sql(data_dir, "FROM release_files").to_pylist():
        columns = RELEASE_TABLES.get(file["table_name"], StructType()).names
        records = [
            row for row in csv.reader(io.StringIO(file["content"], newline="")) if row
        ]
        padded = [(row + [""] * len(columns))[: len(columns)] for row in records[1:]]
        yield file["file_id"], file["table_name"], (
            padded if records[:1] == [columns] else None
        )


def typed(text, kind):
    """Parse a CSV field as the given data type, raising ValueError if it is invalid."""
    if text == "NA" or kind == "string":
        return None if text == "NA" else text
    if not text:
        return None
    if not re.fullmatch(r"[-+ .eE0-9]+", text):
        raise ValueError(text)
    if kind != "double" and int(text).bit_length() >= {"int": 32, "bigint": 64}[kind]:
        raise ValueError(text)
    return float(text) if kind == "double" else int(text)


def reference_load(data_dir):
    """Return the expected (file_id, values...) rows and the file and error counts per table."""
    loaded, counts = defaultdict(list), Counter()
    for file_id, table, records in reference_split_files(data_dir):
        counts[table, "files"] += 1
        counts[table, "bad"] += records is None
        for record in records or []:
            dtypes = [field.dataType.simpleString() for field in RELEASE_TABLES[table]]
            try:
                values = list(map(typed, record, dtypes))
            except ValueError:
                values = [None]
            counts[table, "rejected"] += values[0] is None
            loaded[table] += [] if values[0] is None else [(file_id, *values)]
    return loaded, counts


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    tables = {"release_files": make_file_rows(malformed_files())}
    return write_tables(tmp_path_factory.mktemp("damaged"), tables)


@pytest.fixture(params=["medium_dir", "damaged_dir"])
def release_dir(request):
    return request.getfixturevalue(request.param)


def test_load_release_stores_all_valid_records(spark, release_dir, tmp_path):
    report = ingest.load_release(spark, release_dir, str(tmp_path)).collect()
    loaded, counts = reference_load(release_dir)
    expected = []
    for table in {table for table, _ in counts}:
        fields = [value for row in loaded[table] for value in row[1:]]
        text = "".join(value for value in fields if isinstance(value, str))
        files, bad, rejected = (
            counts[table, metric] for metric in ("files", "bad", "rejected")
        )
        totals = fields.count(None), fields.count(""), len(text)
        expected.append((table, files, bad, len(loaded[table]), rejected, *totals))
    assert_same_rows(report, expected)
    for table in RELEASE_TABLES:
        stored_df = StoredTable(spark, f"{tmp_path}/{table}").read()
        assert_same_rows(stored_df.collect(), [row[1:] for row in loaded[table]])


def test_load_release_leaves_no_staging_files_and_preserves_schemas(
    spark, damaged_dir, tmp_path
):
    scratch_dir = Folder(spark, get_shared_dir(spark))
    before = set(scratch_dir.names())
    ingest.load_release(spark, damaged_dir, str(tmp_path))
    assert set(scratch_dir.names()) <= before and not list(
        tmp_path.glob("_loading/**/*.parquet")
    )
    for table, schema in RELEASE_TABLES.items():
        assert StoredTable(spark, f"{tmp_path}/{table}").read().schema == schema


def test_rerun_overwrites_tables_and_quarantine(spark, damaged_dir, tmp_path):
    first, rerun = (
        ingest.load_release(spark, damaged_dir, str(tmp_path)).collect() for _ in "12"
    )
    assert_same_rows(rerun, first)
    quarantined = StoredTable(spark, f"{tmp_path}/quarantine").read().collect()
    assert len(quarantined) == sum(row.bad_files + row.rejected for row in first)
    assert {
        ("bad_header", "Export not ready."),
        ("unknown_table", "id,name\n1,soup\n"),
        ("missing_key", ",no key"),
        ("unreadable_amount", '1,1,1,"1,5"'),
    } <= {(row.problem, row.record) for row in quarantined}


def test_read_product_csv_preserves_text(spark, release_dir):
    loaded, _ = reference_load(release_dir)
    assert_same_rows(
        ingest.read_product_csv(spark, release_dir).collect(), loaded["branded_food"]
    )


def test_inferred_types_fit_all_values(spark, release_dir):
    def can_parse_all(dtype, values):
        try:
            return all(typed(value, dtype) is not None for value in values)
        except ValueError:
            return False

    tables = defaultdict(list)
    for _, table, records in reference_split_files(release_dir):
        if records is not None:
            tables[table] += records
    expected = []
    for table, records in tables.items():
        for index, name in enumerate(RELEASE_TABLES[table].names):
            values = [
                record[index] for record in records if record[index] not in ("", "NA")
            ]
            dtype = next(
                t for t in ("bigint", "double", "string") if can_parse_all(t, values)
            )
            expected.append(
                (table, name, index + 1, dtype if values else "empty", len(values))
            )
    assert_same_rows(ingest.infer_csv_schema(spark, release_dir).collect(), expected)


def test_streamed_files_are_loaded_exactly_once_across_restarts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {})
    output_dir = str(tmp_path / "out")
    files = make_file_rows(malformed_files() * 2)
    for batch in (files[:5], files[5:], []):
        add_file(data_dir, "release_files", batch)
        actual = stream_csv_measurements(spark, data_dir, output_dir).collect()
        loaded, counts = reference_load(data_dir)
        assert_same_rows(
            actual, [(*row[:5], row[6] or 0) for row in loaded["food_nutrient"]]
        )
    output_df = spark.read.parquet(f"{output_dir}/csv_measurements")
    error_count = counts["food_nutrient", "bad"] + counts["food_nutrient", "rejected"]
    assert output_df.filter("outcome = 'quarantined'").count() == error_count


def write_csv_release(data_dir, tables):
    """Write a data directory with release tables stored only as CSV, up to three rows per file."""
    files = [
        (name, as_csv(name, rows[start : start + 3]))
        for name, rows in tables.items()
        if name in RELEASE_TABLES
        for start in range(0, len(rows), 3)
    ]
    input_tables = {
        "release_files": make_file_rows(files),
        "category_map": tables["category_map"],
    }
    return write_tables(data_dir, input_tables)


def test_curation_from_csv_matches_curation_from_typed_tables(spark, ten_dir, tmp_path):
    curated_df = ingest.curate_from_csv(
        spark, write_csv_release(tmp_path, ten_products())
    )
    assert_matches_sql(curated_df, ten_dir, CURATE_CATALOGUE)


def test_duplicate_join_keys_fan_out_and_shift_median(spark, tmp_path):
    tables = ten_products()
    tables["branded_food"] += tables["branded_food"][-1:]
    tables["food"] += tables["food"][-1:]
    tables["nutrient"] = NUTRIENTS * 2
    tables["food_nutrient"] += [
        {"id": 1, "fdc_id": None, "nutrient_id": ENERGY, "amount": 1}
    ]
    curated = ingest.curate_from_csv(
        spark, write_csv_release(tmp_path, tables)
    ).collect()
    # Product 10 fans out to four rows, which raises the median from 390 to its value of 500.
    expected = [(1, "LOW"), (2, "LOW"), (3, "LOW"), (7, "HIGH"), *[(10, "LOW")] * 4]
    assert sorted((row.fdc_id, row.calories_category) for row in curated) == expected


def test_load_csv_folder_output_is_valid_job_input(spark, ten_dir, tmp_path):
    tables = ten_products() | {"measure_unit": [{"id": 1, "name": "cup"}]}
    tables["food_nutrient"] += [[99, 1, ENERGY, "trace"]]
    for name, rows in tables.items():
        (tmp_path / f"{name}.csv").write_bytes(as_csv(name, rows).encode())
    loaded_dir = str(tmp_path / "loaded")
    report = ingest.load_csv_folder(spark, str(tmp_path), loaded_dir).collect()
    rejected = {row.table_name: row.rejected for row in report if row.rejected}
    assert rejected == {"food_nutrient": 1, "nutrient": 1}
    bad_amount, bad_number = sorted(
        StoredTable(spark, f"{loaded_dir}/quarantine").read().collect()
    )
    assert (
        bad_amount.file.endswith("food_nutrient.csv") and "trace" in bad_amount.record
    )
    assert (
        bad_number.problem == "unreadable_nutrient_nbr" and "nan" in bad_number.record
    )
    assert all(
        row.loaded + row.rejected == len(tables[row.table_name]) for row in report
    )
    assert_matches_sql(
        curation.curate_catalogue(spark, loaded_dir), ten_dir, CURATE_CATALOGUE
    )
    streamed_df = stream_product_nutrients(spark, loaded_dir)
    assert_matches_sql(streamed_df, ten_dir, STREAM_PRODUCT_NUTRIENTS)


def test_read_csv_infers_types_and_distinguishes_empty_from_null(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text(
        'id,size,note\n1,2,""\n2,,\n3,NA,NA\n4,1.5,"a ""b"", c"\n5,3,"two\nlines\\"\n'
    )
    df = read_csv(spark, str(path))
    assert df.dtypes == [("id", "bigint"), ("size", "double"), ("note", "string")]
    notes = ["", "", None, 'a "b", c', "two\nlines\\"]
    assert_same_rows(df.collect(), zip(range(1, 6), [2.0, None, None, 1.5, 3.0], notes))
    (tmp_path / "other.csv").write_text("another,header\n")
    with pytest.raises(PySparkException, match="bad_header"):
        read_csv(spark, str(tmp_path)).collect()


def test_load_csv_inferred_stores_tables_and_quarantines_invalid_files(spark, tmp_path):
    files = {
        "measure_unit.csv/1": as_csv("measure_unit", [("007", "007"), ("", "")]),
        "measure_unit.csv/2": as_csv(
            "measure_unit", [(" 2.5 ", "é\r\n"), ("NA", "NA")]
        ),
        "measure_unit.csv/3": '<html>\n<p class="error>Not found\n',
        "nutrient.csv/1": as_csv("nutrient", [(1, "", "NA")]),
        "food.csv/1": "name,id\ncup,1\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    for _ in range(2):
        actual = ingest.load_csv_inferred(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    empty_columns = enumerate(INPUT_TABLES["nutrient"].names[1:], start=2)
    expected = [
        ("measure_unit", "id", 1, "double", 4, 2, 0, 2.5, 7.0),
        ("measure_unit", "name", 2, "string", 4, 1, 6, None, None),
        ("nutrient", "id", 1, "bigint", 1, 0, 0, 1.0, 1.0),
        *(
            ("nutrient", name, pos, "empty", 1, 1, 0, None, None)
            for pos, name in empty_columns
        ),
    ]
    assert_same_rows(actual, expected)
    units = StoredTable(spark, f"{tmp_path}/out/measure_unit").read().collect()
    assert_same_rows(units, [(7.0, "007"), (None, ""), (2.5, "é\r\n"), (None, None)])
    quarantined = StoredTable(spark, f"{tmp_path}/out/quarantine").read().collect()
    assert Counter(row.table_name for row in quarantined) == {
        "measure_unit": 2,
        "food": 2,
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_csv_checked_preserves_edge_case_text(spark, tmp_path, line_end, quoting):
    path = tmp_path / "units.csv"
    rows = list(enumerate(EDGE_CASE_TEXT))
    content = as_csv("measure_unit", rows, lineterminator=line_end, quoting=quoting)
    path.write_bytes(content.encode())
    df = read_csv_checked(spark, str(path), INPUT_TABLES["measure_unit"]).select(
        "id", "name"
    )
    assert sorted(df.collect()) == [
        (i, None if text == "NA" else text) for i, text in rows
    ]


@pytest.fixture(params=[61, 10**6])
def split_bytes(spark, request):
    """Set the input split size in bytes and limit Arrow batches to a few lines."""
    settings = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name in settings:
        spark.conf.unset(name)


def test_read_across_input_splits_matches_python_csv_reader(
    spark, tmp_path, split_bytes
):
    rng = random.Random(2)
    tokens = ['"', '""', ",", "\n", "\r\n", "\n\n", "7,x", "é"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(80)]
    quoted = [
        f'"{text.replace(tokens[0], tokens[1])}"' for text in [*texts, "1,a\n" * 60]
    ]
    fields = rng.sample([*quoted, '5" disc', "plain", ""], len(quoted) + 3)
    lines = (f"{i},{field}" + rng.choice(tokens[3:6]) for i, field in enumerate(fields))
    content = "\nid,name\r\n" + "".join(lines)
    (tmp_path / "whole").write_bytes(content.encode())
    (tmp_path / "turned").write_text('note,name,id\n"a\nb",cup,-1\n')
    (tmp_path / "cut_off").write_text(
        'id,name\n-2,cup\n-3,"never closed\n' + "-4,cup\n" * 20
    )
    (tmp_path / "failed").write_text("Service unavailable\n")

    df = read_csv_checked(spark, str(tmp_path), INPUT_TABLES["measure_unit"])
    assert df.rdd.getNumPartitions() >= len(content) // split_bytes
    actual = df.collect()
    _, *records = filter(None, csv.reader(io.StringIO(content, newline="")))
    expected = [(-2, "cup"), (-1, "cup"), *((int(key), name) for key, name in records)]
    assert sorted(row[:2] for row in actual if not row[ERROR_COLUMN]) == expected
    error_counts = Counter(
        row[ERROR_COLUMN].problem for row in actual if row[ERROR_COLUMN]
    )
    assert error_counts == {"unclosed_quote": 21, "bad_header": 1}


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    schema = StructType.fromDDL("first string, amount double, last string")
    texts = [*EDGE_CASE_TEXT[1:], "\r\n", "\n", "a\0b", "\ufeffmark", ",", '","']
    rows = [(text, amount, text) for text in texts for amount in (0.1 + 0.2, -1e-300)]
    export_csv(literal_table(spark, [("old", 0.0, "old")], schema), str(tmp_path))
    export_csv(literal_table(spark, rows, schema), str(tmp_path))
    read_export(spark, str(tmp_path), schema, view="trip", cache=True)
    assert sorted(map(tuple, spark.table("trip").collect())) == sorted(rows)
    assert spark.catalog.isCached("trip")
    spark.catalog.dropTempView("trip")
