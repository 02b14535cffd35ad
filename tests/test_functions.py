"""Edge-case tests for column expressions."""

import csv
import io
import random

from pyspark.sql.functions import col, lit, transform

from larderlab.functions.csv_text import split_fields, split_records
from larderlab.functions.labels import recode, threshold_label
from larderlab.functions.numbers import (
    nested_literal,
    floor_to_multiple,
    clamp_to_max_part,
    strict_mean,
)
from larderlab.functions.text import format_percent_label, strip_markers
from larderlab.nutrition import FOOD_GROUPS, INGREDIENT_MARKERS
from larderlab.sources.literals import literal_table
from tests.catalogues import INFINITY, NAN
from tests.support import get_physical_plan


def assert_expression_cases(spark, schema, expression, cases):
    """Assert that the expression maps each input in `cases` to its expected value."""
    rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
    result = literal_table(spark, rows, schema).select(expression).collect()
    assert dict(zip(cases, (row[0] for row in result), strict=True)) == cases


def test_markers_are_stripped_sequentially_ignoring_case_and_position(spark):
    cases = {
        "Ingredients: oats": "oats",
        "made from: milk": "milk",
        "CAKE. ICING INGREDIENT: SUGAR": "CAKE. ICING SUGAR",
        "INGREDIENTSSS:  salt": " salt",
        "INGREDIENTS:salt": "INGREDIENTS:salt",
        "INGREINGREDIENTS: DIENTS: x": "x",
        "MADE MADE FROM: FROM: x": "MADE FROM: x",
        "İNGREDIENTS: x": "İNGREDIENTS: x",
        None: None,
    }
    assert_expression_cases(
        spark, "text string", strip_markers(col("text"), INGREDIENT_MARKERS), cases
    )


def test_percent_label_rounds_half_to_even_and_drops_trailing_zeros(spark):
    percentages = {
        (1, 4): "25",
        (11, 200): "5.5",
        (1, 800): "0.12",
        (3, 800): "0.38",
        (7, 7): "100",
    }
    percentages |= {
        (0, 3): "0",
        (2, 3): "66.67",
        (1, 10): "10",
        (10**12 + 1, 8 * 10**14): "0.13",
    }
    label = format_percent_label(lit("Dairy"), col("part"), col("whole"))
    assert_expression_cases(
        spark,
        "part long, whole long",
        label,
        {k: f"Dairy - {v}%" for k, v in percentages.items()},
    )


def test_value_at_threshold_is_labelled_low(spark):
    label = threshold_label(col("x"), 2.5, "LOW", "HIGH")
    assert_expression_cases(
        spark, "x double", label, {2.5: "LOW", 2.6: "HIGH", -1.0: "LOW", None: None}
    )


def test_recode_returns_null_for_unmapped_codes(spark):
    cases = {1: "Dairy", 7: "Drinks", 0: None, 8: None, None: None}
    assert_expression_cases(spark, "code int", recode(col("code"), FOOD_GROUPS), cases)


def test_total_is_clamped_to_max_part_not_sum_of_parts(spark):
    cases = {(3, 2, 12): 12, (8, 10, 0): 10, (11, 10, 9): 11}
    assert_expression_cases(
        spark, "t double, a double, b double", clamp_to_max_part("t", ["a", "b"]), cases
    )


def test_floor_to_multiple_rounds_down(spark):
    cases = {-1.0: -5, 0.0: 0, 4.999: 0, 5.0: 5, 100.0: 100}
    assert_expression_cases(spark, "x double", floor_to_multiple(col("x"), 5), cases)


def test_strict_mean_is_null_if_any_value_is_null_or_non_finite(spark):
    groups = {
        1: [1, 2, 6],
        2: [10, None],
        3: [10, NAN],
        4: [INFINITY, 1],
        5: [INFINITY, -INFINITY],
    }
    df = literal_table(
        spark, [(k, v) for k in groups for v in groups[k]], "key int, x double"
    )
    means = df.groupBy("key").agg(strict_mean(col("x"))).collect()
    assert dict(means) == {1: 3.0, 2: None, 3: None, 4: None, 5: None}


def test_csv_parsing_round_trips_random_records(spark):
    rng, cases = random.Random(11), {}
    for _ in range(500):
        tokens = rng.sample(
            ['"', '""', ",", '","', "\n", "\r\n", "\\", " ", "é", "x", ""], 3
        )
        rows = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randint(1, 4))
        ]
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n", "\n\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
        cases[buffer.getvalue().removesuffix(rng.choice(["", line_end]))] = rows
    assert_expression_cases(
        spark, "text string", transform(split_records(col("text")), split_fields), cases
    )


def test_nested_literal_is_exact_and_constant_folded(spark):
    df = spark.range(1).select(
        nested_literal([[0.1 + 0.2], [], [-1e-300]], "array<array<double>>")
    )
    assert df.first()[0] == [[0.1 + 0.2], [], [-1e-300]]
    assert "from_json" not in get_physical_plan(df.toDF("value"))
