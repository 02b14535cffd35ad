"""Reference DuckDB SQL for the sampling jobs, run on the input tables with seed 42."""

from larderlab.plans.curation_sql import CURATE_CATALOGUE

_DRAW_NO = "row_number() OVER (ORDER BY md5('42:' || fdc_id), fdc_id)"

FOLD_NUMBER = (
    f"least(({_DRAW_NO} - 1) // nullif(count(*) OVER () // 5, 0) + 1, 5)::INTEGER"
)

_NONZERO = f"""
SELECT * FROM ({CURATE_CATALOGUE}) WHERE 0 NOT IN (protein, fats, carbohydrates, sugars, fiber)
"""

SAMPLE_PRODUCTS = f"""
SELECT fdc_id, category_groups, calories_category,
    calories, protein, carbohydrates, fats, sugars, fiber
FROM ({CURATE_CATALOGUE}) QUALIFY {_DRAW_NO} <= count(*) OVER () // 100
"""

SAMPLE_FIRST_HALF = f"""
SELECT fdc_id, row_no, branded_food_category, calories_category,
    protein, fats, carbohydrates, sugars, fiber
FROM (
    SELECT *, row_number() OVER (ORDER BY branded_food_category, fdc_id) AS row_no,
        count(*) OVER () AS n
    FROM ({_NONZERO}))
WHERE row_no <= n // 2 QUALIFY {_DRAW_NO} <= n // 100
"""

ASSIGN_FOLDS = f"""
SELECT fdc_id, {FOLD_NUMBER} AS fold, calories_category,
    protein, fats, carbohydrates, sugars, fiber
FROM ({_NONZERO})
"""

TRAIN_TEST_SETS = f"""
SELECT round_no, fdc_id, CASE WHEN fold = round_no THEN 'test' ELSE 'train' END AS set_name,
    calories_category, (dense_rank() OVER (ORDER BY calories_category) - 1)::INTEGER AS label
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS round_no FROM ({ASSIGN_FOLDS}))
"""
