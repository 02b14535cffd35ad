"""DuckDB SQL equivalents of the data quality jobs, run against the input tables."""

from larderlab.plans.curation_sql import (
    CURATE_CATALOGUE,
    EXPORT_MODEL_TABLE,
    PRODUCT_NUTRIENTS,
)
from larderlab.schemas import RELEASE_TABLES

COLUMN_GAPS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (v IS NULL OR (typeof(v) = 'DOUBLE' AND isnan(try_cast(v AS DOUBLE))))
            AS null_count,
        count(*) FILTER (v::VARCHAR = '') AS blank_count
    FROM (SELECT "{column}" AS v FROM {table})
    """ for table, schema in RELEASE_TABLES.items() for column in schema.names)

RELEASE_INTEGRITY = """
SELECT 'product_without_food' AS check_name, count(*) AS offenders
FROM branded_food ANTI JOIN food USING (fdc_id)
UNION ALL SELECT 'product_of_other_type', count(*)
FROM branded_food JOIN food USING (fdc_id) WHERE data_type IS DISTINCT FROM 'branded_food'
UNION ALL SELECT 'food_without_product', count(*)
FROM food ANTI JOIN branded_food USING (fdc_id) WHERE data_type = 'branded_food'
UNION ALL SELECT 'product_without_measurement', count(*)
FROM branded_food ANTI JOIN food_nutrient USING (fdc_id)
UNION ALL SELECT 'measurement_without_food', count(*)
FROM food_nutrient ANTI JOIN food USING (fdc_id) ANTI JOIN branded_food USING (fdc_id)
UNION ALL SELECT 'measurement_without_nutrient', count(*)
FROM food_nutrient WHERE nutrient_id NOT IN (SELECT id FROM nutrient)
UNION ALL SELECT 'repeated_pair', count(*)
FROM (SELECT 1 FROM food_nutrient GROUP BY fdc_id, nutrient_id HAVING count(*) > 1)
UNION ALL SELECT 'repeated_nutrient_name', count(*)
FROM (SELECT 1 FROM nutrient GROUP BY name HAVING count(*) > 1)
"""

_DROP_REASONS = f"""
SELECT fdc_id, branded_food_category,
    CASE WHEN calories IS NULL THEN 'no_calories'
         WHEN coalesce(category_groups_num, 0) NOT BETWEEN 1 AND 7 THEN 'no_group'
         WHEN calories > 1000 THEN 'calories' WHEN carbohydrates > 100 THEN 'carbohydrates'
         WHEN protein > 100 THEN 'protein' WHEN fats > 100 THEN 'fats'
         WHEN sugars > 100 THEN 'sugars' WHEN fiber > 100 THEN 'fiber' END AS reason,
    calories, protein, carbohydrates, fats, sugars, fiber
FROM branded_food JOIN ({PRODUCT_NUTRIENTS}) USING (fdc_id)
LEFT JOIN category_map ON categories = branded_food_category
"""

REJECTED_PRODUCTS = f"SELECT * FROM ({_DROP_REASONS}) WHERE reason IS NOT NULL"

CURATION_FUNNEL = f"""
WITH reasons AS (SELECT coalesce(reason, '') AS reason FROM ({_DROP_REASONS}))
SELECT *, coalesce(lag(products) OVER (ORDER BY stage_no) - products, 0) AS dropped
FROM (
    SELECT 1 AS stage_no, 'products' AS stage, count(*) AS products FROM branded_food
    UNION ALL SELECT 2, 'with_calories', count(*) FROM reasons WHERE reason <> 'no_calories'
    UNION ALL SELECT 3, 'with_group', count(*) FROM reasons
        WHERE reason NOT IN ('no_calories', 'no_group')
    UNION ALL SELECT 4, 'within_limits', count(*) FROM ({CURATE_CATALOGUE})
    UNION ALL SELECT 5, 'complete', count(*) FROM ({EXPORT_MODEL_TABLE}))
"""

CARBOHYDRATE_REPAIRS = f"""
SELECT fdc_id, coalesce(n.carbohydrates, 0) AS reported, c.sugars, c.fiber,
    greatest(c.sugars, c.fiber) AS repaired,
    CASE WHEN c.sugars >= c.fiber THEN 'sugars' ELSE 'fiber' END AS raised_by
FROM ({CURATE_CATALOGUE}) c JOIN ({PRODUCT_NUTRIENTS}) n USING (fdc_id)
WHERE repaired > reported
"""

CONFLICTING_MEASUREMENTS = """
SELECT fdc_id, nutrient_id, count(*) AS readings, count(*) - count(usable) AS missing_readings,
    min(usable) AS lowest, max(usable) AS highest
FROM (SELECT *, CASE WHEN isfinite(amount) THEN amount END AS usable FROM food_nutrient)
GROUP BY fdc_id, nutrient_id
HAVING count(DISTINCT usable) > 1 OR count(usable) BETWEEN 1 AND count(*) - 1
"""

ENERGY_UNIT_SUSPECTS = f"""
SELECT fdc_id, calories, calories / 4.184::DOUBLE AS converted,
    4 * coalesce(protein, 0) + 4 * coalesce(carbohydrates, 0) + 9 * coalesce(fats, 0) AS estimated,
    converted <= 1000 AND abs(converted - estimated) < abs(calories - estimated)
        AS likely_kilojoules
FROM ({PRODUCT_NUTRIENTS}) WHERE calories > 1000
"""

UNMAPPED_CATEGORIES = """
SELECT branded_food_category, category_groups_num, count(*) AS products, min(fdc_id) AS first_fdc_id
FROM branded_food LEFT JOIN category_map ON categories = branded_food_category
WHERE coalesce(category_groups_num, 0) NOT BETWEEN 1 AND 7
GROUP BY ALL
"""

REPORTED_NUTRIENTS = """
SELECT nutrient_id, count(*) AS readings, count(DISTINCT fdc_id) AS products,
    count(DISTINCT nullif(brand_owner, '')) AS brand_owners
FROM food_nutrient JOIN branded_food USING (fdc_id) WHERE isfinite(amount) GROUP BY nutrient_id
"""

NUTRIENT_COVERAGE = f"""
SELECT id AS nutrient_id, name AS nutrient_name, coalesce(r.readings, 0) AS readings,
    coalesce(r.products, 0) AS products,
    coalesce(100 * r.products / (SELECT count(*) FROM branded_food), 0) AS share_percent
FROM nutrient LEFT JOIN ({REPORTED_NUTRIENTS}) r ON r.nutrient_id = id
"""
