"""DuckDB SQL equivalents of the curation jobs, run against the input tables."""

CLEAN_PRODUCTS = """
SELECT * REPLACE (
    coalesce(brand_name, '') AS brand_name,
    coalesce(subbrand_name, '') AS subbrand_name,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(ingredients, ''),
        'INGREDIENTS*: ', '', 'gi'), 'INGREDIENTS: ', '', 'gi'), 'INGREDIENT: ', '', 'gi'),
        'MADE FROM: ', '', 'gi') AS ingredients,
    CASE WHEN serving_size IS NULL OR isnan(serving_size) THEN 0 ELSE serving_size END
        AS serving_size)
FROM branded_food
"""

MEASURE_IDS = """
SELECT min(id) AS nutrient_id, 'calories' AS measure FROM nutrient WHERE name = 'Energy'
UNION ALL
SELECT id, measure
FROM nutrient JOIN (VALUES
    ('Protein', 'protein'), ('Carbohydrate, by difference', 'carbohydrates'),
    ('Total lipid (fat)', 'fats'), ('Total Sugars', 'sugars'), ('Fiber, total dietary', 'fiber')
) AS wanted(name, measure) USING (name)
"""

CLEAN_MEASUREMENTS = f"""
SELECT id, fdc_id, measure, amount, coalesce(derivation_id, 0) AS derivation_id
FROM food_nutrient JOIN ({MEASURE_IDS}) USING (nutrient_id)
"""

DESCRIBE_PRODUCTS = """
SELECT b.fdc_id, b.brand_owner, f.description, f.publication_date
FROM branded_food b LEFT JOIN food f ON f.fdc_id = b.fdc_id AND f.data_type = 'branded_food'
"""

_STRICT_MEAN = (
    "CASE WHEN bool_and(coalesce(isfinite(amount), false)) THEN avg(amount) END"
)

MEAN_AMOUNTS = f"""
SELECT fdc_id, nutrient_id, count(*) AS readings, {_STRICT_MEAN} AS mean_amount
FROM food_nutrient GROUP BY fdc_id, nutrient_id
"""

FOOD_MEANS = f"""
SELECT fdc_id, sum(readings)::BIGINT AS readings,
    max(mean) FILTER (measure = 'calories') AS calories,
    max(mean) FILTER (measure = 'protein') AS protein,
    max(mean) FILTER (measure = 'carbohydrates') AS carbohydrates,
    max(mean) FILTER (measure = 'fats') AS fats,
    max(mean) FILTER (measure = 'sugars') AS sugars,
    max(mean) FILTER (measure = 'fiber') AS fiber
FROM (
    SELECT fdc_id, measure, count(*) AS readings, {_STRICT_MEAN} AS mean
    FROM food_nutrient JOIN ({MEASURE_IDS}) USING (nutrient_id) GROUP BY fdc_id, measure)
GROUP BY fdc_id
"""

PRODUCT_NUTRIENTS = f"""
SELECT fdc_id, calories, protein, carbohydrates, fats, sugars, fiber
FROM branded_food LEFT JOIN ({FOOD_MEANS}) USING (fdc_id)
"""

CALORIE_CLASSES = f"""
SELECT *, CASE WHEN calories <= median_calories THEN 'LOW' ELSE 'HIGH' END AS calories_category
FROM (
    SELECT fdc_id, calories, median(calories) OVER () AS median_calories
    FROM ({PRODUCT_NUTRIENTS}) WHERE calories IS NOT NULL)
"""

ASSIGN_CATEGORY_CODES = f"""
SELECT c.list_position, c.branded_food_category, c.first_fdc_id,
    p.category_groups_num AS code_by_position, n.category_groups_num AS code_by_name
FROM (
    SELECT branded_food_category, min(fdc_id) AS first_fdc_id,
        row_number() OVER (ORDER BY min(fdc_id)) AS list_position
    FROM branded_food JOIN ({PRODUCT_NUTRIENTS}) USING (fdc_id)
    WHERE calories IS NOT NULL GROUP BY branded_food_category) c
LEFT JOIN category_map p ON p.list_position = c.list_position
LEFT JOIN category_map n ON n.categories = c.branded_food_category
"""

ASSIGN_FOOD_GROUPS = """
SELECT fdc_id, branded_food_category, category_groups_num,
    ['Dairy', 'Fruits and Vegetables', 'Meat and Eggs', 'Sugars and Sweets', 'Cereals and Legumes',
     'Soups, Mixes, Dressings', 'Drinks'][category_groups_num] AS category_groups
FROM branded_food JOIN category_map ON categories = branded_food_category
WHERE category_groups_num BETWEEN 0 AND 7
"""

PLAUSIBLE_PRODUCTS = f"""
SELECT fdc_id, calories, coalesce(n.protein, 0) AS protein,
    greatest(coalesce(n.carbohydrates, 0), coalesce(n.sugars, 0), coalesce(n.fiber, 0))
        AS carbohydrates,
    coalesce(n.fats, 0) AS fats, coalesce(n.sugars, 0) AS sugars, coalesce(n.fiber, 0) AS fiber
FROM ({PRODUCT_NUTRIENTS}) n
WHERE calories <= 1000 AND greatest(n.protein, n.carbohydrates, n.fats, n.sugars, n.fiber, 0) <= 100
"""

CURATE_CATALOGUE = f"""
SELECT fdc_id, p.brand_owner, brand_name, subbrand_name, description, gtin_upc, ingredients,
    not_a_significant_source_of, serving_size, serving_size_unit, household_serving_fulltext,
    data_source, package_weight, publication_date, modified_date, available_date, market_country,
    discontinued_date, preparation_state_code, trade_channel, short_description,
    p.branded_food_category, category_groups_num, category_groups, m.calories, calories_category,
    protein, carbohydrates, fats, sugars, fiber
FROM ({CLEAN_PRODUCTS}) p
JOIN ({DESCRIBE_PRODUCTS}) USING (fdc_id)
JOIN ({PLAUSIBLE_PRODUCTS}) m USING (fdc_id)
JOIN ({CALORIE_CLASSES}) USING (fdc_id)
JOIN ({ASSIGN_FOOD_GROUPS}) USING (fdc_id)
WHERE category_groups_num > 0
"""

CURATE_BY_LIST_POSITION = CURATE_CATALOGUE.replace(
    "JOIN category_map ",
    f"""JOIN (
        SELECT branded_food_category AS categories, code_by_position AS category_groups_num
        FROM ({ASSIGN_CATEGORY_CODES})) """,
)

MODEL_PRODUCTS = f"""
SELECT fdc_id, publication_date, modified_date, available_date, market_country, discontinued_date,
    category_groups_num, category_groups, calories, calories_category,
    protein, carbohydrates, fats, sugars, fiber
FROM ({CURATE_CATALOGUE})
WHERE publication_date IS NOT NULL AND modified_date IS NOT NULL AND available_date IS NOT NULL
    AND market_country IS NOT NULL AND discontinued_date IS NOT NULL
"""

EXPORT_MODEL_TABLE = f"SELECT * EXCLUDE (fdc_id) FROM ({MODEL_PRODUCTS})"
