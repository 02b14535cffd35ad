"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from larderlab.plans.curation_sql import (
    CURATE_CATALOGUE,
    FOOD_MEANS,
    MEASURE_IDS,
    PLAUSIBLE_PRODUCTS,
)
from larderlab.plans.group_models_sql import BAYES_GROUP_MODEL, BAYES_SCORE
from larderlab.plans.revisions_sql import REVISED_PRODUCT_NUTRIENTS

STREAM_PRODUCT_NUTRIENTS = FOOD_MEANS

STREAM_REVISED_NUTRIENTS = REVISED_PRODUCT_NUTRIENTS

STREAM_CURATE_PRODUCTS = f"""
SELECT fdc_id, description, ingredients, category_groups_num, category_groups,
    calories, protein, carbohydrates, fats, sugars, fiber
FROM ({CURATE_CATALOGUE})
"""

STREAM_GROUP_SHARES = f"""
SELECT category_groups, count(*) AS products,
    100 * count(*) / sum(count(*)) OVER () AS share_percent, avg(calories) AS mean_calories
FROM ({CURATE_CATALOGUE}) GROUP BY category_groups
"""

STREAM_SCORE_GROUPS = f"""
WITH model AS ({BAYES_GROUP_MODEL}),
scores AS (
    SELECT fdc_id, category_groups_num AS code, {BAYES_SCORE} AS score,
        least(protein, fats, carbohydrates) >= 0 AS usable
    FROM (
        SELECT *, unnest(coalesce((SELECT list(model) FROM model), [NULL]), recursive := true)
        FROM ({PLAUSIBLE_PRODUCTS}))),
predictions AS (
    SELECT fdc_id, first(code ORDER BY score DESC, code) FILTER (usable) AS predicted
    FROM scores GROUP BY fdc_id)
SELECT fdc_id, category_groups_num AS mapped, predicted
FROM predictions JOIN branded_food USING (fdc_id)
LEFT JOIN category_map ON categories = branded_food_category
"""

STREAM_DAILY_REVISIONS = f"""
SELECT make_timestamp(epoch_us(revised_at))::DATE AS revised_day, count(*) AS revisions,
    count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400000000) AS late,
    count(*) FILTER (NOT withdrawn AND measure IS NOT NULL AND isfinite(amount)
        AND amount > if(measure = 'calories', 1000, 100)) AS impossible
FROM (SELECT DISTINCT * FROM nutrient_revisions) LEFT JOIN ({MEASURE_IDS}) USING (nutrient_id)
GROUP BY revised_day
"""
