"""Reference DuckDB SQL that applies nutrient revisions with a full recompute."""

from larderlab.plans.curation_sql import CURATE_CATALOGUE, PRODUCT_NUTRIENTS

UPSERT_MEASUREMENTS = """
SELECT id, fdc_id, nutrient_id, amount, revision_id
FROM (
    SELECT * FROM nutrient_revisions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_id DESC) = 1)
WHERE NOT withdrawn
UNION ALL
SELECT id, fdc_id, nutrient_id, amount, NULL
FROM food_nutrient ANTI JOIN nutrient_revisions USING (id)
"""

_REVISED_SOURCE = ("FROM food_nutrient ", f"FROM ({UPSERT_MEASUREMENTS}) ")

REVISED_PRODUCT_NUTRIENTS = PRODUCT_NUTRIENTS.replace(*_REVISED_SOURCE)

REVISED_CATALOGUE = CURATE_CATALOGUE.replace(*_REVISED_SOURCE)

REFRESH_CATALOGUE = f"""
SELECT coalesce(n.fdc_id, o.fdc_id) AS fdc_id,
    CASE WHEN o.fdc_id IS NULL THEN 'added' WHEN n.fdc_id IS NULL THEN 'removed' ELSE 'kept' END
        AS status,
    o.calories_category AS old_category, n.calories_category,
    n.calories, n.protein, n.carbohydrates, n.fats, n.sugars, n.fiber
FROM ({CURATE_CATALOGUE}) o FULL JOIN ({REVISED_CATALOGUE}) n ON n.fdc_id = o.fdc_id
"""
