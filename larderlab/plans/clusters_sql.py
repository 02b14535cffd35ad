"""DuckDB SQL for food group silhouette scores from all pairwise distances; small tables only."""

from larderlab.plans.curation_sql import MODEL_PRODUCTS

_SCORES_OF_DISTANCES = """
SELECT coalesce(own, 'ALL') AS category_groups, count(*) AS products,
    avg(CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
        ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM (
    SELECT own, min(mean) FILTER (other = own) AS a, min(mean) FILTER (other <> own) AS b
    FROM distances GROUP BY fdc_id, own)
GROUP BY ROLLUP (own) HAVING count(*) > 0
"""

_GAPS = f"""
WITH points AS ({MODEL_PRODUCTS})
SELECT p.fdc_id, p.category_groups AS own, q.category_groups AS other,
    p.protein - q.protein AS x, p.fats - q.fats AS y, p.carbohydrates - q.carbohydrates AS z
FROM points p LEFT JOIN points q ON p.fdc_id <> q.fdc_id
"""

SILHOUETTE_SQUARED = f"""
WITH distances AS (
    SELECT fdc_id, own, other, avg(x * x + y * y + z * z) AS mean FROM ({_GAPS}) GROUP BY ALL)
{_SCORES_OF_DISTANCES}
"""

SILHOUETTE_MANHATTAN = f"""
WITH distances AS (
    SELECT fdc_id, own, other, avg(abs(x) + abs(y) + abs(z)) AS mean FROM ({_GAPS}) GROUP BY ALL)
{_SCORES_OF_DISTANCES}
"""
