"""DuckDB SQL equivalents of the chart jobs, run against the input tables."""

from larderlab.plans.curation_sql import CURATE_CATALOGUE
from larderlab.plans.samples_sql import SAMPLE_PRODUCTS

CALORIE_CLASS_COUNTS = f"""
SELECT calories_category, count(*) AS products FROM ({CURATE_CATALOGUE}) GROUP BY ALL
"""

FOOD_GROUP_SHARES = f"""
SELECT category_groups, products, 100 * products / n AS share_percent,
    category_groups || ' - '
        || rtrim(rtrim(printf('%.2f', round_even(10000 * products / n, 0) / 100), '0'), '.')
        || '%' AS caption
FROM (
    SELECT category_groups, count(*) AS products, sum(count(*)) OVER () AS n
    FROM ({CURATE_CATALOGUE}) GROUP BY category_groups)
"""

SERVING_UNIT_COUNTS = f"""
SELECT serving_size_unit, count(*) AS products FROM ({CURATE_CATALOGUE}) GROUP BY ALL
"""

MEASURE_VALUES = f"""
SELECT fdc_id, category_groups, measure, v,
    list_position(['calories', 'protein', 'carbohydrates', 'fats', 'sugars', 'fiber'], measure)
        AS place
FROM ({CURATE_CATALOGUE})
UNPIVOT (v FOR measure IN (calories, protein, carbohydrates, fats, sugars, fiber))
"""

_BOXES_OF_SERIES = """
SELECT category_groups, measure, n AS products,
    list_min(inside) AS lower_whisker, lower_hinge, median, upper_hinge,
    list_max(inside) AS upper_whisker, n - len(inside) AS outliers, list_avg(s) AS mean
FROM (
    SELECT *, [x FOR x IN s IF greatest(lower_hinge - x, x - upper_hinge)
        <= 1.5 * (upper_hinge - lower_hinge) + 1e-9] AS inside
    FROM (
        SELECT *, (s[(n + 1) // 2] + s[n // 2 + 1]) / 2 AS median,
            (s[h2 // 2] + s[(h2 + 1) // 2]) / 2 AS lower_hinge,
            (s[n + 1 - h2 // 2] + s[n + 1 - (h2 + 1) // 2]) / 2 AS upper_hinge
        FROM (
            SELECT category_groups, measure, list_sort(list(v)) AS s, count(*) AS n,
                (count(*) + 3) // 2 AS h2
            FROM series GROUP BY category_groups, measure)))
"""

GROUP_BOX_STATS = f"WITH series AS ({MEASURE_VALUES}) {_BOXES_OF_SERIES}"

CALORIE_BOX_STATS = f"""
WITH series AS (
    SELECT * REPLACE ('ALL' AS category_groups) FROM ({MEASURE_VALUES}) WHERE measure = 'calories')
SELECT * EXCLUDE (category_groups, measure, mean) FROM ({_BOXES_OF_SERIES})
"""

NUTRIENT_BREAKS = f"""
WITH ranges AS (
    SELECT measure, min(v) AS low, max(v) AS high,
        coalesce(nullif(max(v) - min(v), 0), 10) / 10 AS tenth
    FROM ({MEASURE_VALUES}) GROUP BY measure),
steps AS (
    SELECT *, pow(10, floor(log10(tenth))) AS unit, round(tenth / unit, 9) AS c,
        unit * CASE WHEN c <= 1.4 THEN 1 WHEN c <= 2.8 THEN 2 WHEN c <= 7 THEN 5 ELSE 10 END
            AS step,
        floor(round(low / step, 12))::BIGINT AS first_step,
        greatest(ceil(round(high / step, 12))::BIGINT, first_step + 1) AS last_step
    FROM ranges)
SELECT measure, (i - first_step)::INTEGER AS edge_no, round(i * step, 12) AS edge
FROM (SELECT *, unnest(generate_series(first_step, last_step)) AS i FROM steps)
"""

NUTRIENT_HISTOGRAMS = f"""
WITH edges AS (SELECT edge_no, edge FROM ({NUTRIENT_BREAKS}) WHERE measure = 'protein'),
bins AS (
    SELECT *, unnest(['protein', 'carbohydrates', 'fats', 'sugars', 'fiber']) AS measure
    FROM (
        SELECT edge_no AS bin, lag(edge) OVER (ORDER BY edge_no) AS lower_edge, edge AS upper_edge
        FROM edges
        UNION ALL SELECT max(edge_no) + 1, max(edge), NULL FROM edges HAVING count(*) > 0))
SELECT measure, bin, lower_edge, upper_edge,
    count(*) FILTER (v > 0 AND CASE bin
        WHEN 0 THEN v < upper_edge
        WHEN 1 THEN v BETWEEN lower_edge AND upper_edge
        ELSE v > lower_edge AND v <= coalesce(upper_edge, v) END) AS products
FROM bins JOIN ({MEASURE_VALUES}) USING (measure)
GROUP BY measure, bin, lower_edge, upper_edge
"""

_VIEW_COLUMNS = """
unnest(['fats_by_class', 'protein_by_class', 'fats_by_group', 'protein_by_group',
    'sugars_by_group', 'fiber_by_group']) AS view_name,
fdc_id, carbohydrates AS x, unnest([fats, protein, fats, protein, sugars, fiber]) AS y,
unnest(repeat([calories_category], 2) || repeat([category_groups], 4)) AS colour
"""

SCATTER_SAMPLE = f"SELECT {_VIEW_COLUMNS} FROM ({SAMPLE_PRODUCTS})"

SCATTER_DENSITY = f"""
SELECT view_name, colour, 5 * floor(x / 5)::BIGINT AS x_from, 5 * floor(y / 5)::BIGINT AS y_from,
    count(*) AS products
FROM (SELECT {_VIEW_COLUMNS} FROM ({CURATE_CATALOGUE})) GROUP BY ALL
"""

NUTRIENT_CORRELATIONS = f"""
WITH measured AS ({MEASURE_VALUES})
SELECT coalesce(a.category_groups, 'ALL') AS category_groups,
    a.measure AS measure_a, b.measure AS measure_b, count(*) AS products,
    CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM measured a JOIN measured b ON a.fdc_id = b.fdc_id AND a.place < b.place
GROUP BY a.measure, b.measure, ROLLUP (a.category_groups)
"""

PROFILE_CATALOGUE = f"""
SELECT 'classes' AS chart, calories_category AS item, products::DOUBLE AS chart_value
FROM ({CALORIE_CLASS_COUNTS})
UNION ALL SELECT 'groups', category_groups, share_percent FROM ({FOOD_GROUP_SHARES})
UNION ALL SELECT 'calories',
    unnest(['lower_whisker', 'lower_hinge', 'median', 'upper_hinge', 'upper_whisker', 'outliers']),
    unnest([lower_whisker, lower_hinge, median, upper_hinge, upper_whisker, outliers])
FROM ({CALORIE_BOX_STATS})
UNION ALL SELECT measure, bin::VARCHAR, products FROM ({NUTRIENT_HISTOGRAMS})
UNION ALL SELECT 'scatter', view_name, count(*) FROM ({SCATTER_SAMPLE}) GROUP BY view_name
"""
