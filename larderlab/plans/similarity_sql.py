"""Reference DuckDB SQL for brute-force nearest neighbours. Quadratic, so for small tables only."""

from larderlab.plans.curation_sql import CURATE_CATALOGUE

RANKED_PAIRS = f"""
WITH points AS (
    SELECT fdc_id, protein, fats, carbohydrates, sugars, fiber FROM ({CURATE_CATALOGUE}))
SELECT fdc_id,
    row_number() OVER (PARTITION BY fdc_id ORDER BY squared_distance, neighbour_id) AS neighbour_no,
    neighbour_id, squared_distance
FROM (
    SELECT a.fdc_id, b.fdc_id AS neighbour_id,
        round((a.protein - b.protein) ** 2 + (a.fats - b.fats) ** 2
            + (a.carbohydrates - b.carbohydrates) ** 2
            + (a.sugars - b.sugars) ** 2 + (a.fiber - b.fiber) ** 2, 8) AS squared_distance
    FROM points a JOIN points b ON a.fdc_id <> b.fdc_id)
"""

NEAREST_PRODUCTS = f"""
SELECT * REPLACE (neighbour_no::INTEGER AS neighbour_no) FROM ({RANKED_PAIRS}) p
WHERE p.neighbour_no <= 5
"""

AUDIT_CATEGORY_MAP = f"""
WITH products AS (
    SELECT fdc_id, branded_food_category, category_groups_num FROM ({CURATE_CATALOGUE})
), ballots AS (
    SELECT a.branded_food_category, a.category_groups_num,
        arg_min(b.category_groups_num, neighbour_no) AS code
    FROM ({RANKED_PAIRS}) JOIN products a USING (fdc_id) JOIN products b ON b.fdc_id = neighbour_id
    WHERE a.branded_food_category <> b.branded_food_category GROUP BY a.fdc_id, 1, 2
), tallies AS (
    SELECT *, count(*) AS votes, code <> category_groups_num AS is_rival FROM ballots GROUP BY ALL
), outcomes AS (
    SELECT branded_food_category, max(votes) FILTER (NOT is_rival) AS own,
        first(code ORDER BY votes DESC, code) FILTER (is_rival) AS rival_code,
        max(votes) FILTER (is_rival) AS rival
    FROM tallies GROUP BY 1
)
SELECT branded_food_category, category_groups_num, count(*) AS products,
    coalesce(own, 0) AS own_votes, rival_code, coalesce(rival, 0) AS rival_votes,
    2 * coalesce(rival, 0) > count(*) AS suspect
FROM products LEFT JOIN outcomes USING (branded_food_category) GROUP BY 1, 2, own, rival_code, rival
"""
