"""Brute-force k-NN reference queries in plain DuckDB SQL; for small tables only."""

from larderlab.plans.samples_sql import ASSIGN_FOLDS

KNN_CALORIE_PREDICTIONS = f"""
WITH points AS (SELECT *, unnest([3, 5]) AS features FROM ({ASSIGN_FOLDS})),
pairs AS (
    SELECT a.fdc_id, a.features, a.fold, a.calories_category AS actual,
        b.fdc_id AS voter, b.calories_category AS vote,
        round((a.protein - b.protein) ** 2 + (a.fats - b.fats) ** 2
            + (a.carbohydrates - b.carbohydrates) ** 2
            + if(a.features = 5, (a.sugars - b.sugars) ** 2, 0)
            + if(a.features = 5, (a.fiber - b.fiber) ** 2, 0), 8) AS distance
    FROM points a JOIN points b ON a.features = b.features AND a.fold <> b.fold),
voters AS (
    SELECT *, row_number() OVER (PARTITION BY fdc_id, features ORDER BY distance, voter) AS place
    FROM pairs QUALIFY place <= 25)
SELECT fdc_id, features, k, fold, actual, (count(*) FILTER (vote = 'HIGH'))::INTEGER AS high_votes,
    if(2 * high_votes >= count(*), 'HIGH', 'LOW') AS predicted
FROM (SELECT *, unnest([5, 15, 25]) AS k FROM voters)
WHERE place <= k GROUP BY fdc_id, features, k, fold, actual
"""

KNN_CALORIE_ACCURACY = f"""
SELECT features, k, sum(n)::BIGINT AS products,
    avg(share) AS accuracy, min(share) AS worst_fold, max(share) AS best_fold
FROM (
    SELECT features, k, count(*) AS n, avg((predicted = actual)::INTEGER) AS share
    FROM ({KNN_CALORIE_PREDICTIONS}) GROUP BY features, k, fold)
GROUP BY features, k
"""
