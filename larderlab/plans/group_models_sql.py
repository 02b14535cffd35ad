"""DuckDB SQL equivalents of the naive Bayes food group jobs, with the seed fixed at 42."""

from larderlab.plans.curation_sql import MODEL_PRODUCTS
from larderlab.plans.samples_sql import FOLD_NUMBER

GROUP_MODEL_FEATURES = f"""
SELECT fdc_id, {FOLD_NUMBER} AS fold, category_groups_num, category_groups_num - 1 AS label,
    protein, fats, carbohydrates
FROM ({MODEL_PRODUCTS}) WHERE least(protein, fats, carbohydrates) >= 0
"""

_PARAMETERS = """
count(*) AS products,
ln((count(*) + s) / sum(count(*) + s) OVER (PARTITION BY held_out, s)) AS log_prior,
ln((sum(protein) + s) / (sum(protein + fats + carbohydrates) + 3 * s)) AS log_protein,
ln((sum(fats) + s) / (sum(protein + fats + carbohydrates) + 3 * s)) AS log_fats,
ln((sum(carbohydrates) + s) / (sum(protein + fats + carbohydrates) + 3 * s)) AS log_carbohydrates
"""

BAYES_SCORE = """
log_prior + protein * log_protein + fats * log_fats + carbohydrates * log_carbohydrates
"""

BAYES_GROUP_MODEL = f"""
SELECT category_groups_num, {_PARAMETERS}
FROM (SELECT *, 0 AS held_out, 1 AS s FROM ({GROUP_MODEL_FEATURES}))
GROUP BY held_out, s, category_groups_num
"""

_HELD_OUT_PREDICTIONS = f"""
WITH products AS (SELECT *, unnest([1, 2, 3]) AS s FROM ({GROUP_MODEL_FEATURES})),
models AS (
    SELECT held_out AS fold, s, category_groups_num AS code, {_PARAMETERS}
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS held_out FROM products) t
    WHERE t.fold <> held_out GROUP BY held_out, s, category_groups_num),
scores AS (
    SELECT s, fdc_id, fold, category_groups_num AS actual, code, {BAYES_SCORE} AS score,
        max(score) OVER (PARTITION BY s, fdc_id) AS best
    FROM products JOIN models USING (fold, s))
SELECT s, fdc_id, fold, actual, min(code) FILTER (score = best) AS predicted,
    1 / sum(exp(score - best)) AS probability
FROM scores GROUP BY s, fdc_id, fold, actual
"""

BAYES_GROUP_PREDICTIONS = (
    f"SELECT * EXCLUDE (s) FROM ({_HELD_OUT_PREDICTIONS}) WHERE s = 1"
)

_CLASS_SCORES = f"""
SELECT *, if(predicted_count = 0, 0, hits / predicted_count) AS precision_score,
    if(true_count = 0, 0, hits / true_count) AS recall_score,
    2 * hits / (true_count + predicted_count) AS f1,
    sum(hits) OVER one_fold / sum(true_count) OVER one_fold AS fold_accuracy,
    sum(f1 * true_count) OVER one_fold / sum(true_count) OVER one_fold AS fold_f1
FROM (
    SELECT s, fold, code AS category_groups_num, count(*) FILTER (actual = code) AS true_count,
        count(*) FILTER (predicted = code) AS predicted_count,
        count(*) FILTER (actual = predicted) AS hits
    FROM (
        SELECT *, unnest(list_distinct([actual, predicted])) AS code FROM ({_HELD_OUT_PREDICTIONS}))
    GROUP BY s, fold, code)
WINDOW one_fold AS (PARTITION BY s, fold)
"""

GROUP_CLASS_SCORES = f"SELECT * EXCLUDE (s) FROM ({_CLASS_SCORES}) WHERE s = 1"

TUNE_BAYES = f"""
SELECT *, row_number() OVER (ORDER BY round(f1, 12) DESC, smoothing) = 1 AS is_best
FROM (
    SELECT s AS smoothing, avg(fold_f1) AS f1
    FROM (SELECT s, max(fold_f1) AS fold_f1 FROM ({_CLASS_SCORES}) GROUP BY s, fold) GROUP BY s)
"""

GROUP_CONFUSION = f"""
WITH predictions AS ({BAYES_GROUP_PREDICTIONS})
SELECT actual, code AS predicted, count(*) FILTER (p.predicted = code) AS products,
    products / count(*) AS share_of_actual
FROM (SELECT *, unnest((SELECT list(DISTINCT actual) FROM predictions)) AS code FROM predictions) p
GROUP BY actual, code
"""
