"""Tests for SVM and deep random forest classifiers, evaluated on held-out data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, expr

from larderlab.operators.evaluation import cross_validated_accuracy
from larderlab.operators.forest import TRAINING_ROWS, forest_predictions, tree_batch
from larderlab.operators.svm import (
    KERNELS,
    apply_svm_models,
    fit_machines,
    load_svm_models,
    save_svm_models,
    svm_predictions,
)
from larderlab.operators.task import BinaryClassificationTask, train_test_task
from larderlab.plans import calorie_models
from larderlab.plans.calorie_models_sql import KNN_CALORIE_ACCURACY
from larderlab.plans.curation_sql import (
    CALORIE_CLASSES,
    CURATE_CATALOGUE,
    PRODUCT_NUTRIENTS,
)
from larderlab.plans.samples_sql import ASSIGN_FOLDS
from larderlab.sources.literals import literal_table
from tests.catalogues import identical_products
from tests.support import assert_same_rows, run_sql, write_tables

CLASSES = ("HIGH", "LOW")

PREDICTION_JOBS = [
    (calorie_models.svm_radial_predictions, 2),
    (calorie_models.svm_polynomial_predictions, 2),
    (calorie_models.svm_sigmoid_predictions, 2),
    (calorie_models.forest_calorie_predictions, 6),
]


def make_2d_task(spark, high_condition, rows=1500):
    """Build a task of uniform 2D points plus a constant feature, labelled by a SQL condition."""
    points = np.random.default_rng(5).uniform(-2, 2, (rows, 2)).tolist()
    points_df = literal_table(
        spark,
        [(i, i % 3, *p, 0.1) for i, p in enumerate(points)],
        "id long, fold int, x double, y double, flat double",
    )
    labelled_df = points_df.withColumn(
        "kind", expr(f"if({high_condition}, 'HIGH', 'LOW')")
    )
    return BinaryClassificationTask(
        labelled_df, "id", "kind", CLASSES, {3: ["x", "y", "flat"]}, [0, 1, 2]
    )


def accuracy_by_setting(predictions, setting_col):
    scores = cross_validated_accuracy(predictions, [setting_col])
    return dict(scores.select(setting_col, "accuracy").collect())


def test_only_radial_kernel_learns_circular_boundary(spark):
    task = make_2d_task(spark, "x * x + y * y < 2.5")
    scores = accuracy_by_setting(svm_predictions(task, list(KERNELS), seed=1), "kernel")
    assert (
        scores["radial"] > 0.97
        and scores["polynomial"] < 0.75
        and scores["sigmoid"] < 0.75
    )


def test_polynomial_svm_matches_linear_svc_on_cubic_features(spark):
    task = make_2d_task(spark, "x + y * y * y + (hash(id) % 100) / 100 > 0.3")
    train = task.rows.where("fold > 0")
    test = task.rows.where("fold = 0")
    mean_x, std_x, mean_y, std_y = train.selectExpr(
        "avg(x)", "stddev(x)", "avg(y)", "stddev(y)"
    ).first()
    u = (col("x") - mean_x) / std_x
    v = (col("y") - mean_y) / std_y
    terms = {
        "a": u * u * u,
        "b": 3**0.5 * u * u * v,
        "c": 3**0.5 * u * v * v,
        "d": v * v * v,
    }
    expanded_df = VectorAssembler(
        inputCols=list(terms), outputCol="features"
    ).transform(
        task.rows.withColumns({name: term / 8**0.5 for name, term in terms.items()})
    )
    linear_model = LinearSVC(
        regParam=1 / train.count(), standardization=False, maxIter=40
    ).fit(
        expanded_df.where("fold > 0")
        .withColumn("label", task.is_positive().cast("int"))
        .coalesce(1)
    )
    expected = dict(
        linear_model.transform(expanded_df).select("id", "prediction").collect()
    )
    holdout_task = train_test_task(train, test, "id", "kind", CLASSES, ["x", "y"])
    result = svm_predictions(holdout_task, ["polynomial"], seed=1).collect()
    assert len(result) == 500
    assert (
        np.mean([(row.predicted == "HIGH") == expected[row.id] for row in result])
        >= 0.98
    )


def test_reloaded_svm_models_give_same_predictions(spark, tmp_path):
    task = replace(make_2d_task(spark, "x * x > y", rows=300), held_out=[0])
    save_svm_models(spark, fit_machines(task, list(KERNELS), seed=1), str(tmp_path))
    unlabelled_df = task.rows.where("fold = 0").drop("fold", "kind")
    result = apply_svm_models(
        unlabelled_df, load_svm_models(spark, str(tmp_path)), ["id"]
    )
    expected = svm_predictions(task, list(KERNELS), seed=1).drop("fold", "actual")
    assert_same_rows(result.collect(), expected.collect())


def test_svm_fit_warns_when_not_converged(spark):
    task = make_2d_task(spark, "x * x > y", rows=300)
    with pytest.warns(RuntimeWarning, match="Not settled after 1 passes.*radial"):
        models = fit_machines(task, ["radial"], seed=1, landmarks=10, most_passes=1)
    assert [(m.settled, len(m.landmarks)) for m in models] == [(False, 10)] * 3


def reference_knn_accuracy(train, test, feature_cols):
    train_points = train[feature_cols].to_numpy()
    is_high = (train["calories_category"] == "HIGH").to_numpy()
    distances = (
        ((train_points - point) ** 2).sum(axis=1).round(8)
        for point in test[feature_cols].to_numpy()
    )
    votes = np.array(
        [is_high[row.argsort(stable=True)[:15]].sum() for row in distances]
    )
    return np.mean((votes > 7) == (test["calories_category"] == "HIGH"))


def test_saved_svm_models_score_all_unseen_products_without_retraining(
    spark, medium_dir, tmp_path, monkeypatch
):
    train = run_sql(
        medium_dir, f"FROM ({ASSIGN_FOLDS}) WHERE fold < 5 ORDER BY fdc_id"
    ).to_pandas()
    curated = run_sql(medium_dir, CURATE_CATALOGUE).to_pandas()
    unseen = curated[~curated["fdc_id"].isin(train["fdc_id"])]
    result = calorie_models.score_with_saved_svm(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    expected = unseen[["fdc_id", "calories_category"]].values.tolist()
    assert_same_rows(result[["fdc_id", "actual"]].values, expected * 6)
    correct_by_model = (result["actual"] == result["predicted"]).groupby(
        [result["kernel"], result["features"]]
    )
    for num_features, feature_cols in calorie_models.FEATURE_SETS.items():
        knn_accuracy = reference_knn_accuracy(train, unseen, list(feature_cols))
        for kernel, tolerance in dict(
            radial=0.05, polynomial=0.15, sigmoid=0.2
        ).items():
            assert (
                correct_by_model.mean()[kernel, num_features]
                >= knn_accuracy - tolerance
            )
    monkeypatch.delattr(calorie_models, "fit_machines")
    rerun = calorie_models.score_with_saved_svm(spark, medium_dir, str(tmp_path))
    assert_same_rows(rerun.collect(), result.values)


NOISY_DIAGONAL = "x + (hash(id) % 100) / 100 > y"


def test_forest_sums_votes_across_mllib_tree_batches(spark, monkeypatch):
    monkeypatch.setattr("larderlab.operators.forest.TREE_ROWS_PER_BATCH", 800)
    task = replace(make_2d_task(spark, NOISY_DIAGONAL, rows=300), held_out=[0])
    assembler = VectorAssembler(inputCols=["x", "y"], outputCol="vector")
    assembled_df = assembler.transform(
        task.rows.withColumn("label", task.is_positive().cast("int"))
    )
    train, test = (
        assembled_df.where(condition).coalesce(1)
        for condition in ("fold > 0", "fold = 0")
    )
    models = [
        tree_batch(trees, 3, 1).fit(train)
        for trees in (range(3), range(3, 7), range(7, 9))
    ]
    assert all(
        model.getFeatureSubsetStrategy() == "1" and model.getBootstrap()
        for model in models
    )
    votes = np.cumsum(
        [[row.batch[1] for row in m.transform(test).collect()] for m in models], 0
    )
    result = forest_predictions(task, [3, 9], seed=1).orderBy("trees", "id").collect()
    assert [row.predicted == "HIGH" for row in result] == [
        *(votes[0] >= 1.5),
        *(votes[2] >= 4.5),
    ]


@pytest.mark.parametrize("training_rows", [10_000, 500])
def test_held_out_rows_do_not_leak_into_forest_training(spark, training_rows):
    task = replace(make_2d_task(spark, NOISY_DIAGONAL, rows=4500), held_out=[0])
    filtered_task = replace(task, rows=task.rows.where("fold > 0 OR x > 0"))
    prediction_dfs = (
        forest_predictions(t, [5], 1, training_rows) for t in (task, filtered_task)
    )
    full, subset = (set(df.collect()) for df in prediction_dfs)
    assert len(full) == 1500 and len(subset) > 700 and subset < full


def test_forest_learns_chequerboard_pattern(spark):
    task = make_2d_task(spark, "pmod(floor(x) + floor(y), 2) = 0")
    scores = accuracy_by_setting(forest_predictions(task, [20, 60], seed=1), "trees")
    assert scores[20] > 0.85 and scores[60] > 0.9


def test_held_out_labels_do_not_leak_into_predictions(spark):
    original_task = make_2d_task(spark, "x > y", rows=300)
    flipped_task = make_2d_task(spark, "(x > y) = (fold > 0)", rows=300)
    for predict in (
        lambda task: svm_predictions(task, ["radial"], seed=1),
        lambda task: forest_predictions(task, [10], seed=1),
    ):
        first_fold_dfs = (
            predict(task).where("fold = 0").drop("actual")
            for task in (original_task, flipped_task)
        )
        assert_same_rows(*(df.collect() for df in first_fold_dfs))


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_every_setting_meets_15nn_baseline_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    knn = {
        (r["k"], r["features"]): r
        for r in run_sql(data_dir, KNN_CALORIE_ACCURACY).to_pylist()
    }
    result = calorie_models.compare_calorie_classifiers(spark, data_dir).collect()
    assert len({row[:3] for row in result}) == len(result) == 18
    for row in result:
        assert row.products == knn[15, row.features]["products"]
        assert row.accuracy >= knn[15, row.features]["accuracy"] - 0.05
        if row.family == "knn":
            assert row.accuracy == pytest.approx(
                knn[int(row.setting), row.features]["accuracy"]
            )


@pytest.mark.parametrize(("job", "settings"), PREDICTION_JOBS)
def test_predictions_are_complete_deterministic_and_equal_for_duplicates(
    spark, odd_dir, job, settings
):
    folds = {row["fdc_id"]: row for row in run_sql(odd_dir, ASSIGN_FOLDS).to_pylist()}
    result, rerun = (job(spark, odd_dir).collect() for _ in range(2))
    assert_same_rows(result, rerun)
    assert_same_rows(
        [(row.fdc_id, row.fold, row.actual) for row in result],
        [list(row.values())[:3] for row in folds.values()] * settings,
    )
    prediction_by_key = {}
    for row in result:
        key = (*row[1:-2], *list(folds[row.fdc_id].values())[3 : 3 + row.features])
        assert prediction_by_key.setdefault(key, row.predicted) == row.predicted


@pytest.mark.parametrize(("job", "settings"), PREDICTION_JOBS)
def test_single_training_class_is_always_predicted(spark, identical_dir, job, settings):
    assert [row.predicted for row in job(spark, identical_dir).collect()] == [
        "LOW"
    ] * 12 * settings


def test_comparison_evaluates_all_settings_on_sampled_fraction(spark, identical_dir):
    result = calorie_models.compare_calorie_classifiers(
        spark, identical_dir, fraction=0.5
    ).collect()
    assert [(row.products, row.accuracy) for row in result] == [(6, 1.0)] * 18


def test_comparison_is_empty_with_fewer_products_than_folds(spark, tmp_path):
    data_dir = write_tables(tmp_path, identical_products(4))
    assert calorie_models.compare_calorie_classifiers(spark, data_dir).isEmpty()


def test_products_without_calories_get_class_implied_by_nutrients(spark, medium_dir):
    expected = run_sql(
        medium_dir,
        f"""
        SELECT fdc_id, if(4 * protein + 4 * greatest(carbohydrates, sugars, fiber) + 9 * fats
            > (SELECT max(median_calories) FROM ({CALORIE_CLASSES})), 'HIGH', 'LOW') AS kind
        FROM ({PRODUCT_NUTRIENTS})
        WHERE calories IS NULL AND protein + fats + carbohydrates IS NOT NULL
            AND greatest(protein, fats, carbohydrates, sugars, fiber) <= 100
        ORDER BY fdc_id
        """,
    ).to_pandas()
    result = (
        calorie_models.classify_without_calories(spark, medium_dir)
        .orderBy("fdc_id")
        .toPandas()
    )
    assert list(result["fdc_id"]) == list(expected["fdc_id"]) and len(result) > 20
    assert all(
        (result[model] == expected["kind"]).mean() > 0.9
        for model in ("knn", "svm", "forest")
    )


def capture_forest_row_limits(job, spark, data_dir, monkeypatch):
    """Run the job and return the training row limit of each forest_predictions call."""
    row_limits = []

    def forest_predictions_spy(task, sizes, seed, training_rows=TRAINING_ROWS):
        row_limits.append(training_rows)
        return forest_predictions(task, sizes, seed, training_rows)

    monkeypatch.setattr(calorie_models, "forest_predictions", forest_predictions_spy)
    job(spark, data_dir)
    return row_limits


def test_prediction_job_trains_forests_without_row_limit(
    spark, identical_dir, monkeypatch
):
    job = calorie_models.forest_calorie_predictions
    assert capture_forest_row_limits(job, spark, identical_dir, monkeypatch) == [None]


def test_comparison_job_trains_forests_without_row_limit(
    spark, identical_dir, monkeypatch
):
    job = calorie_models.compare_calorie_classifiers
    assert capture_forest_row_limits(job, spark, identical_dir, monkeypatch) == [None]
