"""Jobs that predict a product's food group from its protein, fats and carbohydrates."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, posexplode, struct

from larderlab.functions.labels import all_of, recode
from larderlab.nutrition import DEFAULT_SEED, FOLDS, FOOD_GROUPS, MACROS
from larderlab.operators import evaluation
from larderlab.operators.bayes import fit_naive_bayes, predict_naive_bayes
from larderlab.operators.estimators import (
    TrainingSet,
    fit_pipeline,
    held_out_predictions,
    build_training_set,
)
from larderlab.operators.joins import union_tagged
from larderlab.operators.sampling import with_folds
from larderlab.operators.statistics import count_by
from larderlab.plans import catalogue
from larderlab.plans.catalogue import GROUP
from larderlab.runtime import materialize, resolve_output_dir, run_concurrently
from larderlab.sources.inputs import Inputs
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable

# Hyperparameter grid for each model family. Ties go to the entry listed first.
GRIDS = {
    "bayes": [{"smoothing": smoothing} for smoothing in (1, 2, 3)],
    "logistic": [{"max_iter": max_iter} for max_iter in (3, 5, 10)],
    "forest": [
        {"trees": trees, "max_depth": depth} for depth in (3, 5) for trees in (3, 5)
    ],
}

# Hyperparameters of the random forest that predicts missing food groups.
SUGGESTING_FOREST = {"trees": 5, "max_depth": 5}


def has_non_negative_macros() -> Column:
    """True if no feature is negative, as multinomial naive Bayes requires."""
    return all_of(col(name) >= 0 for name in MACROS)


def _select_valid_products(products: DataFrame) -> DataFrame:
    return products.filter(has_non_negative_macros()).select("fdc_id", GROUP, *MACROS)


def assign_group_folds(products: DataFrame, seed: int) -> DataFrame:
    """Assign the model table's valid products to five cross-validation folds."""
    return with_folds(
        materialize(_select_valid_products(products)), FOLDS, "fdc_id", seed
    )


def fit_group_bayes(products: DataFrame) -> DataFrame:
    """Fit naive Bayes with smoothing 1 on a model table's valid products; return its parameters."""
    return fit_naive_bayes(_select_valid_products(products), MACROS, GROUP, [1])


def _load_folds(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return assign_group_folds(catalogue.model_products(Inputs(spark, data_dir)), seed)


def _build_training_set(folds_df: DataFrame) -> TrainingSet:
    return build_training_set(folds_df, "fdc_id", MACROS, GROUP)


def _build_classifier(
    family: str, params: Mapping[str, int], seed: int
) -> ProbabilisticClassifier:
    if family == "logistic":
        return LogisticRegression(family="multinomial", maxIter=params["max_iter"])
    num_trees = params["trees"]
    max_depth = params["max_depth"]
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)


def _bayes_predictions(folds_df: DataFrame, smoothings: Sequence[int]) -> DataFrame:
    parameters = fit_naive_bayes(
        folds_df, MACROS, GROUP, smoothings, range(1, FOLDS + 1)
    ).collect()
    held_out = folds_df.filter(
        col("fold").isin(sorted({row.fold for row in parameters}))
    )
    exploded = held_out.select(
        "*", posexplode(lit(list(smoothings))).alias("place", "smoothing")
    )
    predictions = predict_naive_bayes(
        exploded, parameters, MACROS, GROUP, ["fold", "smoothing"]
    )
    return predictions.withColumnRenamed(GROUP, "actual")


def _cross_val_predict(dataset: TrainingSet, family: str, seed: int) -> DataFrame:
    """Return out-of-fold predictions for one model family, with the grid index in ``place``."""
    if family == "bayes":
        predictions = _bayes_predictions(
            dataset.rows, [p["smoothing"] for p in GRIDS[family]]
        )
    else:
        classifiers = [
            _build_classifier(family, params, seed) for params in GRIDS[family]
        ]
        predictions = held_out_predictions(dataset, classifiers).withColumnRenamed(
            GROUP, "actual"
        )
    return predictions.select("fdc_id", "place", "fold", "actual", "predicted")


def _parameter_columns(family: str) -> list[Column]:
    """Return one column per hyperparameter of a family, looked up by the grid index ``place``."""
    grid = GRIDS[family]
    return [lit([p[name] for p in grid])[col("place")].alias(name) for name in grid[0]]


def _grid_search(dataset: TrainingSet, families: Iterable[str], seed: int) -> DataFrame:
    """Compute five-fold F1 for every hyperparameter combination and flag the best per family."""
    spark = dataset.rows.sparkSession
    family_names = list(families)
    predictions = run_concurrently(
        spark, lambda family: _cross_val_predict(dataset, family, seed), family_names
    )
    all_predictions = union_tagged(
        dict(zip(family_names, predictions, strict=True)), "family"
    )
    grid_df = literal_table(
        spark,
        [
            (family, grid_index, "x".join(map(str, params.values())), params)
            for family in family_names
            for grid_index, params in enumerate(GRIDS[family])
        ],
        "family string, place int, setting string, parameters map<string, int>",
    )
    return materialize(
        evaluation.cross_validated_f1(all_predictions, ["family", "place"])
        .withColumn(
            "is_best", evaluation.is_best("f1", among="family", tie_break="place")
        )
        .join(grid_df, ["family", "place"])
    )


def _tune_and_save(
    folds_df: DataFrame, families: Iterable[str], output_dir: str, seed: int
) -> DataFrame:
    """Run a grid search, refit each family's best model on all rows and save it in ``models``."""
    dataset = _build_training_set(folds_df)
    scores = _grid_search(dataset, families, seed)

    def refit_and_save(best: Row) -> None:
        model_store = StoredTable(
            folds_df.sparkSession, f"{output_dir}/models/{best.family}"
        )
        if best.family == "bayes":
            smoothing = best.parameters["smoothing"]
            model_store.replace(
                fit_naive_bayes(dataset.rows, MACROS, GROUP, [smoothing])
            )
        else:
            model = fit_pipeline(
                dataset, _build_classifier(best.family, best.parameters, seed)
            )
            model_store.replace_with(model.save)

    run_concurrently(
        folds_df.sparkSession, refit_and_save, scores.filter("is_best").collect()
    )
    return scores


def compare_classifiers(folds_df: DataFrame, output_dir: str, seed: int) -> DataFrame:
    """Return F1 for all ten grid entries; refit and save each family's best in ``output_dir``."""
    scores = _tune_and_save(folds_df, GRIDS, output_dir, seed)
    return scores.select(
        "family", "setting", col("rows").alias("products"), "f1", "is_best"
    )


def compare_group_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune naive Bayes, logistic regression and random forests on the same folds; compare F1."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    return compare_classifiers(_load_folds(spark, data_dir, seed), resolved_dir, seed)


def _tune_family(
    family: str, spark: SparkSession, data_dir: str, output_dir: str | None, seed: int
) -> DataFrame:
    scores = _tune_and_save(
        _load_folds(spark, data_dir, seed),
        [family],
        resolve_output_dir(spark, output_dir),
        seed,
    )
    return scores.select(*_parameter_columns(family), "f1", "is_best")


def tune_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune naive Bayes smoothing by five-fold F1 and save the best model."""
    return _tune_family("bayes", spark, data_dir, output_dir, seed)


def tune_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the logistic regression iteration limit by five-fold F1 and save the best model."""
    return _tune_family("logistic", spark, data_dir, output_dir, seed)


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the random forest's tree count and depth by five-fold F1 and save the best model."""
    return _tune_family("forest", spark, data_dir, output_dir, seed)


def tuning_curves(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return F1 by hyperparameter value, with one row per grid entry and hyperparameter."""
    scores = _grid_search(
        _build_training_set(_load_folds(spark, data_dir, seed)), GRIDS, seed
    )
    parameter = explode("parameters").alias("param_name", "param_value")
    return scores.select("family", "setting", parameter, "f1")


def group_model_features(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Prepare features, zero-based labels and five reproducible folds for the food group models."""
    label = (col(GROUP) - 1).alias("label")
    return _load_folds(spark, data_dir, seed).select(
        "fdc_id", "fold", GROUP, label, *MACROS
    )


def bayes_group_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes for the food groups and return its parameters."""
    parameters = fit_group_bayes(catalogue.model_products(Inputs(spark, data_dir)))
    return parameters.drop("smoothing").withColumnRenamed("rows", "products")


def bayes_group_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict the food group of held-out products with multinomial naive Bayes."""
    predictions = _bayes_predictions(_load_folds(spark, data_dir, seed), [1])
    return predictions.select("fdc_id", "fold", "actual", "predicted", "probability")


def _family_predictions(
    family: str, spark: SparkSession, data_dir: str, seed: int
) -> DataFrame:
    predictions = _cross_val_predict(
        _build_training_set(_load_folds(spark, data_dir, seed)), family, seed
    )
    return predictions.select(
        "fdc_id", *_parameter_columns(family), "fold", "actual", "predicted"
    )


def logistic_group_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict held-out food groups with logistic regression at three iteration limits."""
    return _family_predictions("logistic", spark, data_dir, seed)


def forest_group_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict held-out food groups with four small random forests."""
    return _family_predictions("forest", spark, data_dir, seed)


def group_confusion(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the confusion matrix for the naive Bayes food group predictions."""
    matrix = evaluation.confusion_matrix(bayes_group_predictions(spark, data_dir, seed))
    return matrix.withColumnRenamed("rows", "products")


def group_class_scores(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate naive Bayes per fold and food group, with each fold's accuracy and weighted F1."""
    return evaluation.class_scores(
        bayes_group_predictions(spark, data_dir, seed), [], GROUP
    )


def _predict_missing_groups(inputs: Inputs, seed: int) -> DataFrame:
    """Return plausible products that have no group, with a random forest's ``predicted`` group."""
    measured = catalogue.measured_products(
        inputs, catalogue.CATEGORY, *catalogue.MODEL_DETAILS
    )
    plausible = catalogue.filter_plausible(measured)
    products = materialize(
        catalogue.with_food_groups(plausible, inputs["category_map"])
    )
    labelled = materialize(
        _select_valid_products(catalogue.filter_model_rows(products, inputs["food"]))
    )
    dataset = _build_training_set(labelled.withColumn("fold", lit(1)))
    unlabelled = products.filter(~catalogue.has_food_group()).select(
        "fdc_id", catalogue.CATEGORY, *MACROS
    )
    if not dataset.classes():
        return unlabelled.withColumn("predicted", lit(0)).limit(0)
    return fit_pipeline(
        dataset, _build_classifier("forest", SUGGESTING_FOREST, seed)
    ).transform(unlabelled)


def score_ungrouped_products(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict a food group for each product that is not assigned one by the category map."""
    group_name = recode(col("predicted"), FOOD_GROUPS).alias("predicted_group")
    predictions = _predict_missing_groups(Inputs(spark, data_dir), seed)
    return predictions.select("fdc_id", *MACROS, "predicted", group_name)


def suggest_category_codes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Suggest the most frequently predicted group as the mapping for each category without one.

    ``agreement`` is the fraction of the category's products predicted to be in that group.
    """
    predictions = _predict_missing_groups(Inputs(spark, data_dir), seed)
    votes = count_by(predictions, [catalogue.CATEGORY, "predicted"], "votes")
    top_group = max_by("predicted", struct("votes", -col("predicted")))
    return votes.groupBy(catalogue.CATEGORY).agg(
        F.sum("votes").alias("products"),
        top_group.alias("suggested"),
        recode(top_group, FOOD_GROUPS).alias("suggested_group"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )
