"""Entry point for the full analysis pipeline: curate, profile, export, compare and cluster."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from larderlab.nutrition import DEFAULT_SEED
from larderlab.operators.joins import union_tagged
from larderlab.plans import (
    calorie_models,
    catalogue,
    clusters,
    group_models,
    profile,
    samples,
)
from larderlab.runtime import resolve_output_dir, run_concurrently
from larderlab.schemas import MODEL_TABLE
from larderlab.sources.csv_files import export_csv, read_export
from larderlab.sources.inputs import Inputs
from larderlab.sources.store import StoredTable

NEEDED_TABLES = ("branded_food", "food", "food_nutrient", "nutrient", "category_map")


def run_full_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the seven main jobs on one curated catalogue and return the row count of each output.

    Restarting an interrupted run resumes it and reuses its completed outputs.
    After a successful run, the next one recomputes and overwrites all outputs.
    """
    inputs = Inputs(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    inputs.check_columns(NEEDED_TABLES)
    summary = StoredTable(spark, f"{output_root}/summary")
    # The summary is written last, so its version distinguishes this run's outputs from earlier ones.
    run_tag = hashlib.sha256(
        repr((data_dir, seed, summary.version())).encode()
    ).hexdigest()[:16]

    def load_or_compute(name: str, job: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(spark, f"{output_root}/{name}")
        return table.read() if table.has_tag(run_tag) else table.replace(job(), run_tag)

    curated = load_or_compute("curate_catalogue", lambda: catalogue.curate(inputs))
    export_path = f"{output_root}/export_model_table"
    if not StoredTable(spark, export_path).has_tag(run_tag):
        export_csv(catalogue.model_table(curated), export_path, run_tag)

    complete = catalogue.drop_incomplete_rows(curated)
    jobs = {
        "profile_catalogue": lambda: profile.write_profile(
            curated, f"{output_root}/charts", seed
        ),
        "compare_calorie_classifiers": lambda: calorie_models.compare_classifiers(
            calorie_models.build_calorie_task(
                samples.assign_calorie_folds(curated, seed)
            ),
            seed,
        ),
        "compare_group_classifiers": lambda: group_models.compare_classifiers(
            group_models.assign_group_folds(complete, seed), output_root, seed
        ),
        "sweep_sugar_fiber_clusters": lambda: clusters.sugar_fiber_sweep(
            complete, seed
        ),
        "sweep_macro_clusters": lambda: clusters.macro_sweep(complete, seed),
    }
    results = run_concurrently(
        spark, lambda name: load_or_compute(name, jobs[name]), jobs
    )
    outputs = {
        "curate_catalogue": curated,
        "export_model_table": read_export(spark, export_path, MODEL_TABLE),
        **dict(zip(jobs, results, strict=True)),
    }
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in outputs.items()
    }
    return summary.replace(union_tagged(counts, "output_name"))
