"""End-to-end workflow: clean and sample each level, run its model job on the sample, and compare the results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.jobs import (
    clean_and_sample,
    county_forest,
    neighborhood_boosting,
    state_linear,
    zip_forest,
)
from hearthcast.models.settings import BoostingSetting, ForestSetting, Penalty
from hearthcast.operators.model_tables import RAW_TARGET
from hearthcast.schema import LABELS
from hearthcast.sources.console import show
from hearthcast.sources.csv_files import write_csv
from hearthcast.sources.folders import get_fingerprinted_folder, resolve_output_folder
from hearthcast.sources.tables import (
    create_small_dataframe,
    tracker_paths,
    union,
    read_or_compute,
)
from hearthcast.threads import map_concurrently

MODELS = {
    "state": "linear",
    "county": "forest",
    "zip": "forest",
    "neighborhood": "boosting",
}
PARAMETERS = {*Penalty._fields, *ForestSetting._fields, *BoostingSetting._fields}


def run(spark: SparkSession, sources: Mapping[str, str], output_dir: str) -> DataFrame:
    """Run the study on each level's tracker in ``sources`` and write one row per model as CSV to ``comparison``.

    The model jobs read the samples as CSV. Each step saves its result and is skipped when rerun on the
    same files, so an interrupted study can resume. ``is_best`` flags the lowest test RMSE per
    level and target.
    """
    steps_dir = get_fingerprinted_folder(spark, output_dir, sources.values())
    results_dir = f"{steps_dir}/finished"
    samples_dir = f"{steps_dir}/samples"
    read_or_compute(
        spark,
        results_dir,
        "samples",
        lambda: clean_and_sample.write_samples(spark, sources, samples_dir),
    )
    jobs = {
        "state": state_linear.run,
        "county": lambda session, source: county_forest.run(
            session, source, f"{steps_dir}/county"
        ),
        "zip": zip_forest.run,
        "neighborhood": neighborhood_boosting.run,
    }

    def run_model_job(level: str) -> DataFrame:
        sample_path = f"{samples_dir}/{clean_and_sample.sample_dir_name(level)}"
        return _to_common_schema(
            read_or_compute(
                spark, results_dir, level, lambda: jobs[level](spark, sample_path)
            ),
            level,
        )

    results = union(map_concurrently(spark, run_model_job, sources))
    rmse_window = Window.partitionBy("geo_level", "target").orderBy(
        F.asc_nulls_last("rmse"), "variant"
    )
    flagged_df = results.withColumn(
        "is_best", (F.row_number().over(rmse_window) == 1) & F.col("rmse").isNotNull()
    )
    report = create_small_dataframe(
        spark, sorted(flagged_df.collect(), key=lambda row: row[:5]), flagged_df.schema
    )
    write_csv(report.coalesce(1), output_dir, "comparison")
    return show("All models, fitted on the samples", report)


def job_full_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study on a data folder."""
    return run(
        spark,
        tracker_paths(data_dir),
        resolve_output_folder(spark, output_dir, "full_study"),
    )


def _to_common_schema(results: DataFrame, level: str) -> DataFrame:
    """Project a model job's results onto the schema shared by all levels, with tuned parameters as one string."""
    param_exprs = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in results.columns
        if name in PARAMETERS
    ]
    return results.select(
        F.lit(level).alias("geo_level"),
        F.lit(MODELS[level]).alias("model"),
        F.lit(LABELS[level]).alias("label"),
        (
            F.col("target") if "target" in results.columns else F.lit(RAW_TARGET.name)
        ).alias("target"),
        "variant",
        "n_train",
        "n_test",
        "rmse",
        "r2",
        F.nullif(F.concat_ws(", ", *param_exprs), F.lit("")).alias("tuned_parameters"),
        "fit_seconds",
    )
