"""Tune the state, zip and neighborhood models and write row-level test predictions for each tuned model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.jobs import neighborhood_boosting, state_linear, zip_forest
from hearthcast.models.linear import predict
from hearthcast.models.tuning import SUMMARY, Outcome
from hearthcast.operators.model_tables import SALE_INPUTS
from hearthcast.schema import SALE_FEATURES, VERSION_KEY
from hearthcast.sources.console import show
from hearthcast.sources.csv_files import write_csv
from hearthcast.sources.folders import materialize, resolve_output_folder
from hearthcast.sources.inputs import load_for_fitting
from hearthcast.sources.tables import (
    create_small_dataframe,
    tracker_paths,
    union,
    with_level,
)
from hearthcast.threads import map_concurrently

JOBS = {"state": state_linear, "zip": zip_forest, "neighborhood": neighborhood_boosting}


def run(spark: SparkSession, sources: Mapping[str, str], output_dir: str) -> DataFrame:
    """Run each level's hyperparameter searches on its tracker in ``sources`` and return all predictions.

    Predictions are written as CSV to ``<level>_<variant>_predictions``. The best hyperparameters and their metrics
    are printed and written to ``winners``. The metrics can be recomputed from the predictions.
    """

    def tune(level: str) -> list[tuple[tuple, DataFrame]]:
        job = JOBS[level]
        df = job.model_table(
            load_for_fitting(spark, sources[level], [*VERSION_KEY, *SALE_INPUTS])
        )

        def write_predictions(outcome: Outcome) -> tuple[tuple, DataFrame]:
            test_df = df.filter("NOT is_train")
            variant_name = outcome.variant.name
            scored_df = (
                predict(outcome.model, test_df, SALE_FEATURES)
                if job is state_linear
                else outcome.model.predict(test_df)
            )
            predictions = materialize(
                scored_df.select(*VERSION_KEY, "label", "prediction")
            )
            write_csv(predictions, output_dir, f"{level}_{variant_name}_predictions")
            tagged_df = with_level(
                predictions.select(F.lit(variant_name).alias("variant"), "*"), level
            )
            return (level, *outcome.summary(), outcome.choice()), tagged_df

        return list(
            map(
                write_predictions,
                job.compare(
                    df, [variant for variant in job.VARIANTS if variant.validation]
                ),
            )
        )

    summaries, predictions = zip(
        *(
            result
            for level_results in map_concurrently(spark, tune, sources)
            for result in level_results
        )
    )
    report = create_small_dataframe(
        spark, summaries, f"geo_level string, {SUMMARY}, setting string"
    )
    write_csv(show("Winning settings", report).coalesce(1), output_dir, "winners")
    return union(predictions)


def job_tuned_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the models on a data folder and write their test predictions."""
    sources = {level: tracker_paths(data_dir)[level] for level in JOBS}
    return run(
        spark, sources, resolve_output_folder(spark, output_dir, "tuned_predictions")
    )
