"""Streaming scoring, error monitoring and incremental refitting for the linear county list price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.models.linear import LinearModel, fit_linear, predict, score_linear
from hearthcast.operators.model_tables import (
    build_list_price_inputs,
    build_list_price_table,
)
from hearthcast.operators.moments import Moments, compute_total_moments
from hearthcast.schema import LIST_FEATURES, VERSION_KEY
from hearthcast.sources.commits import CommittedTable
from hearthcast.sources.folders import resolve_output_folder
from hearthcast.sources.tables import read_tracker, create_small_dataframe
from hearthcast.streaming.cells import append_new_versions
from hearthcast.streaming.runner import process_available_batches, stream_releases

MODEL_COLUMNS = (*LIST_FEATURES, "label")

MODEL_SCHEMA = "terms array<struct<term: string, coefficient: double>>, n_rows bigint, rmse double, moments array<double>"
PREDICTIONS_SCHEMA = """
    region_id bigint, property_type string, period_begin date, last_updated timestamp_ntz,
    label double, prediction double
"""
METRICS_SCHEMA = (
    "release_month date, n_rows bigint, rmse double, bias double, rmse_ratio double"
)

# Commit number of the baseline model fitted on historical data; it precedes the first batch.
HISTORY_BATCH_ID = -1


class ModelStore:
    """Stores each model version together with the moments of its training data."""

    def __init__(
        self, spark: SparkSession, output_dir: str, history: DataFrame
    ) -> None:
        """Open the store and fit the baseline model on the ``history`` tracker unless it already exists."""
        self.table = CommittedTable(spark, f"{output_dir}/model", MODEL_SCHEMA)
        if HISTORY_BATCH_ID not in self.table.commits():
            self.save(
                HISTORY_BATCH_ID,
                compute_total_moments(build_list_price_table(history), MODEL_COLUMNS),
            )

    def save(self, number: int, moments: Moments) -> None:
        """Fit a model from ``moments`` and save it as commit ``number``."""
        model = fit_linear(moments)
        terms = (
            [("intercept", model.intercept), *zip(LIST_FEATURES, model.coefficients)]
            if model
            else []
        )
        record = (
            terms,
            moments.count,
            score_linear(model, moments).rmse,
            moments.pack(),
        )
        self.table.commit(
            number, create_small_dataframe(self.table.spark, [record], MODEL_SCHEMA)
        )

    def moments(self, before: int | None = None) -> Moments:
        """Return the moments of the latest model's training data."""
        return Moments.unpack(
            self.table.latest(before).select("moments").first()[0], len(MODEL_COLUMNS)
        )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append a prediction for each new version, labeled or not, using a model fitted once on historical data."""
    output_path = resolve_output_folder(spark, output_dir, "stream_scoring")
    model = fit_linear(
        ModelStore(
            spark, output_path, read_tracker(spark, data_dir, "county")
        ).moments()
    )
    predictions_table = CommittedTable(
        spark, f"{output_path}/predictions", PREDICTIONS_SCHEMA
    )

    def append_predictions(batch_df: DataFrame, number: int) -> None:
        append_new_versions(predictions_table, _score_rows(model, batch_df), number)

    process_available_batches(
        stream_releases(spark, data_dir, files_per_batch),
        append_predictions,
        output_path,
    )
    return predictions_table.appended()


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the baseline model's error per release month in ``metrics``; refit the model if ``rmse_ratio`` rises."""
    output_path = resolve_output_folder(spark, output_dir, "stream_error_monitor")
    training_moments = ModelStore(
        spark, output_path, read_tracker(spark, data_dir, "county")
    ).moments()
    model = fit_linear(training_moments)
    training_rmse = F.lit(score_linear(model, training_moments).rmse).cast("double")
    predictions_table = CommittedTable(
        spark, f"{output_path}/predictions", PREDICTIONS_SCHEMA
    )
    metrics_table = CommittedTable(spark, f"{output_path}/metrics", METRICS_SCHEMA)

    def update_metrics(batch_df: DataFrame, number: int) -> None:
        new_predictions_df = append_new_versions(
            predictions_table,
            _score_rows(model, batch_df).filter("label IS NOT NULL"),
            number,
        )
        # Treat each new row as a group of size 1, so the same weighted means merge it with the stored monthly metrics.
        row_metrics_df = new_predictions_df.selectExpr(
            "trunc(date(last_updated), 'month') AS release_month",
            "1L AS n_rows",
            "abs(prediction - label) AS rmse",
            "prediction - label AS bias",
        )
        merged_df = (
            metrics_table.latest(before=number)
            .drop("rmse_ratio")
            .unionByName(row_metrics_df)
            .groupBy("release_month")
            .agg(
                F.expr("sum(n_rows) AS n_rows"),
                F.expr("sqrt(sum(n_rows * rmse * rmse) / sum(n_rows)) AS rmse"),
                F.expr("sum(n_rows * bias) / sum(n_rows) AS bias"),
            )
        )
        metrics_table.commit(
            number,
            merged_df.withColumn("rmse_ratio", F.try_divide("rmse", training_rmse)),
        )

    process_available_batches(
        stream_releases(spark, data_dir, files_per_batch), update_metrics, output_path
    )
    return metrics_table.latest()


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """After each batch, save the exact least-squares fit over the historical data and all releases so far.

    Only the new batch is scanned: its moments are added to those stored with the previous model.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_model_refresh")
    store = ModelStore(spark, output_path, read_tracker(spark, data_dir, "county"))

    def refit_model(batch_df: DataFrame, number: int) -> None:
        store.save(
            number,
            store.moments(before=number)
            + compute_total_moments(batch_df, MODEL_COLUMNS),
        )

    process_available_batches(
        build_list_price_table(
            stream_releases(spark, data_dir, files_per_batch)
        ).select(*MODEL_COLUMNS),
        refit_model,
        output_path,
    )
    return store.table.latest().selectExpr("inline(terms)", "n_rows", "rmse")


def _score_rows(model: LinearModel | None, tracker_df: DataFrame) -> DataFrame:
    return predict(model, build_list_price_inputs(tracker_df), LIST_FEATURES).select(
        *VERSION_KEY, "label", "prediction"
    )
