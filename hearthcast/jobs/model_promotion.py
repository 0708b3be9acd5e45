"""Retrain the county forest on new releases, evaluate it against the deployed model, and promote the better one.

Saved models are immutable. The live model is recorded as a row in a committed table, so promotion is
atomic and readers always see a complete model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.models.region_forest import load_forest
from hearthcast.models.settings import ForestSetting
from hearthcast.operators.model_tables import (
    LIST_INPUTS,
    build_list_price_table,
    with_split,
)
from hearthcast.operators.versions import newest
from hearthcast.plans.datasets import load_county_with_releases
from hearthcast.plans.modelling.forests import save_county_model, score_with_saved_model
from hearthcast.schema import MONTH_KEY
from hearthcast.sources.commits import CommittedTable
from hearthcast.sources.folders import (
    glob_paths,
    get_fingerprinted_folder,
    materialize,
    resolve_output_folder,
)
from hearthcast.sources.tables import (
    RELEASES_TABLE,
    read_tracker,
    create_small_dataframe,
    table_path,
    tracker_paths,
)
from hearthcast.threads import map_concurrently

DECISION_SCHEMA = "role string, n_fit bigint, n_trial bigint, rmse double, r2 double, is_live boolean, model string"

_MEASURE_COLUMNS = [name for name in LIST_INPUTS if name not in MONTH_KEY]


def job_model_promotion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare forests trained with and without the new releases, and promote the better one.

    The champion is trained on the tracker's latest rows. The challenger also uses the releases, except for a
    20% holdout of their new months on which both are evaluated. It is promoted only if its RMSE is strictly lower.
    An interrupted run leaves the previous model live, and a rerun completes it without refitting.
    """
    folder = resolve_output_folder(spark, output_dir, "model_promotion")
    models_dir = get_fingerprinted_folder(
        spark,
        "models",
        [tracker_paths(data_dir)["county"], table_path(data_dir, RELEASES_TABLE)],
    )
    merged_df = materialize(
        _get_latest_listings(load_county_with_releases(spark, data_dir))
    )
    training_data = {
        "champion": _prepare_listings(
            newest(read_tracker(spark, data_dir, "county"), _MEASURE_COLUMNS)
        ),
        "challenger": merged_df.filter("NOT is_trial"),
    }

    def fit_and_score(role: str) -> tuple:
        model_dir = f"{folder}/{models_dir}/{role}"
        if not glob_paths(spark, f"{model_dir}/forest/_SUCCESS"):
            save_county_model(training_data[role], model_dir)
        model = load_forest(spark, model_dir)
        [score] = model.scores(merged_df.filter("is_trial"), [ForestSetting()])
        return role, model.n_fit, score.n_rows, score.rmse, score.r2

    results = map_concurrently(spark, fit_and_score, training_data)
    decisions = _decisions_table(spark, folder)

    def promote(role: str) -> None:
        rows = [
            (*result, result[0] == role, f"{models_dir}/{result[0]}")
            for result in results
        ]
        decisions.commit(
            max(decisions.commits(), default=-1) + 1,
            create_small_dataframe(spark, rows, DECISION_SCHEMA).coalesce(1),
        )

    champion_rmse, challenger_rmse = (rmse for *_, rmse, _ in results)
    best_role = (
        "challenger"
        if None not in (champion_rmse, challenger_rmse)
        and challenger_rmse < champion_rmse
        else "champion"
    )
    if not decisions.commits():
        promote("champion")
    if _get_live_model(decisions) != f"{models_dir}/{best_role}":
        promote(best_role)
    return decisions.latest().drop("model")


def score_with_live_model(tracker: DataFrame, output_dir: str) -> DataFrame:
    """Predict list prices with the most recently promoted model in ``output_dir``."""
    return score_with_saved_model(
        tracker,
        f"{output_dir}/{_get_live_model(_decisions_table(tracker.sparkSession, output_dir))}",
    )


def _decisions_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    return CommittedTable(spark, f"{output_dir}/decisions", DECISION_SCHEMA)


def _get_live_model(decisions: CommittedTable) -> str:
    if not (live_row := decisions.latest().filter("is_live").first()):
        raise FileNotFoundError(f"No model has been put live in {decisions.path}.")
    return live_row.model


def _prepare_listings(latest_df: DataFrame) -> DataFrame:
    return with_split(build_list_price_table(latest_df), "county")


def _get_latest_listings(versions_df: DataFrame) -> DataFrame:
    """Return the latest row per month key, preferring the tracker on ties, and drop those without a price."""
    latest_df = versions_df.groupBy(*MONTH_KEY).agg(
        F.max_by(
            F.struct(*_MEASURE_COLUMNS), F.struct("last_updated", "in_tracker")
        ).alias("figures"),
        F.bool_or("in_tracker").alias("is_known"),
    )
    listings = _prepare_listings(latest_df.select(*MONTH_KEY, "figures.*", "is_known"))
    return listings.withColumn("is_trial", F.expr("NOT (is_known OR is_train)"))
