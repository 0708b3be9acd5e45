"""Compare four sale price models at every level to measure the effect of model complexity and granularity."""

import time
from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.models.ensembles import Boosting, Forest
from hearthcast.models.learners import training_set
from hearthcast.models.linear import fit_linear, score_linear
from hearthcast.models.scores import Score
from hearthcast.models.settings import BoostingSetting, ForestSetting
from hearthcast.operators.model_tables import (
    SALE_INPUTS,
    build_complete_sales,
    with_percent_split,
)
from hearthcast.operators.moments import collect_cell_moments
from hearthcast.schema import SALE_FEATURES
from hearthcast.sources.console import show
from hearthcast.sources.csv_files import write_csv
from hearthcast.sources.folders import get_fingerprinted_folder, resolve_output_folder
from hearthcast.sources.inputs import load_for_fitting
from hearthcast.sources.tables import (
    create_small_dataframe,
    tracker_paths,
    union,
    read_or_compute,
)
from hearthcast.threads import map_concurrently

# Use the same split ratio at every level so that errors are comparable.
TRAIN_PERCENT = 80

TREE_MODELS = {
    "forest": (Forest(SALE_FEATURES), ForestSetting()),
    "boosting": (Boosting(SALE_FEATURES), BoostingSetting()),
}

RESULTS_SCHEMA = "geo_level string, model string, n_train bigint, n_test bigint, rmse double, r2 double, fit_seconds double"


class LeaderboardEntry(NamedTuple):
    """Evaluation result for one model at one level."""

    model: str
    n_train: int
    score: Score
    fit_seconds: float


def linear_entries(rows: DataFrame) -> list[LeaderboardEntry]:
    """Fit and score the mean baseline (intercept-only least squares) and least squares on all features."""
    start_time = time.perf_counter()
    split_moments = collect_cell_moments(rows, ["is_train"], [*SALE_FEATURES, "label"])
    train_moments = split_moments.within(True).total()
    test_moments = split_moments.within(False).total()
    entries = []
    for name, column_indices in (
        ("mean", [-1]),
        ("linear", range(split_moments.width)),
    ):
        score = score_linear(
            fit_linear(train_moments.select(column_indices)),
            test_moments.select(column_indices),
        )
        entries.append(
            LeaderboardEntry(
                name, train_moments.count, score, time.perf_counter() - start_time
            )
        )
    return entries


def tree_entries(rows: DataFrame) -> list[LeaderboardEntry]:
    """Fit and score the untuned random forest and boosted trees concurrently, sharing one cached training set."""
    with training_set(Forest(SALE_FEATURES), rows.filter("is_train")) as train:

        def fit_and_score(name: str) -> LeaderboardEntry:
            learner, params = TREE_MODELS[name]
            [(model, seconds)] = learner.timed_fits([train], [params])
            return LeaderboardEntry(
                name,
                model.n_fit,
                model.scores(rows.filter("NOT is_train"), [params])[0],
                seconds,
            )

        return map_concurrently(rows.sparkSession, fit_and_score, TREE_MODELS)


def run(spark: SparkSession, sources: Mapping[str, str], output_dir: str) -> DataFrame:
    """Rank the models at each level of ``sources`` and write the table as CSV to ``leaderboard``.

    Results are saved as each step completes and are reused by later runs on the same files.
    """
    model_families = {"trees": tree_entries, "linear": linear_entries}
    trackers = {
        level: load_for_fitting(spark, path, SALE_INPUTS)
        for level, path in sources.items()
    }
    steps_dir = get_fingerprinted_folder(spark, output_dir, sources.values())

    def evaluate_family(family: str, level: str) -> DataFrame:
        rows = [
            (
                level,
                entry.model,
                entry.n_train,
                entry.score.n_rows,
                entry.score.rmse,
                entry.score.r2,
                entry.fit_seconds,
            )
            for entry in model_families[family](
                with_percent_split(build_complete_sales(trackers[level]), TRAIN_PERCENT)
            )
            if entry.n_train and entry.score.n_rows
        ]
        return create_small_dataframe(spark, rows, RESULTS_SCHEMA).coalesce(1)

    def run_step(task: tuple[str, str]) -> DataFrame:
        return read_or_compute(
            spark, steps_dir, "_".join(task), lambda: evaluate_family(*task)
        )

    results = union(map_concurrently(spark, run_step, product(model_families, sources)))
    rank = F.row_number().over(Window.partitionBy("geo_level").orderBy("rmse", "model"))
    ranked_df = results.select(
        *results.columns[:-1], rank.alias("place"), "fit_seconds"
    )
    report = create_small_dataframe(
        spark,
        sorted(ranked_df.collect(), key=lambda row: (row.geo_level, row.place)),
        ranked_df.schema,
    )
    write_csv(report.coalesce(1), output_dir, "leaderboard")
    return show("Sale price models by level", report)


def job_model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the leaderboard on a data folder."""
    return run(
        spark,
        tracker_paths(data_dir),
        resolve_output_folder(spark, output_dir, "leaderboard"),
    )
