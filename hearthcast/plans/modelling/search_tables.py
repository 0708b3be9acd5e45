"""Grid search result tables for tree models. ``param_names`` lists the integer hyperparameters that a grid varies."""

from collections.abc import Mapping, Sequence
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession

from hearthcast.models.settings import Setting
from hearthcast.models.tuning import Search, Trial
from hearthcast.sources.tables import create_small_dataframe

_TRIAL_SCHEMA = "n_fit bigint, n_valid bigint, rmse double, r2 double, is_best boolean"


def build_grid_comparison(
    spark: SparkSession,
    search: Search,
    grids: Mapping[str, Sequence[Setting]],
    param_names: Sequence[str],
) -> DataFrame:
    """Return holdout results with one row per named grid and setting, flagging each grid's best setting."""
    rows = [
        (
            name,
            *_get_parameter_values(setting, param_names),
            *_build_trial_row(search, grid, trial),
        )
        for name, grid in grids.items()
        for setting in grid
        for trial in search.of(setting)
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"grid string, {_build_parameter_schema(param_names)}, {_TRIAL_SCHEMA}",
    )


def build_fold_details(
    spark: SparkSession,
    search: Search,
    grid: Sequence[Setting],
    param_names: Sequence[str],
) -> DataFrame:
    """Return cross-validation results with one row per setting and fold."""
    rows = [
        (
            *_get_parameter_values(trial.setting, param_names),
            trial.fold,
            *_build_trial_row(search, grid, trial),
        )
        for trial in search.trials
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"{_build_parameter_schema(param_names)}, fold int, {_TRIAL_SCHEMA}",
    )


def build_fold_summary(
    spark: SparkSession,
    search: Search,
    grid: Sequence[Setting],
    param_names: Sequence[str],
) -> DataFrame:
    """Return cross-validation results with one row per setting, weighting all folds equally."""
    rows = []
    for setting in grid:
        scores, rmse_values = [
            trial.score for trial in search.of(setting)
        ], search.errors(setting)
        r2_values = [score.r2 for score in scores if score.r2 is not None]
        rows.append(
            (
                *_get_parameter_values(setting, param_names),
                sum(score.n_rows for score in scores),
                fmean(rmse_values) if rmse_values else None,
                pstdev(rmse_values) if rmse_values else None,
                fmean(r2_values) if r2_values else None,
                _is_best_setting(search, grid, setting),
            )
        )
    summary_schema = "n_train bigint, mean_rmse double, stddev_rmse double, mean_r2 double, is_best boolean"
    return create_small_dataframe(
        spark, rows, f"{_build_parameter_schema(param_names)}, {summary_schema}"
    )


def _build_parameter_schema(param_names: Sequence[str]) -> str:
    return ", ".join(f"{name} int" for name in param_names)


def _get_parameter_values(setting: Setting, param_names: Sequence[str]) -> list[int]:
    return [getattr(setting, name) for name in param_names]


def _is_best_setting(search: Search, grid: Sequence[Setting], setting: Setting) -> bool:
    return bool(search.errors(setting)) and setting == search.best(grid)


def _build_trial_row(search: Search, grid: Sequence[Setting], trial: Trial) -> tuple:
    return (
        trial.n_fit,
        trial.score.n_rows,
        trial.score.rmse,
        trial.score.r2,
        _is_best_setting(search, grid, trial.setting),
    )
