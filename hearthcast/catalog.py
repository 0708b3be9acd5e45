"""Registry of the jobs, reports and streams that can be run on a data folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthcast.jobs import (
    clean_and_sample,
    county_forest,
    csv_preflight,
    full_study,
    leaderboard,
    model_promotion,
    neighborhood_boosting,
    state_linear,
    tuned_predictions,
    tuning_payoff,
    zip_forest,
)
from hearthcast.plans.features import encoding, history, tables
from hearthcast.plans.ingest import exports, releases, store
from hearthcast.plans.markets import areas, signals, similarity, trends
from hearthcast.plans.modelling import (
    boosting,
    errors,
    forecasts,
    forests,
    linear_fits,
    linear_studies,
)
from hearthcast.plans.quality import audits, profiles, sketches
from hearthcast.streaming import exports as arriving_exports
from hearthcast.streaming import models as arriving_scores
from hearthcast.streaming import releases as arriving_releases

JOBS = (
    *(csv_preflight, clean_and_sample),
    *(state_linear, county_forest, zip_forest, neighborhood_boosting),
    *(tuned_predictions, tuning_payoff, leaderboard, full_study, model_promotion),
)
REPORTS = (
    *(exports, store, releases),
    *(profiles, audits, sketches),
    *(tables, encoding, history),
    *(linear_fits, linear_studies, forests, boosting, errors, forecasts),
    *(trends, areas, signals, similarity),
)
STREAMS = (arriving_exports, arriving_releases, arriving_scores)


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the registered modules' public functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    return {
        name: function
        for module in (*JOBS, *REPORTS, *STREAMS)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
