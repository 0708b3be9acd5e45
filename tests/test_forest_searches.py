"""Tests for Spark ML random forest hyperparameter searches: which models are fitted and how many run concurrently."""

import time
from contextlib import nullcontext

import pytest
from hearthcast.jobs import leaderboard
from hearthcast.models.ensembles import Forest
from hearthcast.models.learners import Unfitted
from hearthcast.models.settings import ForestSetting
from hearthcast.schema import SALE_FEATURES
from tests.made_up import make_curve_rows


def test_leaderboard_fit_time_excludes_waiting_for_memory(spark, monkeypatch):
    class DelayedForest(Forest):
        def _room_for(self, scaled_df, setting):
            time.sleep(1)
            return nullcontext()

        def _fit_scaled(self, scaled_df, setting):
            return Unfitted()

    monkeypatch.setattr(
        leaderboard,
        "TREE_MODELS",
        {"forest": (DelayedForest(SALE_FEATURES), ForestSetting())},
    )
    df = make_curve_rows(spark, 10).selectExpr(
        "*", "true AS is_train", *(f"wave AS {name}" for name in SALE_FEATURES)
    )
    [entry] = leaderboard.tree_entries(df)
    assert entry.fit_seconds < 0.5
