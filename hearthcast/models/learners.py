"""Tree learner and model interfaces used for hyperparameter tuning."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.splits import KEY_HASH
from hearthcast.models.scores import Score
from hearthcast.models.settings import Setting
from hearthcast.operators.layout import cached
from hearthcast.sources.tables import create_small_dataframe

Result = TypeVar("Result")


def timed(func: Callable[[], Result]) -> tuple[Result, float]:
    """Call ``func`` and return its result and the elapsed seconds."""
    start_time = time.perf_counter()
    return func(), time.perf_counter() - start_time


class Model(Protocol[Setting]):
    """A fitted model, including the feature scaling used in training."""

    @property
    def n_fit(self) -> int:
        """The number of training rows."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""

    def scores(self, rows: DataFrame, settings: Sequence[Setting]) -> list[Score]:
        """Evaluate the settings in one pass. Each must describe this model or one of its submodels."""

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction, measured against each tree's own targets."""


class Learner(Protocol[Setting]):
    """An estimator that fits models to predict ``label``."""

    @property
    def inputs(self) -> Sequence[str]:
        """The input columns required for prediction."""

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Partition and sort the training data once for all fits on it or its subsets."""

    def container(self, setting: Setting, grid: Sequence[Setting]) -> Setting:
        """Return the largest setting in the grid whose model includes the one for ``setting`` as a submodel."""

    def fit_each(
        self, dfs: Sequence[DataFrame], settings: Sequence[Setting]
    ) -> list[Model[Setting]]:
        """Fit one model per setting and DataFrame, in that order, scaling each DataFrame's features independently.

        Each DataFrame must be the output of ``arrange`` or a filtered subset of it.
        """

    def timed_fits(
        self, dfs: Sequence[DataFrame], settings: Sequence[Setting]
    ) -> list[tuple[Model, float]]:
        """Return the ``fit_each`` models with their fit times in seconds, split evenly among jointly fitted models."""
        models, seconds = timed(lambda: self.fit_each(dfs, settings))
        return [(model, seconds / len(models)) for model in models]

    def fit(self, rows: DataFrame, setting: Setting) -> Model[Setting]:
        """Fit a single model on rows prepared by ``arrange``."""
        return self.fit_each([rows], [setting])[0]

    def sharing(self) -> AbstractContextManager["Learner[Setting]"]:
        """Return a context whose learner may cache preprocessing across calls on the same DataFrames until exit."""
        return nullcontext(self)


class Unfitted:
    """A placeholder model for an empty training set. It produces no predictions or error metrics."""

    n_fit = 0

    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", F.lit(None).cast("double")).filter("false")

    def scores(self, rows: DataFrame, settings: Sequence) -> list[Score]:
        return [Score(rows.count())] * len(settings)

    def importances(self) -> dict[str, float]:
        return {}


@contextmanager
def training_set(learner: Learner, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the learner's required columns, prepared by ``arrange`` and cached until the context exits."""
    with cached(
        learner.arrange(rows.select(KEY_HASH, *learner.inputs, "label"))
    ) as train_df:
        train_df.count()
        yield train_df


def fit_model(
    learner: Learner[Setting], rows: DataFrame, setting: Setting
) -> Model[Setting]:
    """Prepare the training set and fit a single model on all rows."""
    with training_set(learner, rows) as train_df:
        return learner.fit(train_df, setting)


def importance_table(spark: SparkSession, learner: Learner, model: Model) -> DataFrame:
    """Return one row per input feature, including unused ones, with its ``importance`` and rank (``place``)."""
    importances = dict.fromkeys(learner.inputs, 0.0) | model.importances()
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = [
        (feature, importances[feature], rank, model.n_fit)
        for rank, feature in enumerate(ranked_features, 1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, place int, n_train bigint"
    )
