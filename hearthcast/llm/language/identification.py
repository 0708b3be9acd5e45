"""Predict the language with the lowest cross-entropy for each text, and reject texts that fit no model.

Rejection thresholds are calibrated on a held-out tenth of the training texts, scored by models trained on
the rest. The final models are trained on all texts, including the held-out set.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.language.grams import extract_char_ngrams
from hearthcast.llm.language.kneser_ney import (
    CharacterModel,
    collect_models,
    count_all_orders,
    count_ngrams,
    build_model_tables,
)
from hearthcast.llm.language.large_models import LargeModels
from hearthcast.llm.slices import map_slices, lengths_to_offsets
from hearthcast.sources.folders import materialize
from hearthcast.threads import map_concurrently

UNDETERMINED = "und"
CALIBRATION_FOLDS = 10

# The variance of a text's cross-entropy decreases with length, up to about this many characters.
_SATURATION_LENGTH = 1000

_PREDICTION_SCHEMA = "struct<lang: string, score: double, rejected: boolean, bits: double, steadiness: double>"


class RejectionThreshold(NamedTuple):
    """A language's mean bits per character and the maximum allowed excess over that mean.

    A text's excess is multiplied by its length-based weight (``steadiness``) before comparison with ``max_excess``.
    """

    usual_bits: float
    max_excess: float


class LanguageIdentifier(NamedTuple):
    """Per-language models, in memory or as tables. A language without a rejection threshold never rejects a text."""

    order: int
    models: dict[str, CharacterModel] | LargeModels
    tolerances: dict[str, RejectionThreshold]

    def with_verdicts(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "verdict"
    ) -> DataFrame:
        """Add the prediction struct described in ``identify`` as ``output_col``. Supports models of any size."""
        if not isinstance(self.models, LargeModels):
            return docs.withColumn(output_col, self.identify(text_col))
        languages = self.models.languages
        thresholds = self.tolerances

        def predict(totals: pa.Array) -> pa.StructArray:
            columns = totals.flatten().to_numpy().reshape(len(totals), -1).T
            return _predict_languages(
                columns[0], columns[1:, columns[0] > 0], languages, thresholds
            )

        return self.models.with_totals(docs, text_col, output_col).withColumn(
            output_col, map_slices(predict, output_col, _PREDICTION_SCHEMA)
        )

    def identify(self, text_col: Column | str) -> Column:
        """Return a struct column with the language prediction for each full text. Requires in-memory models.

        ``lang`` is the language with the lowest cross-entropy (``bits`` per character), with ties broken by
        code point order. ``score`` is its normalized confidence, from 0 to 1, and ``rejected`` is true if the
        text exceeds that language's rejection threshold. Null texts and texts without letters are rejected
        as ``und`` with score 0, as are all texts if no language was trained.
        """
        if isinstance(self.models, LargeModels):
            raise ValueError(
                "These models exceed max_grams and are applied by joins: use with_verdicts."
            )
        order, models, thresholds = self

        def predict(texts: pa.Array) -> pa.StructArray:
            ngrams = extract_char_ngrams(texts.to_pylist(), order)
            offsets = lengths_to_offsets(ngrams.lengths)[np.flatnonzero(ngrams.lengths)]
            costs = (
                model.bits(ngrams.distinct)[ngrams.numbers] for model in models.values()
            )
            total_bits = np.array(
                [np.add.reduceat(cost, offsets) for cost in costs]
                if len(offsets)
                else []
            )
            return _predict_languages(
                ngrams.lengths, total_bits, list(models), thresholds
            )

        return map_slices(predict, text_col, _PREDICTION_SCHEMA)


def _predict_languages(
    lengths: np.ndarray,
    total_bits: np.ndarray,
    languages: list[str],
    thresholds: dict[str, RejectionThreshold],
) -> pa.StructArray:
    """Build predictions from each text's n-gram count and the per-language total bits of texts with n-grams."""
    scorable_rows = np.flatnonzero(lengths if languages else [])
    predictions = [(UNDETERMINED, 0.0, True, None, None)] * len(lengths)
    if len(scorable_rows):
        bits = total_bits / lengths[scorable_rows]
        best = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)

        # Adjacent n-grams are highly correlated, so scale the evidence by a saturating weight instead of the length.
        length_weight = (1 / lengths[scorable_rows] + 1 / _SATURATION_LENGTH) ** -0.5
        scores = 1 / np.exp2((min_bits - bits) * length_weight).sum(axis=0)
        mean_bits, max_excess = np.array(
            [thresholds.get(lang, (0, np.inf)) for lang in languages]
        )[best].T
        rejected = (min_bits - mean_bits) * length_weight > max_excess
        fields = (
            np.array(languages, object)[best],
            scores,
            rejected,
            min_bits,
            length_weight,
        )
        for row, *prediction in zip(
            scorable_rows, *(field.tolist() for field in fields)
        ):
            predictions[row] = tuple(prediction)
    field_types = pa.string(), pa.float64(), pa.bool_(), pa.float64(), pa.float64()
    return pa.array(
        predictions,
        pa.struct(
            zip(("lang", "score", "rejected", "bits", "steadiness"), field_types)
        ),
    )


def fit_identifier(
    labeled_df: DataFrame,
    order: int = 4,
    false_rejections: float = 0.01,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Fit an identifier on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    ``false_rejections`` is the target false rejection rate for known languages. The models are not pruned. Up to
    ``max_grams`` n-grams (40 bytes each) are shipped with the tasks; larger models stay in tables and are joined.
    """
    if order < 2 or not 0 < false_rejections < 1:
        raise ValueError(
            "order must be at least 2, and false_rejections must lie between 0 and 1."
        )
    # Split on the text hash so that duplicates cannot leak between the training and calibration sets.
    is_holdout = F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS) == 0
    labeled_df = labeled_df.select(
        "lang", "text", is_holdout.alias("calibrates")
    ).dropna()
    counts = materialize(count_ngrams(labeled_df, ["lang", "calibrates"], order))

    def fit(train_counts: DataFrame) -> dict[str, CharacterModel] | LargeModels:
        all_orders = count_all_orders(train_counts, order)
        if all_orders.count() > max_grams:
            return LargeModels.fit(all_orders, order, max_grams)
        return collect_models(*build_model_tables(all_orders))

    calibration_models, final_models = map_concurrently(
        labeled_df.sparkSession, fit, [counts.where("NOT calibrates"), counts]
    )
    scored_df = LanguageIdentifier(order, calibration_models, {}).with_verdicts(
        labeled_df.where("calibrates")
    )
    predictions = materialize(scored_df.select("lang", "verdict"))
    correct_predictions = predictions.where(
        "lang = verdict.lang AND verdict.bits IS NOT NULL"
    ).select("verdict.*")
    return LanguageIdentifier(
        order,
        final_models,
        _calibrate_thresholds(correct_predictions, false_rejections),
    )


def _calibrate_thresholds(
    predictions: DataFrame, false_rejections: float
) -> dict[str, RejectionThreshold]:
    """Estimate each language's rejection threshold from a histogram of weighted excess bits.

    Languages with too few texts to estimate the ``1 - false_rejections`` quantile are omitted.
    """
    stats = predictions.groupBy("lang").agg(
        F.round(F.avg("bits"), 6).alias("bits"), F.count("*").alias("n")
    )
    mean_bits = {
        lang: bits
        for lang, bits, n in stats.collect()
        if (n + 1) * false_rejections >= 1
    }
    if not mean_bits:
        return {}
    lang_mean = F.try_element_at(
        F.create_map(*(F.lit(x) for pair in mean_bits.items() for x in pair)),
        F.col("lang"),
    )
    excess_bin = F.ceil((F.col("bits") - lang_mean) * F.col("steadiness") * 100).alias(
        "hundredths"
    )
    histogram = predictions.groupBy("lang", excess_bin).count().dropna().toPandas()

    thresholds = {}
    for lang, bins in histogram.sort_values("hundredths").groupby("lang"):
        cum_counts = bins["count"].cumsum().to_numpy()
        cutoff_index = min(
            np.searchsorted(cum_counts, (cum_counts[-1] + 1) * (1 - false_rejections)),
            len(bins) - 1,
        )
        thresholds[lang] = RejectionThreshold(
            mean_bits[lang], float(bins["hundredths"].iloc[cutoff_index]) / 100
        )
    return thresholds
