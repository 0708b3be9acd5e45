"""Weakly supervised quality filtering using only DataFrame operations.

Each labeling rule checks one text metric and votes positive, votes negative or abstains. No single rule
can reject a document. Expectation-maximization (EM) estimates each rule's accuracy on good and poor
texts from the agreement between rules, without labels (Dawid and Skene, 1979). Bayes' rule then converts
a document's votes into the posterior probability that it is good.

The text is scanned once and never shuffled. Fitting needs only the document count per vote pattern, a
table whose size is bounded by the number of rules.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    find_matches,
    or_empty,
)
from hearthcast.operators.lookups import broadcast_if_small
from hearthcast.sources.folders import materialize

WINDOW_WORDS = 5

# Hard filter applied regardless of votes: too few words, or more than 20% of words in repeated windows.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 2.0
_TOLERANCE = 1e-9


class LabelingRule(NamedTuple):
    """SQL predicates over ``text_measures`` for negative and positive votes. The rule abstains if neither holds."""

    name: str
    against: str
    in_favor: str


RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    LabelingRule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    LabelingRule(
        "letterless_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    LabelingRule(
        "function_words",
        "n_words >= 20 AND n_short_words < 0.04 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        "word_chars < 8 * n_words",
    ),
    LabelingRule(
        "sentences",
        "n_words NOT BETWEEN 2 * n_stops AND 100 * (n_stops + 1)",
        "n_words < 40 * n_stops",
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words < 2 * sqrt(least(n_words, 10000))",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
    ),
)


class LabelModel(NamedTuple):
    """Fitted label model: the class prior for good texts and each rule's accuracy on good and poor texts."""

    rules: Sequence[LabelingRule]
    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_poor: np.ndarray

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its ``votes``."""
        positive_weights = np.log(
            self.accuracy_on_good / (1 - self.accuracy_on_poor)
        ).tolist()
        negative_weights = np.log(
            (1 - self.accuracy_on_good) / self.accuracy_on_poor
        ).tolist()
        log_odds = F.lit(float(np.log(self.share_good / (1 - self.share_good))))
        for index in range(len(self.rules)):
            log_odds += F.lit([negative_weights[index], 0.0, positive_weights[index]])[
                F.col("votes")[index] + 1
            ]
        return 1 / (1 + F.exp(-log_odds))


def rate_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit a label model on all documents (``doc_id``, ``text``), score them and flag which to keep.

    Returns one row per input row with the ``text_measures``, ``votes`` (1, 0 or -1 per rule),
    ``base_failed``, the ``quality`` probability and ``kept``. Null and empty texts have all-zero counts
    and fail the base check. Duplicate rows get identical results, null ids are passed through, the
    ``min_probability`` threshold is inclusive, and empty input gives empty output.
    """
    votes = F.array(
        *(
            F.expr(f"CASE WHEN {r.against} THEN -1 WHEN {r.in_favor} THEN 1 ELSE 0 END")
            for r in rules
        )
    )
    votes_df = materialize(text_measures(docs)).withColumns(
        {"votes": votes, "base_failed": F.expr(BASE_FAILURE_CONDITION)}
    )
    scored_df = votes_df.withColumn(
        "quality", fit_label_model(votes_df, rules).probability()
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``rate_quality``, with all columns. Rows sharing an id are filtered by their own text."""
    scored_df = rate_quality(docs, rules, min_probability)
    rejected_df = broadcast_if_small(
        scored_df.filter("NOT kept").select("doc_id", "text_hash")
    )
    join_condition = F.expr("row.doc_id <=> doc_id") & (
        F.xxhash64(or_empty("row.text")) == F.col("text_hash")
    )
    return (
        docs.select(F.struct("*").alias("row"))
        .join(rejected_df, join_condition, "left_anti")
        .select("row.*")
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with metrics computed over its full text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in five-word windows that occur more than once.
    """
    text = or_empty("text")
    tokenized_df = docs.select(
        "doc_id",
        text.alias("text"),
        # Splitting on a single literal character bypasses the regex engine.
        F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        ).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Extract the non-lowercase characters (about 5% of the text) once and reuse them for four metrics.
        F.array_join(find_matches(text, r"[^a-z \p{Ll}]+"), " ").alias("signs"),
    )
    metrics = {
        "text_hash": F.xxhash64("text"),
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("signs", "[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_window_words),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": count_matches("signs", r"\p{Lu}"),
        "n_non_letters": count_matches("signs", r"[^\p{L}\s\p{M}]"),
        "n_letterless_words": count_matches(
            "text", r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)"
        ),
        "n_short_words": count_matches("text", r" \p{L}{1,3}+(?![^\s.,;:])"),
        "n_stops": count_matches("signs", "[.!?。।]+"),
    }
    return tokenized_df.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` of all rows using EM.

    Abstentions carry no evidence, so a corpus with no poor texts is not split on irrelevant features
    such as length. Prior pseudo-counts smooth all estimates away from 0 and 1, and a rule that appears
    worse than chance is ignored rather than inverted.
    """
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    counts = np.array([count for _, count in pattern_counts], float)
    is_positive, is_negative = votes > 0, votes < 0

    def smoothed_rate(
        successes: np.ndarray | float, total: np.ndarray | float
    ) -> np.ndarray | float:
        return (successes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (total + _PRIOR_VOTES)

    posterior_good = 0.5 ** is_negative.sum(axis=1)
    log_likelihood = -np.inf
    while True:
        good_counts = counts * posterior_good
        poor_counts = counts * (1 - posterior_good)
        prior_good = smoothed_rate(good_counts.sum(), counts.sum())
        accuracy_good = smoothed_rate(
            good_counts @ is_positive, good_counts @ (votes != 0)
        )
        accuracy_poor = np.maximum(
            smoothed_rate(poor_counts @ is_negative, poor_counts @ (votes != 0)),
            1 - accuracy_good,
        )

        log_joint_good = (
            np.log(prior_good)
            + is_positive @ np.log(accuracy_good)
            + is_negative @ np.log(1 - accuracy_good)
        )
        log_joint_poor = (
            np.log(1 - prior_good)
            + is_negative @ np.log(accuracy_poor)
            + is_positive @ np.log(1 - accuracy_poor)
        )
        log_marginal = np.logaddexp(log_joint_good, log_joint_poor)
        if counts @ log_marginal - log_likelihood <= _TOLERANCE * counts.sum():
            return LabelModel(rules, prior_good, accuracy_good, accuracy_poor)
        posterior_good = np.exp(log_joint_good - log_marginal)
        log_likelihood = counts @ log_marginal


def _count_repeated_window_words(words: Column) -> Column:
    """Count words in repeated windows, finding candidates by hash and comparing only those exactly."""
    n_windows = F.size(words) - WINDOW_WORDS + 1

    def window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    # Pack the hash (high bits) and start position (low bits) into a long, since longs sort much faster than structs.
    def pack_key(start: Column) -> Column:
        return (
            F.shiftleft(F.shiftrightunsigned(F.xxhash64(window(start)), 33), 32) + start
        )

    packed_keys = F.transform(F.sequence(F.lit(1), n_windows), pack_key)
    candidate_keys = _filter_adjacent_matches(
        packed_keys, lambda left, right: right - left < 1 << 31
    )
    starts = F.transform(
        candidate_keys, lambda key: key.bitwiseAND((1 << 31) - 1).cast("int")
    )
    candidates = F.transform(
        starts,
        lambda pos: F.struct(
            F.concat_ws(" ", window(pos)).alias("text"), pos.alias("start")
        ),
    )
    repeated = F.sort_array(
        _filter_adjacent_matches(
            candidates, lambda left, right: left["text"] == right["text"]
        )["start"]
    )

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = F.transform(
            sorted_starts,
            lambda start, i: F.least(
                F.get(sorted_starts, i + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(n_windows > 1, let(repeated, count_covered_words)).otherwise(0)


def _filter_adjacent_matches(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array and return the items that match the previous or next item."""

    def select_matches(sorted_items: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(sorted_items))
        pair_starts = F.filter(
            indices,
            lambda i: is_match(F.get(sorted_items, i), F.get(sorted_items, i + 1)),
        )
        matched_indices = F.array_distinct(
            F.flatten(F.transform(pair_starts, lambda i: F.array(i, i + 1)))
        )
        return F.transform(matched_indices, lambda i: F.get(sorted_items, i))

    return let(F.sort_array(items), select_matches)
