"""A binary linear-chain conditional random field (CRF) with distributed training.

The score of a label sequence is the sum of the feature weights of all positive items, plus a transition weight
for each pair of adjacent labels and the edge kind between them. Tasks compute the log-likelihood and its
gradient over their sequences, and only those sums are collected for the optimizer.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.slices import lengths_to_offsets
from hearthcast.operators.layout import cached

SEQUENCES_PER_TASK = 500
_LBFGS_HISTORY_SIZE = 10
_MIN_GAIN = 1e-3


class Chains(NamedTuple):
    """Concatenated sequences: their lengths, each item's edge kind, and the (item, feature) index pairs."""

    lengths: np.ndarray
    edges: np.ndarray
    items: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, features: pa.Array, edges: pa.Array, vocabulary: pa.Array) -> "Chains":
        """Encode lists of per-item feature names and edge kinds, dropping out-of-vocabulary features."""
        item_features = features.flatten()
        feature_ids = (
            pc.index_in(item_features.flatten(), vocabulary).fill_null(-1).to_numpy()
        )
        item_ids = pc.list_parent_indices(item_features).to_numpy()
        lengths = pc.list_value_length(edges).to_numpy()
        return cls(
            lengths,
            edges.flatten().to_numpy(),
            item_ids[feature_ids >= 0],
            feature_ids[feature_ids >= 0],
        )

    def steps(self) -> list[np.ndarray]:
        """Return the item indices at each position after the first, for vectorizing across sequences."""
        longest_first = np.argsort(-self.lengths)
        starts = lengths_to_offsets(self.lengths)[longest_first]
        positions = np.arange(1, self.lengths.max(initial=0))
        return [
            starts[:n] + pos
            for pos, n in zip(
                positions, np.searchsorted(-self.lengths[longest_first], -positions)
            )
        ]


class LinearChainCrf(NamedTuple):
    """A CRF with one weight per ``vocabulary`` feature, followed by four transition weights per edge kind."""

    vocabulary: pa.Array
    weights: np.ndarray

    def best_labels(self, chains: Chains) -> np.ndarray:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to the negative label."""
        (best_scores, transitions), steps = self._scores(chains), chains.steps()
        backpointers = np.zeros(best_scores.shape, np.int64)
        for idx in steps:
            path_scores = best_scores[idx - 1, :, None] + transitions[idx]
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(steps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels.astype(bool)

    def loss(self, chains: Chains, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient using the forward-backward algorithm."""
        (emissions, transitions), steps = self._scores(chains), chains.steps()
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in steps:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + transitions[idx], axis=1
            )
        for idx in reversed(steps):
            backward[idx - 1] = np.logaddexp.reduce(
                transitions[idx] + (emissions[idx] + backward[idx])[:, None], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)

        edge_ends = np.concatenate([np.zeros(0, np.int64), *steps])
        observed = np.arange(len(edge_ends)), labels[edge_ends - 1], labels[edge_ends]
        suffix_scores = (emissions + backward - log_z[:, None])[edge_ends]
        transition_errors = np.exp(
            forward[edge_ends - 1, :, None]
            + transitions[edge_ends]
            + suffix_scores[:, None]
        )
        transition_errors[observed] -= 1
        emission_errors = np.exp(forward[:, 1] + backward[:, 1] - log_z) - labels

        transition_ids = (
            len(self.vocabulary) + 4 * chains.edges[edge_ends, None] + np.arange(4)
        )
        errors = np.concatenate(
            [emission_errors[chains.items], transition_errors.ravel()]
        )
        gradient = np.bincount(
            np.concatenate([chains.features, transition_ids.ravel()]),
            errors,
            len(self.weights),
        )
        score = emissions[:, 1] @ labels + transitions[edge_ends][observed].sum()
        return log_z.sum() - log_z[edge_ends].sum() - score, gradient

    def _scores(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        emissions = np.zeros((len(chains.edges), 2))
        emissions[:, 1] = np.bincount(
            chains.items, self.weights[chains.features], len(emissions)
        )
        return (
            emissions,
            self.weights[len(self.vocabulary) :].reshape(-1, 2, 2)[chains.edges],
        )


def fit_crf(
    sequences_df: DataFrame,
    n_edge_kinds: int,
    l2_penalty: float = 1.0,
    max_features: int = 10_000,
) -> LinearChainCrf:
    """Maximize the L2-penalized likelihood of materialized rows with ``features``, ``edges`` and 0/1 ``labels``."""
    counts_df = (
        sequences_df.select(F.explode(F.flatten("features")).alias("name"))
        .groupBy("name")
        .count()
    )
    vocabulary = (
        counts_df.orderBy(F.desc("count"), "name")
        .limit(max_features)
        .toArrow()["name"]
        .combine_chunks()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = (
                *Chains.of(batch["features"], batch["edges"], vocabulary),
                batch["labels"].flatten().to_numpy(),
            )
            yield pa.record_batch(
                {"fields": [[field.astype(np.int32).tobytes() for field in fields]]}
            )

    n_partitions = max(1, ceil(sequences_df.count() / SEQUENCES_PER_TASK))
    with cached(
        sequences_df.coalesce(n_partitions).mapInArrow(
            encode_batches, "fields array<binary>"
        )
    ) as encoded_df:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                sums = np.zeros(1 + len(weights))
                for row in (
                    row for batch in batches for row in batch["fields"].to_pylist()
                ):
                    *fields, labels = (np.frombuffer(field, np.int32) for field in row)
                    sums += np.hstack(
                        LinearChainCrf(vocabulary, weights).loss(
                            Chains(*fields), labels
                        )
                    )
                yield pa.record_batch({"sums": [sums]})

            total = np.sum(
                [
                    row.sums
                    for row in encoded_df.mapInArrow(
                        evaluate, "sums array<double>"
                    ).collect()
                ],
                axis=0,
            )
            return (
                total[0] + l2_penalty * weights @ weights / 2,
                total[1:] + l2_penalty * weights,
            )

        return LinearChainCrf(
            vocabulary,
            minimize(objective, np.zeros(len(vocabulary) + 4 * n_edge_kinds)),
        )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a positive, strictly convex function with L-BFGS until the predicted decrease is below 0.1%."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while gradient.any():
        step = _newton_step(gradient, history)
        if history and -step @ gradient < _MIN_GAIN * value:
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * step @ gradient:
            step = step / 4
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, trial[1] - gradient)]
        point, (value, gradient) = point + step, trial
    return point


def _newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton step from previous steps and gradient differences (L-BFGS two-loop recursion)."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
