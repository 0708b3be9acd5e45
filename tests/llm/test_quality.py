"""Test metrics against plain Python, the label model against known accuracies, and predictions against labels."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from hearthcast.llm.quality import (
    LabelingRule,
    fit_label_model,
    filter_by_quality,
    rate_quality,
)
from hearthcast.llm.queries import quality_votes
from hearthcast.sources.tables import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    ]


def test_metrics_match_reference_for_edge_case_repetitive_and_very_long_texts(spark):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t", " \n"], k=rng.randrange(80)))
        for _ in range(200)
    ]
    at_repeat_limit = "a b c d e " * 2 + prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        at_repeat_limit,
        at_repeat_limit.rsplit(" ", 1)[0],
        "x " * 6,
        "x " * 100_000,
        prose(rng, 150_000),
    ]
    rated_df = rate_quality(
        with_conflicting_columns(make_documents(spark, texts))
    ).orderBy("doc_id")
    assert list(map(list, rated_df.select(*BASE_COLUMNS).collect())) == list(
        map(base_measures, texts)
    )
    assert rated_df.where(
        "kept IS NULL OR kept AND base_failed OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((30_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((30_000, 5)) < 0.7)
    votes_df = create_small_dataframe(spark, zip(votes.tolist()), "votes array<int>")
    model = fit_label_model(votes_df, [LabelingRule(str(i), "", "") for i in range(5)])
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_poor] == pytest.approx(
        [*accuracies] * 2, abs=0.03
    )

    test_df = create_small_dataframe(
        spark,
        [([1, 0, 0, -1, -1],), ([-1, 0, 0, 1, 1],), ([0] * 5,)],
        "votes array<int>",
    )
    p_best_rule_good, p_best_rule_poor, p_all_abstain = (
        row[0] for row in test_df.select(model.probability()).collect()
    )
    assert p_best_rule_good > 0.5 > p_best_rule_poor and p_all_abstain == pytest.approx(
        model.share_good
    )


def test_keeps_all_documents_of_a_high_quality_corpus(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(prose(rng, rng.choice([15, 200])) for _ in range(rng.choice([1, 6])))
        for _ in range(300)
    ]
    assert rate_quality(make_documents(spark, texts)).where("NOT kept").isEmpty()


def test_filters_rows_by_text_regardless_of_null_or_duplicate_ids(spark, as_if_large):
    good_text = prose(random.Random(2), 80)
    texts = [good_text, good_text, "too short", None, good_text, ""]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[1, 1, 1, 2, None, None])
    )
    assert_tables_equal(
        filter_by_quality(docs), docs.where(docs.text == good_text).toArrow()
    )
    assert filter_by_quality(make_documents(spark, [])).collect() == []


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    labels = (
        pd.read_parquet(f"{data_dir}/labels.parquet")
        .set_index("doc_id")
        .quality.rename("label")
    )
    predictions = (
        quality_votes(spark, data_dir)
        .toPandas()
        .join(labels, "doc_id", "inner")
        .query("not base_failed")
    )
    retention_rate = predictions.groupby("label").kept.mean()
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.1
