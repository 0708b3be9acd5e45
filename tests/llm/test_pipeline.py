"""Test the pipeline end to end on a corpus that exercises every stage. The card number is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from hearthcast.llm import components, settings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import configured
from tests.test_recovery import simulate_executor_loss

CARD_NUMBER = "4111111111111111"


@pytest.fixture(autouse=True)
def secret(spark):
    with configured(spark, {settings.SECRET_CONFIG_KEY: "made up for the test"}):
        yield


def test_applies_every_stage_despite_executor_loss(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    good_texts = [f"{prose(rng, 90)} Pay with {CARD_NUMBER} today." for _ in range(90)]
    texts = [
        *good_texts,
        good_texts[0],
        f"New {good_texts[1]}",
        "spam " * 50,
        *EDGE_CASE_TEXTS,
        prose(rng, 40_000),
        good_texts[2],
        prose(rng, 90),
    ]
    ids = [*range(len(texts) - 2), 2, None]
    docs = make_documents(
        spark,
        texts,
        doc_id=ids,
        source=[["a", "b", None][(doc_id or 0) % 3] for doc_id in ids],
    )
    with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")

    def materialize_after_executor_loss(df, materialize=components.materialize):
        simulate_executor_loss(spark)
        return materialize(df)

    monkeypatch.setattr(components, "materialize", materialize_after_executor_loss)
    tokenized = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == with_conflicting_columns(docs).dtypes for df in stage_dfs)
    filtered, deduplicated, pseudonymized, mixed = (df.collect() for df in stage_dfs)

    assert Counter(row.doc_id for row in filtered) == Counter([*range(92), *ids[-3:]])
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(90), *ids[-3:]]
    )
    assert len(pseudonymized) == len(deduplicated)
    assert all(
        CARD_NUMBER not in row.text and len(row.text) == row.n_chars
        for row in pseudonymized
    )
    n_words, n_mixed_words = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (pseudonymized, mixed)
    )
    assert (
        abs(n_mixed_words - 1.5 * n_words) < 41_000
        and set(mixed) <= set(pseudonymized)
        and len(mixed) > len(pseudonymized)
    )

    id_to_token = {rank: token for token, rank in settings.tokenizer().ranks.items()}
    decoded = Counter(
        (row.doc_id, b"".join(map(id_to_token.get, row.token_ids)).decode())
        for row in tokenized
    )
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenized
    )


def test_each_stage_handles_unfiltered_null_and_blank_texts(spark):
    docs = make_documents(
        spark, [None, None, "", " "], lang=[None] * 4, source=[None] * 4
    )
    row_counts = {
        name: len(stage(spark, docs, "").collect())
        for name, stage in corpus_pipeline.STAGES
    }
    assert row_counts == {
        "quality_rules": 0,
        "near_duplicates": 4,
        "pii": 4,
        "source_mix": 0,
        "bpe_tokens": 4,
    }


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
