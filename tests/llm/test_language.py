"""Test the language models against the Kneser-Ney formula, and language identification accuracy on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthcast.llm.language.grams import extract_char_ngrams, ngrams_to_strings
from hearthcast.llm.language.identification import fit_identifier
from hearthcast.llm.language.kneser_ney import ALPHABET_SIZE, count_ngrams, fit_models
from hearthcast.llm.queries import language_id
from hearthcast.llm.tables import read_documents
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka mi to ra su ne".split(),
    "br": "brun sch el ung tor ki".split(),
    "zu": "zu wo ya ra el".split(),
}


def generate_text(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def to_code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def identify_languages(identifier, docs):
    return [
        row[1]
        for row in sorted(docs.select("doc_id", identifier.identify("text")).collect())
    ]


def kneser_ney_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n_singletons, n_doubletons = (
        list(counts.values()).count(frequency) + 1 for frequency in (1, 2)
    )
    discount = n_singletons / (n_singletons + 2 * n_doubletons)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_ngrams_cover_letters_and_word_boundaries_without_spanning_texts():
    ngrams = extract_char_ngrams(["1 Ab, É!", None, "42", "c"], 3)
    assert ngrams.lengths.tolist() == [5, 0, 0, 2]
    assert ngrams_to_strings(ngrams.distinct[ngrams.numbers]).to_pylist() == [
        "  a",
        " ab",
        "ab ",
        "b é",
        " é ",
        "  c",
        " c ",
    ]


def test_probabilities_match_formula_and_sum_to_one_even_when_pruned(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd ", [9, 5, 1, 0.3, 3], k=60)) for _ in range(12)]
    counts = count_ngrams(make_documents(spark, texts), ["lang"], 3)
    padded_texts = ["  " + " ".join(text.split()) + " " for text in texts]
    expected = Counter(
        text[i : i + 3] for text in padded_texts for i in range(len(text) - 2)
    )
    assert {row.gram: row["count"] for row in counts.collect()} == expected

    ngrams = [
        context + char
        for context in ("  ", "ab", "dd", "xa", "ax")
        for char in "abcd x"
    ]
    unpruned, pruned = (
        fit_models(counts, 3, max_grams)["en"] for max_grams in (1000, 50)
    )
    assert unpruned.bits(to_code_points(ngrams)) == pytest.approx(
        [-math.log2(kneser_ney_probability(expected, ngram)) for ngram in ngrams]
    )
    assert len(pruned.grams.hashes) <= 51 < len(unpruned.grams.hashes)
    for model in (unpruned, pruned):
        totals = np.exp2(-model.bits(to_code_points(ngrams))).reshape(5, 6) @ [
            1,
            1,
            1,
            1,
            1,
            ALPHABET_SIZE - 5,
        ]
        assert totals == pytest.approx(np.ones(5))


def test_rejects_unknown_languages_with_configured_false_rejection_rate(spark):
    rng, langs = random.Random(1), ["ka", "br"] * 1500
    train_df = make_documents(
        spark,
        [generate_text(rng, lang, rng.randint(5, 80)) for lang in langs],
        lang=langs,
    )
    identifier = fit_identifier(train_df, false_rejections=0.05)
    langs = langs[:1000] + ["zu"] * 50
    predictions = identify_languages(
        identifier,
        make_documents(
            spark, [generate_text(rng, lang, rng.randint(5, 80)) for lang in langs]
        ),
    )
    assert [prediction.lang for prediction in predictions[:1000]] == langs[:1000]
    assert np.mean(
        [prediction.rejected for prediction in predictions[:1000]]
    ) == pytest.approx(0.05, abs=0.035)
    assert all(prediction.rejected for prediction in predictions[1000:])


def test_handles_edge_case_rows_ties_and_very_long_texts(spark):
    rng = random.Random(2)
    ka_text = generate_text(rng, "ka", 50)
    br_text = generate_text(rng, "br", 50)
    texts = [ka_text, ka_text, br_text, br_text, br_text, None, "123"]
    langs = ["b", "a", "c", "c", None, "d", "e"]
    identifier = fit_identifier(
        with_conflicting_columns(
            make_documents(spark, texts, lang=langs, doc_id=[None] * 7)
        )
    )
    assert list(identifier.models) == ["a", "b", "c"]

    majority_lang_last = f"{ka_text} " * 3000 + f"{br_text} " * 9000
    tie_result, long_result, *edge_results = identify_languages(
        identifier,
        make_documents(spark, [ka_text, majority_lang_last, *EDGE_CASE_TEXTS]),
    )
    assert (tie_result.lang, tie_result.score, long_result.lang) == (
        "a",
        pytest.approx(0.5),
        "c",
    )
    assert [result.lang == "und" for result in edge_results] == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert all(0 <= result.score <= 1 for result in edge_results)


@pytest.mark.parametrize("max_grams", [1, 90])
def test_models_exceeding_task_limit_retain_all_ngrams_and_rare_languages(
    spark, max_grams
):
    rng = random.Random(3)
    shared_text = generate_text(rng, "ka", 300)
    rare_text = generate_text(rng, "zu", 2)
    train_df = make_documents(
        spark,
        [shared_text, shared_text, generate_text(rng, "br", 300), rare_text],
        lang=["b", "a", "br", "zu"],
    )
    texts = [
        rare_text,
        rare_text,
        shared_text,
        *(generate_text(rng, lang, 9) for lang in SYLLABLES),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))

    large_identifier = fit_identifier(train_df, max_grams=max_grams)
    predictions = [
        row.verdict
        for row in large_identifier.with_verdicts(docs).orderBy("doc_id").collect()
    ]
    assert [prediction.lang for prediction in predictions[:3]] == ["zu", "zu", "a"]
    for prediction, expected in zip(
        predictions, identify_languages(fit_identifier(train_df), docs), strict=True
    ):
        assert (prediction.lang, prediction.rejected) == (
            expected.lang,
            expected.rejected,
        )
        metrics = (
            np.array([result.score, result.bits, result.steadiness], float)
            for result in (prediction, expected)
        )
        np.testing.assert_allclose(*metrics, rtol=1e-10)
    assert large_identifier.models.frequent.rows[:-1].size <= max_grams
    with pytest.raises(ValueError, match="with_verdicts"):
        large_identifier.identify("text")


def test_empty_training_set_predicts_undetermined_language(spark):
    identifier = fit_identifier(make_documents(spark, []))
    assert identify_languages(identifier, make_documents(spark, ["words"]))[0][:3] == (
        "und",
        0.0,
        True,
    )
    assert identify_languages(identifier, make_documents(spark, [])) == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    true_langs = (
        pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").lang
    )
    held_out_ids = [
        doc_id
        for doc_id in true_langs.index
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    read_documents(spark, data_dir).withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = language_id(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert sorted(result.index[result.held_out]) == held_out_ids and "wrong" not in set(
        result.lang_pred
    )
    assert (result.lang_pred[held_out_ids] == true_langs[held_out_ids]).mean() > 0.98
