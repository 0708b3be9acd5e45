"""Test passage deduplication on hand-computed cases and against a sequential scan of the corpus."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthcast.llm.queries import repeated_passages
from hearthcast.llm.repeats import (
    WINDOW_WORDS,
    Segmenter,
    normalize_unit,
    remove_repeats,
)
from hearthcast.llm.settings import REPEAT_SEGMENTER
from hearthcast.llm.tables import read_documents
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "All rights are reserved by the owner"


def collect_cleaned_docs(docs, **options):
    return remove_repeats(docs, **options).orderBy("doc_id", "text").collect()


def test_removes_duplicate_lines_ignoring_case_and_whitespace_but_keeps_short_lines(
    spark,
):
    variant = " ＡLL rights  are\treserved by the OWNER\r"
    rows = collect_cleaned_docs(
        make_documents(
            spark,
            [
                f"Yes.\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
                f"Yes.\n\U0001f600\n{variant}\nend",
                BOILERPLATE_LINE,
            ],
        )
    )
    assert [row.text for row in rows] == [
        f"Yes.\n{BOILERPLATE_LINE}\n",
        "Yes.\n\U0001f600\nend",
        "",
    ]
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [(42, 78)],
        [(7, 8 + len(variant))],
        [(0, 36)],
    ]
    assert [(row.n_removed_chars, row.n_removed_words) for row in rows] == [
        (36, 7),
        (len(variant) + 1, 7),
        (36, 7),
    ]


def test_keeps_lowest_ranked_occurrence_with_nulls_last_and_ties_broken_by_id(spark):
    docs = make_documents(spark, [BOILERPLATE_LINE] * 4, source=[None, "b", "a", "a"])
    assert [row.text for row in collect_cleaned_docs(docs, rank=F.col("source"))] == [
        "",
        "",
        BOILERPLATE_LINE,
        "",
    ]


def test_compares_whole_paragraphs_ignoring_line_wrapping(spark):
    texts = [
        f"{BOILERPLATE_LINE}\nof this site\n\nother",
        f"{BOILERPLATE_LINE}\nof that site",
        f"new\n \n{BOILERPLATE_LINE} of\nthis site",
    ]
    rows = collect_cleaned_docs(
        make_documents(spark, texts), cutting=Segmenter("paragraph")
    )
    assert [row.text for row in rows] == [*texts[:2], "new\n \n"]


def test_removes_inline_duplicate_passage_and_keeps_surrounding_text(spark):
    rng = random.Random(0)
    passages = [prose(rng, 55), prose(rng, 55).replace(".", "") + "."]
    doc_parts = [
        (prose(rng, 30 + n).rstrip("."), passages[n % 2], prose(rng, 40))
        for n in range(24)
    ]
    rows = collect_cleaned_docs(
        make_documents(spark, [" ".join(parts) for parts in doc_parts])
    )
    assert [row.removed for row in rows[:2]] == [[], []]
    for (prefix, _, suffix), row in list(zip(doc_parts, rows))[2:]:
        assert (
            row.text.startswith(prefix)
            and row.text.endswith(suffix)
            and 36 <= row.n_removed_words <= 55
        )


def test_removes_fifty_word_duplicates_regardless_of_sentence_boundaries(spark):
    rng = random.Random(2)

    def make_sentences(n_words, period_prob):
        words = prose(rng, n_words).replace(".", "").split()
        return "".join(
            word + "." * (rng.random() < period_prob) + " " for word in words
        )

    def add_context(passage):
        return (
            make_sentences(rng.choice([0, 1, 7, 30]), 0),
            passage,
            make_sentences(rng.choice([0, 1, 7, 30]), 0),
        )

    passages = [
        make_sentences(50, period_prob)
        for period_prob in (0, 0.03, 0.06)
        for _ in range(100)
    ]
    originals = list(map(add_context, passages))
    duplicates = [
        add_context(passage.upper().replace(" ", "\t ")) for passage in passages
    ]
    rows = collect_cleaned_docs(
        make_documents(spark, list(map("".join, originals + duplicates))),
        cutting=REPEAT_SEGMENTER,
    )
    assert not any(row.removed for row in rows[: len(originals)])
    for (prefix, _, suffix), row in zip(
        duplicates, rows[len(originals) :], strict=True
    ):
        assert row.n_removed_words >= 50 - 2 * (WINDOW_WORDS + 1)
        assert row.text.startswith(prefix) and row.text.endswith(suffix)


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(1), 100_000)
    texts = [
        BOILERPLATE_LINE,
        *EDGE_CASE_TEXTS,
        f"{BOILERPLATE_LINE} too",
        f"{BOILERPLATE_LINE} too",
        f"{BOILERPLATE_LINE}\n{long_text}",
        long_text,
    ]
    ids = [None, *range(len(EDGE_CASE_TEXTS)), 50, 50, 60, 70]
    rows = collect_cleaned_docs(
        with_conflicting_columns(make_documents(spark, texts, doc_id=ids))
    )
    assert [(row.doc_id, row.text) for row in rows] == list(
        zip(ids, [*texts[:-2], long_text, ""])
    )
    assert collect_cleaned_docs(make_documents(spark, [])) == []


@pytest.mark.parametrize(
    "cutting", [Segmenter(), REPEAT_SEGMENTER], ids=["short lines too", "the query"]
)
def test_removes_all_duplicate_lines_and_only_previously_seen_text(
    spark, data_dir, cutting
):
    is_query = cutting == REPEAT_SEGMENTER
    result = (
        repeated_passages(spark, data_dir)
        if is_query
        else remove_repeats(read_documents(spark, data_dir))
    )
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text
    rows = result.orderBy("doc_id").collect()
    seen = set()
    assert [row.doc_id for row in rows] == sorted(texts.index) and sum(
        not row.removed for row in rows
    ) > len(rows) / 3
    for row in rows:
        text, removed_offsets = texts[row.doc_id], {
            i for start, end in row.removed for i in range(start, end)
        }
        assert row.text == "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )
        duplicate_offsets = set()
        for start, end, is_whole in cutting.units(text):
            if normalize_unit(text[start:end]) in seen:
                duplicate_offsets.update(range(start, end))
                assert not is_whole or removed_offsets >= set(range(start, end))
            seen.add(normalize_unit(text[start:end]))
        assert removed_offsets <= duplicate_offsets
