"""Test the Jaccard join against a brute-force comparison, and verify the recall guarantee of its signatures."""

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hearthcast.llm.jaccard import candidates, signatures, verification
from hearthcast.llm.jaccard.join import drop_near_duplicates, near_duplicate_groups
from hearthcast.llm.jaccard.signatures import (
    Signatures,
    select_required_signatures,
    compute_signatures,
)
from hearthcast.llm.queries import jaccard_join
from hearthcast.llm.statements import JACCARD_JOIN_SQL
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    run_sql,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, threshold, width):
    tokenized = [
        split_words(text and text.translate(ASCII_LOWERCASE_MAP)) for text in texts
    ]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    similar_pairs = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingles), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * (len(a) + len(b) - len(a & b))
    ]
    return [
        (n, len(shingles[n]), root)
        for n, root in sorted(
            reference_connected_components(range(len(shingles)), similar_pairs).items()
        )
    ]


def make_edge_case_texts():
    """Generate near-threshold edits, chains of prefixes, a large near-duplicate cluster and boilerplate-heavy texts."""
    rng, texts = random.Random(0), []

    def replace_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return " ".join(
            prose(rng, 1) if i in positions else word for i, word in enumerate(words)
        )

    for size in (3, 6, 9, 20, 45, 120, 400):
        words = prose(rng, size).split()
        texts += [
            replace_words(words, rng.randint(0, 1 + size // 25)) for _ in range(12)
        ]
        texts += [" ".join(words[: rng.randint(1, size)]) for _ in range(8)]
    base_words = prose(rng, 150).split()
    boilerplate = prose(rng, 70)
    texts += [replace_words(base_words, rng.randint(1, 5)) for _ in range(150)]
    texts += [f"{prose(rng, rng.randint(5, 25))} {boilerplate}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    texts += [texts[70]] * 100 + [
        texts[70].upper(),
        "É b",
        "é B",
        "É B",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("extra_groups", [0, signatures.EXTRA_GROUPS])
@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
)
def test_sets_exactly_at_threshold_share_a_signature(
    monkeypatch, threshold, extra_groups
):
    monkeypatch.setattr(signatures, "EXTRA_GROUPS", extra_groups)
    rng = np.random.default_rng(0)
    for n_common in [
        *range(1, 40),
        *rng.integers(1, 8, 200),
        *rng.integers(40, 900, 60),
    ]:
        n_different = int(int(n_common) / threshold) - n_common
        # Hashes from a narrow range are skewed into a few partitions, which is the worst case.
        hashes = rng.integers(
            2**64 >> int(rng.choice([0, 0, 3, 20])),
            size=n_common + n_different,
            dtype=np.uint64,
        )
        offset = rng.choice([0, rng.integers(n_different + 1)])
        left = np.sort(hashes[: n_common + offset])
        right = np.sort(hashes[offset:])
        all_signatures = compute_signatures(
            np.concatenate([left, right]), np.array([len(left), len(right)]), threshold
        )

        _, inverse, counts = np.unique(
            all_signatures.keys, return_inverse=True, return_counts=True
        )
        is_shared, corpus_counts = (
            counts[inverse] > 1,
            (counts + rng.integers(3, size=len(counts)))[inverse],
        )
        shared = Signatures(
            *(field[is_shared] for field in all_signatures[:-1]), all_signatures.spares
        )
        required = select_required_signatures(shared, corpus_counts[is_shared])
        keys = shared.keys[required]
        rows = shared.signers[required] // 2
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_groups_match_brute_force(spark):
    texts = make_edge_case_texts()
    result = near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert sorted(map(tuple, result.collect())) == brute_force_clusters(texts, 0.75, 5)


def test_groups_match_brute_force_with_small_slices_and_blocks_and_custom_threshold(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(candidates, "HOME_BYTES", 5000)
    monkeypatch.setattr(verification, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(verification, "LEADERS_TRIED_FIRST", 1)
    texts = make_edge_case_texts()
    result = near_duplicate_groups(
        make_documents(spark, texts), threshold=0.85, width=3
    )
    assert sorted(map(tuple, result.collect())) == brute_force_clusters(texts, 0.85, 3)


def test_passage_shared_by_all_documents_yields_few_candidates(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    docs = make_documents(spark, [f"{passage} {prose(rng, 150)}" for _ in range(500)])
    assert candidates.find_candidate_leaders(docs, 0, 5, Fraction(3, 4)).count() < 5


def test_handles_very_long_texts_and_null_or_duplicate_ids(spark):
    long_text = prose(random.Random(2), 100_000)
    docs = make_documents(
        spark,
        [long_text, f"new start {long_text}", "a b", "a b", "a b", "a b"],
        doc_id=[5, 4, 7, 7, None, 9],
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert_tables_equal(
        deduplicated_df,
        with_conflicting_columns(
            docs.filter("doc_id IN (4, 7) OR doc_id IS NULL")
        ).toArrow(),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        jaccard_join(spark, data_dir), run_sql(JACCARD_JOIN_SQL, data_dir, "documents")
    )
