"""Test that pseudonymization is format-preserving, consistent and reversible. All PII and keys here are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hearthcast.llm.feistel import Feistel
from hearthcast.llm.pii import pseudonymize, pseudonymize_text, restore_text
from hearthcast.llm.queries import pii_pseudonyms
from hearthcast.llm.settings import SECRET_CONFIG_KEY, pseudonym_secret
from hearthcast.llm.tables import read_documents
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_tables_equal, configured

SECRET = "made up for the test"

PII_SAMPLES = {
    "email": ["Jo.Doe+x1@mail.example.com", "jo.doe+x1@MAIL.example.com"],
    "secret": ["0123456789abcdef" * 2, "ghp_" + "Ab1" * 12],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "ip": ["192.0.2.17", "255.10.0.99"],
    "date": ["2000-02-29", "29.02.2000", "02/29/2000", "1900-01-01", "2099-12-31"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+442079460958"],
}
NON_PII_TEXT = "4111111111111112 GB83WEST12345698765432 666-45-6789 256.1.1.1 1.2.3.4.5 2001-02-29 4.0 12345 a@b"


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def passes_luhn(value):
    digits = [int(char) for char in value[::-1] if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


@pytest.fixture(scope="module")
def new(spark):
    """Return the pseudonyms of ``PII_SAMPLES`` by kind, each extracted from a text that contains the value twice."""
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    texts = [f"Né: {value}; <{value}>." for _, value in samples]
    result = pseudonymize(make_documents(spark, texts), SECRET).withColumn(
        "back", restore_text(F.col("text"), SECRET)
    )
    pseudonyms = {kind: [] for kind in PII_SAMPLES}
    for (kind, value), text, row in zip(
        samples, texts, result.orderBy("doc_id").collect(), strict=True
    ):
        pseudonym = row.text[4 : 4 + len(value)]
        assert (row.text, row.pii_kinds, row.n_pii) == (
            text.replace(value, pseudonym),
            [kind] * 2,
            2,
        )
        assert pseudonym != value and row.back == text
        pseudonyms[kind].append(pseudonym)
    return pseudonyms


def test_pseudonyms_preserve_format_and_validity(new):
    assert all(
        list(map(shape, new[kind])) == list(map(shape, PII_SAMPLES[kind]))
        for kind in set(PII_SAMPLES) - {"secret"}
    )
    assert all(map(passes_luhn, new["card"])) and all(map(passes_mod_97, new["iban"]))
    assert all(map(ipaddress.IPv4Address, new["ip"])) and new["email"][0].endswith(
        ".com"
    )
    assert re.fullmatch("[0-9a-f]{32}", new["secret"][0]) and new["secret"][
        1
    ].startswith("ghp_")
    assert [phone[:3] for phone in new["phone"][::2]] == ["+1 ", "+44"]


def test_pseudonyms_are_consistent_across_formats_of_the_same_value(new):
    assert (
        new["card"][0] == new["card"][1].replace(" ", "")
        and new["email"][0].lower() == new["email"][1].lower()
    )
    assert re.sub(r"\D", "", new["phone"][0])[1:] == new["phone"][1].replace("-", "")
    assert (
        len(
            set(
                map(
                    datetime.strptime, new["date"], ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
                )
            )
        )
        == 1
    )
    assert all(1900 <= date.fromisoformat(day).year <= 2099 for day in new["date"][3:])


def test_feistel_network_is_a_reversible_key_dependent_permutation(spark):
    digits = F.expr("array(id % 7, id div 7 % 2, id div 14)")
    bases = F.lit([7, 2, 31])
    permuted = [Feistel(key).permute(digits, bases) for key in ("one", "other")]
    rows = (
        spark.range(434)
        .select(
            digits,
            *permuted,
            Feistel("one", backwards=True).permute(permuted[0], bases),
        )
        .collect()
    )
    assert sorted(row[1] for row in rows) == sorted(row[0] for row in rows)
    assert (
        all(row[3] == row[0] for row in rows)
        and sum(row[1] in (row[0], row[2]) for row in rows) < 12
    )


def test_non_pii_and_edge_case_rows_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        NON_PII_TEXT,
        NON_PII_TEXT,
        "7" * 200_000,
        "a." * 100_000,
        "x" * 200_000 + "@",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[None] * len(texts))
    )
    result = pseudonymize(docs.withColumn("n_pii", F.lit("old")), SECRET).toArrow()
    assert_tables_equal(result.drop_columns(["n_pii", "pii_kinds"]), docs.toArrow())
    assert set(result["n_pii"].to_pylist()) == {0}
    assert pseudonymize(make_documents(spark, []), SECRET).collect() == []


def test_detects_adjacent_values_at_end_of_very_long_text(spark):
    values = "+1 (202) 555-0143 192.0.2.17 4111111111111111 4111111111111111 2000-02-29T10:00:00"
    [row] = pseudonymize(
        make_documents(spark, ["word " * 400_000 + values]), SECRET
    ).collect()
    assert (
        row.pii_kinds == ["phone", "ip", "card", "card", "date"]
        and len(row.text) == row.n_chars
    )


def test_query_uses_session_secret_without_python_udfs_or_shuffles(
    spark, small_dir, capsys
):
    with configured(spark, {SECRET_CONFIG_KEY: SECRET}):
        result = pii_pseudonyms(spark, small_dir)
    result.explain()
    assert (
        not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
        and not result.filter("n_pii > 0").isEmpty()
    )
    restored_df = result.select(
        "doc_id", restore_text(F.col("text"), SECRET).alias("text")
    )
    assert_tables_equal(
        restored_df, read_documents(spark, small_dir).select("doc_id", "text").toArrow()
    )


def test_missing_secret_warns_and_empty_secret_raises(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        pseudonym_secret(spark)
    with pytest.raises(ValueError, match="secret"):
        pseudonymize_text(F.col("text"), "")
