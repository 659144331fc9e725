"""Tests for consistent, reversible, format-preserving pseudonymization. All numbers, addresses and keys are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.conftest import preserves_extra_columns
from tests.llm.texts import DOCS_SCHEMA, edge_case_documents, random_text
from videolake.llm.feistel import FeistelCipher
from videolake.llm.pseudonyms import pseudonymize, replace_pii, depseudonymize

TEST_KEY = b"a key for the tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "219-09-9999": "ssn",
    "192.0.2.14": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "25/12/1987": "date",
    "25-12-1987": "date",
    "7/4/1976": "date",
    "3.10.1990": "date",
    "5 September 1961": "date",
    "17-May-2003": "date",
    "March 14, 2015": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "Renée.Öst77@mail3.example.com": "email",
    'token = "' + "0123456789abcdef" * 2 + '"': "secret",
    "AKIA" + "MADEUP0123456789": "secret",
}


def replaced(text: str, key: bytes = TEST_KEY) -> str:
    return replace_pii(text, FeistelCipher(key))[0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_cipher_is_invertible_permutation_without_fixed_points(size):
    ciphertexts = [
        FeistelCipher(TEST_KEY).number(value, size, "test") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert size == 1 or all(
        ciphertext != value for value, ciphertext in enumerate(ciphertexts)
    )
    assert [
        FeistelCipher(TEST_KEY, backwards=True).number(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ] == list(range(size))


@settings(max_examples=40)
@given(st.binary(min_size=1))
@pytest.mark.parametrize("value", PII_SAMPLES)
def test_pseudonym_is_valid_value_of_same_pii_type(value, key):
    text = f"Über {value}, and on."
    pseudonymized, spans = replace_pii(text, FeistelCipher(key))
    assert [kind for _, _, kind in spans] == [
        PII_SAMPLES[value]
    ] and pseudonymized != text
    assert re.sub(r"\w", "x", pseudonymized) == re.sub(r"\w", "x", text)
    assert replace_pii(pseudonymized, FeistelCipher(key, backwards=True)) == (
        text,
        spans,
    )


def test_pseudonyms_are_consistent_across_formats():
    assert replaced("4111 1111 1111 1111").replace(" ", "") == replaced(
        "4111111111111111"
    )
    assert replaced("+1 (202) 555-0143")[-8:] == replaced("202-555-0143")[-8:]
    assert replaced("Ann@Example.com").lower() == replaced("ann@example.com")
    assert datetime.strptime(
        replaced("29.02.2024"), "%d.%m.%Y"
    ) == datetime.fromisoformat(replaced("2024-02-29T00:00"))
    assert replaced("4111111111111111", b"another key") != replaced("4111111111111111")


@pytest.mark.parametrize("layout", ["%d/%m/%Y", "%d %b %Y", "%B %d, %Y"])
def test_distinct_dates_get_distinct_pseudonyms(layout):
    days = [
        (date(2023, 12, 1) + timedelta(offset)).strftime(layout)
        for offset in range(400)
    ]
    pseudonyms = [replaced(day) for day in days]
    assert len(set(pseudonyms)) == len(days) and all(
        day != pseudonym for day, pseudonym in zip(days, pseudonyms)
    )
    assert [
        replace_pii(pseudonym, FeistelCipher(TEST_KEY, backwards=True))[0]
        for pseudonym in pseudonyms
    ] == days


def test_values_failing_validation_are_unchanged():
    text = (
        "4111111111111112 DE88370400440532013000 666-12-3456 192.0.2.256 1.2.3.4.5 2023-02-29 1492-10-12 "
        "0.4111111111111111 Version 2.0. +1 23 a@b token = short, 13/13/2020, 31 June 2020, May 5, 1492"
    )
    assert replace_pii(text, FeistelCipher(TEST_KEY)) == (text, [])


def test_round_trip_restores_documents(frame, with_extras):
    pii_text = "; ".join(PII_SAMPLES)
    rows = [
        *edge_case_documents(),
        (8, pii_text),
        (9, f"{random_text(30_000, 9)}\n{pii_text}"),
    ]
    docs_df = with_extras(frame(DOCS_SCHEMA, rows), "pii_spans")
    pseudonymized_df = pseudonymize(docs_df, TEST_KEY)
    result = {row.doc_id: row for row in pseudonymized_df.collect()}
    assert (
        pseudonymized_df.columns == docs_df.columns
        and preserves_extra_columns(result.values())
        and "Exchange" not in get_physical_plan(pseudonymized_df)
    )
    assert [span.kind for span in result[8].pii_spans] == list(PII_SAMPLES.values())
    assert result[9].text.endswith(result[8].text) and not any(
        value in result[9].text for value in PII_SAMPLES
    )
    assert_same_rows(
        pseudonymized_df.filter("size(pii_spans) = 0").select("doc_id", "text"),
        edge_case_documents(),
    )
    assert_same_rows(
        depseudonymize(pseudonymized_df, TEST_KEY).select("doc_id", "text"), rows
    )


def test_handles_empty_input_and_rejects_empty_key(frame):
    assert pseudonymize(frame(DOCS_SCHEMA, []), TEST_KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(frame(DOCS_SCHEMA, []), b"")
