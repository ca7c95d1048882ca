import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows
from tests.support import assert_same_rows
from viewkin.llm.feistel import FeistelCipher
from viewkin.llm.pseudonyms import pseudonymize, depseudonymize, rewrite

# The key and all PII in this file are synthetic test data or published example numbers.
KEY = b"test key"
PII_SAMPLES = {
    "Ann.Example7@mail.example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "29/02/2000": "date",
    "192.0.2.17": "ipv4",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonymized_digits(text):
    return re.sub(r"\D", "", rewrite(text, FeistelCipher(KEY))[0])


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_cipher_is_an_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size)) and (
        size < 10 or ciphertexts != sorted(ciphertexts)
    )
    assert [
        FeistelCipher(KEY, inverse=True).number(ciphertext, size, "tweak")
        for ciphertext in ciphertexts
    ] == list(range(size))


@settings(max_examples=200, deadline=None)
@given(
    st.binary(min_size=1),
    st.permutations(list(PII_SAMPLES)),
    st.sampled_from([", ", " é ", ".\n"]),
)
def test_pseudonyms_are_valid_format_preserving_and_reversible(key, values, separator):
    text = separator.join(values)
    pseudonymized, spans = rewrite(text, FeistelCipher(key))
    assert [(text[start:end], kind) for kind, start, end in spans] == [
        (value, PII_SAMPLES[value]) for value in values
    ]
    assert (
        sum(value in pseudonymized for value in values if PII_SAMPLES[value] != "date")
        == 0
    )
    assert all(
        (a.isdigit(), a.isupper(), a.islower())
        == (b.isdigit(), b.isupper(), b.islower())
        for a, b in zip(text, pseudonymized)
    )
    assert rewrite(pseudonymized, FeistelCipher(key, inverse=True)) == (text, spans)


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymized_digits("4111-1111-1111-1111") == pseudonymized_digits(
        "4111111111111111"
    )
    assert (
        pseudonymized_digits("+1 (202) 555-0143")
        == pseudonymized_digits("+12025550143")
        == "1" + pseudonymized_digits("202.555.0143")
    )
    date_digits = pseudonymized_digits("1999-12-31T08")
    assert (
        date_digits[8:] == "08"
        and pseudonymized_digits("12/31/1999") == date_digits[4:8] + date_digits[:4]
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE89370400440532013001",
        "2001-02-29",
        "256.1.1.1",
        "1.2.3.4.5",
        "666-45-6789",
        "v2 at 3.14",
    ],
)
def test_invalid_pii_candidates_are_unchanged(text):
    assert rewrite(text, FeistelCipher(KEY)) == (text, [])


def test_pseudonyms_are_consistent_across_documents_and_round_trip(spark):
    doc_rows = (
        make_document_rows(["call 202-555-0143", "202-555-0143 4111111111111111"])
        + EDGE_CASE_ROWS
    )
    pseudonymized_df = pseudonymize(documents(spark, doc_rows), KEY)
    first, second = (
        pseudonymized_df.where("size(replaced) > 0").orderBy("doc_id").collect()
    )
    assert (
        first.text[5:] == second.text[:12] != "202-555-0143"
        and len(second.replaced) == 2
    )
    assert_same_rows(
        depseudonymize(pseudonymized_df, KEY).select(
            "doc_id", "text", "lang", "source"
        ),
        doc_rows,
    )
