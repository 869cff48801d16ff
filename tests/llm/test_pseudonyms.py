"""Test that pseudonymization is format-preserving, deterministic and reversible.

All numbers, addresses and credentials here are synthetic test data.
"""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.feistel import Permutation
from meterhouse.llm.pseudonyms import pseudonymize, replace_values, restore
from tests.llm.prose import EDGE_CASE_TEXTS, load_sample_texts

FORWARD = Permutation("test secret")
BACK = Permutation("test secret", steps=-1)
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "+1 (555) 555-0142": "phone",
    "555-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "+15555550142": "phone",
    "192.0.2.44": "ip",
    "2024-02-29": "date",
    "12/31/1999": "date",
    "01.03.1975": "date",
    "Zoé.doe7@mail.example.com": "email",
}


def shape(value):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", value))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_invertible_with_no_fixed_points(size):
    permuted = [FORWARD.of_number(value, size, "t") for value in range(size)]
    assert sorted(permuted) == [
        BACK.of_number(output, size, "t") for output in permuted
    ]
    assert sorted(permuted) == list(range(size))
    assert size == 1 or all(output != value for value, output in enumerate(permuted))


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text, (finding,) = replace_values(f"é: {value}, and so on.", FORWARD)
    assert (finding["kind"], finding["start"]) == (kind, 3)
    assert text == f"é: {finding['value']}, and so on."
    assert finding["value"] != value and shape(finding["value"]) == shape(value)
    assert replace_values(text, BACK)[0] == f"é: {value}, and so on."


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 DE00370400440532013000 000-12-3456 999.1.1.1 2023-02-29 1066-10-14",
        "version 1.2.3.4.5, pi 3.4111111111111111, CC BY 4.0, 12345, the token: economy, @home",
    ],
)
def test_invalid_values_are_left_unchanged(text):
    assert replace_values(text, FORWARD) == (text, [])


def test_credential_pseudonym_preserves_key_name_and_alphabet():
    text, _ = replace_values('password=00ff00ff00 TOKEN = "ABCDEF012345"', FORWARD)
    assert re.fullmatch(
        r'password=(?!00ff00ff00)[0-9a-f]{10} TOKEN = "[A-F]{6}[0-9]{6}"', text
    )


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    text, _ = replace_values(f"{day} {day:%d.%m.%Y}", FORWARD)
    pseudonym = date.fromisoformat(text[:10])
    assert text == f"{pseudonym} {pseudonym:%d.%m.%Y}"


def test_equal_values_share_a_pseudonym_only_with_the_same_secret(docs_of):
    docs = docs_of(["4111111111111111", "word " * 100_000 + "4111-1111-1111-1111"])

    def collect_pseudonyms(secret):
        rows = pseudonymize(docs, secret).collect()
        return {row.findings[0].value.replace("-", "") for row in rows}

    assert len(
        pseudonyms := collect_pseudonyms("one")
    ) == 1 and pseudonyms != collect_pseudonyms("other")


def test_pseudonymization_round_trips_sample_corpus(docs_of, sample):
    texts = [
        *load_sample_texts(sample("sf0.01").folder).values(),
        *EDGE_CASE_TEXTS,
        "; ".join(PII_SAMPLES),
    ]
    pseudonymized = pseudonymize(docs_of(texts), "test secret")
    for row in pseudonymized.collect():
        assert (row.text != (texts[row.doc_id] or "")) == bool(row.findings)
    restored = restore(pseudonymized, "test secret").orderBy("doc_id").collect()
    assert [row.text for row in restored] == [text or "" for text in texts]
