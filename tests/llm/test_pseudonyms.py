"""Test that pseudonymisation is format-preserving, consistent and reversible. All PII here is synthetic."""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farpoint.llm import queries
from farpoint.llm.feistel import permute
from farpoint.llm.pseudonyms import pseudonymise, restore
from farpoint.sources.local import local_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_table_rows,
    get_physical_plan,
    generate_prose,
)

KEY = "a key made up for the test"
PII_VALUES = {
    "email": [
        "Jo.Doe+news42@mail.example.org",
        "jo.doe+news42@mail.example.org",
        "renée_Ö@example.com",
    ],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "667-01-0001"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+4930123456"],
    "ipv4": ["192.0.2.17", "255.255.255.255", "0.10.100.9"],
}
DATE_FORMATS = {
    "1987-03-09": "%Y-%m-%d",
    "1987/03/09": "%Y/%m/%d",
    "09.03.1987": "%d.%m.%Y",
    "03/09/1987": "%m/%d/%Y",
    "March 9, 1987": "%B %d, %Y",
    "9 March 1987": "%d %B %Y",
}
PII_VALUES["date"] = [
    *DATE_FORMATS,
    "25/12/1990",
    "29/02/2000",
    "1900-01-01",
    "2099-12-31",
]
NON_PII_TEXT = (
    "4111111111111112 DE88370400440532013000 666-12-3456 123-00-4567 256.1.1.1 01.2.3.4 1.2.3.4.5 2023-02-30 "
    "13/13/2020 1492-10-12 x4111111111111111 0.4111111111111111 version 4.0 a@b @example.org 12345 "
    + "9" * 5_000
)


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def passes_luhn(number: str) -> bool:
    weighted_digits = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(number)))
    ]
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def pseudonym(spark) -> dict[str, str]:
    rows = [
        (kind, value, value) for kind, values in PII_VALUES.items() for value in values
    ]
    result_rows = pseudonymise(
        local_table(spark, "kind string, value string, text string", rows), KEY
    ).collect()
    assert [row.pii_kinds for row in result_rows] == [[row.kind] for row in result_rows]
    return {row.value: row.text for row in result_rows}


def test_feistel_network_is_a_keyed_permutation(spark):
    symbols = F.expr("array(id % 7, id div 7 % 10, 0, id div 70)")
    radices = F.lit([7, 10, 1, 13])
    encrypted_1, encrypted_2 = (
        permute(symbols, radices, F.lit(key)) for key in ("one", "two")
    )
    decrypted = permute(encrypted_1, radices, F.lit("one"), inverse=True)
    plaintext, ciphertext_1, ciphertext_2, restored = zip(
        *collect_rows(
            spark.range(910).select(symbols, encrypted_1, encrypted_2, decrypted)
        )
    )
    assert (
        sorted(ciphertext_1) == sorted(ciphertext_2) == sorted(plaintext)
        and restored == plaintext
    )
    assert (
        sum(a == b or b == c for a, b, c in zip(plaintext, ciphertext_1, ciphertext_2))
        < 10
    )


def test_changes_every_value_and_preserves_format(pseudonym):
    assert all(value != replacement for value, replacement in pseudonym.items())
    assert all(
        shape(value) == shape(replacement)
        for value, replacement in pseudonym.items()
        if "March" not in value
    )


def test_pseudonyms_are_valid(pseudonym):
    assert all(passes_luhn(pseudonym[value]) for value in PII_VALUES["card"])
    assert all(ipaddress.ip_address(pseudonym[value]) for value in PII_VALUES["ipv4"])
    assert not any(
        re.search("^(000|666|9)|-00-|-0000", pseudonym[value])
        for value in PII_VALUES["ssn"]
    )
    assert all(
        datetime.strptime(pseudonym[value], "%d/%m/%Y").day > 12
        for value in ("25/12/1990", "29/02/2000")
    )
    for iban in (pseudonym[value].replace(" ", "") for value in PII_VALUES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    for kind in ("card", "iban", "phone"):
        assert (
            len(
                {
                    extract_digits(pseudonym[value])[-10:]
                    for value in PII_VALUES[kind][:2]
                }
            )
            == 1
        )
    assert len({pseudonym[value].lower() for value in PII_VALUES["email"][:2]}) == 1
    assert (
        len(
            {
                datetime.strptime(pseudonym[value], date_format)
                for value, date_format in DATE_FORMATS.items()
            }
        )
        == 1
    )


def test_pseudonymise_and_restore_round_trip(documents, pseudonym):
    def build_rows(replacements: dict[str, str]) -> list[tuple]:
        pii_texts = [
            " ".join(replacements.values()),
            "\U0001f600(" + "),\n(".join(replacements.values()) + ").",
            f"{generate_prose(1, 20_000)} {NON_PII_TEXT} {replacements['192.0.2.17']}. At {replacements['1987-03-09']}T10:15",
        ]
        rows = [
            *enumerate([*pii_texts, NON_PII_TEXT, *EDGE_CASE_TEXTS]),
            (0, pii_texts[0]),
            (None, pii_texts[0]),
        ]
        return [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]

    originals = build_rows({value: value for value in pseudonym})
    assert_same_rows(
        pseudonymise(documents(row[:2] for row in originals), KEY).drop("pii_kinds"),
        build_rows(pseudonym),
    )
    assert_same_rows(
        restore(documents(row[:2] for row in build_rows(pseudonym)), KEY).drop(
            "pii_kinds"
        ),
        originals,
    )


def test_accepts_empty_input_and_rejects_empty_key(documents):
    assert pseudonymise(documents([]), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(documents([]), "")


def test_query_replaces_only_pii(spark, corpus_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    originals = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    pseudonymised_df = queries.pseudonymised_documents(spark, corpus_dir)
    pairs = set()
    for row in pseudonymised_df.collect():
        original = originals.pop(row.doc_id)
        assert pii_pattern.split(row.text) == pii_pattern.split(original)
        pairs.update(zip(pii_pattern.findall(original), pii_pattern.findall(row.text)))
    assert (
        not originals
        and len(pairs)
        == len({old for old, _ in pairs})
        == len({new for _, new in pairs})
        > 20
    )
    assert all(
        (old == new) == (old.isdigit() and not passes_luhn(old)) for old, new in pairs
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(pseudonymised_df))
