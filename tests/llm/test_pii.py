"""Tests that pseudonyms are format-preserving, consistent, collision-free and reversible. All PII and secrets are fake."""

import re
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.llm.pii import pseudonymize, depseudonymize
from tallyhouse.scratch import materialize
from tests.building import get_physical_plan
from tests.comparing import normalize_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

SECRET = "it's a ${made-up} \\secret"


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def passes_mod_97(value: str) -> bool:
    return (
        int("".join(str(int(c, 36)) for c in value[4:] + value[:4] if c != " ")) % 97
        == 1
    )


VALUES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "5500-0000-0000-0004", passes_luhn),
    ("card", "3782 822463 10005", passes_luhn),
    ("iban", "DE89 3704 0044 0532 0130 00", passes_mod_97),
    ("iban", "GB82WEST12345698765432", passes_mod_97),
    ("phone", "+1 (555) 555-0123", lambda value: value.startswith("+1 (555)")),
    ("phone", "+44 20 7946 0958", lambda value: value.startswith("+44")),
    (
        "ssn",
        "078-05-1120",
        lambda value: not re.search("^(000|666|9)|-00-|0000$", value),
    ),
    (
        "ip",
        "192.0.2.33",
        lambda value: all(int(octet) < 256 for octet in value.split(".")),
    ),
    ("date", "2024-02-29", date.fromisoformat),
    ("date", "12/31/1999", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    (
        "email",
        "Zoé.m+1@mail.example.com",
        lambda value: value.endswith("@mail.example.com"),
    ),
    ("secret", 'token = "0123456789abcdef0123', lambda value: int(value[9:], 16)),
]


def pseudonymize_texts(spark, texts, secret=SECRET):
    return [
        text
        for _, text, *_ in collect_sorted_rows(
            pseudonymize(create_documents_df(spark, enumerate(texts)), secret)
        )
    ]


def get_format_mask(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in value
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    rows = collect_sorted_rows(
        pseudonymize(
            create_documents_df(
                spark, enumerate(f"See {value}." for _, value, _ in VALUES)
            ),
            SECRET,
        )
    )
    for (pii_type, value, is_valid), (_, text, n_replaced, pii_types) in zip(
        VALUES, rows, strict=True
    ):
        pseudonym = text.removeprefix("See ").removesuffix(".")
        assert (get_format_mask(pseudonym), n_replaced, pii_types) == (
            get_format_mask(value),
            1,
            (pii_type,),
        )
        assert pseudonym != value and is_valid(pseudonym)


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_secret(
    spark,
):
    cards = ["4111111111111111", "4111 1111 1111 1111"]
    dates = ["2024-02-29T10:00", "29.02.2024"]
    texts = [*cards, *dates, "+15555550123", "555-555-0123"]
    card, spaced_card, iso_date, dotted_date, international_phone, local_phone = (
        pseudonyms
    ) = pseudonymize_texts(spark, texts)
    assert card == spaced_card.replace(" ", "")
    assert iso_date[:10].split("-") == dotted_date.split(".")[::-1]
    assert international_phone[2:] == local_phone.replace("-", "")
    assert not set(pseudonyms) & set(pseudonymize_texts(spark, texts, "another secret"))


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "2023-02-29",
        "666-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
        "DE00370400440532013000",
        "a@b",
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_small_domains_are_permuted_without_collisions(spark):
    ip_addresses = [".".join(f"{n:04}") for n in range(10_000)]
    emails = [f"{letter}@example.com" for letter in "abcdefghijklmnopqrstuvwxyz"]
    (text,) = pseudonymize_texts(spark, [", ".join(ip_addresses + emails)])
    assert text.split(", ") != sorted(text.split(", ")) == ip_addresses + emails


def test_depseudonymize_restores_original_text(spark):
    dates_text = " ".join(
        str(date(1900, 1, 1) + timedelta(days))
        for days in (*range(0, 73_048, 97), 73_048)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, "; ".join(value for _, value, _ in VALUES) + " 2023-02-29"),
        (2, dates_text),
    ]
    pseudonymized_df = materialize(
        pseudonymize(create_documents_df(spark, rows), SECRET), "hidden"
    )
    assert collect_sorted_rows(
        pseudonymized_df.filter("n_replaced > 0").select("doc_id", "n_replaced")
    ) == [(1, len(VALUES)), (2, 755)]
    restored_df = depseudonymize(pseudonymized_df, SECRET).select("doc_id", "text")
    assert collect_sorted_rows(restored_df) == normalize_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_plan_has_no_shuffles_or_python_udfs(spark):
    plan = get_physical_plan(
        pseudonymize(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"), SECRET
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_corpus_or_secret(spark):
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymize_texts(spark, [], "")
