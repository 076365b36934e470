"""Tests that pseudonyms are format-preserving, valid, deterministic and reversible with the key.

All personal data and keys in this module are synthetic.
"""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

from carelake.llm import queries
from carelake.llm.pseudonyms import pseudonymise
from tests.llm.corpus import make_dataframe, generate_text, stored
from tests.support import assert_same_rows, executed_plan, rows, spark_settings

KEY = "made-up key"

VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (555) 555-0142": "phone",
    "555.555.0142": "phone",
    "+51 987 654 321": "phone",
    "192.0.2.41": "ip_address",
    "078-05-1120": "social_security",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "12/25/2020": "date",
    "Ana.Peña+7@mail.example.com": "email",
}

INVALID_IDENTIFIERS = [
    "4111111111111112",
    "0.4111111111111111",
    "f4111111111111111e",
    "DE88 3704 0044 0532 0130 00",
    "192.0.2.256",
    "1.2.3.4.5",
    "666-05-1120",
    "078-00-1120",
    "1985-02-29",
    "1899-12-31",
    "13/13/2020",
    "version 4.0. of 2024, +12 points, @home",
]


def replaced(spark, texts, key=KEY, inverse=False) -> list[str]:
    result_df = pseudonymise(
        make_dataframe(spark, list(enumerate(texts))), key, inverse
    )
    return [text for _, text in sorted(rows(result_df.select("doc_id", "text")))]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> list:
    return [(c.isdigit(), c.isupper(), c.isascii()) if c.isalnum() else c for c in text]


def test_replaces_only_valid_identifiers_and_preserves_format(spark):
    pseudonymised = replaced(
        spark, [f"({value})." for value in [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]]
    )
    pseudonyms = dict(
        zip(
            [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS],
            [text[1:-2] for text in pseudonymised],
        )
    )
    assert [pseudonyms[value] for value in INVALID_IDENTIFIERS] == INVALID_IDENTIFIERS
    for value in VALID_IDENTIFIERS:
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)

    card_digits = [int(digit) for digit in reversed(pseudonyms["4111111111111111"])]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = pseudonyms["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(pseudonyms["192.0.2.41"])
    assert datetime.strptime(pseudonyms["12/25/2020"], "%m/%d/%Y").day > 12
    assert pseudonyms["+51 987 654 321"].startswith("+51 ")

    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (555) 555-0142"]) == "1" + extract_digits(
        pseudonyms["555.555.0142"]
    )
    assert pseudonyms["29.02.1984"].split(".")[::-1] == pseudonyms["1984-02-29"].split(
        "-"
    )


def test_reports_pii_types_in_order_at_end_of_long_text(spark):
    text = generate_text(0, 200_000) + " " + ", and ".join(VALID_IDENTIFIERS)
    result_df = pseudonymise(
        make_dataframe(spark, [(1, text), (2, None), (3, "")]), KEY
    ).drop("text")
    assert rows(result_df) == [
        (1, list(VALID_IDENTIFIERS.values()), len(VALID_IDENTIFIERS)),
        (2, [], 0),
        (3, [], 0),
    ]


def test_pseudonyms_are_one_to_one_and_reversible_only_with_same_key(spark):
    days = [date(1900, 1, 1) + timedelta(n) for n in (*range(0, 73_049, 997), 73_048)]
    values = [
        *VALID_IDENTIFIERS,
        *[f"{n % 10}.{n // 10}.0.{n}" for n in range(256)],
        *[f"{area:03d}-01-9999" for area in (1, 665, 667, 899)],
        *[
            day.strftime(date_format)
            for day in days
            for date_format in ("%Y-%m-%d", "%m/%d/%Y")
        ],
        *[f"{letter}@example.org" for letter in "abcdefghijklmnopqrstuvwxyz"],
    ]
    pseudonymised = replaced(spark, values)
    assert len(set(pseudonymised)) == len(values)
    assert sorted(pseudonymised[-26:]) == values[-26:]
    assert replaced(spark, pseudonymised, inverse=True) == values
    assert (
        sum(
            map(
                str.__eq__,
                replaced(spark, pseudonymised, "another key", inverse=True),
                values,
            )
        )
        < 30
    )


def test_corpus_round_trips_with_session_key(spark, corpus):
    with spark_settings(spark, {queries.PSEUDONYM_KEY_CONF: KEY}):
        pseudonymised_df = queries.pseudonymised_documents(spark, corpus)
    restored_df = pseudonymise(pseudonymised_df, KEY, inverse=True).select(
        "doc_id", "text"
    )
    assert_same_rows(restored_df, stored(corpus, "documents", "doc_id", "text"))
    assert not re.search("Python|Arrow|Pandas", executed_plan(pseudonymised_df))


def test_replaces_all_emails_phones_and_ips_in_supplied_corpus(spark, supplied_dir):
    pseudonymised = dict(
        rows(queries.pseudonymised_documents(spark, supplied_dir)["doc_id", "text"])
    )
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    texts = stored(supplied_dir, "documents", "doc_id", "text")
    matches = [
        (doc_id, value) for doc_id, text in texts for value in pii_pattern.findall(text)
    ]
    assert matches and not [
        value for doc_id, value in matches if value in pseudonymised[doc_id]
    ]
    assert all(
        pseudonymised[doc_id] == text
        for doc_id, text in texts
        if not re.search(r"\d", text)
    )


def test_detects_cards_and_ibans_adjacent_to_other_numbers(spark):
    values = [
        "4111 1111 1111 1111",
        "5555-5555-5555-4444",
        "ES91 2100 0418 4502 0005 1332",
        "ES91 2100 0418 45 0200051332",
        "BE68539007547034",
    ]
    templates = ["in 2024 {}", "order 7310 {}", "{} 0428 ok", "{} 12 times", "{0} {0}"]
    texts = [template.format(value) for template in templates for value in values]
    pseudonyms = replaced(spark, values)
    pseudonymised = replaced(spark, texts)
    assert not set(pseudonyms) & set(values)
    assert pseudonymised == [
        template.format(value) for template in templates for value in pseudonyms
    ]
    assert replaced(spark, pseudonymised, inverse=True) == texts


def test_replaces_card_regardless_of_preceding_four_digits(spark):
    card = "4012 8888 8888 1881"
    pseudonymised = replaced(
        spark, [f"{prefix:04d} {card}" for prefix in range(0, 10_000, 37)]
    )
    assert not [text for text in pseudonymised if card in text]


def test_pseudonyms_of_unpadded_dates_preserve_field_widths(spark):
    days = [date(1984, 1, 1) + timedelta(n) for n in range(366)]
    values = [f"{day.day}.{day.month}.{day.year}" for day in days]
    values += [f"{day.month}/{day.day}/{day.year}" for day in days]
    pseudonymised = replaced(spark, values)
    assert list(map(shape, pseudonymised)) == list(map(shape, values))
    assert sum(map(str.__eq__, pseudonymised, values)) < 3
    assert all(
        datetime.strptime(text, "%d.%m.%Y") for text in pseudonymised[: len(days)]
    )
    assert replaced(spark, pseudonymised, inverse=True) == values
