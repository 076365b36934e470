"""Format-preserving pseudonyms for personal data, made with built-in functions alone.

Candidates are found by pattern and validated by checksum, range or calendar. A keyed Feistel
network then permutes each within the valid values of its format. Equal values therefore get equal
pseudonyms in every document and different values different ones, without any table of values, and
whoever has the key can turn them back.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    floor,
    format_string,
    get,
    inline,
    lit,
    lower,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from carelake.llm.expressions import bind

_FEISTEL_ROUNDS = 10

# The calendar that dates are permuted in. Its 73,049 days are 17 times 4,297.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = [17, 4297]

# Over a fifth of all days fit any one layout, so this many steps all but certainly reach one.
_MAX_CYCLE_WALK_STEPS = 128

_USUAL_CARD_DIGITS, _MOST_CARD_DIGITS = 16, 19

# The countries whose IBANs have each length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# A character of a mailbox name stays within its alphabet.
_ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ",
]

# Telephone country codes of one and two digits. All others have three.
_COUNTRY_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)

# A value is no part of a longer word or number, though a time may follow a date.
_VALUE_START = r"(?<![0-9A-Za-z])(?<!\d\.)"
_VALUE_END = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of arrays of numbers, or with `inverse` the one that undoes it."""

    key: str
    inverse: bool = False

    def permute(
        self, values: Column, radix: Callable[[Column], Column], tweak: Column
    ) -> Column:
        """Permute arrays whose number at each place lies from 0 to below `radix(place)`.

        The even and the odd places are the network's two halves. Each pass shifts one half by a
        keyed hash of the other. Another `tweak` gives an unrelated permutation.
        """

        def one_pass(state: Column, number: Column) -> Column:
            resting = F.filter(state, lambda _, place: place % 2 != number % 2)
            parts = [
                lit(self.key),
                tweak,
                F.size(state),
                number,
                resting.cast("string"),
            ]

            def shifted(value: Column, place: Column) -> Column:
                digest = sha2(concat_ws("|", *parts, place), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                moved = pmod(
                    value - shift if self.inverse else value + shift, radix(place)
                )
                return when(place % 2 == number % 2, moved).otherwise(value)

            return transform(state, shifted)

        passes = lit(sorted(range(_FEISTEL_ROUNDS), reverse=self.inverse))
        return aggregate(passes, values.cast("array<long>"), one_pass)

    def permute_digits(self, digits: Column, tweak: str) -> Column:
        """Permute arrays of decimal digits."""
        return self.permute(digits, lambda _: lit(10), lit(tweak))


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<long>")


def _replace_matches(value: Column, parts: Column, pattern: str = r"\d") -> Column:
    """`value` with `parts` in place of the matches of `pattern`."""
    gaps = split(value, pattern)
    return concat_ws(
        "", zip_with(gaps, parts, lambda gap, part: concat_ws("", gap, part))
    )


def _luhn_check_digit(payload: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return when((place % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(digit)

    terms = transform(reverse(payload), weighted)
    return pmod(aggregate(terms, lit(0).cast("long"), lambda a, b: a - b), lit(10))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """The first digit, which tells the network, stays, and the check digit is computed anew.

    In a run of more than four groups the card is the first four that pass the check, preferably
    with the first digit of a major network. The groups around it stay.
    """

    def pseudonym(digits: Column) -> Column:
        size = F.size(digits)
        length = when(size > _MOST_CARD_DIGITS, _USUAL_CARD_DIGITS).otherwise(size)

        def is_valid(start: Column) -> Column:
            check_digit = element_at(digits, start + length - 1)
            return _luhn_check_digit(F.slice(digits, start, length - 1)) == check_digit

        def replaced_from(start: Column) -> Column:
            network = F.slice(digits, start, 1)
            account = F.slice(digits, start + 1, length - 2)
            payload = concat(network, cipher.permute_digits(account, "card"))
            card = bind(payload, lambda new: concat(new, array(_luhn_check_digit(new))))
            before = F.slice(digits, 1, start - 1)
            after = F.slice(digits, start + length, size)
            return when(
                start.isNotNull(), _replace_matches(value, concat(before, card, after))
            )

        valid = F.filter(sequence(lit(1), size - length + 1, lit(4)), is_valid)
        likely = F.filter(valid, lambda start: element_at(digits, start).between(3, 6))
        return bind(get(concat(likely, valid), 0), replaced_from)

    return bind(_extract_numbers(value), pseudonym)


def _iban_pattern() -> str:
    """A country's length keeps a number that follows out of the match. Others go by their look."""
    known = [
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    other = r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){1,6}(?: ?\d{1,3})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*known, other])})"


def _iban_check_digits(country: Column, account: Column) -> Column:
    def append(rest: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (rest * when(number < 10, 10).otherwise(100) + number) % 97

    symbols = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    return lpad((98 - aggregate(symbols, lit(0), append)).cast("string"), 2, "0")


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Letters stay, and the two check digits are computed anew."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))
    moved = _replace_matches(
        account, cipher.permute_digits(_extract_numbers(account), "iban")
    )
    pseudonym = bind(
        moved, lambda new: concat(country, _iban_check_digits(country, new), new)
    )
    return when(
        substring(value, 3, 2) == _iban_check_digits(country, account), pseudonym
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The country code stays, so a number is linked whether or not it is written with it."""
    national = regexp_replace(value, _COUNTRY_CODE, "")
    moved = _replace_matches(
        national, cipher.permute_digits(_extract_numbers(national), "phone")
    )
    return concat(regexp_extract(value, _COUNTRY_CODE, 0), moved)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """No part is zero, and the area is below 900 and not 666."""

    def written(ranks: Column) -> Column:
        new_area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, ranks[1] + 1, ranks[2] + 1)

    area, group, serial = (_extract_numbers(value, r"\d+")[place] for place in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    moved = cipher.permute(ranks, lambda place: lit([898, 99, 9999])[place], lit("ssn"))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, bind(moved, written))


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Each octet keeps its number of digits."""

    def pseudonym(octets: Column) -> Column:
        def by_width(place: Column, choices: list[int]) -> Column:
            return element_at(lit(choices), F.length(octets[place].cast("string")))

        least, radices = [0, 10, 100], [10, 90, 156]
        ranks = transform(octets, lambda octet, place: octet - by_width(place, least))
        shape = regexp_replace(value, r"\d", "0")
        moved = cipher.permute(ranks, lambda place: by_width(place, radices), shape)
        new = transform(moved, lambda rank, place: rank + by_width(place, least))
        return when(array_max(octets) <= 255, _replace_matches(value, new, r"\d+"))

    return bind(_extract_numbers(value, r"\d+"), pseudonym)


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """A day has one pseudonym in all layouts. Day first is assumed wherever it is possible.

    A date that can only be month first, or has a field of one digit, is permuted until it is such
    a date again.
    """

    def step(day: Column) -> Column:
        number = datediff(day, lit(_FIRST_DAY))
        size = _DAY_RADICES[1]
        halves = array(floor(number / size), number % size)
        moved = cipher.permute(
            halves, lambda place: lit(_DAY_RADICES)[place], lit("date")
        )
        days = bind(moved, lambda new: new[0] * size + new[1])
        return date_add(lit(_FIRST_DAY), days.cast("int"))

    parts = split(value, r"\D")

    def read_as(order: str) -> Column:
        year, month, day = (parts[order.index(name)] for name in "ymd")
        start = concat_ws("-", year, month, day).try_cast("date")
        reading = struct(
            start.alias("start"),
            lit(["ymd".index(name) for name in order]).alias("places"),
            lit(13 if order == "mdy" else 1).alias("first_day"),
            when(F.length(day) == 1, 9).otherwise(31).alias("last_day"),
            when(F.length(month) == 1, 9).otherwise(12).alias("last_month"),
        )
        return when(start.between(_FIRST_DAY, _LAST_DAY), reading)

    def pseudonym(reading: Column) -> Column:
        def onward(day: Column, number: Column) -> Column:
            fits = dayofmonth(day).between(reading["first_day"], reading["last_day"])
            fits &= F.month(day) <= reading["last_month"]
            return when((number > 1) & fits, day).otherwise(step(day))

        def written(day: Column) -> Column:
            def field(place: Column, old: Column) -> Column:
                return right(split(day.cast("string"), "-")[place], F.length(old))

            return _replace_matches(
                value, zip_with(reading["places"], parts, field), r"\d+"
            )

        steps = sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS))
        return when(
            reading.isNotNull(), aggregate(steps, reading["start"], onward, written)
        )

    return bind(coalesce(*map(read_as, ("ymd", "dmy", "mdy"))), pseudonym)


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Latin letters and digits of the mailbox name are permuted. Case and the domain stay."""
    name = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    symbol = f"[{''.join(_ALPHABETS)}]"

    def pseudonym(symbols: Column) -> Column:
        def alphabet(place: Column) -> Column:
            return F.filter(lit(_ALPHABETS), lambda one: one.contains(symbols[place]))[
                0
            ]

        ranks = transform(
            symbols, lambda own, place: position(own, alphabet(place)) - 1
        )
        moved = cipher.permute(
            ranks, lambda place: F.length(alphabet(place)), lower(domain)
        )
        new = transform(moved, lambda rank, place: split(alphabet(place), "")[rank])
        return when(
            F.size(symbols) > 0,
            concat(_replace_matches(name, new, symbol), lit("@"), domain),
        )

    return bind(regexp_extract_all(name, lit(symbol), 0), pseudonym)


# Each kind's pattern, and its pseudonym for a match, which is null unless the match is valid.
_PII_TYPES = {
    "email": (
        r"[\p{L}\d_%+][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,}",
        _pseudonymise_email,
    ),
    "iban": (_iban_pattern(), _pseudonymise_iban),
    "card": (
        r"\d{4}(?:(?:[ -]\d{4}){4,6}(?![ -]\d{4}|[-/]\d)|(?:[ -]?\d{4}){3})"
        r"|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    "ip_address": (
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
        _pseudonymise_ip_address,
    ),
    "social_security": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "date": (r"\d{4}[-/.]\d\d[-/.]\d\d|\d\d?[-/.]\d\d?[-/.]\d{4}", _pseudonymise_date),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ .-]?\(?\d){7,14}",
        _pseudonymise_phone,
    ),
}


def pseudonymise(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """`doc_id` and the fields of `with_pseudonyms` for every row, repeated ones included."""
    return docs.select(
        "doc_id", inline(array(pseudonymise_text(col("text"), key, inverse)))
    )


def pseudonymise_text(text: Column, key: str, inverse: bool = False) -> Column:
    """A struct of the new `text`, the `kinds` of the values replaced in order, and `n_replaced`.

    The whole text is searched, however long, and keeps its length. Null stays null and empty stays
    empty, both with nothing replaced. `inverse` restores the original. As in any permutation, a
    value may by rare chance be its own pseudonym. Where a card overlaps another likely card in one
    run of digits, it is changed but may be neither linked nor restored. The key is part of the
    query plan, so plans and event logs need the same protection as the key.
    """
    cipher = FeistelCipher(key, inverse)
    any_kind = "|".join(pattern for pattern, _ in _PII_TYPES.values())
    candidate = f"{_VALUE_START}(?:{any_kind}){_VALUE_END}"

    def replace(value: Column) -> Column:
        def found(kind: str | None, new: Column) -> Column:
            named = struct(lit(kind).cast("string").alias("kind"), new.alias("value"))
            return bind(named, lambda one: when(one["value"].isNotNull(), one))

        attempts = [
            when(value.rlike(f"^(?:{pattern})$"), found(kind, pseudonym(value, cipher)))
            for kind, (pattern, pseudonym) in _PII_TYPES.items()
        ]
        return coalesce(*attempts, found(None, value))

    def result(replaced: Column) -> Column:
        new_text = when(
            F.size(replaced) > 0, _replace_matches(text, replaced["value"], candidate)
        )
        kinds = array_compact(replaced["kind"])
        return struct(
            new_text.otherwise(text).alias("text"),
            kinds.alias("kinds"),
            F.size(kinds).cast("long").alias("n_replaced"),
        )

    matches = when(text.rlike(r"[\d@]"), regexp_extract_all(text, lit(candidate), 0))
    return bind(transform(matches.otherwise(array()), replace), result)
