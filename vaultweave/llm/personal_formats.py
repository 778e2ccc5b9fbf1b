"""PII formats: how each type is detected, validated and replaced with another valid value of the same type.

A format splits a value into fields, each paired with its domain of allowed values. ``permute`` maps all fields
jointly to new values. Separators are not fields, so a number gets the same pseudonym regardless of punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

Field = tuple[object, Sequence]
Permute = Callable[[list[Field]], list]

# The supported date range, as ordinals.
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Valid area numbers for US Social Security numbers.
SSN_AREAS = [area for area in range(1, 900) if area != 666]

# Valid IPv4 octet values, keyed by digit count.
OCTETS_BY_DIGIT_COUNT = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


@dataclass(frozen=True)
class PiiFormat:
    """``pattern`` finds candidates. ``rewrite`` returns the pseudonym of the valid value at a match's start, or None."""

    kind: str
    pattern: str
    rewrite: Callable[[str, Permute], str | None]


def _rewrite_email(text: str, permute: Permute) -> str:
    """Pseudonymize an email address, preserving character classes, letter case and the top-level domain."""
    prefix, dot, tld = text.rpartition(".")
    old_chars = re.findall("[a-z0-9]", prefix.lower())
    new_chars = iter(
        permute(
            [
                (char, digits if char in digits else ascii_lowercase)
                for char in old_chars
            ]
        )
    )
    new_prefix = re.sub(
        "[A-Za-z0-9]",
        lambda match: (
            next(new_chars).upper() if match[0].isupper() else next(new_chars)
        ),
        prefix,
    )
    return new_prefix + dot + tld


def _rewrite_iban(text: str, permute: Permute) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits.

    The match may include words that follow the IBAN, so an invalid one is retried without a trailing alphabetic group.
    """
    iban = text.replace(" ", "")
    country, check_digits, account = iban[:2], iban[2:4], iban[4:]
    if len(iban) < 15 or check_digits != _iban_check_digits(country, account):
        prefix, _, last_group = text.rpartition(" ")
        return (
            _rewrite_iban(prefix, permute) if prefix and last_group.isalpha() else None
        )
    account = "".join(
        permute(
            [(char, digits if char in digits else ascii_uppercase) for char in account]
        )
    )
    return _replace_alphanumerics(
        text, country + _iban_check_digits(country, account) + account
    )


def _rewrite_card_number(text: str, permute: Permute) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    number = _extract_digits(text)
    if not 13 <= len(number) <= 19 or number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + "".join(permute([(digit, digits) for digit in number[1:-1]]))
    return _replace_alphanumerics(text, payload + _luhn_check_digit(payload))


def _rewrite_ssn(text: str, permute: Permute) -> str | None:
    fields = list(
        zip(
            map(int, text.split("-")),
            (SSN_AREAS, range(1, 100), range(1, 10_000)),
            strict=True,
        )
    )
    return (
        "{:03}-{:02}-{:04}".format(*permute(fields))
        if _all_fields_valid(fields)
        else None
    )


def _rewrite_ip_address(text: str, permute: Permute) -> str | None:
    fields = [
        (int(octet), OCTETS_BY_DIGIT_COUNT[len(octet)]) for octet in text.split(".")
    ]
    return ".".join(map(str, permute(fields))) if _all_fields_valid(fields) else None


def _rewrite_date(text: str, permute: Permute) -> str | None:
    """Pseudonymize a year-first, DD.MM.YYYY or MM/DD/YYYY date. A date maps to the same day in all three formats."""
    field_order = {".": "dmy", "/": "mdy"}.get(text[2], "ymd")
    parts = dict(zip(field_order, map(int, re.split(r"\D", text)), strict=True))
    try:
        fields = [(date(parts["y"], parts["m"], parts["d"]).toordinal(), DATE_ORDINALS)]
    except ValueError:
        return None
    if not _all_fields_valid(fields):
        return None
    new_parts = dict(
        zip(
            "ymd",
            date.fromordinal(*permute(fields)).isoformat().split("-"),
            strict=True,
        )
    )
    return _replace_alphanumerics(
        text, "".join(new_parts[part] for part in field_order)
    )


def _rewrite_north_american_phone(text: str, permute: Permute) -> str:
    """Pseudonymize the ten digits after an optional 1. An area code or exchange starts with 0 or 1 only if the original did."""
    number = _extract_digits(text)
    fields = [(digit, digits) for digit in number[-10:]]
    for idx in (0, 3):
        leading_digit = number[idx - 10]
        fields[idx] = (leading_digit, digits[:2] if leading_digit < "2" else digits[2:])
    return _replace_alphanumerics(text, number[:-10] + "".join(permute(fields)))


def _rewrite_international_phone(text: str, permute: Permute) -> str | None:
    """Pseudonymize a plus-prefixed number of 8 to 15 digits, preserving the first two (the country or region)."""
    number = _extract_digits(text)
    if not 8 <= len(number) <= 15:
        return None
    return _replace_alphanumerics(
        text, number[:2] + "".join(permute([(digit, digits) for digit in number[2:]]))
    )


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _rewrite_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _rewrite_card_number,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    PiiFormat(
        "ip_address", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _rewrite_ip_address
    ),
    PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
        _rewrite_date,
    ),
    PiiFormat(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}",
        _rewrite_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9]\d{0,2}[ .-]?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){5,11}",
        _rewrite_international_phone,
    ),
)


def _all_fields_valid(fields: list[Field]) -> bool:
    return all(value in domain for value, domain in fields)


def _extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _replace_alphanumerics(text: str, chars: str) -> str:
    """Replace the uppercase letters and digits in ``text`` with ``chars``, preserving separators."""
    new_chars = iter(chars)
    return re.sub("[A-Z0-9]", lambda _: next(new_chars), text)


def _luhn_check_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (1 if idx % 2 else 2)
        for idx, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted_digits) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    numeric_iban = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - numeric_iban % 97:02}"
