"""Detection patterns, validation and format-preserving replacement for each kind of PII."""

import re
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from videolake.llm.feistel import FeistelCipher

_DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
_HEXADECIMAL = digits + "abcdef"
_NATIONAL_DIGITS = 10

# Hardcoded because `calendar` only returns English month names under an English locale.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_DATE_PART = re.compile(r"\w+")
_YEAR_FIRST = ("year", "month", "day")
_MONTH_FIRST = ("month", "day", "year")
_DAY_FIRST = ("day", "month", "year")

# Accented lowercase Latin-1 letters whose uppercase form is a single Latin-1 character.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"

# Match a number only if it is not part of a word, a decimal, or a longer dotted or hyphenated number.
_BEFORE = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_AFTER = r"(?![0-9A-Za-z]|[.-][0-9])"


class PiiKind(NamedTuple):
    """A kind of PII. `replace` maps `pattern`'s capture group to text of the same length, or None if invalid."""

    name: str
    pattern: re.Pattern
    replace: Callable[[str, FeistelCipher], str | None]


def luhn_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted_digits = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def _replace_card(text: str, cipher: FeistelCipher) -> str | None:
    number = _extract_digits(text)
    if number[-1] != luhn_digit(number[:-1]):
        return None
    payload = number[0] + _replace_within_char_classes(number[1:-1], cipher, "card")
    return _substitute_digits(text, payload + luhn_digit(payload))


def _replace_iban(text: str, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(account: str) -> str:
        return f"{98 - int(''.join(str(int(char, 36)) for char in account + text[:2])) * 100 % 97:02}"

    account = text[4:].replace(" ", "")
    if len(account) < 11 or text[2:4] != compute_check_digits(account):
        return None
    account = _replace_within_char_classes(account, cipher, f"iban {text[:2]}")
    new_chars = iter(text[:2] + compute_check_digits(account) + account)
    return "".join(char if char == " " else next(new_chars) for char in text)


def _replace_ssn(text: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in text.split("-")]
    if any(part not in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.choices(parts, _SSN_PARTS, "ssn"))


def _replace_ipv4(text: str, cipher: FeistelCipher) -> str | None:
    octets = [int(part) for part in text.split(".")]
    octet_ranges = [_OCTETS_BY_DIGITS[len(part)] for part in text.split(".")]
    if any(octet not in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(map(str, cipher.choices(octets, octet_ranges, "ipv4")))


def _replace_phone(text: str, cipher: FeistelCipher) -> str | None:
    """Replace only the last ten digits, so a number maps consistently with or without its country code."""
    number = _extract_digits(text)
    if not 8 <= len(number) <= 15:
        return None
    return _substitute_digits(
        text,
        number[:-_NATIONAL_DIGITS]
        + _replace_within_char_classes(number[-_NATIONAL_DIGITS:], cipher, "phone"),
    )


def _make_date_replacer(
    *field_orders: tuple[str, ...]
) -> Callable[[str, FeistelCipher], str | None]:
    """Build a replacer that parses dates using the first of `field_orders` that yields a valid date.

    Uses cycle walking: the cipher is reapplied until the result has the same field widths and parses with the same
    field order. This makes the mapping a permutation of the dates in each format.
    """

    def parse_date(parts: list[str]) -> tuple[tuple[str, ...], int]:
        values = [
            int(part) if part.isdigit() else _SHORT_MONTHS.index(part[:3]) + 1
            for part in parts
        ]
        for order in field_orders:
            with suppress(ValueError):
                return order, date(**dict(zip(order, values))).toordinal()
        return (), 0

    def replace_date(text: str, cipher: FeistelCipher) -> str | None:
        parts = _DATE_PART.findall(text)
        order, ordinal = parse_date(parts)
        while ordinal in _DATE_ORDINAL_RANGE:
            (ordinal,) = cipher.choices([ordinal], [_DATE_ORDINAL_RANGE], "date")
            new_parts = [
                _format_date_part(part, getattr(date.fromordinal(ordinal), field))
                for part, field in zip(parts, order)
            ]
            if [*map(len, new_parts)] == [*map(len, parts)] and parse_date(
                new_parts
            ) == (order, ordinal):
                return _DATE_PART.sub("{}", text).format(*new_parts)
        return None

    return replace_date


def _format_date_part(part: str, value: int) -> str:
    if part.isdigit():
        return str(value).zfill(len(part))
    return (_SHORT_MONTHS if part in _SHORT_MONTHS else _MONTHS)[value - 1]


def _replace_email(text: str, cipher: FeistelCipher) -> str:
    """Replace Latin letters and digits before the top-level domain case-insensitively, then restore the casing."""
    prefix, dot, tld = text.rpartition(".")
    lowercased = "".join(
        char.lower() if char <= _ACCENTED[-1] else char for char in prefix
    )
    replaced = _replace_within_char_classes(lowercased, cipher, "email")
    return (
        "".join(
            new if old == lower else new.upper()
            for old, lower, new in zip(prefix, lowercased, replaced)
        )
        + dot
        + tld
    )


def _replace_secret(text: str, cipher: FeistelCipher) -> str:
    """Replace a secret so that the result is hexadecimal if and only if the input is."""
    if set(text) <= set(_HEXADECIMAL):
        return "".join(cipher.choices(text, [_HEXADECIMAL] * len(text), "secret"))
    while set(text := _replace_within_char_classes(text, cipher, "secret")) <= set(
        _HEXADECIMAL
    ):
        pass
    return text


def _replace_within_char_classes(text: str, cipher: FeistelCipher, domain: str) -> str:
    """Replace each digit or letter with one from the same character class, leaving other characters unchanged."""
    char_classes = (digits, ascii_lowercase, ascii_uppercase, _ACCENTED)
    alphabets = [
        next((char_class for char_class in char_classes if char in char_class), char)
        for char in text
    ]
    return "".join(cipher.choices(text, alphabets, domain))


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _substitute_digits(template: str, new_digits: Iterable[str]) -> str:
    digit_iter = iter(new_digits)
    return "".join(next(digit_iter) if char.isdigit() else char for char in template)


def _make_number_kind(
    name: str,
    pattern: str,
    replace: Callable[[str, FeistelCipher], str | None],
    lookahead: str = _AFTER,
) -> PiiKind:
    return PiiKind(
        name, re.compile(f"{_BEFORE}({pattern}){lookahead}", re.ASCII), replace
    )


def _make_access_key_kind(prefix_pattern: str, value_pattern: str) -> PiiKind:
    return PiiKind(
        "secret",
        re.compile(f"{prefix_pattern}({value_pattern})", re.ASCII),
        _replace_secret,
    )


# Listed in priority order: earlier kinds take precedence when matches overlap.
PII_KINDS = (
    PiiKind(
        "email",
        re.compile(
            r"(?<![\w.%+-])([\w.%+-]{1,64}@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24})"
        ),
        _replace_email,
    ),
    _make_access_key_kind(r"\b(?:AKIA|ASIA)", r"[0-9A-Z]{16}\b"),
    _make_access_key_kind(r"\b(?:gh[opsu]_|sk-|xox[abp]-)", r"[\w-]{20,256}"),
    _make_access_key_kind(
        r"(?i:key|password|secret|token)[^\w=:]{0,5}[=:]\W{0,6}", r"[\w+/-]{16,256}"
    ),
    _make_number_kind(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
        _replace_iban,
    ),
    _make_number_kind(
        "card",
        r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _replace_card,
    ),
    _make_number_kind("ssn", r"\d{3}-\d\d-\d{4}", _replace_ssn),
    _make_number_kind("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _replace_ipv4),
    _make_number_kind(
        "date",
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d",
        _make_date_replacer(_YEAR_FIRST),
        rf"(?:(?=T\d)|{_AFTER})",
    ),
    _make_number_kind("date", r"\d\d?\.\d\d?\.\d{4}", _make_date_replacer(_DAY_FIRST)),
    _make_number_kind(
        "date",
        r"\d\d?/\d\d?/\d{4}|\d\d-\d\d-\d{4}",
        _make_date_replacer(_MONTH_FIRST, _DAY_FIRST),
    ),
    _make_number_kind(
        "date", rf"\d\d?[ -]{_MONTH}[ -]\d{{4}}", _make_date_replacer(_DAY_FIRST)
    ),
    _make_number_kind(
        "date", rf"{_MONTH}\.? \d\d?,? \d{{4}}", _make_date_replacer(_MONTH_FIRST)
    ),
    _make_number_kind(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _replace_phone,
    ),
    _make_number_kind(
        "phone",
        r"\+\d{8,15}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]\d{1,8}){1,5}",
        _replace_phone,
    ),
)
