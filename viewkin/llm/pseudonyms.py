"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value that passes validation is mapped to a valid value of the same format by a keyed permutation. A
pseudonym therefore has the same format and length as the original and passes the same validation. The mapping
is consistent across documents regardless of punctuation, collision-free, and reversible with the secret key.
Formats with few values, such as dates, remain vulnerable to frequency analysis: this is pseudonymisation,
not anonymisation.
"""

import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.llm.documents import annotate
from viewkin.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Valid values for each part of a US social security number: area, group and serial.
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))

# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase)

_REPLACED_SCHEMA = (
    "text string, replaced array<struct<kind: string, start: int, end: int>>"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in `text`, and add `replaced` with the `kind` and span, in code points, of each value.

    The kinds are `email`, `iban`, `date`, `ipv4`, `card`, `ssn` and `phone`. If several match at the same offset, the
    first that validates takes precedence. Matches that fail validation, such as a wrong check digit, are left unchanged.

    Null and empty texts are returned unchanged with no replacements. Duplicate rows get identical results. An
    existing `replaced` column is overwritten, and empty input gives an empty result.
    """
    return _rewrite_documents(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using the same key."""
    return _rewrite_documents(docs, FeistelCipher(key, inverse=True))


def _rewrite_documents(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty")

    def rewrite_batch(texts: pa.Array, is_null: pa.Array) -> dict[str, Any]:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]")
        results = [
            rewrite(text, cipher) for text in texts.filter(candidate_mask).to_pylist()
        ]
        spans_iter = (spans for _, spans in results)
        rewritten = pc.replace_with_mask(
            texts, candidate_mask, pa.array([text for text, _ in results], texts.type)
        )
        return {
            "text": pc.if_else(is_null, None, rewritten),
            "replaced": [
                next(spans_iter) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
        }

    return annotate(docs, rewrite_batch, _REPLACED_SCHEMA, F.col("text").isNull())


def rewrite(text: str, cipher: FeistelCipher) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its valid PII values permuted, and the `(kind, start, end)` of each replacement."""
    parts, spans, last_end = [], [], 0
    for start in (candidate.start() for candidate in _CANDIDATE_PATTERN.finditer(text)):
        for kind, pattern, rewrite_match in _PII_FORMATS if start >= last_end else ():
            if (match := pattern.match(text, start)) and (
                pseudonym := rewrite_match(match, cipher)
            ):
                parts += [text[last_end:start], pseudonym]
                last_end = match.end()
                spans.append((kind, start, last_end))
                break
    return "".join([*parts, text[last_end:]]), spans


def _fill_template(
    template: str, characters: Iterable[str], placeholder_pattern: str = "[0-9]"
) -> str:
    """Replace successive matches of `placeholder_pattern` with `characters`, preserving the template's punctuation."""
    remaining = iter(characters)
    return re.sub(placeholder_pattern, lambda _: next(remaining), template)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _permute_alphanumeric(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Map digits to digits and letters to letters. Case is preserved but does not affect the permutation."""
    alphabets = [
        next((alphabet for alphabet in _CHARACTER_CLASSES if char in alphabet), char)
        for char in value.lower()
    ]
    permuted = cipher.choices(value.lower(), alphabets, tweak)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, permuted)
    )


def _rewrite_email(match: re.Match, cipher: FeistelCipher) -> str:
    return f"{_permute_alphanumeric(match['name'], cipher, 'email ' + match['domain'].lower())}@{match['domain']}"


def _rewrite_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(account: str) -> str:
        return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02}"

    iban = match[0].replace(" ", "")
    country, check_digits, account = iban[:2], iban[2:4], iban[4:]
    if len(account) < 11 or check_digits != compute_check_digits(account):
        return None
    account = _permute_alphanumeric(account, cipher, f"iban {country}")
    return _fill_template(
        match[0], country + compute_check_digits(account) + account, "[^ ]"
    )


def _luhn_check_digit(digits: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _rewrite_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(match[0])
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_alphanumeric(
        digits[1:-1], cipher, f"card {digits[0]}"
    )
    return _fill_template(match[0], payload + _luhn_check_digit(payload))


def _rewrite_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.choices(parts, _SSN_PARTS, "ssn"))


def _rewrite_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    octets = match[0].split(".")
    octet_ranges = [_OCTET_RANGES[len(octet)] for octet in octets]
    if not all(
        int(octet) in valid_values for octet, valid_values in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(
        map(str, cipher.choices(list(map(int, octets)), octet_ranges, "ipv4"))
    )


def _rewrite_north_american_phone(match: re.Match, cipher: FeistelCipher) -> str:
    digits = _extract_digits(match[0])
    alphabets = ["01" if digits[-10] in "01" else "23456789", *[string.digits] * 9]
    return _fill_template(
        match[0], [*digits[:-10], *cipher.choices(digits[-10:], alphabets, "phone 1")]
    )


def _rewrite_international_phone(match: re.Match, cipher: FeistelCipher) -> str:
    digits = _extract_digits(match[0])
    return _fill_template(
        match[0],
        digits[:2] + _permute_alphanumeric(digits[2:], cipher, f"phone {digits[:2]}"),
    )


def _rewrite_date(
    match: re.Match, cipher: FeistelCipher, lowest_day: int = 1
) -> str | None:
    """Permute among the dates from `FIRST_DAY` to `LAST_DAY` whose day of month is at least `lowest_day`."""

    def offset_to_date(offset: int) -> date:
        return date.fromordinal(FIRST_DAY.toordinal() + offset)

    try:
        parsed_date = date(
            **{name: int(value) for name, value in match.groupdict().items()}
        )
    except ValueError:
        return None
    if not FIRST_DAY <= parsed_date <= LAST_DAY or parsed_date.day < lowest_day:
        return None
    num_days = (LAST_DAY - FIRST_DAY).days + 1
    permuted_date = offset_to_date(
        cipher.number(
            (parsed_date - FIRST_DAY).days,
            num_days,
            "date",
            lambda n: offset_to_date(n).day >= lowest_day,
        )
    )
    return _fill_template(
        match[0],
        "".join(f"{getattr(permuted_date, name):02}" for name in match.groupdict()),
    )


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile `pattern` with lookarounds that reject matches running into a word or a longer number."""
    return re.compile(
        rf"(?<![0-9][.-])(?:{pattern})(?![A-Za-z0-9]|[.-][0-9])", re.ASCII
    )


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d)"
_DAY = r"(?P<day>\d\d)"
_EMAIL_LOCAL_PART = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}"

_CANDIDATE_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?=[+(]?\d|[A-Z]{{2}}\d|{_EMAIL_LOCAL_PART}@)", re.ASCII
)

# Supported formats, in order of precedence. Slash-separated dates are parsed month-first where possible.
# A date that only parses day-first gets a pseudonym that also only parses day-first.
_PII_FORMATS: list[
    tuple[str, re.Pattern, Callable[[re.Match, FeistelCipher], str | None]]
] = [
    (
        "email",
        re.compile(
            rf"(?P<name>{_EMAIL_LOCAL_PART})@(?P<domain>(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}})"
        ),
        _rewrite_email,
    ),
    (
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        _rewrite_iban,
    ),
    (
        "date",
        re.compile(rf"(?<!\d[.-]){_YEAR}[-/]{_MONTH}[-/]{_DAY}(?!\d|[.-]\d)", re.ASCII),
        _rewrite_date,
    ),
    ("date", _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _rewrite_date),
    ("date", _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"), _rewrite_date),
    (
        "date",
        _compile_with_boundaries(rf"{_DAY}/{_MONTH}/{_YEAR}"),
        partial(_rewrite_date, lowest_day=13),
    ),
    ("ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _rewrite_ipv4),
    (
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"
        ),
        _rewrite_card,
    ),
    ("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    (
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        ),
        _rewrite_north_american_phone,
    ),
    (
        "phone",
        _compile_with_boundaries(r"\+[2-9](?:[ .-]?\d){7,14}"),
        _rewrite_international_phone,
    ),
]
