"""Expressions for parsing the CSV, query string and JSON payloads of views and requests."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_csv_field(line: Column, index: int) -> Column:
    """Return the space-trimmed field at `index` of an unquoted CSV line, or null if it is missing."""
    return F.trim(F.get(F.split(line, ",", index + 2), index))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""


def percent_decode(query: Column) -> Column:
    """Decode the percent escapes in a query string as UTF-8.

    Plus signs are preserved, and invalid UTF-8 bytes are replaced with U+FFFD. A null query, or
    one with a malformed escape, yields an empty string.
    """
    decoded = F.try_url_decode(F.replace(query, F.lit("+"), F.lit("%2B")))
    return F.when(~query.rlike(_INVALID_ESCAPE_PATTERN), decoded).otherwise("")


def get_query_parameter(decoded_query: Column, name: str) -> Column:
    """Return the last value of a parameter in a decoded query string, or null if it is missing."""
    values = F.regexp_extract_all(
        decoded_query, F.lit(f"(?:^|&){re.escape(name)}=([^&]*)")
    )
    return F.try_element_at(values, F.lit(-1))


def get_json_field(document: Column, name: str) -> Column:
    """Return a top-level field of a JSON object as a string, or null if it is missing or the JSON is malformed."""
    field_value = F.from_json(document, f"`{name}` string", _STRICT_JSON_OPTIONS)[name]
    # Spark stops parsing at the closing brace. Wrap the document in an array to detect trailing content.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), document, F.lit(",0]"))) == 2
    )
    return F.when(is_single_value, field_value)


def base_spelling(key: Column) -> Column:
    """Normalize a key by trimming spaces and tabs and uppercasing ASCII letters only."""
    ascii_lowercase = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(
        F.btrim(key, F.lit(" \t")), ascii_lowercase, ascii_lowercase.upper()
    )
