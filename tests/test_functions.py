"""Test column functions against plain Python using synthetic and deliberately malformed input."""

import re
from decimal import Decimal
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, rows, create_df
from viewkin.functions.scores import cosine, score_text
from viewkin.functions.text import base_spelling, get_json_field
from viewkin.functions.times import (
    days_between,
    truncate_to_hour,
    time_bucket,
    within_minutes,
)
from viewkin.operators.interactions import parse_lines


def apply_column_function(spark, function, values, data_type="string"):
    input_df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(input_df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_parse_lines_splits_on_commas_and_trims_only_spaces(spark, kind):
    expected = {
        " a , b ": ("a", "b"),
        "a,b,c": ("a", "b"),
        "\ta,b\u00a0": ("\ta", "b\u00a0"),
        '"a,b",c': ('"a', 'b"'),
        "a": ("a", None),
        "a,": ("a", ""),
        ",b": ("", "b"),
        "": ("", None),
        None: (None, None),
    }
    lines_df = create_df(
        spark, [(line,) for line in expected], "line string"
    ).withColumn("value", F.col("line").cast(kind))
    assert {
        row.line: (row.customer, row.product) for row in parse_lines(lines_df).collect()
    } == expected


def test_score_text_uses_scientific_notation_below_one_thousandth(spark):
    expected = {
        0.0: "0.0",
        1.0: "1.0",
        0.89: "0.89",
        0.001: "0.001",
        0.0005: "5.0E-4",
        1.25e-7: "1.25E-7",
    }
    assert apply_column_function(spark, score_text, expected, "double") == expected


def test_score_text_uses_shortest_round_trip_representation(spark):
    scores = [2.0**-power for power in range(80)] + [
        1 / n**0.5 for n in range(1, 10**9, 999_331)
    ]
    for score, text in apply_column_function(
        spark, score_text, scores, "double"
    ).items():
        assert Decimal(text) == Decimal(repr(score))


def test_mathematically_equal_cosines_are_equal_doubles(spark):
    counts_df = create_df(
        spark,
        [(m, 7, 3 * m * m) for m in range(1, 200)],
        "co bigint, n1 bigint, n2 bigint",
    )
    assert counts_df.select(cosine("co", "n1", "n2")).distinct().count() == 1


def test_cosine_avoids_overflow_on_large_counts(spark):
    counts_df = create_df(
        spark, [(4 * 10**9, 8 * 10**9, 8 * 10**9)], "co bigint, n1 bigint, n2 bigint"
    )
    assert rows(counts_df.select(cosine("co", "n1", "n2"))) == [(0.5,)]


def test_base_spelling_normalizes_only_padding_and_ascii_case(spark):
    expected = {" \tp1 ": "P1", "grün ß": "GRüN ß", "\u00a0a": "\u00a0A", " ": ""}
    assert apply_column_function(spark, base_spelling, expected) == expected


def test_get_json_field_requires_well_formed_object(spark):
    large_number = "1" * 45
    expected = {
        '{"k": 7}': "7",
        '{"k": "null"}': "null",
        f'{{"k": {large_number}}}': large_number,
        '{"a": 1, "a": 2, "k": 3}': "3",
    }
    expected |= dict.fromkeys(
        [
            '{"k": null}',
            '{"k": 1} x',
            '{"k": 1}]',
            '{"k": 1},2',
            "{'k': 1}",
            '[{"k": 1}]',
            "",
        ]
    )
    assert (
        apply_column_function(spark, lambda text: get_json_field(text, "k"), expected)
        == expected
    )


def test_time_arithmetic_ignores_daylight_saving(tight):
    timestamps_df = create_df(
        tight,
        [(timestamp_at(110), timestamp_at(140))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    result_df = timestamps_df.select(
        truncate_to_hour("b"),
        time_bucket("b", 30) - time_bucket("a", 30),
        within_minutes("a", "b", 30),
        days_between(F.col("a"), F.col("b")),
    )
    assert_same_rows(result_df, [(timestamp_at(120), 1, True, 1 / 48)])


def parse_query_parameters(query):
    decoded = "" if re.search("%(?![0-9A-Fa-f]{2})", query) else unquote(query)
    return dict(param.split("=", 1) for param in decoded.split("&") if "=" in param)


QUERY_FRAGMENTS = [
    *"&&==+ %aé\n",
    "customer=",
    "product=",
    "%26",
    "%3d",
    "%25",
    "%C3",
    "%A9",
    "%E2%82",
    "%0A",
]
