"""Edge-case tests for row-level expressions."""

import json
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions import dates, json_values, numbers, text
from tests.support import collect_sorted_rows, table

UUID = "0a1b2c3d-0000-4000-8000-00000000abcd"

CONVERSIONS = {
    text.as_uuid: {
        UUID: UUID,
        UUID.upper(): UUID,
        UUID[:-1]: None,
        UUID + "\n": None,
        UUID.replace("-", ""): None,
    },
    text.as_integer: {
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1.0": None,
        "\t1": None,
        "٣": None,
    },
    dates.parse_iso_timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "1500-01-01": datetime(1500, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-1",
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
            ]
        ),
    },
    dates.parse_day_first_date: {
        "01.02.2024": date(2024, 2, 1),
        **dict.fromkeys(
            [
                "31.04.2024",
                "1.2.2024",
                " 01.02.2024",
                "01.02.2024 00:00:00",
                "2024-02-01",
            ]
        ),
    },
    dates.parse_day_first_timestamp: {
        "31.03.2024 02:30:59": datetime(2024, 3, 31, 2, 30, 59),
        **dict.fromkeys(["31.03.2024", "31.03.2024 02:30:60", "30.02.2024 00:00:00"]),
    },
}


@pytest.mark.parametrize("convert", CONVERSIONS, ids=lambda convert: convert.__name__)
def test_strict_conversions_ignore_daylight_saving(spark, configure, convert):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    cases = {**CONVERSIONS[convert], "": None, None: None}
    converted_df = table(spark, "raw string", [(raw,) for raw in cases]).withColumn(
        "typed", convert(F.col("raw"))
    )
    assert dict(converted_df.collect()) == cases


def test_length_check_counts_characters_not_bytes(spark):
    names_df = table(spark, "name string", [("abc",), ("абв",), ("абвг",), (None,)])
    assert dict(names_df.selectExpr("name", text.fits("name", 3)).collect()) == {
        "abc": True,
        "абв": True,
        "абвг": False,
        None: None,
    }


def test_enum_ordinal_follows_declared_order(spark):
    labels_df = table(spark, "label string", [("a",), ("z",), ("Z",), (None,)])
    ordinals_df = labels_df.withColumn(
        "position", text.enum_ordinal(F.col("label"), ["z", "a"])
    )
    assert dict(ordinals_df.collect()) == {"z": 1, "a": 2, "Z": None, None: None}


@pytest.mark.parametrize(
    ("today", "age"),
    [(date(2021, 2, 28), 20), (date(2021, 3, 1), 21), (date(2024, 2, 29), 24)],
)
def test_age_in_years_handles_leap_day_birth_date(spark, today, age):
    person_df = table(spark, "born date", [(date(2000, 2, 29),)])
    assert person_df.select(dates.age_in_years("born", today)).first()[0] == age


def test_ratios_round_once_with_halves_away_from_zero(spark):
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("0.014999999999", 3),
        ("9999999.999999999999", 7),
        ("-1", -8),
        ("1", 0),
    ]
    amounts_df = table(
        spark,
        "amount decimal(29,12), parts bigint",
        [(Decimal(amount), divisor) for amount, divisor in cases],
    )
    for amount, divisor, ratio in collect_sorted_rows(
        amounts_df.selectExpr("*", numbers.rounded_ratio("amount", "parts", 12))
    ):
        assert ratio == (
            (amount / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if divisor
            else None
        )


def test_percent_changes_round_halves_away_from_zero(spark):
    cases = [
        (-1010, 5, -1061),
        (1010, 5, 1061),
        (1010, -5, 960),
        (2**31 - 1, 100, 2**32 - 2),
        (None, 5, None),
    ]
    cases += [(2**62, 50, 3 * 2**61), (1010, -205, -1061)]
    changes_df = table(spark, "amount bigint, percent int, expected bigint", cases)
    assert changes_df.filter(
        f"NOT expected <=> {numbers.change_by_percent('amount', 'percent')}"
    ).isEmpty()


KEYS = st.text(st.sampled_from('ends"\\ {}[],:яё\n😀'), max_size=4)
NUMBERS = st.integers(-(10**12), 10**12) | st.floats(-1e6, 1e6)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | KEYS | st.sampled_from(["12", "{}"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=6,
)

# Synthetic JSON documents, most of them intentionally malformed.
EDGE_CASE_DOCUMENTS = [
    '{"a": 1, "b": 2, "a": "3"}',
    '{"\\u0061": 1, "a": 2}',
    ' {"a": 1e2} ',
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    '{"a": 1},{"end": 0}',
    '{"a": 1},{"end": 0}]',
    '{"a": 1}]',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '[{"a": 1}]',
    '"{}"',
    '""',
    "null",
    "5",
    "",
    " ",
    "{}",
    '{"a": "tab\there"}',
    '{"a": "\\q"}',
]


def parse_strict_json(document):
    try:
        return json.loads(document, parse_constant=int)
    except ValueError:
        return None


def expected_json_conversions(value):
    """Return the expected (string, number, integer) conversions of a JSON value."""
    number = float(value) if type(value) in (int, float) else None
    integer = (
        int(value)
        if type(value) in (int, str) and re.fullmatch("[+-]?[0-9]+", str(value))
        else None
    )
    return value if isinstance(value, str) else None, number, integer


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(KEYS, JSON_VALUES, max_size=4), min_size=10, max_size=25)
)
def test_object_entries_match_python_json_parser(spark, objects):
    rng = random.Random(1)
    valid_documents = [
        json.dumps(value, ensure_ascii=rng.random() < 0.5) for value in objects
    ]
    documents = {
        *EDGE_CASE_DOCUMENTS,
        *valid_documents,
        *(document[: rng.randrange(len(document))] for document in valid_documents),
    }
    entries_expr = json_values.object_entries(json_values.to_tagged_value("document"))
    conversion_exprs = [
        json_values.as_string("e.value"),
        json_values.as_number("e.value", "double"),
        json_values.as_integer("e.value", "bigint"),
    ]
    members_expr = (
        f"transform({entries_expr}, e -> struct(e.key, {', '.join(conversion_exprs)}))"
    )
    for document, members in (
        table(spark, "document string", [(d,) for d in documents])
        .selectExpr("*", members_expr)
        .collect()
    ):
        parsed = parse_strict_json(document)
        if isinstance(parsed, dict):
            assert sorted(map(tuple, members)) == sorted(
                (key, *expected_json_conversions(value))
                for key, value in parsed.items()
            )
        else:
            assert members is None, document


def test_get_member_returns_last_value_for_duplicate_key_in_valid_object(spark):
    value_expr = json_values.as_integer(
        json_values.get_member(json_values.to_tagged_value("document"), "a")
    )
    result_df = table(
        spark, "document string", [(d,) for d in EDGE_CASE_DOCUMENTS]
    ).selectExpr("*", f"{value_expr} AS a")
    assert dict(result_df.dropna().collect()) == {
        EDGE_CASE_DOCUMENTS[0]: 3,
        EDGE_CASE_DOCUMENTS[1]: 2,
    }


def test_get_member_returns_null_for_malformed_json(spark):
    rng = random.Random(1)

    def corrupt_document(document):
        position = rng.randrange(len(document))
        return (
            document[:position]
            + rng.choice(["", *'{}[],:"\\ 0x\t', "\\u12"])
            + document[position + rng.randrange(2) :]
        )

    # Variants of a synthetic document with a duplicate key, each intentionally corrupted at one position.
    documents = {
        corrupt_document('{"a": "5", "b": {"c": [1]}, "a": "-2"}') for _ in range(5000)
    }
    value_expr = json_values.as_string(
        json_values.get_member(json_values.to_tagged_value("document"), "a")
    )
    for document, actual in (
        table(spark, "document string", zip(documents))
        .selectExpr("*", value_expr)
        .collect()
    ):
        assert (
            actual
            == expected_json_conversions((parse_strict_json(document) or {}).get("a"))[
                0
            ]
        ), document


def test_get_member_supports_special_characters_in_keys(spark):
    key = 'it\'s `a` \\ "key"'
    documents_df = table(spark, "document string", [(json.dumps({key: 4}),)])
    assert (
        documents_df.selectExpr(
            json_values.get_member(json_values.to_tagged_value("document"), key)
        ).first()[0]
        == "4"
    )
