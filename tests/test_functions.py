"""Tests comparing column functions with their Python equivalents."""

import sys
import uuid
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starload.functions import ids, json_values, list_text, numbers, text, times
from tests import awkward, by_hand
from tests.helpers import create_df, collect_rows

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
any_texts = st.lists(
    st.text(st.characters(codec="utf-8"), max_size=12), min_size=30, max_size=60
)
list_items = st.text("ab '\"\\\t\r\ntn,[]é🌱", max_size=8)


def apply(spark, column_fn, values, data_type="string"):
    input_df = create_df(spark, enumerate(values), f"place int, value {data_type}")
    result_df = input_df.orderBy("place").select(
        column_fn(col("value")).alias("result")
    )
    return [row["result"] for row in collect_rows(result_df)]


def parse_or_none(parse, value):
    try:
        return parse(value)
    except ValueError:
        return None


def test_whitespace_matches_python_isspace():
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@property_test_settings
@given(any_texts)
def test_strip_whitespace_matches_python(spark, values):
    padded = [
        f"{space}{value}{text.WHITESPACE}"
        for space, value in zip(text.WHITESPACE + "\u200b", values)
    ]
    assert apply(spark, text.strip_whitespace, padded) == [
        value.strip() for value in padded
    ]


def test_null_tokens_require_exact_case_sensitive_match(spark):
    non_tokens = [" NA", "Null", "NAN", "none", "0"]
    assert (
        apply(spark, text.null_if_token, [*text.NULL_TOKENS, None, *non_tokens])
        == [None] * 20 + non_tokens
    )


def test_string_transformations(spark):
    assert apply(
        spark, lambda v: text.remove_substring(v, "via"), ["vviaia Via", None]
    ) == ["via Via", None]
    assert apply(
        spark, lambda v: text.split_piece(v, ".|", 1), ["a.|b.|c", "a.|", "a"]
    ) == ["b", "", None]
    assert apply(
        spark, lambda v: text.truncate_after(v, "U.S"), ["U.S x\ry\nz", "UxS y"]
    ) == ["U.S\nz", "UxS y"]
    assert apply(
        spark, lambda v: text.recode(v, {"a": "b", "b": "c"}), ["a", "A", None]
    ) == ["b", "A", None]


@property_test_settings
@given(any_texts)
def test_uuid5_matches_python(spark, values):
    assert apply(spark, ids.uuid5, values) == [
        str(uuid.uuid5(uuid.NAMESPACE_URL, value)) for value in values
    ]


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    values = [None, "", ":", "a", "a:", ":a", "1", "="]
    df = create_df(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    assert df.select(ids.fingerprint("a", "b")).distinct().count() == len(values) ** 2


def test_surrogate_key_treats_null_name_as_nan(spark):
    expected_ids = [
        "7efecc64-b5ed-5dbf-b379-90a0ffcfe6df",
        "0076277e-ac5c-5c22-81b6-83b1c9ab2f6d",
    ]
    assert apply(spark, ids.mint_id, ["acme", None]) == expected_ids


@property_test_settings
@given(st.lists(st.lists(list_items | st.none(), max_size=4), min_size=20, max_size=40))
def test_list_text_matches_python_repr_and_round_trips(spark, lists):
    serialized = apply(spark, list_text.to_list_text, lists, "array<string>")
    assert serialized == [repr(items) for items in lists]
    lists_without_nulls = [
        [item for item in items if item is not None] for items in lists
    ]
    assert apply(spark, list_text.from_list_text, serialized) == lists_without_nulls


def test_list_text_handles_long_and_unterminated_items(spark):
    long_item = "a\\\"'\n" * 20_000
    inputs = [repr([long_item]), """['a', "open, 'b']""", None]
    assert apply(spark, list_text.from_list_text, inputs) == [[long_item], ["a"], None]


@pytest.mark.usefixtures("without_broadcasts")
def test_timestamps_are_parsed_and_bucketed_in_utc(spark):
    inputs = [
        *awkward.EDGE_CASE_TIMESTAMPS,
        "9999-12-31 23:59:59.999999",
        "2024-01-01\n",
        "",
    ]
    assert apply(spark, times.parse_timestamp, inputs) == [
        parse_or_none(by_hand.to_time, value) for value in inputs
    ]
    timestamps = [
        datetime(2024, 4, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    assert apply(spark, times.utc_week, timestamps, "timestamp") == [
        date(2024, 4, 1),
        date(1969, 12, 29),
        None,
    ]
    assert (
        apply(
            spark,
            lambda t: times.parse_timestamp(times.format_timestamp(t)),
            timestamps,
            "timestamp",
        )
        == timestamps
    )


def test_numbers_are_parsed_strictly(spark):
    inputs = [
        *awkward.SALARY_TEXTS,
        *awkward.EDGE_CASE_SALARY_TEXTS,
        ".5",
        "5.",
        ".",
        "1e",
        "1\n",
        "NaN",
        "",
    ]
    assert apply(spark, numbers.parse_number, inputs) == [
        parse_or_none(by_hand.to_number, value) for value in inputs
    ]


def test_strict_json_parsing_requires_single_complete_value(spark):
    cases = {
        ' {"a": 1}\n': "object",
        "[1]": "array",
        '"1"': "string",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
        "{} {}": None,
        "{}]": None,
        "1, 2": None,
        "{'a': 1}": None,
        "": None,
        None: None,
    }
    json_types = apply(
        spark,
        lambda value: json_values.json_type(json_values.parse_json_strict(value)),
        cases,
    )
    assert json_types == list(cases.values())
