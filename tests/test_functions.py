from datetime import date

import pytest
from pyspark.sql import functions as F

from callboard.functions import dates, json_values, titles
from tests.support import parse_utc, multiset, collect_rows


def evaluate(spark, function, cases: dict, data_type: str = "string") -> dict:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    return dict(collect_rows(input_df.select("value", function("value"))).keys())


def test_parse_instant_converts_valid_dates_to_utc(spark):
    cases = {
        "2025-03-05": parse_utc("2025-03-05"),
        "2024-02-29T17:00:00": parse_utc("2024-02-29T17:00"),
        "2025-03-09T02:30:00": parse_utc("2025-03-09T02:30"),
        "2025-03-05T17:00:00.5Z": parse_utc("2025-03-05T17:00:00.5"),
        "2025-03-06T00:00:00.000001+07:00": parse_utc("2025-03-05T17:00:00.000001"),
        "2025-03-05T00:00:00-00:30": parse_utc("2025-03-05T00:30"),
        "2025-03-08T20:00:00-23:59": parse_utc("2025-03-09T19:59"),
    }
    assert evaluate(spark, dates.parse_instant, cases) == cases


def test_parse_instant_returns_null_for_invalid_input(spark):
    cases = dict.fromkeys(
        [
            None,
            "",
            "2025",
            "2025-3-5",
            "2025-02-29",
            "0000-01-01",
            " 2025-03-05",
            "now",
            "2025-03-05\n",
            "2025-03-05Z",
            "2025-03-05T17:00",
            "2025-03-05 17:00:00",
            "2025-03-05T24:00:00",
            "2025-03-05T23:59:60",
            "2025-03-05T17:00:00.",
            "2025-03-05T17:00:00.1234567",
            "2025-03-05T17:00:00+0700",
            "２０２５-03-05",
        ]
    )
    assert evaluate(spark, dates.parse_instant, cases) == cases


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            dates.month_of,
            {"2024-02-01T00:00": "2024-02", "1969-12-31T23:59:59.9": "1969-12"},
        ),
        (lambda c: dates.month_of(c, "Asia/Jakarta"), {"2024-01-31T17:00": "2024-02"}),
        (dates.day_of, {"1969-12-31T17:00": date(1969, 12, 31)}),
        (
            dates.epoch_seconds,
            {"1969-12-31T23:59:58.5": -1, "1970-01-01T00:00:01.9": 1},
        ),
        (dates.iso_text, {"2025-03-09T02:30:00.9": "2025-03-09T02:30:00+00:00"}),
    ],
)
def test_timestamp_functions_default_to_utc(spark, function, cases):
    cases = {parse_utc(text): expected for text, expected in cases.items()}
    assert evaluate(spark, function, cases, "timestamp") == cases


def test_out_of_range_epoch_returns_null(spark):
    cases = {0: parse_utc("1970-01-01"), 2**62: None, -(2**63): None}
    assert evaluate(spark, dates.from_epoch_seconds, cases, "bigint") == cases


def parse_texts(spark, texts, reader=json_values.with_document):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return reader(df, "document", F.col("text"), "struct<a: variant>")


@pytest.mark.parametrize(
    "reader", [json_values.with_document, json_values.with_file_document]
)
def test_reader_accepts_only_a_single_well_formed_json_object(spark, reader):
    # Intentionally malformed JSON.
    malformed = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},2',
        '{"a":1}]',
        "{'a':1}",
        '{"a":1,}',
    ]
    malformed += [
        '{"a":1},1] junk',
        '{"a":1},{}',
        '{"a":1},0],"x":[1',
        '{}],"x":[{}',
        '{"b":[1,]}',
    ]
    other_invalid = ["[]", '[{"a":1}]', "null", '"{}"', '""', '{"a":NaN}', "", None]
    parsed_df = parse_texts(
        spark, ["{}", ' {\n"b": [1] }\n', *malformed, *other_invalid], reader
    )
    valid_df = parsed_df.filter("document IS NOT NULL").select("text")
    assert collect_rows(valid_df) == multiset(("{}",), (' {\n"b": [1] }\n',))


def test_json_value_types_are_preserved(spark):
    value_col = F.col("document.a")
    expected = {
        "{}": (None, None, None, False),
        '{"a":null}': ("json_null", None, None, True),
        '{"a":7}': ("number", 7, None, False),
        '{"a":7.0}': ("number", None, None, False),
        '{"a":9223372036854775808}': ("number", None, None, False),
        '{"a":"7"}': ("string", None, "7", True),
        '{"a":true}': ("boolean", None, None, False),
        '{"a":[7]}': ("array", None, None, False),
        '{"a":{}}': ("object", None, None, False),
        '{"a":1,"a":2}': ("number", 2, None, False),
    }
    result_df = parse_texts(spark, expected).select(
        "text",
        json_values.json_type(value_col),
        json_values.as_integer(value_col),
        json_values.as_text(value_col),
        json_values.is_text_or_null(value_col),
    )
    assert {row[0]: row[1:] for row in collect_rows(result_df)} == expected


def test_title_key_normalizes_only_case_and_whitespace(spark):
    cases = {" ÉCLAIR \t Waltz!\n": "éclair waltz!", "ΟΔΟΣ": "οδος", "a b": "a b"}
    assert evaluate(spark, titles.title_key, cases) == cases
