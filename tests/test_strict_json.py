"""Strict parsing accepts only a single, complete JSON object matching the schema. Malformed inputs are synthetic."""

from fallow.functions.strict_json import with_json_object
from tests.support import rows

SCHEMA = "name string, size bigint, tags map<string, string>, parts array<struct<label: string>>"
ALL_NULL_FIELDS = dict.fromkeys(["name", "size", "tags", "parts"])

VALID_CASES = {
    "{}": {},
    ' {"name": "a",\n "size": 2, "unknown": [1, {"name": 3}]}\n': {
        "name": "a",
        "size": 2,
    },
    '{"name": null, "tags": {"k": null}, "parts": [null]}': {
        "tags": [("k", None)],
        "parts": [None],
    },
    '{"name": "12", "tags": {"k": "true"}}': {"name": "12", "tags": [("k", "true")]},
    '{"name": "{\\"a\\":1}", "parts": [{"label": "[1]"}]}': {
        "name": '{"a":1}',
        "parts": [{"label": "[1]"}],
    },
    '{"name": "\\u00f8le \\ud83d\\ude00"}': {"name": "øle 😀"},
    '{"name": ""}': {"name": ""},
    '{"_seal": "text", "_corrupt": 1}': {},
}

INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"a"',
    "[{}]",
    '{"name": "a"',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]}",
    "{'size': 1}",
]
NON_STRING_VALUES = [
    "12",
    "-0.5",
    "1e-7",
    "1e400",
    "true",
    "[]",
    '["a"]',
    "{}",
    '{"a": 1, "a": 2}',
]
TYPE_MISMATCH_CASES = [
    *(f'{{"name": {value}}}' for value in NON_STRING_VALUES),
    *(f'{{"tags": {{"k": {value}}}}}' for value in NON_STRING_VALUES),
    *(
        f'{{"parts": [{{"label": "a"}}, {{"label": {value}}}]}}'
        for value in NON_STRING_VALUES
    ),
    *(
        f'{{"size": {value}}}'
        for value in ['"1"', '""', "1.5", "true", "NaN", "9" * 30]
    ),
    '{"tags": []}',
    '{"parts": {"label": "a"}}',
    '{"parts": ["a"]}',
]


def parse(spark, json_strings) -> dict:
    input_df = spark.createDataFrame([(text,) for text in json_strings], "text string")
    return dict(rows(with_json_object(input_df, "text", SCHEMA, into="parsed")))


def test_parses_valid_objects(spark):
    assert parse(spark, VALID_CASES) == {
        text: ALL_NULL_FIELDS | fields for text, fields in VALID_CASES.items()
    }


def test_rejects_malformed_or_non_object_json(spark):
    assert parse(spark, [*INVALID_JSON_OBJECTS, None]) == dict.fromkeys(
        [*INVALID_JSON_OBJECTS, None]
    )


def test_rejects_type_mismatch_at_any_depth(spark):
    assert parse(spark, TYPE_MISMATCH_CASES) == dict.fromkeys(TYPE_MISMATCH_CASES)
