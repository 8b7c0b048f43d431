"""Test column expressions against the Python standard library using random synthetic strings."""

import csv
import json
from random import Random
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col

from stratokeep.arguments import check_time, parse_utc_date, parse_name_list
from stratokeep.functions import text, times
from stratokeep.functions.aggregates import unique_string_at_max
from stratokeep.functions.events import sequencer_sort_key, sequencer_key_to_hex
from stratokeep.functions.policies import has_wildcard_action
from tests.support import instant


def evaluate(spark, column_fn, values: list, value_type: str = "string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"id int, value {value_type}")
    results = df.select("id", column_fn(col("value")).alias("result")).toArrow()
    return results.sort_by("id")["result"].to_pylist()


def random_texts(tokens: list[str], count: int = 3000, longest: int = 9) -> list[str]:
    rng = Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, longest))) for _ in range(count)
    ]


def test_sequencers_of_any_length_sort_numerically(spark):
    values = random_texts(list("00019afAF"), longest=26)
    df = spark.createDataFrame([(value,) for value in values], "value string")
    ordered = [
        int(row.value, 16)
        for row in df.orderBy(sequencer_sort_key(col("value"))).collect()
    ]
    assert ordered == sorted(ordered)
    assert ordered[-1] > 2**64


def test_sequencer_hex_is_normalized_and_invalid_values_become_zero(spark):
    values = ["00A0", "1" + "0" * 30, "f", "000", "", None, "xyz", "0x1", "é", "1 "]
    canonical = evaluate(
        spark, lambda value: sequencer_key_to_hex(sequencer_sort_key(value)), values
    )
    assert canonical == ["a0", "1" + "0" * 30, "f", *["0"] * 7]


def test_unique_string_at_max_is_null_unless_top_ranked_rows_agree(spark):
    rng = Random(1)
    strings = ["", "\0", "a", "a\0", "ab", "b", "\x7f", "é"]
    groups = [
        [
            (rng.choice([None, 1, 2]), rng.choice(strings))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(2000)
    ]
    expected = []
    for group in groups:
        max_rank = max(rank or 0 for rank, _ in group)
        top_values = {value for rank, value in group if rank == max_rank}
        expected.append(top_values.pop() if len(top_values) == 1 else None)
    records = [
        (group_id, *row) for group_id, group in enumerate(groups) for row in group
    ]
    df = spark.createDataFrame(records, "id int, rank int, value string")
    result_df = (
        df.groupBy("id").agg(unique_string_at_max("value", col("rank"))).orderBy("id")
    )
    assert [value for _, value in result_df.collect()] == expected


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|", "^", "\\"])
def test_csv_fields_matches_csv_module(spark, delimiter):
    lines = random_texts(
        ["a", " ", "é", "\\", "\u2028", '"', '"', '""', delimiter, delimiter]
    )
    expected = [next(csv.reader([line], delimiter=delimiter)) for line in lines]
    assert (
        evaluate(spark, lambda line: text.csv_fields(line, delimiter), lines)
        == expected
    )


def test_csv_fields_handles_very_long_values(spark):
    value = 'x"y,' * 200_000
    line = 'a,"' + value.replace('"', '""') + '",b'
    assert evaluate(spark, text.csv_fields, [line]) == [["a", value, "b"]]


def test_percent_decode_matches_urllib(spark):
    escapes = "%2B %25 %41 %c3 %A9 %E2 %82 %AC %ed %A0 %80 %F0 %9F %F4 %90 %C0 %E0 %FF".split()
    keys = random_texts(
        ["a", "+", "%", "%2", "é", "😀", " ", *escapes], count=20_000, longest=6
    )
    assert evaluate(spark, text.percent_decode, keys) == [unquote(key) for key in keys]


def test_percent_encode_round_trips(spark):
    keys = random_texts(["a", "+", "%", "%41", "*", "/", " ", "\n", "😀"])
    assert [unquote(key) for key in evaluate(spark, text.percent_encode, keys)] == keys


def test_parse_json_object_accepts_only_well_formed_objects(spark):
    valid_json = '{"a": "x\\"y", "b": [1, {"c": null}], "A": "other"}'
    documents = [valid_json[:size] for size in range(len(valid_json) + 1)]
    documents += [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    documents += [
        valid_json[:i] + char + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for char in "\t]x"
    ]
    documents += [
        valid_json + suffix
        for suffix in [" ", "x", "}", "]", ",", ",{}", "{}", "]}", ",1"]
    ]
    documents += [
        "{'a': 'x'}",
        '{"b": NaN}',
        '{"a": "1", "a": "2"}',
        f"[{valid_json}]",
        '""',
        "null",
    ]

    def parse_with_stdlib(document: str) -> dict | None:
        try:
            parsed = json.loads(document, parse_constant=int)
        except ValueError:
            return None
        return {"a": parsed.get("a")} if isinstance(parsed, dict) else None

    parsed = evaluate(
        spark, lambda document: text.parse_json_object(document, "a string"), documents
    )
    assert parsed == [parse_with_stdlib(document) for document in documents]


def test_wildcards_are_detected_only_in_actions(spark):
    cases = {
        '{"Statement": {"Action": "s3:*"}}': True,
        '{"Statement": [{"Action": "s3:Get"}, {"Effect": "Deny", "Action": ["a", "*"]}]}': True,
        '{"Statement": [{"Action": ["s3:\\u002a"]}]}': True,
        '{"Statement": [{"Action": "s3:Get", "Resource": "*"}, {"NotAction": "*"}]}': False,
        '{"statement": {"Action": "*"}}': False,
        '{"Statement": [{"Action": "*"}': None,
        "[]": None,
    }
    assert evaluate(spark, has_wildcard_action, list(cases)) == list(cases.values())


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    # The second timestamp falls in the DST gap of the test session's time zone.
    iso_strings = [
        "2024-01-21T23:59:59.999999",
        "2024-03-10T02:30:00",
        "1969-12-31T23:59:59.5",
    ]
    timestamps = [instant(value) for value in iso_strings]

    def apply_to_timestamps(column_fn) -> list:
        return evaluate(spark, column_fn, timestamps, "timestamp")

    assert apply_to_timestamps(times.format_event_time) == [
        f"{value[:19]}Z" for value in iso_strings
    ]
    assert apply_to_timestamps(times.hour_start) == [
        instant(f"{value[:13]}:00") for value in iso_strings
    ]
    assert apply_to_timestamps(times.hour_of_day) == [23, 2, 23]
    assert apply_to_timestamps(times.utc_date) == [value.date() for value in timestamps]
    assert list(map(str, apply_to_timestamps(times.week_start))) == [
        "2024-01-15",
        "2024-03-04",
        "1969-12-29",
    ]


INVALID_TIMESTAMPS = [
    "2024-01-20",
    "2024-01-20T00:00:00",
    "2024-01-20 00:00:00Z",
    "2024-01-20T00:00:00Z\n",
    "2024-01-20T00:00:00Z' OR ''='",
    "2024-01-20T00:00:00.5Z",
    "2024-1-20T00:00:00Z",
    "2023-02-29T00:00:00Z",
    "2024-01-20T25:00:00Z",
    "٢٠٢٤-01-20T00:00:00Z",
]


def test_parse_event_time_accepts_only_valid_timestamps_in_log_format(spark):
    parsed = evaluate(
        spark, times.parse_event_time, ["2024-02-29T23:59:59Z", *INVALID_TIMESTAMPS]
    )
    assert parsed == [instant("2024-02-29T23:59:59"), *[None] * len(INVALID_TIMESTAMPS)]


@pytest.mark.parametrize("value", INVALID_TIMESTAMPS)
def test_rejects_malformed_time_argument(value):
    with pytest.raises(ValueError):
        check_time(value)


@pytest.mark.parametrize(
    "value", ["2024-02-30", "20240115", "2024-1-5", "2024-01-15T00:00:00"]
)
def test_rejects_malformed_date_argument(value):
    with pytest.raises(ValueError):
        parse_utc_date(value)


def test_parse_name_list():
    assert parse_name_list("") == []
    assert parse_name_list("a,B,") == parse_name_list(("a", "B")) == ["a", "B"]
