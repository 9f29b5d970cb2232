from __future__ import annotations

import json
import math
import random
import sys
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, lit, map_keys

from tests.support import create_df
from tilth.functions import clock
from tilth.functions.json_text import (
    parse_object_members,
    serialize_payload,
    serialize_readings,
    tag_strings,
    untag_strings,
)
from tilth.functions.numbers import fixed_point, parse_number


def evaluate(spark, column_fn, inputs, data_type):
    df = create_df(spark, list(enumerate(inputs)), f"place bigint, x {data_type}")
    return [row[0] for row in df.orderBy("place").select(column_fn(col("x"))).collect()]


def test_fixed_point_rounds_exact_binary_value_to_one_decimal(spark):
    ties = [n / 20 for n in range(-4_000, 4_000)]
    values = [
        *ties,
        *(
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (-math.inf, math.inf)
        ),
    ]
    values += [
        -0.0,
        5e-324,
        1234567.25,
        1e15 + 0.25,
        2.0**53,
        1e22,
        2.0**63,
        -1e23,
        sys.float_info.max,
    ]
    expected = [f"{value:.1f}".replace("-0.0", "0.0") for value in values]
    assert evaluate(spark, fixed_point, values, "double") == expected


@pytest.mark.parametrize("decimals", [0, 2, 3, 6])
def test_fixed_point_matches_python_across_precisions_and_magnitudes(spark, decimals):
    rng = random.Random(decimals)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 25) for _ in range(2_000)]
    values += [0.5, 2.5, -0.125, -0.5 / 10**decimals, 1.5 / 10**decimals]
    formatted = evaluate(
        spark, lambda value: fixed_point(value, decimals), values, "double"
    )
    assert formatted == [f"{value:z.{decimals}f}" for value in values]


def test_serialize_payload_handles_nested_types(spark):
    payload_df = spark.sql(r"""SELECT named_struct(
            'z.text', 'a "é"\\\n', 'id', 9007199254740993L, 'on', true, 'nothing', NULL, 'day', DATE '2024-03-10',
            'times', array(TIMESTAMP_NTZ '2024-03-10 02:30:00', TIMESTAMP_NTZ '2024-03-10 02:30:00.5', NULL),
            'by', map(
                'é', array(named_struct('v', 0.35D)), 'B', array(NULL, named_struct('v', double('nan'))), 'a', NULL),
            'exact', 2.449BD, 'none', array()) AS payload""")
    (body,) = payload_df.select(
        serialize_payload(col("payload"), payload_df.schema[0].dataType)
    ).first()
    assert body == (
        r'{"z.text":"a \"é\"\\\n","id":9007199254740993,"on":true,"nothing":null,"day":"2024-03-10",'
        '"times":["2024-03-10T02:30:00","2024-03-10T02:30:00.500000",null],'
        '"by":{"B":[null,{"v":null}],"a":null,"é":[{"v":0.3}]},"exact":2.4,"none":[]}'
    )


def test_serialize_readings_omits_null_and_non_finite_values(spark):
    def serialize_body(value):
        return serialize_readings(
            ['a "₂"', "b"], array(value, lit(None).cast("double"))
        )

    bodies = evaluate(
        spark, serialize_body, [0.35, None, math.nan, -math.inf], "double"
    )
    assert bodies == ['{"a \\"₂\\"":0.3}', "{}", "{}", "{}"]


def test_parse_number_accepts_only_well_formed_finite_decimals(spark):
    cases = {
        "-1.5e2": -150.0,
        "+7": 7.0,
        "7d": None,
        ".5": None,
        "1e999": None,
        "7\n": None,
        "inf": None,
    }
    assert evaluate(spark, parse_number, cases, "string") == list(cases.values())


def test_clock_functions_ignore_session_time_zone(harsh_spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 9, 18, 30, 0, 120_000),
        datetime(2024, 11, 3, 1, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 0, 0, 1),
    ]
    hour_starts = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    labels = [
        f"{start.isoformat()} - {(start + timedelta(hours=1)).time()}"
        for start in hour_starts
    ]

    def apply(column_fn, inputs=timestamps, data_type="timestamp_ntz"):
        return evaluate(harsh_spark, column_fn, inputs, data_type)

    assert apply(clock.shift_time) == [ts + timedelta(hours=8) for ts in timestamps]
    assert apply(clock.floor_hour) == hour_starts
    assert apply(clock.iso_timestamp) == [ts.isoformat() for ts in timestamps]
    assert apply(clock.epoch_micros) == [
        (ts - datetime(1970, 1, 1)) // timedelta.resolution for ts in timestamps
    ]
    assert apply(clock.hour_label, hour_starts) == labels
    assert apply(clock.label_start, labels, "string") == hour_starts


def test_label_start_rejects_invalid_or_unpadded_timestamps(spark):
    labels = [
        "2024-13-01T00:00:00 - 01:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01 00:00:00",
        "junk",
        None,
    ]
    labels += [
        "2024-1-1T0:0:0",
        "2024-01-01T00:00:00-01:00:00",
        "2024-01-01T00:00:00\n",
    ]
    assert set(evaluate(spark, clock.label_start, labels, "string")) == {None}


def test_parse_object_members_accepts_only_well_formed_objects(spark):
    # Fuzz the parser by randomly corrupting a synthetic document.
    document = (
        r' {"a": {"b\"": -1.5e3, "c": [1, "x\\", {"d": null}]}, "é": "12", "e": true} '
    )
    rng = random.Random(5)
    texts = [document, '{"a":NaN}', '{"a":01}', '{"a":1,}', '{},{"end":0}]']
    texts.append(json.dumps({"long": "x\n" * 50_000}))
    for _ in range(4_000):
        text = document
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text))
            inserted = rng.choice([*"{}[]\",:\\ 1e.-\t'", ""])
            num_removed = rng.randint(0, 2)
            text = text[:offset] + inserted + text[offset + num_removed :]
        texts.append(text)

    def get_expected_keys(text):
        try:
            parsed = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        return {f"s{key}" for key in parsed} if isinstance(parsed, dict) else None

    keys = evaluate(
        spark,
        lambda text: map_keys(parse_object_members(tag_strings(text))),
        texts,
        "string",
    )
    for text, actual_keys in zip(texts, keys, strict=True):
        assert (None if actual_keys is None else set(actual_keys)) == get_expected_keys(
            text
        ), text
    assert evaluate(
        spark, lambda text: untag_strings(tag_strings(text)), [document], "string"
    ) == [document]
