from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import collect_sorted_tuples, create_df
from tilth.functions.clock import shift_time
from tilth.operators.quantiles import exact_quantiles
from tilth.operators.timeline import (
    BLOCK,
    Timeline,
    following,
    max_before,
    previous,
    sum_after,
    sum_before,
)

SCANS = {
    "before": previous("x"),
    "after": following("x"),
    "highest": max_before("x"),
    "behind": sum_before("x"),
    "ahead": sum_after("x"),
}
KEYS = st.tuples(st.sampled_from(["Tank 10", "Tank 7", "Ｔ", "🌱"]), st.integers(0, 12))


def reference_scan(rows: list[tuple], chained: bool) -> list[tuple]:
    result = []
    for name, time, x in rows:
        window_rows = [
            row for row in rows if row[2] is not None and (chained or row[0] == name)
        ]
        earlier = [row[2] for row in window_rows if row[:2] < (name, time)]
        later = [row[2] for row in window_rows if row[:2] > (name, time)]
        nearest = (earlier[-1] if earlier else None, later[0] if later else None)
        result.append(
            (
                name,
                time,
                x,
                *nearest,
                max(earlier, default=None),
                sum(earlier),
                sum(later),
            )
        )
    return result


@pytest.mark.parametrize("chained", [False, True])
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(KEYS, st.none() | st.integers(-9, 9), min_size=15),
    st.sets(KEYS, max_size=25),
)
def test_scan_is_independent_of_block_boundaries(spark, chained, values, boundaries):
    rows = [(*key, values[key]) for key in sorted(values)]
    timeline = Timeline(("name",), "time", chained, tuple(sorted(boundaries)))
    scanned_df = timeline.scan(
        create_df(spark, rows, "name string, time bigint, x bigint"), SCANS
    )
    assert collect_sorted_tuples(scanned_df) == reference_scan(rows, chained)


@pytest.mark.parametrize("chained", [False, True])
def test_skewed_key_is_split_into_balanced_blocks(spark, chained):
    row_count = 600_000
    df = spark.range(row_count).selectExpr(
        "IF(id % 3 = 0, 7, id % 1000) AS deviceid",
        "TIMESTAMP_NTZ '2024-03-01' + IF(id % 3 = 0, id, id * 1000000) * INTERVAL 1 MICROSECOND AS time",
    )
    timeline = Timeline.fit(df, ["deviceid"], "time", chained)
    partition_sizes_df = (
        timeline.with_block(df)
        .groupBy(BLOCK, *([] if chained else ["deviceid"]))
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < row_count / 12
    assert chained or {device for device, _ in timeline.cuts} == {7}


def test_block_boundaries_support_timestamps_after_year_9999(harsh_spark):
    rows = [
        (1, datetime(9999, 12, 31, hour, minute))
        for hour in range(12, 24)
        for minute in range(5)
    ]
    df = create_df(harsh_spark, rows, "id bigint, time timestamp_ntz")
    shifted_df = df.withColumn("time", shift_time(col("time")))
    timeline = Timeline.fit(shifted_df, ["id"], "time")
    numbered_df = (
        timeline.scan(shifted_df, {"position": sum_before("1")})
        .orderBy("time")
        .select("position")
    )
    assert len(timeline.cuts) > 3
    assert [row.position for row in numbered_df.collect()] == list(range(len(rows)))


def test_exact_quantiles_match_numpy(harsh_spark):
    rng = random.Random(3)
    groups = {
        1: [rng.gauss(0, 5) for _ in range(300)],
        2: [float(rng.randrange(4)) for _ in range(100)],
        3: [2.5],
    }
    df = create_df(
        harsh_spark,
        [(g, x) for g, values in groups.items() for x in values],
        "g bigint, x double",
    )
    probabilities = {"least": 0, "p10": 0.1, "median": 0.5, "most": 1}
    actual = {
        g: stats
        for g, *stats in exact_quantiles(df, ["g"], "x", probabilities).collect()
    }
    assert actual.keys() == groups.keys()
    for group, values in groups.items():
        assert actual[group] == pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))]
        )
