"""Check physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.samples import RANGE_RULES, SENSORS, at
from tests.support import create_df, write_tables
from tilth.files import ManagedFolder
from tilth.jobs import JOBS
from tilth.operators.catalogue import get_sensors_by_description
from tilth.operators.wide import pivot_device_readings
from tilth.quality import source_audits
from tilth.scratch import new_scratch_path
from tilth.sources.tables import SCHEMAS, Fleet, Telemetry, read_table
from tilth.streaming.live import LatestReadingsJob


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "daily_repair_counts",
        "reporting_gaps",
        "spike_readings",
        "rolling_day_mean",
        "late_messages",
    ],
)
def test_windows_are_partitioned_linear_time_and_avoid_python_udfs(
    harsh_spark, awkward_dir, plan_of, job
):
    plan = plan_of(JOBS[job](harsh_spark, awkward_dir))
    assert "Window" in plan
    assert not re.search(
        "SinglePartition|unboundedfollowing|Python|InArrow|Cartesian|NestedLoop", plan
    )


def test_device_time_and_sensor_filters_are_pushed_down(spark, two_tanks_dir, plan_of):
    telemetry = (
        Telemetry.from_parquet(spark, two_tanks_dir)
        .only_devices([7, 8])
        .after(at("15:00"))
    )
    plan = plan_of(
        pivot_device_readings(
            telemetry, get_sensors_by_description(telemetry.fleet, ["Soil - PH"])
        ).rows
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    for condition in (
        "In(deviceid, [7,8])",
        "GreaterThan(devicetimestamp,",
        "EqualTo(sensorid,2)",
    ):
        assert condition in pushed_filters


def test_top_five_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        JOBS["fleet_outlier_devices"](spark, awkward_dir)
    )


@pytest.fixture(scope="module")
def plain_spark(spark):
    """Return a session with auto-broadcast disabled that optimizes skew joins only if no extra shuffle is needed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "200k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    return session


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    """Write skewed tables: device 7 sends a third of the messages, and message 7 holds a quarter of the readings."""
    folder = tmp_path_factory.mktemp("hot")
    ids = spark.range(120_000, numPartitions=4)
    device = "IF(id % 3 = 0, 7, id % 500) AS deviceid"
    sent_at = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 0.1 SECOND"
    reading = "id AS seq", "1L AS sensorid", "sin(id) AS value"
    tables = {
        "sensors": create_df(spark, SENSORS[:1], SCHEMAS["sensors"]),
        "range_rules": create_df(spark, RANGE_RULES[:1], SCHEMAS["range_rules"]),
        "stored_documents": create_df(spark, [], SCHEMAS["stored_documents"]),
        "devices": spark.range(500).selectExpr(
            "id AS deviceid", "string(id) AS devicename"
        ),
        "devicedata": ids.selectExpr(
            "id AS dataid", device, f"{sent_at} AS devicetimestamp"
        ),
        "sensordata": ids.selectExpr(*reading, "IF(id % 4 = 0, 7, id) AS dataid"),
        "reading_feed": ids.selectExpr(
            *reading,
            device,
            f"{sent_at} AS devicetimestamp",
            f"{sent_at} AS receivedat",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_joins_handle_device_and_message_skew_without_broadcast(
    plain_spark, hot_dir, plan_of
):
    pivoted_df = pivot_device_readings(
        Telemetry.from_parquet(plain_spark, hot_dir)
    ).rows
    pivoted_df.toArrow()
    plan = plan_of(pivoted_df)
    assert "Broadcast" not in plan
    assert set(re.findall(r"SortMergeJoin\(skew=true\) (\w+)", plan)) == {
        "Inner",
        "LeftSemi",
    }


def test_conflict_count_partitions_scale_with_input_size(
    spark, hot_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(source_audits, "_READINGS_PER_TASK", 5_000)
    conflicts_df = source_audits.conflicting_readings(spark, hot_dir)
    assert re.search(
        r"hashpartitioning\(deviceid.*value.*, 24\)", plan_of(conflicts_df)
    )
    assert [(row.readings, row.distinct_values) for row in conflicts_df.collect()] == [
        (30_001, 30_001)
    ]


def test_conflict_join_and_merge_partitions_scale_with_input_size(
    spark, hot_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(source_audits, "_READINGS_PER_TASK", 5_000)
    plan = re.sub(
        r"#\d+L?", "", plan_of(source_audits.conflicting_readings(spark, hot_dir))
    )
    assert "hashpartitioning(dataid, 24)" in plan
    assert "hashpartitioning(deviceid, devicetimestamp, sensordescription, 24)" in plan


def test_signed_zeros_do_not_conflict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source_audits, "_READINGS_PER_TASK", 4)
    values = [(message, value) for message in range(20) for value in (0.0, -0.0)] + [
        (0, 1.0)
    ]
    data_dir = write_tables(
        tmp_path,
        devices=[(1, "A")],
        sensors=SENSORS,
        devicedata=[(message, 1, at(f"01:{message:02d}")) for message in range(20)],
        sensordata=[
            (seq, message, 1, value) for seq, (message, value) in enumerate(values)
        ],
    )
    conflicts_df = source_audits.conflicting_readings(spark, data_dir)
    assert [(row.readings, row.distinct_values) for row in conflicts_df.collect()] == [
        (3, 2)
    ]


def find_unhandled_skew_joins(df) -> list[str]:
    """Execute ``df`` and return the joins that read a skewed shuffle without skew join optimization."""
    df.toArrow()

    def walk(node, parent_join: str | None):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan(), None)
        elif name.endswith("QueryStage"):
            partition_sizes = (
                list(node.mapStats().get().bytesByPartitionId()) if parent_join else [0]
            )
            if (
                max(partition_sizes) > max(50_000, sum(partition_sizes) / 6)
                and "skew=true" not in parent_join
            ):
                yield parent_join
            yield from walk(node.plan(), None)
        else:
            for i in range(node.children().size()):
                yield from walk(
                    node.children().apply(i),
                    node.simpleString(9) if "Join" in name else parent_join,
                )

    return list(walk(df._jdf.queryExecution().executedPlan(), None))


def latest_readings(spark, data_dir):
    job = LatestReadingsJob(
        Fleet.from_parquet(spark, data_dir), new_scratch_path(spark, "latest")
    )
    job.process(read_table(spark, data_dir, "reading_feed"), 0)
    return job.result()


def test_with_names_handles_skew_before_aggregation_unlike_plain_join(
    plain_spark, hot_dir
):
    telemetry = Telemetry.from_parquet(plain_spark, hot_dir)
    messages_df = telemetry.devicedata
    fleet = telemetry.fleet
    joined_dfs = messages_df.join(fleet.devices, "deviceid"), fleet.with_names(
        messages_df
    )
    aggregated_dfs = [
        df.groupBy("deviceid").agg(F.max("devicetimestamp")) for df in joined_dfs
    ]
    assert [len(find_unhandled_skew_joins(df)) for df in aggregated_dfs] == [1, 0]


@pytest.mark.parametrize(
    "job",
    [
        *map(
            JOBS.get,
            [
                "live_report",
                "live_report_device",
                "nest_live",
                "ordered_instants",
                "publish_plan",
            ],
        ),
        latest_readings,
    ],
)
def test_jobs_have_no_unhandled_skew_joins(plain_spark, hot_dir, monkeypatch, job):
    captured_dfs = []
    df_cls = type(plain_spark.range(0))
    with monkeypatch.context() as patch:
        patch.setattr(
            df_cls,
            "write",
            property(
                lambda df, write=df_cls.write.fget: captured_dfs.append(df) or write(df)
            ),
        )
        patch.setattr(ManagedFolder, "remove", ManagedFolder.remove_at_exit)
        captured_dfs.append(job(plain_spark, hot_dir))
    assert [join for df in captured_dfs for join in find_unhandled_skew_joins(df)] == []
    assert plain_spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
