"""Range validation for a stream of readings that arrives in ``seq`` order.

A reading is accepted only if its timestamp is later than all previous ones in its series, so late
and duplicate rows are ignored. State holds only the few accepted readings per series that later
batches need. For each series in a batch, the state rows are prepended and scanned with the new rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from tilth.functions.numbers import sql_double
from tilth.operators.readings import IN_RANGE, SERIES_KEY, with_range_rules
from tilth.operators.timeline import Timeline, following, max_before, previous
from tilth.scratch import materialize, materialize_with_metrics, new_scratch_path
from tilth.sinks.logs import PART, AppendLog
from tilth.sinks.state import StateTable
from tilth.sources.tables import Fleet
from tilth.streaming.jobs import FleetJob, FleetSource
from tilth.streaming.replay import replay_feed

_READING_SCHEMA = "seq bigint, deviceid bigint, sensordescription string, devicetimestamp timestamp_ntz"


class _InOrderJob(FleetJob):
    def __init__(self, fleet: FleetSource, folder: str) -> None:
        super().__init__(fleet, folder)
        self.state = StateTable(
            self.spark,
            f"{folder}/state",
            f"{_READING_SCHEMA}, value double",
            "deviceid",
            SERIES_KEY,
        )

    def _accepted(self, usable_df: DataFrame, fleet: Fleet, batch_id: int) -> DataFrame:
        """Return the readings from state (flagged ``carried``) and the newly accepted readings.

        Each row includes the previous valid value (``last_valid``) and the timestamps of the next
        accepted reading (``next_at``) and the next valid one (``next_valid_at``).
        """
        state_df = self.state.lookup(batch_id, usable_df, SERIES_KEY)
        incoming_df = usable_df.select(*state_df.columns)
        readings_df = state_df.selectExpr(
            "*", "true AS carried", f"seq - {2**64}BD AS turn"
        ).union(incoming_df.selectExpr("*", "false AS carried", "seq AS turn"))
        readings_df = with_range_rules(readings_df, fleet).selectExpr(
            *readings_df.columns, f"{IN_RANGE} AS valid"
        )
        readings_df, metrics = materialize_with_metrics(
            readings_df, row_count="count(*)"
        )
        is_accepted = "(newest IS NULL OR devicetimestamp > newest)"
        scanned_df = Timeline.fit(readings_df, SERIES_KEY, "turn", **metrics).scan(
            readings_df,
            {"newest": max_before("devicetimestamp")},
            {
                "last_valid": previous(f"IF({is_accepted} AND valid, value, NULL)"),
                "next_at": following(f"IF({is_accepted}, devicetimestamp, NULL)"),
                "next_valid_at": following(
                    f"IF({is_accepted} AND valid, devicetimestamp, NULL)"
                ),
            },
        )
        return materialize(scanned_df.filter(is_accepted))


class RangeRepairJob(_InOrderJob):
    """Append accepted readings to ``repaired``, replacing out-of-range values with the last valid value."""

    def __init__(self, fleet: FleetSource, folder: str) -> None:
        super().__init__(fleet, folder)
        schema = f"{_READING_SCHEMA}, raw_value double, value double, repaired boolean"
        self.repaired = AppendLog(self.spark, f"{folder}/repaired", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        usable_df, fleet = self.admit(batch_df, batch_id)
        accepted_df = self._accepted(usable_df, fleet, batch_id)
        self.repaired.part(batch_id).replace(
            accepted_df.filter("NOT carried").selectExpr(
                "seq",
                *SERIES_KEY,
                "devicetimestamp",
                "value AS raw_value",
                f"IF(valid, value, coalesce(last_valid, {sql_double(fleet.fallback)})) AS value",
                "NOT valid AS repaired",
            )
        )
        retain_in_state = "next_at IS NULL OR valid AND next_valid_at IS NULL"
        self.state.save(batch_id, accepted_df.filter(retain_in_state))

    def result(self) -> DataFrame:
        return self.repaired.read().drop(PART)


class RangeAlertsJob(_InOrderJob):
    """Append a row to ``alerts`` in the batch that raises an alert and again in the batch that clears it."""

    def __init__(
        self, fleet: FleetSource, folder: str, violation_threshold: int = 3
    ) -> None:
        super().__init__(fleet, folder)
        self.strikes = violation_threshold
        schema = (
            "deviceid bigint, sensordescription string, first_bad_at timestamp_ntz, "
            "raised_at timestamp_ntz, value double, cleared_at timestamp_ntz"
        )
        self.alerts = AppendLog(self.spark, f"{folder}/alerts", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = self._accepted(*self.admit(batch_df, batch_id), batch_id)
        accepted_df = accepted_df.withColumnRenamed("next_valid_at", "cleared_at")
        incident_key = (*SERIES_KEY, "cleared_at")
        violation_number = row_number().over(
            Window.partitionBy(*incident_key).orderBy("devicetimestamp")
        )
        violations_df = accepted_df.filter("NOT valid").withColumn(
            "strike", violation_number
        )
        violations_df = violations_df.filter(col("strike") <= self.strikes).drop(
            "strike"
        )
        self.alerts.part(batch_id).replace(
            violations_df.groupBy(*incident_key)
            .agg(
                expr("count(*) AS strikes"),
                expr("every(carried) AS reported"),
                expr("min(devicetimestamp) AS first_bad_at"),
                expr("max(devicetimestamp) AS raised_at"),
                expr("max_by(value, devicetimestamp) AS value"),
            )
            .filter(
                f"strikes = {self.strikes:d} AND (NOT reported OR cleared_at IS NOT NULL)"
            )
        )
        open_violations_df = violations_df.filter(
            "cleared_at IS NULL AND next_at IS NOT NULL"
        )
        self.state.save(
            batch_id, open_violations_df.union(accepted_df.filter("next_at IS NULL"))
        )

    def result(self) -> DataFrame:
        """Return one row per alert, with a null ``cleared_at`` for open alerts."""
        alert_key = (*SERIES_KEY, "first_bad_at", "raised_at", "value")
        return (
            self.alerts.read()
            .groupBy(*alert_key)
            .agg(expr("max(cleared_at) AS cleared_at"))
        )


def stream_repair_range(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the feed's out-of-range values by forward-filling the last valid value across batches."""
    job = RangeRepairJob(
        partial(Fleet.from_parquet, spark, data_dir),
        output or new_scratch_path(spark, "repair"),
    )
    return replay_feed(job, data_dir)


def stream_range_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise one alert after three consecutive out-of-range readings and clear it when the sensor recovers."""
    job = RangeAlertsJob(
        partial(Fleet.from_parquet, spark, data_dir),
        output or new_scratch_path(spark, "alerts"),
    )
    return replay_feed(job, data_dir)
