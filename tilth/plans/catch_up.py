"""Compute the hourly and live reports, resuming from each device's last published hour in the live store."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tilth.config import CLOCK_SHIFT_HOURS, DOCUMENT_ROOT, FALLBACK_VALUE
from tilth.functions.clock import shift_time
from tilth.operators.cleaning import NAMED_DEVICE_KEY, FillScope
from tilth.operators.documents import HOURLY, LIVE, compute_hourly_and_live
from tilth.operators.joins import skew_join
from tilth.operators.wide import HOUR
from tilth.plans.publishing import open_or_restore_store
from tilth.scratch import materialize, new_scratch_path, scratch_scope
from tilth.sinks.store import DocumentStore
from tilth.sinks.tables import write_table
from tilth.sources.tables import Telemetry
from tilth.sources.tree import find_cursors_by_name, parse_stored_keys


def get_device_cursors(
    devices: DataFrame, store: DocumentStore, root: str = DOCUMENT_ROOT
) -> DataFrame:
    """Return each device's ``since`` cursor: the start of the last hour published under its name, or null."""
    cursors = find_cursors_by_name(parse_stored_keys(store.paths(root), root))
    device_cursors = devices.join(cursors, col("devicename") == col("nodename"), "left")
    return materialize(device_cursors.selectExpr("deviceid", "latest_start AS since"))


def filter_from_cursors(telemetry: Telemetry, cursors: DataFrame) -> Telemetry:
    """Keep messages at or after each device's ``since`` cursor (in report time), or all if it is null."""
    report_time = shift_time(col("devicetimestamp"), telemetry.fleet.shift_hours)
    messages = skew_join(telemetry.devicedata, cursors, ["deviceid"])
    return replace(
        telemetry,
        devicedata=messages.filter(
            isnull("since") | (report_time >= col("since"))
        ).drop("since"),
    )


@scratch_scope()
def catch_up(
    telemetry: Telemetry,
    store: DocumentStore,
    output: str,
    root: str = DOCUMENT_ROOT,
    scope: FillScope = FillScope.GLOBAL,
) -> DataFrame:
    """Write the ``hourly`` and ``live`` tables from unpublished messages and return their union.

    The last published hour may have been incomplete, so it is recomputed. Fills do not use messages
    from before the cursor. The store is only listed, never modified.
    """
    cursors = get_device_cursors(telemetry.fleet.named_devices, store, root)
    reports = compute_hourly_and_live(filter_from_cursors(telemetry, cursors), scope)
    keys = ("kind", *reversed(NAMED_DEVICE_KEY), "since", "report_time")
    tables = []
    for kind, report, time_col in zip(
        (HOURLY, LIVE), reports, (HOUR, "devicetimestamp")
    ):
        df = report.rows.join(cursors, "deviceid").withColumns(
            {"kind": lit(kind), "report_time": col(time_col)}
        )
        tables.append(
            write_table(
                report.with_rows(df).unpivot(keys, value="{s}"), f"{output}/{kind}"
            )
        )
    return DataFrame.union(*tables)


def catch_up_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    devices: Iterable[int] | None = None,
    shift_hours: int = CLOCK_SHIFT_HOURS,
    fallback: float = FALLBACK_VALUE,
) -> DataFrame:
    """Compute the hourly and live reports from each device's last hour in a store holding ``stored_documents``."""
    output = output or new_scratch_path(spark, "catch-up")
    telemetry = Telemetry.from_parquet(
        spark, data_dir, shift_hours=shift_hours, fallback=fallback
    )
    return catch_up(
        telemetry.only_devices(devices),
        open_or_restore_store(spark, data_dir, f"{output}/store"),
        output,
    )
