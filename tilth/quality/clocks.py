"""Correct message timestamps from device clocks that were reset or ran ahead."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, explode, expr, lit, when

from tilth.operators.timeline import Timeline, get_rows_per_block, sum_before
from tilth.scratch import materialize_with_metrics, new_scratch_path, scratch_scope
from tilth.sinks.tables import write_table
from tilth.sources.tables import read_table


def with_fleet_time(messages: DataFrame, neighbours: int) -> DataFrame:
    """Return the timestamped messages with ``fleet_time``, the rolling median timestamp in arrival order.

    The window covers a message and ``neighbours`` rows on each side, shrinking symmetrically near
    either end of the table. Messages are numbered in balanced blocks, and rows near a boundary are
    replicated into the adjacent block, which avoids a single-partition window over the whole table.
    """
    timestamped, metrics = materialize_with_metrics(
        messages.filter("devicetimestamp IS NOT NULL"), row_count="count(*)"
    )
    numbered = Timeline.fit(timestamped, [], "dataid", chained=True, **metrics).scan(
        timestamped, {"place": sum_before("1")}
    )
    block_size = max(
        get_rows_per_block(messages.sparkSession, metrics["row_count"], chained=True),
        neighbours,
    )
    block_ids_sql = f"sequence(greatest(place - {neighbours:d}, 0) DIV {block_size}, (place + {neighbours:d}) DIV {block_size})"
    window = (
        Window.partitionBy("block")
        .orderBy("place")
        .rowsBetween(-neighbours, neighbours)
    )
    return (
        numbered.withColumn("block", explode(expr(block_ids_sql)))
        .withColumn("times", collect_list("devicetimestamp").over(window))
        .filter(f"block = place DIV {block_size}")
        .withColumn("before", expr(f"int(least(place, {neighbours:d}))"))
        .withColumn(
            "side", expr(f"int(least(before, {metrics['row_count'] - 1}L - place))")
        )
        .selectExpr(
            *messages.columns,
            "sort_array(slice(times, before - side + 1, 2 * side + 1))[side] AS fleet_time",
        )
    )


def correct_message_timestamps(
    messages: DataFrame, neighbours: int, behind: timedelta, ahead: timedelta
) -> DataFrame:
    """Replace out-of-tolerance timestamps with ``fleet_time``, adding ``original_time`` and ``status``."""
    without_timestamp = messages.filter("devicetimestamp IS NULL")
    all_messages = with_fleet_time(messages, neighbours).unionByName(
        without_timestamp, allowMissingColumns=True
    )
    clock_skew = expr("devicetimestamp - fleet_time")
    status = (
        when(clock_skew.isNull(), "missing")
        .when(-clock_skew > lit(behind), "reset")
        .when(clock_skew > lit(ahead), "ahead")
    )
    return all_messages.withColumn("status", status.otherwise("ok")).withColumns(
        {
            "original_time": col("devicetimestamp"),
            "devicetimestamp": expr("IF(status = 'ok', devicetimestamp, fleet_time)"),
        }
    )


@scratch_scope()
def repair_clocks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    neighbours: int = 25,
    behind: timedelta = timedelta(days=365),
    ahead: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Replace timestamps from reset or fast clocks with the rolling median timestamp in arrival order.

    Writes a ``devicedata.parquet`` table under ``output`` that reports can read instead of the source table.
    """
    corrected = correct_message_timestamps(
        read_table(spark, data_dir, "devicedata"), neighbours, behind, ahead
    )
    stored = write_table(
        corrected, f"{output or new_scratch_path(spark, 'clocks')}/devicedata.parquet"
    )
    return stored.selectExpr(
        "dataid",
        "deviceid",
        "original_time AS devicetimestamp",
        "fleet_time",
        "status",
        "devicetimestamp AS corrected_time",
    )
