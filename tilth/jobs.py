"""Registry of the jobs that run on a directory of source tables, keyed by name.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tilth.analytics import hourly_series, segments, sketches, summaries, trends
from tilth.models import (
    anomalies,
    calibration,
    clipping,
    conductivity,
    gap_fill,
    soil_states,
    temperature,
)
from tilth.plans import (
    catch_up,
    exports,
    incremental,
    landing,
    merges,
    publishing,
    reports,
    retention,
    series,
    stored_tree,
)
from tilth.quality import clocks, faults, fill_audits, source_audits
from tilth.streaming import hourly, ingest, live, ranges, sessions

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        exports.instant_documents,
        exports.device_tree_export,
        exports.device_status_documents,
        incremental.incremental_refresh,
        incremental.rename_refresh,
        catch_up.catch_up_reports,
        retention.age_out_history,
        incremental.hourly_table_upsert,
        landing.land_readings,
        landing.validate_export,
        merges.merge_feed_into_history,
        merges.live_table_merge,
        publishing.full_refresh,
        publishing.full_refresh_device,
        publishing.allow_list_refresh,
        publishing.cursor_refresh,
        publishing.resume_publish,
        publishing.publish_plan,
        reports.clean_readings,
        reports.clean_readings_device,
        reports.hourly_report,
        reports.hourly_report_device,
        reports.live_report,
        reports.live_report_device,
        reports.nest_hourly,
        reports.nest_live,
        stored_tree.latest_cursor,
        stored_tree.explode_keys,
        stored_tree.filter_since,
        stored_tree.flatten_stored_tree,
        stored_tree.device_backlog,
        series.project_readings,
        series.distinct_readings,
        series.pivot_readings,
        series.ordered_instants,
        series.backward_fill,
        series.forward_fill,
        series.repair_range,
        series.forward_fill_device,
        clocks.repair_clocks,
        faults.reporting_gaps,
        faults.stuck_sensor_runs,
        faults.out_of_range_episodes,
        faults.range_violations,
        faults.spike_readings,
        fill_audits.daily_repair_counts,
        fill_audits.fill_scope_differences,
        fill_audits.stale_live_values,
        source_audits.dropped_readings_audit,
        source_audits.conflicting_readings,
        source_audits.late_messages,
        source_audits.delivery_delays,
        hourly_series.rolling_day_mean,
        hourly_series.time_weighted_hourly_mean,
        hourly_series.interpolated_hourly_series,
        hourly_series.watering_cycles,
        summaries.daily_rollup,
        summaries.hour_of_day_profile,
        summaries.fleet_outlier_devices,
        sketches.approx_value_quantiles,
        sketches.approx_error_codes,
        sketches.approx_reporting_coverage,
        segments.compress_series,
        segments.level_shift_segments,
        trends.sensor_correlations,
        trends.sensor_drift,
        anomalies.soil_anomaly_scores,
        conductivity.ec_soft_sensor,
        calibration.calibration_offsets,
        clipping.sigma_clipped_ranges,
        gap_fill.learned_gap_fill,
        soil_states.soil_state_clusters,
        temperature.temperature_forecast,
        hourly.stream_hourly_mean,
        hourly.stream_closed_hours,
        ingest.stream_ingest,
        ingest.stream_join_messages,
        live.stream_latest,
        live.stream_refresh,
        ranges.stream_repair_range,
        ranges.stream_range_alerts,
        sessions.stream_device_sessions,
    )
}
