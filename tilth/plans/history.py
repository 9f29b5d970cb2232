"""A growing history of readings that knows which hours new readings, names and rules change.

A new reading can back-fill hours before it and repair hours after it, at any distance. But the
cleaned cells of an hour depend on the rest of the device's history only through two values per
sensor: the previous valid one and the next raw one. The history therefore keeps one summary row per
device-hour beside the readings, with the values that the hour inherits. An hour is recomputed only
if it gets new readings or if what it inherits changes, and a calendar (`tilth.plans.calendars`)
tells which days of summaries have to be read to find that out. Fills stay within one device.

Readings of unknown devices and sensors are kept too, so they count as soon as those are registered.
A run counts once its commit is written; until then the next run takes its number and its place.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit

from tilth.config import DOCUMENT_ROOT
from tilth.files import Location
from tilth.operators.catalogue import Sensor, load_catalogue
from tilth.operators.cleaning import (
    NAMED_DEVICE_KEY,
    aggregate_boundary_values,
    resolve_cells,
)
from tilth.operators.documents import STALE, to_documents, document_path
from tilth.operators.joins import skew_join, filter_by_keys
from tilth.operators.readings import HAS_VALUE, INSTANT_KEY, to_report_time
from tilth.operators.timeline import Timeline, following, previous
from tilth.operators.wide import (
    DEVICE_HOUR_KEY,
    HOUR,
    RangeRuleTemplate,
    WideFrame,
    pivot_first,
)
from tilth.plans.calendars import (
    calendar_table,
    find_affected_days,
    compute_calendar_updates,
)
from tilth.scratch import materialize_with_metrics
from tilth.session import limit_codegen_method_size, run_concurrently
from tilth.sinks.state import BATCH, TOMBSTONE, StateTable
from tilth.sinks.tables import DAY, partition_values_sql, with_day
from tilth.sources.tables import SCHEMAS, Fleet, Telemetry

# Rows of the feed have no ``dataid``, and a ``seq`` of their own that a stored reading may have too.
_READING_SCHEMA = "seq bigint, dataid bigint, deviceid bigint, devicetimestamp timestamp_ntz, sensorid bigint, value double"
_FROM_FEED = "dataid IS NULL"
_WATERMARK_METRICS = {
    "readings": "count(*)",
    "sensor_ids": "collect_set(sensorid)",
    "last_seq": f"max(IF({_FROM_FEED}, NULL, seq))",
    "last_dataid": "max(dataid)",
}
_ARRIVAL_METRICS = _WATERMARK_METRICS | {
    "arrival_days": partition_values_sql("date(devicetimestamp)")
}

# The columns of an hour's summary.
_BOUNDARY_COLUMNS = ("{s}", "{s}_first", RangeRuleTemplate("{s}_last_valid"))
_INHERITED_COLUMNS = ("{s}_later", RangeRuleTemplate("{s}_earlier"))
_FLAG_COLUMNS = ("touched", "affected", "latest")


def prepare_stored_readings(telemetry: Telemetry) -> DataFrame:
    """The ``sensordata`` rows that have a message, in the form that `History.revise` takes."""
    messages = to_report_time(
        telemetry.devicedata.dropna(subset=INSTANT_KEY), telemetry.fleet
    )
    return _prepare_readings(telemetry.sensordata.join(messages, "dataid"))


def prepare_feed_readings(feed: DataFrame, fleet: Fleet) -> DataFrame:
    """Feed rows in the form that `History.revise` takes; ``sensordata`` wins over them."""
    timed = to_report_time(feed.dropna(subset=INSTANT_KEY), fleet)
    return _prepare_readings(timed.selectExpr("*", "bigint(NULL) AS dataid")).distinct()


def _prepare_readings(rows: DataFrame) -> DataFrame:
    return rows.filter(f"sensorid IS NOT NULL AND {HAS_VALUE}").select(
        "seq", "dataid", *INSTANT_KEY, "sensorid", "value"
    )


@dataclass(frozen=True)
class Commit:
    """A finished run.

    ``meanings`` says how each sensor id seen so far was treated, and ``shown`` lists the descriptions
    that named devices have reported. The marks are the greatest ones among the stored readings.
    """

    run: int = -1
    meanings: dict[str, list | None] = field(default_factory=dict)
    shown: list[str] = field(default_factory=list)
    last_seq: int | None = None
    last_dataid: int | None = None
    shift_hours: int | None = None


@dataclass(frozen=True)
class Revision:
    """What a run changes: the means of the affected hours, which lie on ``days``, and live rows.

    ``claims`` are the named device-hours of those days, and ``former`` those whose documents may have
    to go. In both, a null hour stands for the live document.
    """

    commit: Commit
    days: list[str]
    hourly: WideFrame
    live: WideFrame
    claims: DataFrame
    former: DataFrame | None
    decimals: int

    def documents(self, root: str = DOCUMENT_ROOT) -> DataFrame:
        """The documents to put, unless a namesake with a higher id hides them, and those to withdraw."""
        owners = (
            self.claims.groupBy("devicename", HOUR)
            .agg(F.max("deviceid"))
            .toDF("name", "hour", "owner")
        )
        rows = self.hourly.rows.unionByName(self.live.rows, allowMissingColumns=True)
        visible = rows.join(
            owners, expr(f"deviceid = owner AND {HOUR} <=> hour"), "left_semi"
        )
        documents = to_documents(self.hourly.with_rows(visible), root, self.decimals)
        if self.former is None:
            return documents
        unclaimed = self.former.join(
            owners, expr(f"devicename = name AND {HOUR} <=> hour"), "left_anti"
        )
        paths = unclaimed.select(
            document_path(root, col("devicename"), col(HOUR)).alias("path")
        )
        return documents.unionByName(
            paths.distinct().withColumn("kind", lit(STALE)), allowMissingColumns=True
        )


@dataclass(frozen=True)
class _Recomputation:
    """The instants of the affected hours, the summaries that the run saved, and the affected days."""

    instants: WideFrame
    summaries: WideFrame
    days: list[str]


class History:
    """The history kept in the folder ``path``, for one writer at a time."""

    def __init__(self, fleet: Fleet, path: str) -> None:
        self.fleet = fleet
        self.path = path
        self._readings = StateTable(
            fleet.spark,
            f"{path}/arrivals",
            _READING_SCHEMA,
            "seq",
            time="devicetimestamp",
        )
        self._names = StateTable(
            fleet.spark, f"{path}/names", SCHEMAS["devices"], "deviceid", ("deviceid",)
        )
        self._calendar = calendar_table(fleet.spark, f"{path}/calendar")

    def last_commit(self) -> Commit:
        texts = [self._commit_file(parity).read_text() for parity in (0, 1)]
        commits = [Commit(**json.loads(text)) for text in texts if text.endswith("\n")]
        return max(commits, key=lambda commit: commit.run, default=Commit())

    def commit(self, revision: Revision) -> None:
        """Record that the revision has reached its destination."""
        self._commit_file(revision.commit.run).write_text(
            json.dumps(asdict(revision.commit)) + "\n"
        )

    def revise(self, offered: DataFrame, dense: bool = False) -> Revision | None:
        """Add the offered readings that aren't known yet, and follow the fleet; None if nothing changes.

        Readings may come in any order and any number of times. A changed name affects the device and
        those that it hid. All hours are affected when a rule changes, or a ruled description appears
        or vanishes, since devices without it show the fallback. An output that is ``dense`` lists
        empty cells too, so there any description counts.
        """
        last = self.last_commit()
        if last.shift_hours not in (None, self.fleet.shift_hours):
            raise ValueError(
                f"the history in {self.path} keeps its times shifted by {last.shift_hours} hours"
            )
        run = last.run + 1
        if self._readings.batches() < run:
            self._adopt_ranked_readings(run)
        (arrived, seen), renamed, catalogue = run_concurrently(
            self.fleet.spark,
            lambda: self._unseen(offered, run),
            lambda: self._renamed(run) if run else None,
            lambda: load_catalogue(self.fleet),
        )
        sensors, meanings = self._sensors(
            catalogue, {*seen["sensor_ids"], *map(int, last.meanings)}
        )
        redefined = any(
            meanings[sensor_id] != meaning
            for sensor_id, meaning in last.meanings.items()
        )
        if not (seen["readings"] or redefined or renamed is not None):
            return None
        if run:
            self._readings.save(run, arrived)
        self._names.save(run, renamed if run else self.fleet.named_devices)

        whole = redefined or not run
        work = (
            self._redo_all(run, sensors)
            if whole
            else self._redo(run, sensors, arrived, seen, renamed)
        )
        shown = [sensor for sensor in sensors if sensor.description in last.shown]
        if whole or renamed is not None or shown != sensors:
            before, shown = shown, self._reported_by_named_devices(run, sensors)
            if not whole and any(
                dense or sensor.ruled for sensor in {*before} ^ {*shown}
            ):
                work = self._redo_all(run, sensors)

        marks = {
            name: _max_watermark(seen[name], getattr(last, name))
            for name in ("last_seq", "last_dataid")
        }
        commit = Commit(
            run,
            meanings,
            [s.description for s in shown],
            **marks,
            shift_hours=self.fleet.shift_hours,
        )
        hours = self._hours(work.instants)
        named = work.summaries.with_rows(
            self.fleet.with_names(work.summaries.rows.filter("affected"))
        )
        hourly, live = (
            WideFrame(w.rows, shown or w.sensors)
            for w in (
                _compute_hourly_means(work.instants, named),
                _compute_live_rows(named),
            )
        )
        claims = self.fleet.with_names(self._device_hours(hours, run + 1, work.days))
        former = None
        if redefined:
            former = self._device_hours(hours, run).join(
                self._names.before(run), "deviceid"
            )
        elif renamed is not None:
            old_names = renamed.selectExpr("deviceid", "former AS devicename").dropna()
            former = self._device_hours(hours, run, work.days).join(
                old_names, "deviceid"
            )
        return Revision(
            commit, work.days, hourly, live, claims, former, self.fleet.decimals
        )

    def _commit_file(self, run: int) -> Location:
        """Runs write two files in turn, so a torn write leaves the commit before it."""
        return Location(self.fleet.spark, f"{self.path}/commit-{run % 2}")

    def _adopt_ranked_readings(self, run: int) -> None:
        """Carry on from a history in the earlier layout, whose decimal ``seq`` was 2**64 higher for the feed."""
        schema = _READING_SCHEMA.replace("seq bigint", "seq decimal(21,0)")
        ranked = replace(
            self._readings, path=f"{self.path}/readings", schema=schema
        ).before(run)
        for earlier in range(run - 1):
            self._readings.save(earlier, None)
        seq = expr(f"bigint(seq - IF({_FROM_FEED}, {2**64}BD, 0))")
        self._readings.save(run - 1, ranked.withColumn("seq", seq), complete=True)

    def _hours(self, instants: WideFrame) -> StateTable:
        keys = f"deviceid bigint, {HOUR} timestamp_ntz, devicetimestamp timestamp_ntz"
        cells = (
            f"{cell} double"
            for cell in instants.each(*_BOUNDARY_COLUMNS, *_INHERITED_COLUMNS)
        )
        schema = ", ".join(
            [keys, *(f"{flag} boolean" for flag in _FLAG_COLUMNS), *cells]
        )
        return StateTable(
            self.fleet.spark,
            f"{self.path}/hours",
            schema,
            "deviceid",
            DEVICE_HOUR_KEY,
            HOUR,
        )

    def _unseen(self, offered: DataFrame, run: int) -> tuple[DataFrame, dict[str, Any]]:
        """The readings that no earlier run has, and `_ARRIVALS` of them. The first run saves them at once."""
        if not run:
            seen = self._readings.save(run, offered, **_WATERMARK_METRICS)
            return self._readings.changes(run), seen
        ranges = self._readings.ranges(run)
        offered, seen = materialize_with_metrics(offered, **_ARRIVAL_METRICS, **ranges)
        if all(seen[name] is None for name in ranges):
            return offered, seen
        known = self._readings.within(run, seen, seen["arrival_days"])
        if seen["last_dataid"] is None:
            known = known.filter(_FROM_FEED)
        if known.isEmpty():
            return offered, seen
        known = known.selectExpr("seq AS known_seq", f"{_FROM_FEED} AS known_from_feed")
        same = expr(f"seq = known_seq AND ({_FROM_FEED}) = known_from_feed")
        return materialize_with_metrics(
            offered.join(known, same, "left_anti"), **_ARRIVAL_METRICS
        )

    def _renamed(self, run: int) -> DataFrame | None:
        """The devices whose name is not the ``former`` one that they were published under, if there are any."""
        published = self._names.before(run).withColumnRenamed("devicename", "former")
        changed = self.fleet.named_devices.join(published, "deviceid", "full").filter(
            "NOT devicename <=> former"
        )
        changed, found = materialize_with_metrics(
            changed.withColumn(TOMBSTONE, isnull("devicename")), devices="count(*)"
        )
        return changed if found["devices"] else None

    def _sensors(
        self, catalogue: list[Sensor], sensor_ids: set[int]
    ) -> tuple[list[Sensor], dict[str, list | None]]:
        """The catalogue's sensors with any of these ids, and all that decides how each id is published."""
        sensors = [sensor for sensor in catalogue if sensor_ids & {*sensor.ids}]
        known = {
            i: [s.description, s.lo, s.hi, s.fallback, self.fleet.decimals]
            for s in sensors
            for i in s.ids
        }
        return sensors, {
            str(sensor_id): known.get(sensor_id) for sensor_id in sensor_ids
        }

    def _reported_by_named_devices(
        self, run: int, sensors: Sequence[Sensor]
    ) -> list[Sensor]:
        series = self.fleet.of_named_devices(self._calendar.versions(run + 1))
        (reported,) = series.agg(collect_set("sensordescription")).first()
        return [sensor for sensor in sensors if sensor.description in reported]

    def _device_hours(
        self, hours: StateTable, run: int, days: Sequence[str] | None = None
    ) -> DataFrame:
        """The device-hours that the run finds on those days, and a null hour for each device with any."""
        devices = self._calendar.versions(run).selectExpr("deviceid", "NULL")
        return hours.versions(run, days).select(*DEVICE_HOUR_KEY).union(devices)

    def _redo_all(self, run: int, sensors: Sequence[Sensor]) -> _Recomputation:
        instants = _materialize_by_hour(
            self._pivot(self._readings.before(run + 1), run, sensors)
        )
        fresh = (
            aggregate_boundary_values(instants, DEVICE_HOUR_KEY)
            .derive(later="double(NULL)", earlier=RangeRuleTemplate("double(NULL)"))
            .rows
        )
        flags = {"touched": True, "stretch": 0, "final": True, "rebuilt": True}
        hours = fresh.withColumns({name: lit(value) for name, value in flags.items()})
        return self._summarise(run, instants, hours, None)[0]

    def _redo(
        self,
        run: int,
        sensors: Sequence[Sensor],
        arrived: DataFrame,
        seen: dict[str, Any],
        renamed: DataFrame | None,
    ) -> _Recomputation:
        instants, (calendar, reach, days) = run_concurrently(
            self.fleet.spark,
            lambda: _materialize_by_hour(
                self._instants_of(arrived, seen["arrival_days"], run, sensors)
            ),
            lambda: self._reach(run, arrived, renamed),
        )
        fresh = aggregate_boundary_values(instants, DEVICE_HOUR_KEY).rows.withColumn(
            BATCH, lit(run)
        )
        stored = (
            self._hours(instants).versions(run, days).drop(*_FLAG_COLUMNS, TOMBSTONE)
        )
        versions = with_day(fresh.unionByName(stored, allowMissingColumns=True), HOUR)
        hours = (
            versions.join(reach, ["deviceid", DAY])
            .repartition("deviceid", "stretch")
            .selectExpr(
                "*",
                f"max({BATCH}) OVER (PARTITION BY deviceid, stretch, {HOUR}) AS newest",
            )
            .filter(f"{BATCH} = newest")
            .withColumn("touched", col(BATCH) == run)
        )
        work, further_days = self._summarise(run, instants, hours, calendar)
        if not further_days:
            return work
        further = self._instants_of(
            work.summaries.rows.filter("affected AND NOT touched"),
            further_days,
            run,
            sensors,
        )
        return _Recomputation(
            _materialize_by_hour(further.with_rows(instants.rows.union(further.rows))),
            work.summaries,
            work.days,
        )

    def _reach(
        self, run: int, arrived: DataFrame, renamed: DataFrame | None
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """The calendar of the devices concerned, the device-days that can change, and those days."""
        devices = arrived.select("deviceid")
        rebuilt = None
        if renamed is not None:
            vacated = renamed.selectExpr("former AS devicename")
            uncovered = self.fleet.named_devices.join(
                vacated, "devicename", "left_semi"
            )
            rebuilt = renamed.select("deviceid").union(uncovered.select("deviceid"))
            devices = devices.union(rebuilt)
        calendar = self._calendar.lookup(run, devices, ["deviceid"])
        described = skew_join(arrived, self.fleet.described_sensors, ["sensorid"])
        reach, reached = materialize_with_metrics(
            find_affected_days(calendar, described, rebuilt),
            days=partition_values_sql(DAY),
        )
        return calendar, reach, reached["days"]

    def _summarise(
        self,
        run: int,
        instants: WideFrame,
        hours: DataFrame,
        calendar: DataFrame | None,
    ) -> tuple[_Recomputation, list[str]]:
        """Save summaries and calendar, whole if there is no earlier one; also give the days that lack instants."""
        table = self._hours(instants)
        complete = calendar is None
        affected = f"affected AND {BATCH} = {run:d}"
        with limit_codegen_method_size(self.fleet.spark):
            seen = table.save(
                run,
                _compute_summary_updates(instants.with_rows(hours)),
                complete,
                affected_days=partition_values_sql(
                    f"IF({affected}, date({HOUR}), NULL)"
                ),
                further_days=partition_values_sql(
                    f"IF({affected} AND NOT touched, date({HOUR}), NULL)"
                ),
            )
        summaries = instants.with_rows(table.changes(run))
        touched = summaries.with_rows(summaries.rows.filter("touched"))
        self._calendar.save(run, compute_calendar_updates(touched, calendar), complete)
        return (
            _Recomputation(instants, summaries, seen["affected_days"]),
            seen["further_days"],
        )

    def _instants_of(
        self, hours: DataFrame, days: Sequence[str], run: int, sensors: Sequence[Sensor]
    ) -> WideFrame:
        """All instants of the device-hours that the given rows lie in, from the partitions of their days alone."""
        readings, hours = map(
            _with_hour_number, (self._readings.before(run + 1, days), hours)
        )
        return self._pivot(
            filter_by_keys(readings, hours, ("deviceid", "clock_hour")), run, sensors
        )

    def _pivot(
        self, readings: DataFrame, run: int, sensors: Sequence[Sensor]
    ) -> WideFrame:
        """Instants in which the feed ranks behind all stored readings, by a slow decimal only where it must."""
        lowest, highest = self._readings.extent(run + 1)
        offset = highest - lowest + 1
        suffix = "L" if max(offset, highest + offset) < 2**63 else "BD"
        rank = expr(f"IF({_FROM_FEED}, seq + {offset}{suffix}, seq)")
        return pivot_first(readings.withColumn("seq", rank), sensors).with_hour()


def _materialize_by_hour(instants: WideFrame) -> WideFrame:
    """Materialize each hour's instants together, so that they reduce to one row before any later shuffle."""
    together = instants.rows.hint("rebalance", *DEVICE_HOUR_KEY).sortWithinPartitions(
        *INSTANT_KEY
    )
    rows, size = materialize_with_metrics(together, row_count="count(*)")
    return WideFrame(rows, instants.sensors, **size)


def _with_hour_number(rows: DataFrame) -> DataFrame:
    """Add the hour as a number, which is much cheaper for every stored reading than building its time."""
    return rows.withColumn(
        "clock_hour",
        expr("24L * unix_date(date(devicetimestamp)) + hour(devicetimestamp)"),
    )


def _max_watermark(*marks: int | None) -> int | None:
    return max((mark for mark in marks if mark is not None), default=None)


def _compute_summary_updates(hours: WideFrame) -> DataFrame:
    """The summaries that change, and whether each one's means are ``affected``.

    The first and last hour of a stretch keep what they inherit from outside it, and pass that on.
    The next raw value shows only in an hour that ends on an empty cell, and the previous valid one
    only in an hour that starts without one. A device has one summary per clock hour, so these windows
    are short whatever it sends.
    """
    stretch = "OVER (PARTITION BY deviceid, stretch)"
    ends = hours.rows.repartition("deviceid", "stretch").selectExpr(
        "*",
        f"{HOUR} = min({HOUR}) {stretch} AS opens",
        f"{HOUR} = max({HOUR}) {stretch} AS closes",
    )
    scans = hours.scans(
        after=following("coalesce({s}_first, IF(closes, {s}_later, NULL))"),
        before=previous(
            RangeRuleTemplate("coalesce({s}_last_valid, IF(opens, {s}_earlier, NULL))")
        ),
    )
    passed_on = [
        f"{scan.over(scan.value, ('deviceid', 'stretch'), [HOUR])} AS {name}"
        for name, scan in scans.items()
    ]
    inherited = [
        (f"{s}_later", f"IF(closes, {s}_later, {s}_after)", f"{s} IS NULL")
        for s in hours.sensors
    ] + [
        (
            f"{s}_earlier",
            f"IF(opens, {s}_earlier, {s}_before)",
            f"{s.in_range(f'{s}_first')} IS NOT TRUE",
        )
        for s in hours.sensors
        if s.ruled
    ]
    changed = " OR ".join(f"NOT {stored} <=> {now}" for stored, now, _ in inherited)
    showing = " OR ".join(
        f"({shows}) AND NOT {stored} <=> {now}" for stored, now, shows in inherited
    )
    return (
        ends.selectExpr("*", *passed_on)
        .filter(f"touched OR rebuilt OR {changed}")
        .selectExpr(
            *DEVICE_HOUR_KEY,
            "devicetimestamp",
            "touched",
            "closes AND final AS latest",
            f"touched OR rebuilt OR {showing} AS affected",
            *hours.each(*_BOUNDARY_COLUMNS),
            *(f"{now} AS {stored}" for stored, now, _ in inherited),
        )
    )


def _compute_hourly_means(instants: WideFrame, summaries: WideFrame) -> WideFrame:
    """Clean each hour on its own, with what it inherits standing in for the rest of the history."""
    timeline = Timeline.fit(
        instants.rows, DEVICE_HOUR_KEY, "devicetimestamp", row_count=instants.row_count
    )
    rows = instants.scan(
        timeline,
        ahead=following("{s}"),
        behind=previous(RangeRuleTemplate("{s.accepted}")),
    ).rows
    inherited = summaries.rows.selectExpr(
        "devicename", *DEVICE_HOUR_KEY, *summaries.each(*_INHERITED_COLUMNS)
    )
    # Without cuts no hour is large, and the join can take the rows as the scan has placed and sorted them.
    joined = (
        skew_join(rows, inherited, DEVICE_HOUR_KEY)
        if timeline.cuts
        else rows.join(inherited, [*DEVICE_HOUR_KEY])
    )
    neighbours = instants.with_rows(joined).derive(
        next="coalesce({s}_ahead, {s}_later)",
        previous=RangeRuleTemplate("coalesce({s}_behind, {s}_earlier)"),
    )
    return resolve_cells(neighbours).hourly_means(NAMED_DEVICE_KEY)


def _compute_live_rows(summaries: WideFrame) -> WideFrame:
    latest = summaries.with_rows(summaries.rows.filter("latest"))
    last_valid = RangeRuleTemplate("coalesce({s}_last_valid, {s}_earlier)")
    return resolve_cells(latest.derive(next="{s}_later", previous=last_valid))
