"""Incremental state storage whose update cost scales with batch size."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tilth.files import Location
from tilth.operators.joins import skew_join
from tilth.scratch import materialize_with_metrics, observe_metrics
from tilth.sinks.tables import DAY, Table, repartition_by_day, partition_values_sql

BATCH = "_batch"
# A saved row with this column set to true marks its key as deleted.
TOMBSTONE = "_gone"

_FAN_IN = 8


@dataclass(frozen=True)
class _Part:
    """Metadata for one Parquet directory. A ``complete`` part is a snapshot that supersedes all earlier parts."""

    slot: str
    batch: int
    complete: bool
    lowest: int | None = None
    highest: int | None = None
    days: list[str] = field(default_factory=list)


def _get_part_folders(num_batches: int) -> list[str]:
    """Return the directories holding the first ``num_batches`` batches, oldest first.

    Each octal digit of ``num_batches`` is the number of directories at that compaction level.
    """
    slots, level = [], 0
    while num_batches:
        num_batches, digit = divmod(num_batches, _FAN_IN)
        slots[:0] = [f"{level}-{index}" for index in range(digit)]
        level += 1
    return slots


@dataclass(frozen=True)
class StateTable:
    """A log-structured table of Parquet parts holding the rows of consecutive batches, starting at 0.

    Each batch writes one part. Every 8th batch compacts the previous 7, every 64th the previous 63, and so on,
    so the table stays within a few dozen parts and each row is rewritten only a few times. A batch never
    writes to a directory it reads, so it can be replayed; later batches reuse compacted directories.

    Rows are looked up by ``position``, a non-null integer column, and are partitioned by the day of
    ``time``, if set. If ``key`` is set, a batch's rows replace all earlier rows with the same key.
    """

    spark: SparkSession
    path: str
    schema: str
    position: str
    key: tuple[str, ...] = ()
    time: str | None = None

    def batches(self) -> int:
        """Return the number of saved batches."""
        parts = map(self._part, Location(self.spark, f"{self.path}/notes").children())
        return max((part.batch + 1 for part in parts if part), default=0)

    def read(self) -> DataFrame:
        return self.before(self.batches())

    def before(self, batch_id: int, days: Iterable[str] | None = None) -> DataFrame:
        """Return the state before the batch, optionally limited to ``days``."""
        return self.current(self.versions(batch_id, days), batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows saved by the batch, excluding tombstones."""
        batch_parts = [
            part for part in self._parts(batch_id + 1) if part.batch == batch_id
        ]
        return (
            self._scan(batch_parts)
            .filter(f"{BATCH} = {batch_id:d} AND NOT {TOMBSTONE}")
            .drop(BATCH, TOMBSTONE)
        )

    def versions(self, batch_id: int, days: Iterable[str] | None = None) -> DataFrame:
        """Like `before`, but keep superseded rows and tombstones to avoid a shuffle."""
        return self._scan(self._parts(batch_id), days)

    def current(self, versions_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop superseded rows and tombstones; ``versions_df`` must include the latest version of each of its keys."""
        latest_df = (
            self._latest(versions_df) if len(self._parts(batch_id)) > 1 else versions_df
        )
        return latest_df.filter(f"NOT {TOMBSTONE}").drop(BATCH, TOMBSTONE)

    def extent(self, batch_id: int) -> tuple[int, int]:
        """Return the min and max position stored before the batch, or zeros if there are no rows."""
        parts = self._parts(batch_id)
        return min((part.lowest for part in parts), default=0), max(
            (part.highest for part in parts), default=0
        )

    def ranges(self, batch_id: int) -> dict[str, str]:
        """Build SQL aggregates for the min and max lookup position within each part's bounds."""
        metric_exprs = {}
        for index, part in enumerate(self._parts(batch_id)):
            position_expr = f"IF({self.position} BETWEEN {part.lowest} AND {part.highest}, {self.position}, NULL)"
            metric_exprs |= {
                f"{agg}_{index}": f"{agg}({position_expr})" for agg in ("min", "max")
            }
        return metric_exprs

    def within(
        self,
        batch_id: int,
        ranges: Mapping[str, Any],
        days: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return `versions` within the evaluated `ranges`, pruning parts that cover no lookup position."""
        parts, predicates = [], ["false"]
        for index, part in enumerate(self._parts(batch_id)):
            if ranges[f"min_{index}"] is not None:
                parts.append(part)
                predicates.append(
                    f"{self.position} BETWEEN {ranges[f'min_{index}']} AND {ranges[f'max_{index}']}"
                )
        return self._scan(parts, days).filter(" OR ".join(predicates))

    def near(self, batch_id: int, wanted: DataFrame) -> DataFrame:
        """Return a superset of the `versions` whose position appears in ``wanted``."""
        metric_exprs = [
            f"{expr} AS {name}" for name, expr in self.ranges(batch_id).items()
        ]
        return self.within(
            batch_id,
            wanted.selectExpr(*metric_exprs).first().asDict() if metric_exprs else {},
        )

    def lookup(
        self, batch_id: int, wanted: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the state before the batch that matches ``wanted`` on ``keys``; the first key must be the position."""
        if not (metric_exprs := self.ranges(batch_id)):
            return self.before(batch_id)
        wanted, ranges = materialize_with_metrics(
            wanted.select(*keys).distinct(), **metric_exprs
        )
        return self.current(
            skew_join(self.within(batch_id, ranges), wanted, keys, "left_semi"),
            batch_id,
        )

    def save(
        self,
        batch_id: int,
        rows: DataFrame | None,
        complete: bool = False,
        **metric_exprs: str,
    ) -> dict[str, Any]:
        """Save the batch's changes, if any, or a ``complete`` snapshot, and return metrics for the written rows."""
        *retained_slots, slot = _get_part_folders(batch_id + 1)
        previous_parts = [] if complete else self._parts(batch_id)
        parts_to_compact = [
            part for part in previous_parts if part.slot not in retained_slots
        ]
        complete = parts_to_compact == previous_parts
        self._note(slot).write_text("")
        metrics, part_stats = {}, ()
        if rows is not None or parts_to_compact:
            metrics = self._write(
                slot,
                self._with_merged(batch_id, rows, parts_to_compact, complete),
                metric_exprs,
            )
            part_stats = (
                ()
                if metrics["lowest"] is None
                else (int(metrics["lowest"]), int(metrics["highest"]), metrics["days"])
            )
        self._note(slot).write_text(
            json.dumps(asdict(_Part(slot, batch_id, complete, *part_stats))) + "\n"
        )
        return metrics

    @property
    def _stored(self) -> Table:
        return Table(
            self.spark, self.path, f"{self.schema}, {BATCH} bigint, {TOMBSTONE} boolean"
        )

    def _with_merged(
        self,
        batch_id: int,
        rows: DataFrame | None,
        parts_to_compact: list[_Part],
        complete: bool,
    ) -> DataFrame:
        rows = self._stored.empty() if rows is None else rows
        is_deleted: Column = (
            coalesce(TOMBSTONE, lit(False)) if TOMBSTONE in rows.columns else lit(False)
        )
        rows = self._stored.conform(
            rows.withColumns({BATCH: lit(batch_id), TOMBSTONE: is_deleted})
        )
        if parts_to_compact:
            rows = self._latest(rows.union(self._scan(parts_to_compact)))
        return rows.filter(f"NOT {TOMBSTONE}") if complete else rows

    def _write(
        self, slot: str, rows: DataFrame, metric_exprs: Mapping[str, str]
    ) -> dict[str, Any]:
        partition_cols = [DAY] if self.time else []
        rows, observation = observe_metrics(
            repartition_by_day(rows, self.time) if self.time else rows,
            lowest=f"min({self.position})",
            highest=f"max({self.position})",
            days=partition_values_sql(DAY) if self.time else "array()",
            **metric_exprs,
        )
        writer = rows.sortWithinPartitions(
            *partition_cols, self.position
        ).write.partitionBy(*partition_cols)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/{slot}"
        )
        return observation.get

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        if not self.key:
            return versions_df
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {BATCH} DESC) AS _place"
        return (
            versions_df.selectExpr("*", rank_expr).filter("_place = 1").drop("_place")
        )

    def _scan(
        self, parts: Sequence[_Part], days: Iterable[str] | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{part.slot}" for part in parts]
        if self.time:
            selected_days = (
                {day for part in parts for day in part.days}
                if days is None
                else set(days)
            )
            paths = [
                f"{self.path}/{part.slot}/{DAY}={day}"
                for part in parts
                for day in selected_days & {*part.days}
            ]
        return (
            self.spark.read.schema(self._stored.schema).parquet(*paths)
            if paths
            else self._stored.empty()
        )

    def _parts(self, batch_id: int) -> list[_Part]:
        """Return the non-empty parts that make up the state before the batch."""
        parts: list[_Part] = []
        for slot in _get_part_folders(batch_id):
            if not (part := self._part(slot)) or part.batch >= batch_id:
                raise LookupError(
                    f"{self.path} does not hold the state before batch {batch_id}"
                )
            parts = [part] if part.complete else [*parts, part]
        return [part for part in parts if part.lowest is not None]

    def _part(self, slot: str) -> _Part | None:
        text = self._note(slot).read_text()
        return _Part(**json.loads(text)) if text.endswith("\n") else None

    def _note(self, slot: str) -> Location:
        return Location(self.spark, f"{self.path}/notes/{slot}")
