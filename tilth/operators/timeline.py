"""Running aggregates over ordered series of any length.

A window partitioned by device sends a high-volume device to a single task, and an unpartitioned window
does the same for the whole table. A `Timeline` instead range-partitions the rows into blocks of similar
size and works in three steps:

1. Apply a window within each block.
2. Aggregate each block to a summary row, then window over the summaries to get each block's carry-in value.
3. Join and merge the two results.

Block boundaries (``cuts``) come from a sample. They only affect load balancing, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, get, lit, struct, when
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from tilth.scratch import materialize

BLOCK = "_block"
BLOCK_ROWS_SETTING = "spark.tilth.blockRows"

# MAX_BLOCKS bounds all non-distributed data: the sample, the boundaries and a chained timeline's summaries.
MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 24
_BLOCKS_PER_PARTITION = 4
_MIN_SERIES_BLOCK_ROWS = 8_192
_MIN_CHAINED_BLOCK_ROWS = 256
_MAX_BLOCK_ROWS = 1_000_000


@dataclass(frozen=True)
class Scan:
    """A running aggregate of the SQL expression ``value`` over the rows strictly before or strictly after each row.

    ``fold`` is the aggregate template, with a placeholder for its window clause. ``merge`` combines the
    within-block result with the block's carry-in value. ``ordered`` marks aggregates that depend on row order.
    """

    value: str
    fold: str
    merge: str
    reverse: bool = False
    ordered: bool = False

    def over(
        self, value: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        # Reverse the sort to look ahead, because a frame ending at UNBOUNDED FOLLOWING takes quadratic time.
        ordering = ", ".join(
            f"{column} DESC" if self.reverse else column for column in order_cols
        )
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return self.fold.format(
            value=value, over=f"OVER ({partition_clause} ORDER BY {ordering} {frame})"
        )

    def summary(self, value: str, order_expr: str) -> str:
        if not self.ordered:
            return self.fold.format(value=value, over="")
        agg_name = "min_by" if self.reverse else "max_by"
        return f"{agg_name}({value}, {order_expr}) FILTER (WHERE ({value}) IS NOT NULL)"


def previous(value: str) -> Scan:
    """Return a scan for the nearest preceding non-null value."""
    return Scan(value, "last({value}, true) {over}", "coalesce({}, {})", ordered=True)


def following(value: str) -> Scan:
    """Return a scan for the nearest following non-null value."""
    return Scan(
        value,
        "last({value}, true) {over}",
        "coalesce({}, {})",
        reverse=True,
        ordered=True,
    )


def max_before(value: str) -> Scan:
    return Scan(value, "max({value}) {over}", "greatest({}, {})")


def sum_before(value: str) -> Scan:
    return Scan(value, "coalesce(sum({value}) {over}, 0)", "{} + coalesce({}, 0)")


def sum_after(value: str) -> Scan:
    return Scan(
        value, "coalesce(sum({value}) {over}, 0)", "{} + coalesce({}, 0)", reverse=True
    )


@dataclass(frozen=True)
class Timeline:
    """A row ordering, by ``time`` within each ``series``, and its block boundaries.

    A ``chained`` timeline concatenates the series in key order, so running values carry over from
    one series to the next. Keys must not be null, and times must be unique within a series.
    """

    series: tuple[str, ...]
    time: str
    chained: bool = False
    cuts: tuple[tuple, ...] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        series: Sequence[str],
        time: str,
        chained: bool = False,
        row_count: int | None = None,
    ) -> Timeline:
        """Sample block boundaries from ``rows``, which may be a cheaper table with a similar key distribution.

        A series or chained timeline is split into equal-sized blocks only if it fills at least two.
        """
        total_rows = rows.count() if row_count is None else row_count
        block_size = get_rows_per_block(rows.sparkSession, total_rows, chained)
        boundaries: list[tuple] = []
        if total_rows >= 2 * block_size:
            samples_per_block = min(_SAMPLES_PER_BLOCK, block_size)
            # Collect timestamps as strings, because a faulty clock can report years outside Python's datetime range.
            cast_to_string = isinstance(rows.schema[time].dataType, TimestampNTZType)
            sample_df = rows.sample(samples_per_block / block_size, seed=0).dropna(
                subset=[*series, time]
            )
            sample_df = sample_df.selectExpr(
                *series, f"string({time})" if cast_to_string else time
            )
            sampled_keys = sorted(map(tuple, sample_df.collect()))
            for _, samples in groupby(
                sampled_keys, lambda key: () if chained else key[:-1]
            ):
                samples = list(samples)
                num_blocks = (
                    -(-len(samples) // samples_per_block)
                    if len(samples) >= 2 * samples_per_block
                    else 1
                )
                boundaries += [
                    samples[len(samples) * block_idx // num_blocks]
                    for block_idx in range(1, num_blocks)
                ]
        return cls(tuple(series), time, chained, tuple(dict.fromkeys(boundaries)))

    def scan(self, rows: DataFrame, *steps: Mapping[str, Scan]) -> DataFrame:
        """Add one column per scan. Each step can reference columns from earlier steps and reuses their shuffle."""
        # Repartition explicitly to keep the scanned expressions out of the shuffle.
        if not self.cuts:
            rows = rows if self.chained else rows.repartition(*self.series)
            for scans in steps:
                rows = self._within(rows, self._scope, scans)
            return rows
        block_keys = [*self._scope, BLOCK]
        blocks_df = self.with_block(materialize(rows))
        rows = blocks_df.repartition(*block_keys)
        for scans in filter(None, steps):
            merge_exprs = [
                f"{s.merge.format(name, f'{name}_inherited')} AS {name}"
                for name, s in scans.items()
            ]
            rows = blocks_df = (
                self._within(rows, block_keys, scans)
                .join(self._inherited(blocks_df, scans), block_keys, "left")
                .selectExpr(*rows.columns, *merge_exprs)
            )
        return rows.drop(BLOCK)

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add the block index `BLOCK`, the number of boundaries at or before each row.

        Uses a binary search with one projection per level so that it stays within Spark's code generation.
        """
        key_cols = (*self.series, self.time)
        boundaries_schema = ArrayType(
            StructType([rows.schema[column] for column in key_cols])
        )
        sort_key = struct(*key_cols)
        block_idx = col(BLOCK)
        rows = rows.withColumn(BLOCK, lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            midpoints = [
                dict(zip(key_cols, boundary))
                for boundary in self.cuts[2**level - 1 :: 2 ** (level + 1)]
            ]
            midpoint = get(
                from_json(lit(json.dumps(midpoints, default=str)), boundaries_schema),
                block_idx,
            )
            rows = rows.withColumn(
                BLOCK, 2 * block_idx + when(midpoint <= sort_key, 1).otherwise(0)
            )
        return rows

    @property
    def _scope(self) -> tuple[str, ...]:
        return () if self.chained else self.series

    def _within(
        self, rows: DataFrame, partition_cols: Sequence[str], scans: Mapping[str, Scan]
    ) -> DataFrame:
        order_cols = (*self.series, self.time) if self.chained else (self.time,)
        window_exprs = [
            f"{s.over(s.value, partition_cols, order_cols)} AS {name}"
            for name, s in scans.items()
        ]
        return rows.selectExpr("*", *window_exprs)

    def _inherited(self, blocks_df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute each block's carry-in values from the other blocks. Returns one row per block when chained."""
        if not self.chained:
            blocks_df = blocks_df.filter(
                col(self.series[0]).isin({boundary[0] for boundary in self.cuts})
            )
        summaries_df = blocks_df.groupBy(*self.series, BLOCK).agg(
            *(
                expr(f"{s.summary(s.value, self.time)} AS {name}")
                for name, s in scans.items()
            )
        )
        if self.chained:
            series_key = f"struct({', '.join(self.series)})"
            summaries_df = summaries_df.groupBy(BLOCK).agg(
                *(
                    expr(f"{s.summary(name, series_key)} AS {name}")
                    for name, s in scans.items()
                )
            )
        carry_in_exprs = [
            f"{scan.over(name, self._scope, [BLOCK])} AS {name}_inherited"
            for name, scan in scans.items()
        ]
        return summaries_df.selectExpr(*self._scope, BLOCK, *carry_in_exprs)


def get_rows_per_block(spark: SparkSession, total_rows: int, chained: bool) -> int:
    """Return the block size, targeting a few blocks per shuffle partition unless `BLOCK_ROWS_SETTING` is set."""
    block_size = int(spark.conf.get(BLOCK_ROWS_SETTING, "0"))
    if not block_size:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        block_size = min(
            total_rows // (num_partitions * _BLOCKS_PER_PARTITION), _MAX_BLOCK_ROWS
        )
        block_size = max(
            block_size, _MIN_CHAINED_BLOCK_ROWS if chained else _MIN_SERIES_BLOCK_ROWS
        )
    return max(block_size, total_rows // MAX_BLOCKS + 1)
