"""Plain Parquet tables with full overwrite, partition overwrite and upsert support."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tilth.files import Location, ManagedFolder
from tilth.functions.clock import day_of
from tilth.scratch import materialize_with_metrics, new_scratch_path

DAY = "local_day"


def with_day(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the day partition column, derived from ``timestamp_col``."""
    return rows.withColumn(DAY, day_of(col(timestamp_col)))


def repartition_by_day(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the day column and rebalance on it for writing: one task for a small day, several for a large one."""
    return with_day(rows, timestamp_col).hint("rebalance", DAY)


def partition_values_sql(partition_col: str) -> str:
    """Build a SQL aggregate that collects distinct partition values as strings for `partition_filter`."""
    return f"CAST(collect_set({partition_col}) AS array<string>)"


def partition_filter(partition_col: str, values: Sequence[str]) -> Column:
    """Build a predicate that prunes a table to the given partitions."""
    return expr(f"string({partition_col})").isin(values)


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a declared schema, directly readable by other tools."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def empty(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._fields
        ]
        return self.spark.range(0).selectExpr(*null_exprs)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` in schema order."""
        return rows.selectExpr(*self._fields.names)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if not Location(self.spark, self.path).exists():
            return self.empty()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self._fields.names)
        )

    def read_for_update(self) -> DataFrame:
        """Complete any interrupted upsert, then read the table. Only the table's single writer should call this."""
        self._finish_upsert()
        return self.read()

    def replace(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table. ``rebalance`` is unnecessary if rows are already distributed by partition."""
        self._write(rows, "static", rebalance)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self._write(rows, "dynamic", rebalance=True)

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Replace stored rows that match ``rows`` on ``key_cols`` and insert the unmatched input rows.

        A key must always map to the same partition; only affected partitions are rewritten.
        """
        (partition_col,) = self.partition_by
        rows, metrics = materialize_with_metrics(
            self.conform(rows), partitions=partition_values_sql(partition_col)
        )
        if metrics["partitions"]:
            existing_df = self.read_for_update().filter(
                partition_filter(partition_col, metrics["partitions"])
            )
            self.swap_partitions(
                existing_df.join(rows, list(key_cols), "left_anti").unionByName(rows)
            )

    def swap_partitions(self, rows: DataFrame) -> None:
        """Like `replace_partitions`, but safe for rows derived from the partitions being overwritten.

        Spark does not overwrite partitions atomically, so the new data is fully staged first and its path
        is recorded in a marker file in the table. If the job is interrupted, the next run completes the swap.
        """
        staging_dir = ManagedFolder(self.spark, new_scratch_path(self.spark, "staged"))
        rows.write.parquet(staging_dir.path)
        self._pending.write_text(f"{staging_dir.path}\n")
        self._finish_upsert()
        staging_dir.remove()

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _pending(self) -> Location:
        return Location(self.spark, f"{self.path}/_pending_upsert")

    def _finish_upsert(self) -> None:
        marker_text = self._pending.read_text()
        if marker_text.endswith("\n"):
            self.replace_partitions(
                self.spark.read.schema(self.schema).parquet(marker_text[:-1])
            )
            self._pending.write_text("")

    def _write(self, rows: DataFrame, overwrite_mode: str, rebalance: bool) -> None:
        rows = self.conform(rows)
        if self.partition_by and rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)


def write_table(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` without rebalancing and return a DataFrame that reads it."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    table = Table(rows.sparkSession, path, schema, partition_by)
    table.replace(rows, rebalance=False)
    return table.read()


def write_by_day(rows: DataFrame, path: str, timestamp_col: str) -> DataFrame:
    """Like `write_table`, but partition the table by the day of ``timestamp_col``."""
    return write_table(
        repartition_by_day(rows, timestamp_col), path, (DAY,)
    ).selectExpr(*rows.columns)
