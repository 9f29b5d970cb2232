"""Append-only output tables with one numbered partition per batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tilth.sinks.tables import Table

PART = "part"


@dataclass(frozen=True)
class AppendLog:
    """An append-only table with idempotent writes: a replayed batch overwrites its own partition.

    Jobs only append to their logs. Data they need to look up later is kept in a `StateTable`.
    """

    spark: SparkSession
    path: str
    schema: str

    def part(self, part_id: int) -> Table:
        return Table(self.spark, f"{self.path}/{PART}={part_id:d}", self.schema)

    def read(self) -> DataFrame:
        """Read all rows, including the ``part`` partition column."""
        return Table(self.spark, self.path, f"{self.schema}, {PART} bigint").read()
