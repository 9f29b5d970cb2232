"""Resumable delivery to a store that is slow, unreliable or costly to read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, sha2

from tilth.operators.documents import LIVE
from tilth.scratch import materialize_with_metrics, scratch_scope
from tilth.sinks.store import DocumentStore
from tilth.sinks.tables import Table


class DeliveryJournal:
    """Persistent delivery receipts for one publication, so that a later run can resume it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "path string, digest string, attempts bigint, wave string"
        self._receipts = Table(spark, path, schema, ("wave",))

    @scratch_scope()
    def deliver(
        self,
        documents_df: DataFrame,
        store: DocumentStore,
        hourly_waves: int = 8,
        stop_after: int | None = None,
    ) -> bool:
        """Write documents that have no receipt yet and return whether delivery is complete.

        Hourly documents are written in batches (waves), followed by live documents. Receipts are saved
        per wave, so at most one wave is replayed after a failure. ``stop_after`` limits the number of
        waves in this run, to fit a time or request budget.
        """
        digest = sha2("body", 256)
        wave_expr = f"IF(kind = '{LIVE}', {hourly_waves:d}, pmod(xxhash64(path), {hourly_waves:d}))"
        pending_df = (
            documents_df.withColumn("digest", digest)
            .join(self._receipts.read(), ["path", "digest"], "left_anti")
            .selectExpr("path", "body", f"{wave_expr} AS wave")
        )
        pending_df, metrics = materialize_with_metrics(
            pending_df, waves="collect_set(wave)"
        )
        wave_ids = sorted(metrics["waves"])
        for wave_id in wave_ids[:stop_after]:
            receipts_df = store.receipts(pending_df.filter(col("wave") == wave_id))
            self._receipts.replace_partitions(
                receipts_df.withColumns(
                    {"digest": digest, "wave": lit(uuid.uuid4().hex)}
                )
            )
        return wave_ids[:stop_after] == wave_ids

    def attempts(self) -> DataFrame:
        """Return the number of recorded write attempts per path."""
        return (
            self._receipts.read().groupBy("path").agg(expr("sum(attempts) AS attempts"))
        )
