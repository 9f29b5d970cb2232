"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Results that are reused or built iteratively are written there as Parquet. This truncates their
lineage, protects against executor loss and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakSet

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tilth.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized: WeakSet[DataFrame] = WeakSet()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tilth-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tilth-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete results materialized inside the block when it exits.

    Outside any scope, intermediate results are kept until the application exits, because a lazy
    DataFrame may still read them.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, unless already materialized."""
    return rows if rows in _materialized else _materialize_in_scope(rows, _scope.get())


def materialize_and_clean_up(func: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize the result of ``func`` and delete any intermediate results it materialized."""
    outer_scope = _scope.get()
    with scratch_scope():
        return _materialize_in_scope(func(*args), outer_scope)


def _materialize_in_scope(
    rows: DataFrame, scope: list[ManagedFolder] | None
) -> DataFrame:
    spark = rows.sparkSession
    folder = ManagedFolder(spark, new_scratch_path(spark, "scratch"))
    if scope is not None:
        scope.append(folder)
    rows.write.parquet(folder.path)
    if scope is None:
        folder.remove_at_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized.add(materialized_df)
    return materialized_df


def observe_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, collected during the next action on ``rows``."""
    observation = Observation()
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    return rows.observe(observation, *aggregates), observation


def materialize_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass."""
    rows, observation = observe_metrics(rows, **metric_exprs)
    return materialize(rows), observation.get
