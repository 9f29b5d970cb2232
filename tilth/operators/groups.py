"""Apply Python functions to many small groups in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def map_sorted_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    order_col: str,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete, sorted groups and the start offset of each group.

    ``applyInArrow`` makes one call per group, so call overhead would dominate with many low-volume
    devices. As with ``applyInArrow``, each group must fit in a task's memory.
    """

    def find_group_starts(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        key_changes = [
            np.asarray(pc.not_equal(table[key][1:], table[key][:-1]))
            for key in group_keys
        ]
        return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))

    def process_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        return func(table, find_group_starts(table)).to_batches()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            if last_start := int(find_group_starts(batch)[-1]):
                yield from process_batches(
                    [*pending_batches, batch.slice(0, last_start)]
                )
                pending_batches = []
            pending_batches.append(batch.slice(last_start))
        if pending_batches:
            yield from process_batches(pending_batches)

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, order_col)
        .mapInArrow(map_partition, schema)
    )
