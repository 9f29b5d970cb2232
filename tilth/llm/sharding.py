"""Shards of near-equal size that can be rebalanced without rehashing.

Each record is permanently hashed to one of a few thousand virtual slots. A small, versioned shard map
assigns each slot to a shard. Rebalancing updates that map, so only records in reassigned slots move.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    from_json,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tilth.files import Location
from tilth.llm.corpus import read_table, text_or_empty, unique_column_name
from tilth.scratch import materialize, new_scratch_path

DEFAULT_NUM_SHARDS = 16
DEFAULT_NUM_SLOTS = 4_096
# Bounds driver-side state: one row of totals and one shard map entry per slot.
MAX_SLOTS = 65_536


@dataclass(frozen=True)
class ShardMap:
    """The shard that owns each virtual slot, and each slot's row count and byte size at this version."""

    version: int
    owners: tuple[int, ...]
    rows: tuple[int, ...]
    sizes: tuple[int, ...]

    def first_positions(self) -> list[int]:
        """Return each slot's starting row offset within its shard."""
        shard_row_counts = [0] * (max(self.owners) + 1)
        offsets = []
        for owner, row_count in zip(self.owners, self.rows):
            offsets.append(shard_row_counts[owner])
            shard_row_counts[owner] += row_count
        return offsets

    def files(self, file_bytes: int) -> list[int]:
        """Return a file id for each slot, packing a shard's consecutive slots into files of up to ``file_bytes``."""
        file_ids = [0] * len(self.owners)
        file_id = -1
        current_bytes = 0
        current_shard = None
        for owner, slot in sorted(zip(self.owners, range(len(self.owners)))):
            if owner != current_shard or (
                current_bytes and current_bytes + self.sizes[slot] > file_bytes
            ):
                file_id = file_id + 1
                current_bytes = 0
                current_shard = owner
            file_ids[slot] = file_id
            current_bytes += self.sizes[slot]
        return file_ids

    def moved_since(self, previous: ShardMap) -> list[int]:
        """Return the slots reassigned since ``previous``, whose records must be copied to another shard."""
        return [
            slot
            for slot, (old, new) in enumerate(zip(previous.owners, self.owners))
            if old != new
        ]


class ShardMaps:
    """Stores each shard map version as a Parquet table under one directory. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        slots: int = DEFAULT_NUM_SLOTS,
    ) -> None:
        if not 0 < slots <= MAX_SLOTS:
            raise ValueError(f"slots must be from 1 to {MAX_SLOTS}")
        self._spark = spark
        self._folder = base_dir or new_scratch_path(spark, "shard-maps")
        self.slots = slots

    def versions(self) -> list[int]:
        """Return the committed versions, which have a ``_SUCCESS`` marker."""
        return [
            version
            for version in self._begun()
            if Location(self._spark, f"{self._path(version)}/_SUCCESS").exists()
        ]

    def load(self, version: int) -> ShardMap:
        entries = sorted(
            self._spark.read.parquet(self._path(version)).take(self.slots + 1)
        )
        if len(entries) != self.slots:
            raise ValueError(
                f"the maps in {self._folder} were not made for {self.slots} slots"
            )
        return ShardMap(
            version,
            *zip(*((entry.shard, entry.rows, entry.bytes) for entry in entries)),
        )

    def rebalance(
        self,
        records: DataFrame,
        shards: int = DEFAULT_NUM_SHARDS,
        tolerance: float = 0.01,
    ) -> ShardMap:
        """Rebalance the latest map for ``records`` (virtual_slot, size), and save a new version if it changed."""
        row_counts = [0] * self.slots
        sizes = [0] * self.slots
        for slot, count, size in (
            records.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect()
        ):
            row_counts[slot], sizes[slot] = count, size
        latest_map = self.load(versions[-1]) if (versions := self.versions()) else None
        owners = rebalance_slots(
            sizes, shards, latest_map.owners if latest_map else None, tolerance
        )
        entries = tuple(owners), tuple(row_counts), tuple(sizes)
        if latest_map and latest_map == ShardMap(latest_map.version, *entries):
            return latest_map
        new_map = ShardMap(max(self._begun(), default=0) + 1, *entries)
        slot = col("id").cast("int")
        columns = [
            _lookup_array_literal(values, slot).alias(name)
            for name, values in zip(("shard", "rows", "bytes"), entries)
        ]
        map_df = self._spark.range(self.slots, numPartitions=1).select(
            slot.alias("virtual_slot"), *columns
        )
        map_df.write.parquet(self._path(new_map.version))
        return new_map

    def _begun(self) -> list[int]:
        names = Location(self._spark, self._folder).children()
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/version={version}"


def rebalance_slots(
    sizes: Sequence[int],
    shards: int,
    previous_owners: Sequence[int] | None,
    tolerance: float,
) -> list[int]:
    """Assign each slot to a shard, making few changes to ``previous_owners``.

    Unassigned slots go to the least loaded shard, largest first. Slots then move from the most loaded shard
    to the least loaded until the two differ by at most ``tolerance`` times the mean load or no move helps.
    """
    if not 0 < shards <= len(sizes):
        raise ValueError(
            "there must be at least one shard, and at least one slot for each"
        )
    slots_by_shard: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]

    unassigned_slots = []
    for slot, size in enumerate(sizes):
        if previous_owners and previous_owners[slot] < shards:
            assign_slot(slot, previous_owners[slot])
        elif size:
            unassigned_slots.append(slot)
        else:
            assign_slot(slot, slot % shards)
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        assign_slot(slot, loads.index(min(loads)))
    while (imbalance := max(loads) - min(loads)) > tolerance * sum(loads) / shards:
        largest_shard = loads.index(max(loads))
        candidate_slots = [
            slot
            for slot in slots_by_shard[largest_shard]
            if 0 < sizes[slot] < imbalance
        ]
        if not candidate_slots:
            break
        slot = min(
            candidate_slots, key=lambda slot: (abs(2 * sizes[slot] - imbalance), slot)
        )
        assign_slot(slot, loads.index(min(loads)))
        slots_by_shard[largest_shard].remove(slot)
        loads[largest_shard] -= sizes[slot]
    owners = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [owners[slot] for slot in range(len(sizes))]


def with_virtual_slots(
    documents: DataFrame, slots: int = DEFAULT_NUM_SLOTS
) -> DataFrame:
    """Add or replace ``size`` (text length in bytes plus a separator), ``text_crc32`` and ``virtual_slot``."""
    text_bytes = text_or_empty().cast("binary")
    records = documents.withColumns(
        {"size": length(text_bytes).cast("long") + 1, "text_crc32": crc32(text_bytes)}
    )
    record_hash = xxhash64(coalesce(col("doc_id").cast("long"), "text_crc32"))
    return records.withColumn("virtual_slot", pmod(record_hash, lit(slots)).cast("int"))


def assign_shard_positions(
    records: DataFrame, shard_map: ShardMap, *partition_cols: str
) -> DataFrame:
    """Add ``shard`` and ``position`` (contiguous from 0 within each shard) to the records the map was built for.

    Rows are numbered within their slot and offset using the map, so no task sorts a whole shard. No further
    shuffle is needed if the records are already partitioned by ``partition_cols`` that keep each slot together.
    """
    slot = col("virtual_slot")
    row_index = (
        row_number().over(
            Window.partitionBy(*partition_cols, slot).orderBy(
                "doc_id", "text_crc32", "size"
            )
        )
        - 1
    )
    shard = _lookup_array_literal(shard_map.owners, slot)
    slot_offset = _lookup_array_literal(shard_map.first_positions(), slot)
    return records.withColumns(
        {"shard": shard.cast("int"), "position": slot_offset + row_index}
    )


def assign_shards(
    documents: DataFrame, map_store: ShardMaps, shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Rebalance the map for ``documents``, and add the columns from `with_virtual_slots` and `assign_shard_positions`.

    Existing columns with those names are replaced. Slots are hashed on the id, so duplicate texts are spread
    out; rows with a null id are hashed on their text. Null text is treated as empty. Rows with the same
    id get adjacent positions. Empty input returns an empty result and an evenly distributed map.
    """
    records = with_virtual_slots(documents, map_store.slots)
    return assign_shard_positions(records, map_store.rebalance(records, shards))


def partition_by_output_file(
    records: DataFrame, shard_map: ShardMap, file_bytes: int
) -> DataFrame:
    """Assign shard positions with one partition per file. Slot sizes are known, so this takes one shuffle and no sampling."""
    file_ids = shard_map.files(file_bytes)
    file_col = unique_column_name(records, "file")
    with_file_id = records.withColumn(
        file_col, _lookup_array_literal(file_ids, col("virtual_slot")).cast("int")
    )
    return assign_shard_positions(
        with_file_id.repartitionById(max(file_ids) + 1, file_col), shard_map, file_col
    ).drop(file_col)


def write_shards(
    documents: DataFrame,
    map_store: ShardMaps,
    output: str,
    shards: int = DEFAULT_NUM_SHARDS,
    file_bytes: int = 256 << 20,
) -> None:
    """Write the result of `assign_shards` to the new directory ``output``, partitioned by shard.

    Each file contains whole slots totalling about ``file_bytes`` of text, sorted by position.
    """
    records = with_virtual_slots(documents, map_store.slots)
    partitioned = partition_by_output_file(
        records, map_store.rebalance(records, shards), file_bytes
    )
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output)


def shard_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's shard and its position within it (as ``slot``). The shard map is stored in ``output``."""
    map_store = ShardMaps(spark, output)
    with_slots = with_virtual_slots(
        read_table(spark, data_dir, "documents"), map_store.slots
    )
    records = materialize(
        with_slots.select("doc_id", "size", "text_crc32", "virtual_slot")
    )
    shard_map = map_store.rebalance(records)
    return assign_shard_positions(records, shard_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{shard_map.version} AS map_version",
    )


def _lookup_array_literal(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]``. Parsing one JSON literal is much faster than sending thousands of numeric literals."""
    return from_json(lit(json.dumps(values)), "array<long>")[index]
