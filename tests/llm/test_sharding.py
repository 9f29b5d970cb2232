from __future__ import annotations

import zlib
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    create_corpus_df,
    get_physical_plan,
    prose,
)
from tests.support import collect_sorted_tuples
from tilth.llm.sharding import (
    ShardMaps,
    assign_shards,
    rebalance_slots,
    partition_by_output_file,
    shard_layout,
    with_virtual_slots,
    write_shards,
)

ROWS = [(doc_id, prose(doc_id, 5 + doc_id % 90)) for doc_id in range(600)]
SLOT_SIZES = [Random(slot).randrange(1, 1_000) for slot in range(2_000)]


def compute_shard_skew(slot_to_shard: list[int], num_shards: int) -> float:
    shard_sizes = [
        sum(size for size, owner in zip(SLOT_SIZES, slot_to_shard) if owner == shard)
        for shard in range(num_shards)
    ]
    return (max(shard_sizes) - min(shard_sizes)) / (sum(shard_sizes) / num_shards)


def assert_contiguous_positions(layout_pdf, position_col: str = "position") -> None:
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in layout_pdf.groupby("shard")[position_col]
    )


def test_resharding_minimizes_slot_movement():
    eight_shards = rebalance_slots(SLOT_SIZES, 8, None, 0.01)
    nine_shards, seven_shards = (
        rebalance_slots(SLOT_SIZES, num_shards, eight_shards, 0.01)
        for num_shards in (9, 7)
    )
    assert (
        max(
            compute_shard_skew(eight_shards, 8),
            compute_shard_skew(nine_shards, 9),
            compute_shard_skew(seven_shards, 7),
        )
        <= 0.01
    )
    assert {new for old, new in zip(eight_shards, nine_shards) if old != new} == {8}
    assert {old for old, new in zip(eight_shards, seven_shards) if old != new} == {7}
    assert rebalance_slots(SLOT_SIZES, 8, eight_shards, 0.01) == eight_shards


def test_shard_map_is_versioned_and_only_moved_slots_change_shard(spark, tmp_path):
    map_store = ShardMaps(spark, str(tmp_path), slots=256)
    documents_df = create_corpus_df(spark, ROWS)
    before_pdf, rerun_pdf = (
        assign_shards(documents_df, map_store, 4)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        for _ in "12"
    )
    assert map_store.versions() == [1] and before_pdf.equals(rerun_pdf)

    (tmp_path / "version=2").mkdir()
    after_pdf = (
        assign_shards(documents_df, map_store, 5)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert map_store.versions() == [1, 3]
    assert set(after_pdf.virtual_slot[after_pdf.shard != before_pdf.shard]) == set(
        map_store.load(3).moved_since(map_store.load(1))
    )
    assert_contiguous_positions(after_pdf)
    with pytest.raises(ValueError, match="slots"):
        ShardMaps(spark, str(tmp_path), slots=128).load(1)


def test_write_shards_balances_edge_case_rows_and_duplicate_texts(spark, tmp_path):
    duplicates = [(doc_id, prose(1, 50)) for doc_id in range(1_000, 1_300)]
    rows = [
        *ROWS,
        *duplicates,
        ROWS[0],
        (None, "é"),
        (None, None),
        (700, None),
        (701, ""),
        (702, prose(2, 5_000)),
    ]
    write_shards(
        create_corpus_df(spark, rows), ShardMaps(spark), str(tmp_path / "shards"), 4
    )
    output_pdf = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    encoded_texts = [(text or "").encode() for text in output_pdf.text]
    assert sorted(encoded_texts) == sorted((text or "").encode() for _, text in rows)
    assert list(zip(output_pdf["size"], output_pdf.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded_texts
    ]
    shard_sizes = output_pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 4 and shard_sizes.max() <= 1.01 * shard_sizes.min()
    assert_contiguous_positions(output_pdf)


def test_empty_input_produces_balanced_shard_map(spark):
    map_store = ShardMaps(spark, slots=8)
    assert assign_shards(create_corpus_df(spark, []), map_store, 4).count() == 0
    assert map_store.load(1).owners == (0, 1, 2, 3) * 2


def test_shard_layout_produces_sixteen_balanced_shards(spark, medium_dir):
    layout_df = shard_layout(spark, medium_dir)
    assert_no_python_udfs(layout_df)
    layout_pdf = layout_df.toPandas()
    shard_sizes = layout_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() <= 1.01 * shard_sizes.min()
    )
    assert_contiguous_positions(layout_pdf, "slot")


def test_write_shards_shuffles_once_and_limits_file_size(spark, tmp_path):
    documents_df = create_corpus_df(
        spark, [(doc_id, "x" * 99) for doc_id in range(600)] + [(None, None)]
    )
    map_store = ShardMaps(spark, str(tmp_path / "maps"), slots=128)
    write_shards(
        documents_df, map_store, str(tmp_path / "shards"), shards=3, file_bytes=6_000
    )
    for shard in range(3):
        tables = [
            pq.read_table(path)
            for path in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ]
        positions = [
            position for table in tables for position in table["position"].to_pylist()
        ]
        assert len(tables) == 4 and positions == list(range(len(positions)))
        assert all(sum(table["size"].to_pylist()) <= 6_000 for table in tables)
    assigned_df = assign_shards(documents_df, map_store, 3)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns)
    ) == collect_sorted_tuples(assigned_df)
    partitioned_df = partition_by_output_file(
        with_virtual_slots(documents_df, map_store.slots), map_store.load(1), 6_000
    )
    assert get_physical_plan(partitioned_df).count("Exchange") == 1
