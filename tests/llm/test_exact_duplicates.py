from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import length

from tests.llm.support import assert_no_python_udfs, prose, run_sql
from tests.support import create_arrow_table, collect_sorted_tuples, assert_same_rows
from tilth.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from tilth.llm.exact_duplicates import DedupStream, exact_duplicate_groups


def deliver(path: Path, rows: list[tuple]) -> None:
    path.parent.mkdir(exist_ok=True)
    rows_with_conflicting_columns = [(*row, "extra", "extra") for row in rows]
    pq.write_table(
        create_arrow_table(
            rows_with_conflicting_columns,
            "doc_id bigint, text string, digest string, locator string",
        ),
        path,
    )


def test_state_persists_across_restarts_and_edge_case_rows_are_grouped(spark, tmp_path):
    input_dir = tmp_path / "in box [1]"
    long_text = prose(1, 50_000)
    batches = [
        [
            (5, "a  b"),
            (6, None),
            (7, long_text),
            (8, "twice"),
            (8, "twice"),
            (None, "nameless"),
        ],
        [
            (2, "a\tb"),
            (9, "a b "),
            (10, ""),
            (11, long_text),
            (12, f"{long_text}."),
            (None, "twice"),
            (13, "A b"),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        deliver(input_dir / f"{batch_id}.parquet", rows)
        stream = DedupStream(spark, str(input_dir), str(tmp_path / "state"))
        stream.catch_up()
    assert collect_sorted_tuples(stream.decisions().drop("digest")) == [
        (None, None, 1, True),
        (None, 8, 3, False),
        (2, 2, 2, True),
        (5, 2, 2, False),
        (6, 6, 2, True),
        (7, 7, 2, True),
        (8, 8, 3, False),
        (8, 8, 3, True),
        (9, 9, 1, True),
        (10, 6, 2, False),
        (11, 7, 2, False),
        (12, 12, 1, True),
        (13, 13, 1, True),
    ]
    assert stream.arrivals().filter("doc_id = 2").first().first_id == 5
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "state/checkpoint/offsets/1").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_and_batch_replay_do_not_corrupt_groups(spark, tmp_path):
    deliver(tmp_path / "inbox/0.parquet", [(1, "ab"), (2, "cd")])
    deliver(tmp_path / "inbox/1.parquet", [(3, "ab"), (4, "cd"), (5, "ef")])
    stream = DedupStream(
        spark,
        str(tmp_path / "inbox"),
        str(tmp_path / "state"),
        digest=length,
        batch_bytes=1,
    )
    stream.catch_up()
    for commit_file in (tmp_path / "state/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    stream.catch_up()
    groups_df = stream.decisions().select("doc_id", "keep_id", "group_size")
    assert collect_sorted_tuples(groups_df) == [
        (1, 1, 2),
        (2, 2, 2),
        (3, 1, 2),
        (4, 2, 2),
        (5, 5, 1),
    ]


def test_deduplicated_rows_keep_original_values(spark, tmp_path):
    input_dir = tmp_path / "in box [1]"
    deliver(
        input_dir / "0.parquet", [(5, "a b"), (6, None), (8, "twice"), (8, "twice")]
    )
    deliver(input_dir / "1.parquet", [(2, "a\t b"), (7, ""), (None, "nameless")])
    stream = DedupStream(spark, str(input_dir), str(tmp_path / "state"))
    stream.catch_up()
    deliver(input_dir / "2.parquet", [(9, "twice"), (10, "waiting")])
    expected_rows = [(None, "nameless"), (2, "a\t b"), (6, None), (8, "twice")]
    assert collect_sorted_tuples(stream.survivors()) == [
        (*row, "extra", "extra") for row in expected_rows
    ]


def test_empty_input_produces_no_groups(spark, tmp_path):
    deliver(tmp_path / "documents.parquet", [])
    assert exact_duplicate_groups(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    groups_df = exact_duplicate_groups(spark, medium_dir)
    assert_no_python_udfs(groups_df)
    assert_same_rows(groups_df, run_sql(EXACT_DUPLICATE_GROUPS_SQL, medium_dir))
