from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from tests.llm.support import create_corpus_df, prose
from tests.support import create_arrow_table
from tilth.scratch import materialize_and_clean_up

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
BENCHMARK_ITEM = prose(999, 30)


def write_corpus(
    corpus_dir: Path,
    documents: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    pq.write_table(
        create_arrow_table(documents, DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table(labels, "doc_id bigint, toxic bigint"),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table(benchmark_items, "item_id bigint, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    clean_rows = [
        (doc_id, prose(doc_id, 60), "abc"[doc_id % 3]) for doc_id in range(90)
    ]
    edge_case_rows = [
        (90, None, "a"),
        (91, "", None),
        (None, prose(92, 60), "a"),
        (93, prose(93, 20_000), "d"),
    ]
    # The toxic term is a nonsense word invented for this test.
    toxic_rows = [
        (doc_id, f"{prose(doc_id, 59)} zorblax", "a") for doc_id in range(100, 130)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1], "b"),
        (201, f"{clean_rows[2][1]} more", "c"),
    ]
    rows = [
        *clean_rows,
        *edge_case_rows,
        (300, f"{prose(300, 40)} {BENCHMARK_ITEM}", "a"),
        *duplicate_rows,
        *toxic_rows,
    ]
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, *_ in clean_rows[:70] + toxic_rows[:24]
    ]
    corpus_dir = write_corpus(tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])

    documents_df, ids_by_stage = create_corpus_df(spark, rows, DOCUMENTS_SCHEMA), {}
    input_columns = documents_df.columns
    for name, stage in STAGES:
        assert documents_df.columns == input_columns
        documents_df = materialize_and_clean_up(stage, spark, documents_df, corpus_dir)
        ids_by_stage[name] = sorted(
            (row.doc_id for row in documents_df.select("doc_id").collect()), key=str
        )
    for name, count in {
        "toxicity": 98,
        "near_dedup": 95,
        "decontamination": 94,
    }.items():
        assert ids_by_stage[name] == sorted(
            (doc_id for doc_id, *_ in rows[:count]), key=str
        )
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and ids_by_stage["mixing"].count(0) == 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert documents_df.select("shard", "position").distinct().count() == len(
        ids_by_stage["mixing"]
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [], [], [])).count() == 0
