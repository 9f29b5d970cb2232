"""End-to-end tests for the CLI commands. The toxic term, credentials and chat turns are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import prose, sentences
from tests.support import create_arrow_table
from tilth.llm.cli import main

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def table(tmp_path):
    def write_table(
        name: str, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
    ) -> Path:
        pq.write_table(create_arrow_table(rows, schema), tmp_path / name)
        return tmp_path / name

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path: Path, *options: object) -> Path:
        main([command, *map(str, (input_path, tmp_path / command, *options))], spark)
        return tmp_path / command

    return run_command


def read(path: Path, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns) or None).to_pylist()
    )


def test_cleaning_commands_can_be_chained(table, run, tmp_path):
    base_text = sentences(1, 20)
    shared_passage = sentences(2, 5)
    benchmark_item = prose(3, 30)
    rows = [
        (1, base_text, "web"),
        (2, base_text.replace(" ", "  "), "web"),
        (3, f"{base_text}The end.", "web"),
        (4, shared_passage + sentences(4, 9), "books"),
        (5, shared_passage + sentences(5, 9), "books"),
        (6, f"{sentences(6, 3)}{benchmark_item}", "web"),
        (7, "user=bob password=not-real", "code"),
    ]
    cleaned_path = run(
        "dedup-exact", table("documents", rows), "--state", tmp_path / "state"
    )
    for command in ("dedup-near", "dedup-spans", "redact"):
        cleaned_path = run(command, cleaned_path)
    cleaned_path = run(
        "decontaminate",
        cleaned_path,
        "--benchmark",
        table("items", [(1, benchmark_item)], "item_id bigint, text string"),
    )
    redacted_row = (7, "user=[REDACTED] password=[REDACTED]", "code")
    assert read(cleaned_path) == [
        rows[0],
        rows[3],
        (5, sentences(5, 9), "books"),
        redacted_row,
    ]
    assert read(
        run("find-credentials", tmp_path / "documents"), "doc_id", "complete"
    ) == [(7, False)]


def test_writes_mixed_sources_as_shards(table, run, tmp_path):
    documents_path = table(
        "documents",
        [(doc_id, prose(doc_id, 10), "ab"[doc_id % 2]) for doc_id in range(40)],
    )
    mixed_path = run("mix-sources", documents_path, "--weights", "a=3", "b=1")
    shards_path = run("shard", mixed_path, "--maps", tmp_path / "maps", "--shards", 2)
    assert read(shards_path, "source") == [("a",)] * 30 + [("b",)] * 10
    assert sorted(shard_dir.name for shard_dir in shards_path.glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]


def test_saved_toxicity_model_filters_unseen_corpus(table, run):
    rows = [
        (doc_id, prose(doc_id, 40) + " zorblax" * (doc_id % 4 == 0), "web")
        for doc_id in range(120)
    ]
    labels_path = table(
        "labels",
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)],
        "doc_id bigint, toxic bigint",
    )
    model_path = run(
        "train-toxicity", table("documents", rows), "--labels", labels_path
    )
    unseen_path = table(
        "others", [(1, prose(900, 40), "web"), (2, f"{prose(901, 40)} zorblax", "web")]
    )
    assert read(run("detoxify", unseen_path, "--model", model_path), "doc_id") == [(1,)]
    with pytest.raises(ValueError, match="holds no ChainModel"):
        run("extract", unseen_path, "--model", model_path)


def test_saved_extractor_converts_pages_to_documents(table, run):
    def make_html(seed: int) -> str:
        return f"<nav><a>{prose(seed + 500, 2)}</a></nav><article><p>{prose(seed, 30)}</p></article>"

    labelled_path = table(
        "labelled",
        [(make_html(seed), prose(seed, 30)) for seed in range(9)],
        "html string, main_text string",
    )
    model_path = run("train-extractor", labelled_path)
    rows = [(1, "https://a.example/x", make_html(90)), (2, "no address", None)]
    documents_path = run(
        "extract",
        table("pages", rows, "page_id bigint, url string, html string"),
        "--model",
        model_path,
    )
    assert read(documents_path, "doc_id", "text", "source") == [
        (1, prose(90, 30), "a.example"),
        (2, "", None),
    ]
    with pytest.raises(FileExistsError):
        run("train-extractor", labelled_path)


def test_chats_are_rendered_for_each_speaker(table, run):
    turns = [(1, 0, "ann", "Hello."), (1, 1, "bo", "Hi.")]
    chats_path = run(
        "format-chats",
        table("turns", turns, "conv_id bigint, turn bigint, role string, text string"),
    )
    assert read(chats_path, "speaker", "n_turns") == [("ann", 2), ("bo", 2)]
