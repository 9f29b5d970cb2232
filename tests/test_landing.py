from __future__ import annotations

import json
import uuid

import pyarrow.parquet as pq
import pytest

from tests.samples import TWO_TANK_TABLES, at
from tests.support import collect_sorted_tuples
from tilth.plans.stored_tree import flatten_stored_tree
from tilth.sources.tables import read_table
from tilth.sources.tree import summarise_cursor, read_tree_dumps, parse_tree_keys


def test_flatten_stored_tree_reports_malformed_records(spark, awkward_dir, tmp_path):
    flatten_stored_tree(spark, awkward_dir, str(tmp_path))
    problems = collect_sorted_tuples(spark.read.parquet(str(tmp_path / "problems")))
    assert ("cut off", None, "malformed_body") in problems
    assert ("repeats", "junk", "malformed_key") in problems
    assert not {"Tank 7", "Tank 10", "empty"} & {node for node, _, _ in problems}


def test_computes_cursor_from_tree_dump(spark, tmp_path):
    tree = {
        "Tank A": {"2024-01-01T22:00:00 - 23:00:00": {"Soil - PH": 6.5}, "junk": {}},
        "Tank B": {
            "2024-01-02T00:00:00 - 01:00:00": {},
            "2024-13-01T00:00:00 - 01:00:00": {},
        },
        "note": '{"2030-01-01T00:00:00":1}',
        "list": [1],
    }
    (tmp_path / "dump.json").write_text(json.dumps(tree, indent=2))
    cursor_df = summarise_cursor(parse_tree_keys(read_tree_dumps(spark, str(tmp_path))))
    assert collect_sorted_tuples(cursor_df) == [(at("00:00", day=2), at("16:00"), 2, 2)]
