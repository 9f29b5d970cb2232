"""Test helpers for writing small source tables and comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tilth.definitions import load_sql_definition
from tilth.sinks.store import DocumentStore
from tilth.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write every source table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows.get(table, []), schema),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    return run_sql(load_sql_definition(name), data_dir)


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(actual: pa.Table | DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def read_stored_documents(store: DocumentStore) -> dict[str, str]:
    """Read all documents from a folder-backed store without using Spark."""
    transport = store.transport
    return {
        path: body
        for shard in transport.shards("")
        for path, body in transport.scan(shard)
    }


def get_expected_documents(name: str, data_dir: str) -> dict[str, str]:
    return {
        row["path"]: row["body"]
        for row in run_sql_definition(name, data_dir).to_pylist()
    }


def snapshot_file_versions(directory: Path) -> dict[Path, tuple[int, int]]:
    """Return the inode and mtime of every file under ``directory`` so that tests can detect writes."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {
        path.relative_to(directory): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in files
    }
