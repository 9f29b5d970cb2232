"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
WORDS = [
    "".join(parts) for length in (2, 3) for parts in product(_SYLLABLES, repeat=length)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket component contaminated copy count digest document first kept key node part place plan rank "
    "score size spans speaker"
).split()


def prose(seed: int, words: int) -> str:
    return " ".join(Random(seed).choices(WORDS, k=words))


def sentences(seed: int, count: int, words: int = 9) -> str:
    return "".join(f"{prose(1000 * seed + i, words)}. " for i in range(count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(create_df(spark, rows, schema))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "MapInArrow")
    )
