"""Helpers for reading corpus tables, building document keys and applying Python functions in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("variant"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_batches(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Apply ``func`` to batches of about 1 MB. It takes one list per column and returns the output columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(
                1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1)
            )
            for start in range(0, batch.num_rows, rows_per_slice):
                columns = (
                    column.to_pylist()
                    for column in batch.slice(start, rows_per_slice).columns
                )
                yield pa.record_batch(list(func(*columns)), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def rewrite_texts(
    documents: DataFrame, rewrite: Callable[..., str], *args: Column
) -> DataFrame:
    """Replace each text with ``rewrite(text, *args)``, treating null as empty. Other columns stay in the JVM."""

    def rewrite_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [rewrite(*(cell.as_py() for cell in row)) for row in zip(*columns)],
            pa.string(),
        )

    return documents.withColumn(
        "text", arrow_udf(rewrite_batch, "string")(text_or_empty(), *args)
    )
