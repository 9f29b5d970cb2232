"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. Edge cases follow the operators' docstrings: null
text is treated as empty, rows with a null ID are processed normally, duplicate rows are removed by
the second stage, extra columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tilth.llm.corpus import read_table
from tilth.llm.decontamination import drop_contaminated
from tilth.llm.mixing import mix
from tilth.llm.near_duplicates import drop_near_duplicates
from tilth.llm.sharding import ShardMaps, assign_shards
from tilth.llm.toxicity import drop_toxic, fit_toxicity, training_labels
from tilth.scratch import materialize_and_clean_up
from tilth.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return assign_shards(docs, ShardMaps(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(stage, spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Filter, mix and shard a corpus.")
    parser.add_argument(
        "source", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, which gets one folder per shard")
    args = parser.parse_args()
    run(build_session(), args.source).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
