"""Exact deduplication of a stream of Parquet files.

Spark's RocksDB state store keeps one entry per digest: the id and locator (file and row index) of the
first document seen with it. There is no watermark, so entries never expire. The state holds no text.
When a digest recurs, the original text is fetched by its locator and compared in full, so a hash
collision cannot merge different texts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    current_timestamp,
    explode,
    isnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tilth.files import Location
from tilth.llm.corpus import WHITESPACE_CHARS, text_or_empty, unique_column_name
from tilth.scratch import materialize, new_scratch_path, scratch_scope
from tilth.session import settings

_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_LOG_SCHEMA = f"doc_id long, locator {_LOCATOR_TYPE}, digest string, first_id long, colliding_text string"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # With fallocate, every partition preallocates megabytes of disk for its manifest, regardless of state size.
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
}


def normalised_text() -> Column:
    """Collapse each whitespace run to a single space. The regex skips runs that are already a single space."""
    return regexp_replace(
        text_or_empty(),
        rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))",
        " ",
    )


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class DedupStream:
    """Incrementally deduplicate files under ``source``, storing the checkpoint and ingestion log in ``state_dir``.

    Texts are compared after whitespace normalisation, with null treated as empty. Source files must not
    be moved or modified, because the state references their rows. Each micro-batch reads about
    ``batch_bytes`` of input, and the remaining files are deferred to later batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        digest: Callable[[Column], Column] = sha256,
        batch_bytes: int = 1 << 40,
    ) -> None:
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = state_dir
        self._digest = digest
        self._batch_bytes = batch_bytes

    def start(self, **trigger: str | bool) -> StreamingQuery:
        # Use a glob so the source can be a file or a directory; a plain path must be a directory.
        parent, _, name = _escape_glob(self._source).rpartition("/")
        reader = self._spark.readStream.schema(_SOURCE_SCHEMA).option(
            "maxBytesPerTrigger", self._batch_bytes
        )
        # Order by batch timestamp first so that a state entry never changes once created. Each file also gets
        # an entry with a null digest, so the state updates identify the batch's input files.
        state = (
            self._digests(reader.parquet(f"{parent}/{{{name}}}"))
            .withColumn("seen", current_timestamp())
            .withColumn("digest", explode(array("digest", lit(None))))
            .groupBy(
                "digest",
                when(col("digest").isNull(), col("locator.file")).alias("file"),
            )
            .agg(F.min(struct("seen", "doc_id", "locator")).alias("first"))
        )
        writer = (
            state.writeStream.outputMode("update")
            .foreachBatch(self._record)
            .trigger(**trigger)
        )
        with settings(self._spark, _ROCKSDB_STATE_CONF):
            return writer.option(
                "checkpointLocation", f"{self._folder}/checkpoint"
            ).start()

    def catch_up(self) -> None:
        """Process all pending files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def arrivals(self) -> DataFrame:
        """Return all ingested rows with ``first_id`` from the state. Text is included only for hash collisions."""
        log_dir = f"{self._folder}/arrivals"
        attempts = sorted(Location(self._spark, log_dir).children())
        committed = (
            name
            for name in attempts
            if Location(self._spark, f"{log_dir}/{name}/_SUCCESS").exists()
        )
        path_by_batch = {
            name.partition("-")[0]: f"{log_dir}/{name}" for name in committed
        }
        return self._spark.read.schema(_LOG_SCHEMA).parquet(*path_by_batch.values())

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each ingested row.

        Each duplicate group keeps the row with the lowest id, regardless of arrival order. Null ids sort
        last, and ties are broken by file and row index. Empty input produces empty output.
        """
        return self._decisions().drop("locator")

    def survivors(self) -> DataFrame:
        """Return the unmodified source rows that `decisions` keeps, excluding files not yet processed."""
        decisions = materialize(self._decisions().select("locator", "kept"))
        source_df = self._spark.read.parquet(_escape_glob(self._source))
        locator_col = unique_column_name(source_df, "locator")
        logged_col = unique_column_name(source_df, "logged")
        processed_files = materialize(
            decisions.select(col("locator.file").alias(logged_col)).distinct()
        )
        duplicates = materialize(
            decisions.filter("NOT kept").select(col("locator").alias(logged_col))
        )
        return (
            source_df.withColumn(locator_col, _row_locator())
            .join(
                processed_files,
                col(locator_col)["file"] == col(logged_col),
                "left_semi",
            )
            .join(duplicates, col(locator_col) == col(logged_col), "left_anti")
            .drop(locator_col)
        )

    def _decisions(self) -> DataFrame:
        log_df = self.arrivals().withColumn(
            "content", struct("digest", "first_id", "colliding_text")
        )
        canonical_row = F.min(
            struct(isnull("doc_id").alias("last"), "doc_id", "locator")
        ).alias("keeper")
        duplicate_groups = (
            log_df.groupBy("content")
            .agg(canonical_row, count("*").alias("size"))
            .filter("size > 1")
        )
        return log_df.join(materialize(duplicate_groups), "content", "left").selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS keep_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(locator = keeper.locator, true) AS kept",
            "digest",
            "locator",
        )

    def _digests(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            "doc_id",
            _row_locator(),
            self._digest(normalised_text()).cast("string").alias("digest"),
        )

    def _record(self, state_updates: DataFrame, batch_id: int) -> None:
        """Log the batch's rows with their state entries. Retries write the same rows, and only one attempt is read."""
        # The streaming session has adaptive query execution disabled, but the joins need it for skewed digests.
        spark = self._spark
        with scratch_scope():
            state_updates = materialize(state_updates)
            files = (
                state_updates.groupBy("first.locator.file")
                .agg(bool_or(isnull("digest")))
                .collect()
            )
            digests = self._digests(
                _read_files(spark, (file for file, is_new in files if is_new))
            )
            batch_df = materialize(
                digests.join(state_updates.select("digest", "first"), "digest")
            )
            collisions = _find_hash_collisions(
                batch_df, _read_files(spark, (file for file, _ in files))
            )
            log_df = batch_df.join(collisions, "locator", "left").select(
                "doc_id",
                "locator",
                "digest",
                col("first.doc_id").alias("first_id"),
                "colliding_text",
            )
            log_df.write.parquet(
                f"{self._folder}/arrivals/{batch_id}-{uuid.uuid4().hex}"
            )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run streaming deduplication on ``documents``, storing state in ``output``, and report which rows are kept."""
    stream = DedupStream(
        spark,
        f"{data_dir}/documents.parquet",
        output or new_scratch_path(spark, "exact-duplicates"),
    )
    stream.catch_up()
    return stream.decisions().withColumnRenamed("digest", "text_sha256")


def _find_hash_collisions(batch_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the locator and normalised text of rows that differ bytewise from the first row with their digest."""
    candidates = batch_df.selectExpr("locator", "first.locator AS origin").filter(
        "locator != origin"
    )
    locators = materialize(
        candidates.select(
            explode(array("locator", "origin")).alias("locator")
        ).distinct()
    )
    matched_rows = source_df.select(_row_locator(), "text").join(
        locators, "locator", "left_semi"
    )
    texts = materialize(matched_rows.select("locator", normalised_text().alias("text")))
    return materialize(
        candidates.join(texts, "locator")
        .join(texts.toDF("origin", "original"), "origin")
        .filter("binary(text) != binary(original)")
        .selectExpr("locator", "text AS colliding_text")
    )


def _row_locator() -> Column:
    # Normalise the URI: streaming and batch readers emit different numbers of slashes when it has no authority.
    file_uri = regexp_replace("_metadata.file_path", "^([^/]+):///", "$1:/")
    return struct(
        file_uri.alias("file"), col("_metadata.row_index").alias("row")
    ).alias("locator")


def _read_files(spark: SparkSession, uris: Iterable[str]) -> DataFrame:
    return spark.read.schema(_SOURCE_SCHEMA).parquet(
        *(_escape_glob(unquote(uri)) for uri in uris)
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads ``path`` literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
