"""Build training examples from multi-speaker conversations.

Each conversation is rendered once per participant, with that speaker as the assistant and the other
participants as named users. Only the assistant's messages contribute to the training loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tilth.llm.corpus import read_table, text_or_empty
from tilth.operators.timeline import Timeline, sum_before
from tilth.scratch import materialize

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
# ChatML special tokens that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"


def build_speaker_examples(conversations: DataFrame, max_turns: int = 512) -> DataFrame:
    """Build one example per conversation (conv_id, turn, role, text) and speaker, identified by ``role``.

    Returns ``conv_id``, ``part``, ``speaker``, the rendered ``text``, ``n_turns`` and the loss ``mask``.
    Each mask span covers one of the speaker's messages and its end token, as zero-based, end-exclusive
    code point offsets. System messages keep their role and are never rendered as the assistant.

    Conversations longer than ``max_turns`` are split into parts rather than truncated, and each part
    yields examples for the speakers in it. Later parts are prefixed with the preceding system messages,
    deduplicated. These count toward ``n_turns`` in addition to the part's own turns, and are excluded
    from the loss.

    Messages are ordered by turn, nulls last, with ties broken by a hash of speaker and text. Identical
    rows are deduplicated. Rows with a null conv_id form one conversation, a null role becomes "unknown",
    and null text is treated as empty. Special tokens in text and speaker names are escaped with a space
    so they cannot terminate a message. Empty input produces empty output.
    """
    turns = conversations.select(
        "conv_id",
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("text"),
    ).selectExpr(
        "conv_id",
        "coalesce(concat('#', conv_id), '') AS thread",
        # Flip the sign bit so that the hex strings sort in numeric order.
        "concat(coalesce(lpad(hex(turn ^ shiftleft(1L, 63)), 16, '0'), 'Z'), hex(xxhash64(speaker, text))) AS place",
        "speaker",
        "text",
    )
    message = struct(
        "place", "speaker", _escape_special_tokens(col("text")).alias("text")
    )
    overflow_parts = _assign_overflow_parts(turns, max_turns)
    assigned_turns = turns.join(overflow_parts, ["thread", "place"], "left").withColumn(
        "part", coalesce("part", lit(0))
    )
    dialogues = (
        assigned_turns.unionByName(
            _carry_forward_system_messages(assigned_turns, overflow_parts)
        )
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set(message)).alias("messages"))
    )
    speakers = array_remove(array_distinct("messages.speaker"), SYSTEM_ROLE)
    examples = dialogues.withColumn("speaker", explode(speakers))
    examples = examples.withColumn(
        "messages", transform("messages", lambda m: _format_message(col("speaker"), m))
    )
    rendered = transform(
        "messages", lambda m: concat(m["header"], m["body"], lit("\n"))
    )
    return examples.select(
        "conv_id",
        "part",
        "speaker",
        array_join(rendered, "").alias("text"),
        size("messages").alias("n_turns"),
        _build_loss_mask(col("messages")).alias("mask"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-speaker training examples from the ``conversations`` table."""
    return build_speaker_examples(read_table(spark, data_dir, "conversations"))


def _assign_overflow_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign part numbers to turns beyond the first part. Only keys are shuffled, in balanced blocks."""
    long_threads = materialize(
        turns.groupBy("thread").count().filter(col("count") > max_turns)
    )
    turn_keys = materialize(
        turns.join(long_threads, "thread", "left_semi")
        .select("thread", "place")
        .distinct()
    )
    numbered = Timeline.fit(turn_keys, ["thread"], "place").scan(
        turn_keys, {"earlier": sum_before("1")}
    )
    return materialize(
        numbered.selectExpr(
            "thread", "place", f"earlier DIV {max_turns} AS part"
        ).filter("part > 0")
    )


def _carry_forward_system_messages(
    turns: DataFrame, overflow_parts: DataFrame
) -> DataFrame:
    """Copy system messages into later parts. Each keeps its latest preceding sort key, so the copies sort first."""
    keys = ["conv_id", "thread", "speaker", "text"]
    latest = F.max("place").alias("place")
    system_turns = (
        turns.filter(col("speaker") == SYSTEM_ROLE)
        .groupBy(*keys, col("part").alias("given_in"))
        .agg(latest)
    )
    parts = overflow_parts.select("thread", "part").distinct()
    return (
        system_turns.join(parts, "thread")
        .filter("given_in < part")
        .groupBy(*keys, "part")
        .agg(latest)
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|im_"), lit("<| im_"))


def _format_message(assistant: Column, message: Column) -> Column:
    speaker = message["speaker"]
    user_role = concat(
        lit("user name="), _escape_special_tokens(regexp_replace(speaker, r"\s+", "_"))
    )
    role = (
        when(speaker == assistant, "assistant")
        .when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(user_role)
    )
    return struct(
        concat(lit(START), role, lit("\n")).alias("header"),
        concat(message["text"], lit(END)).alias("body"),
        (speaker == assistant).alias("trained"),
    )


def _build_loss_mask(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(message["header"])
        end = start + length(message["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    initial_state = expr(
        "struct(0L AS offset, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return aggregate(messages, initial_state, accumulate_spans)["spans"]
