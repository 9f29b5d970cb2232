"""JSON Lines writer for documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    split,
    struct,
    to_json,
)

# Quotes inside JSON strings are escaped, so the first match in a line is always the actual body field.
_BODY_MEMBER = ',"body":'


def write_json_lines(documents_df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row and return a DataFrame that reads the output.

    The ``body`` column holds JSON text. It is embedded verbatim after the other columns
    instead of being escaped as a string.
    """
    keys_df = documents_df.drop("body")
    json_prefix = regexp_replace(
        to_json(struct(*keys_df.columns)), r"\}\z", _BODY_MEMBER
    )
    documents_df.select(concat(json_prefix, "body", lit("}"))).write.mode(
        "overwrite"
    ).text(path)

    split_df = documents_df.sparkSession.read.text(path).select(
        split("value", _BODY_MEMBER, 2).alias("half")
    )
    return split_df.select(
        from_json(expr("half[0] || '}'"), keys_df.schema).alias("key"),
        expr("left(half[1], length(half[1]) - 1) AS body"),
    ).select("key.*", "body")
