"""Run one corpus operator on a Parquet table. The output of one command is the input of the next."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tilth.llm.chat import build_speaker_examples
from tilth.llm.credentials import link_credentials, redact_credentials
from tilth.llm.decontamination import Matching, drop_contaminated
from tilth.llm.exact_duplicates import DedupStream
from tilth.llm.extraction import extract_main_text, fit_extractor
from tilth.llm.mixing import Recipe, mix
from tilth.llm.model_files import load_extractor, load_toxicity_model, save_model
from tilth.llm.near_duplicates import Similarity, drop_near_duplicates
from tilth.llm.repeated_spans import Spans, strip_repeated_spans
from tilth.llm.sharding import DEFAULT_NUM_SHARDS, ShardMaps, write_shards
from tilth.llm.toxicity import TOXICITY_THRESHOLD, drop_toxic, fit_toxicity
from tilth.scratch import scratch_scope
from tilth.session import build_session


def train_extractor(pages: DataFrame, args: Namespace) -> None:
    """Learn from labelled pages (html, main_text), and write a model file."""
    save_model(pages.sparkSession, fit_extractor(pages), args.output)


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Turn pages (page_id, url, html) into documents, with the host as their source."""
    extracted = extract_main_text(pages, load_extractor(pages.sparkSession, args.model))
    return extracted.selectExpr(
        "page_id AS doc_id", "text", "try_parse_url(url, 'HOST') AS source", "url"
    )


def train_toxicity(documents: DataFrame, args: Namespace) -> None:
    """Learn from the labelled documents, and write a model file."""
    spark = documents.sparkSession
    save_model(
        spark, fit_toxicity(documents, spark.read.parquet(args.labels)), args.output
    )


def detoxify(documents: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that a toxicity model rejects."""
    return drop_toxic(
        documents,
        load_toxicity_model(documents.sparkSession, args.model),
        args.threshold,
    )


def find_credentials(documents: DataFrame, args: Namespace) -> DataFrame:
    """List where credentials of several parts stand."""
    return link_credentials(documents)


def redact(documents: DataFrame, args: Namespace) -> DataFrame:
    """Mask secrets, and the accounts and hosts that go with them."""
    return redact_credentials(documents)


def dedup_exact(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of all equal texts."""
    stream = DedupStream(documents.sparkSession, args.input, args.state)
    stream.catch_up()
    return stream.survivors()


def dedup_near(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(documents, Similarity.at(args.percent))


def dedup_spans(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove the passages that occur earlier in the corpus."""
    return strip_repeated_spans(documents, Spans(args.sentences))


def decontaminate(documents: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(
        documents,
        documents.sparkSession.read.parquet(args.benchmark),
        Matching(args.edit_rate),
    )


def mix_sources(documents: DataFrame, args: Namespace) -> DataFrame:
    """Leave out or repeat documents until each source has its share of the words."""
    return mix(
        documents, Recipe(dict(args.weights), args.share, args.max_epochs, args.seed)
    )


def shard(documents: DataFrame, args: Namespace) -> None:
    """Write one folder per shard."""
    write_shards(
        documents,
        ShardMaps(documents.sparkSession, args.maps),
        args.output,
        args.shards,
    )


def format_chats(conversations: DataFrame, args: Namespace) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) from the side of each speaker."""
    return build_speaker_examples(conversations)


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tilth.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable[[DataFrame, Namespace], DataFrame | None],
    ) -> ArgumentParser:
        own = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        own.add_argument("input", help="a Parquet table")
        own.add_argument("output", help="a path that does not exist yet")
        own.set_defaults(handler=handler)
        return own

    command(train_extractor)
    command(extract).add_argument(
        "--model", required=True, help="a file from train-extractor"
    )
    command(train_toxicity).add_argument(
        "--labels", required=True, help="a table of doc_id and toxic"
    )
    detoxifying = command(detoxify)
    detoxifying.add_argument(
        "--model", required=True, help="a file from train-toxicity"
    )
    detoxifying.add_argument(
        "--threshold",
        type=float,
        default=TOXICITY_THRESHOLD,
        help="the least score that is rejected",
    )
    command(find_credentials)
    command(redact)
    command(dedup_exact).add_argument(
        "--state", required=True, help="a folder that lets later runs skip known files"
    )
    command(dedup_near).add_argument(
        "--percent", type=int, default=Similarity.percent, help="the least similarity"
    )
    command(dedup_spans).add_argument(
        "--sentences", type=int, default=Spans.sentences, help="the length of a run"
    )
    decontaminating = command(decontaminate)
    decontaminating.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    decontaminating.add_argument(
        "--edit-rate",
        type=float,
        default=Matching.edit_rate,
        help="edits per character",
    )
    mixing = command(mix_sources)
    mixing.add_argument(
        "--weights",
        type=source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mixing.add_argument(
        "--share",
        type=float,
        default=Recipe.share,
        help="the mix's words, as a share of all",
    )
    mixing.add_argument("--max-epochs", type=int, default=Recipe.max_epochs)
    mixing.add_argument("--seed", type=int, default=Recipe.seed)
    sharding = command(shard)
    sharding.add_argument(
        "--maps",
        required=True,
        help="the folder with the versions of the slot-to-shard map",
    )
    sharding.add_argument("--shards", type=int, default=DEFAULT_NUM_SHARDS)
    command(format_chats)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope():
        if (result := args.handler(spark.read.parquet(args.input), args)) is not None:
            result.write.parquet(args.output)
