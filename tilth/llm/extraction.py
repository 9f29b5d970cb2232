"""Main text extraction from web pages.

Each page is parsed into a sequence of leaf blocks (`tilth.llm.blocks`), and a conditional random field
(`tilth.llm.crf`) labels each block as content or boilerplate. Extraction is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from tilth.llm.blocks import DISTANT, Block, extract_leaf_blocks
from tilth.llm.corpus import map_batches
from tilth.llm.crf import ChainModel, LabelledChains

BLOCK_SEPARATOR = "\n\n"

_MAX_CHAIN_BLOCKS = 96


def fit_extractor(
    labelled_pages: DataFrame, max_chains: int = 2_000, penalty: float = 1.0
) -> ChainModel:
    """Train an extractor on ``html`` and the expected ``main_text``, whose blocks are separated by blank lines.

    Pages are parsed on the executors and split into chains of up to 96 blocks. At most ``max_chains``
    chains are sampled by hash and collected to the driver for training. Rows with a null in either
    column are ignored. If there are no labelled blocks, the model extracts nothing.
    """

    def build_labelled_chains(
        keys: list[int], html_pages: list[str], main_texts: list[str]
    ) -> list[list]:
        chains: list[list] = [[], [], [], []]
        for key, html, main_text in zip(keys, html_pages, main_texts):
            blocks = extract_leaf_blocks(html)
            columns = (
                [b.features for b in blocks],
                [b.relation for b in blocks],
                _labels(blocks, main_text),
            )
            for start in range(0, len(blocks), _MAX_CHAIN_BLOCKS):
                chains[0].append(key ^ start)
                for output_column, values in zip(chains[1:], columns):
                    output_column.append(values[start : start + _MAX_CHAIN_BLOCKS])
        return chains

    pages = labelled_pages.select(
        xxhash64("html", "main_text"), "html", "main_text"
    ).dropna()
    schema = "key long, features array<array<string>>, relations array<int>, labels array<boolean>"
    sample = (
        map_batches(pages, build_labelled_chains, schema)
        .orderBy(xxhash64("key"))
        .limit(max_chains)
    )
    return LabelledChains(sample.toArrow(), DISTANT + 1).fit(penalty)


def extract_page_text(html: str, model: ChainModel) -> str:
    blocks = extract_leaf_blocks(html)
    labels = model.decode(
        [block.features for block in blocks], [block.relation for block in blocks]
    )
    return BLOCK_SEPARATOR.join(block.text for block in compress(blocks, labels))


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id``, ``url``, extracted ``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    Pages are parsed in full, however long, deeply nested or malformed. A null or empty page yields empty
    text. Null ids, null URLs and duplicate rows are preserved. Empty input returns an empty result.
    """

    def extract_batch(
        ids: list[int], urls: list[str], html_pages: list[str | None]
    ) -> tuple[list, ...]:
        return ids, urls, [extract_page_text(html or "", model) for html in html_pages]

    input_df = pages.selectExpr("bigint(page_id)", "string(url)", "string(html)")
    return map_batches(
        input_df, extract_batch, "page_id long, url string, text string"
    ).withColumn("n_chars", length("text").cast("long"))


def _labels(blocks: Sequence[Block], main_text: str) -> list[bool]:
    """Label blocks by sequence alignment, because an advert or a teaser may repeat a line of the article."""
    expected_blocks = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    labels = [False] * len(blocks)
    for start, _, count in SequenceMatcher(
        None, [block.text for block in blocks], expected_blocks
    ).get_matching_blocks():
        labels[start : start + count] = [True] * count
    return labels
