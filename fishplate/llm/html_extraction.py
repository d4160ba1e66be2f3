"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

Each node is scored from the text and link density of its subtree, its attribute tokens, its depth and its
siblings. Dynamic programming then selects the highest-scoring set of nodes such that no descendant of a dropped
node is kept. Pages are processed map-side, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.llm.columns import text_or_empty
from fishplate.llm.kernels.boosting import Tree, fit_boosted_trees, predict_log_odds
from fishplate.llm.kernels.dom import DomForest
from fishplate.llm.kernels.dom_features import NodeArrays
from fishplate.llm.kernels.ragged import from_binaries, to_binaries
from fishplate.llm.kernels.words import as_bytes
from fishplate.llm.steps import stored
from fishplate.llm.tasks import map_chunks, chunked_text_udf
from fishplate.operators.ranking import bounded_sample

MAX_TRAINING_NODES = 60_000
N_TREES = 50
DEPTH = 5


def fit_extractor(
    labelled_df: DataFrame,
    max_nodes: int = MAX_TRAINING_NODES,
    n_trees: int = N_TREES,
    depth: int = DEPTH,
) -> list[Tree]:
    """Train a classifier that predicts which DOM nodes contain main text.

    ``labelled_df`` needs the columns ``html`` and ``main_text`` (one block per line). ``page_layouts`` provides
    such pages when no labelled data is available. The trees are fitted on a sample of at most ``max_nodes`` nodes.
    Raises ``ValueError`` if none of the pages contain text.
    """
    pages = labelled_df.select(
        F.col("html").alias("text"), text_or_empty("main_text").alias("main_text")
    )
    nodes = stored(
        map_chunks(pages, _build_training_examples, "features binary, is_main boolean")
    )
    sample = bounded_sample(nodes, max_nodes).toArrow()
    if not len(sample):
        raise ValueError("there are no labelled pages with text to learn from")
    features = from_binaries(sample["features"].combine_chunks(), np.float32)[
        0
    ].reshape(len(sample), -1)
    return fit_boosted_trees(
        features.T.copy(), sample["is_main"].to_numpy(), n_trees, depth
    )


def extract_main_text(
    pages: DataFrame, trees: list[Tree], output_col: str = "text"
) -> DataFrame:
    """Add ``output_col`` with the main text blocks of the full ``html``, one per line in document order.

    Block elements and ``<br>`` end a block. Character references are decoded, and whitespace within a block is
    collapsed to a single space. Null or empty HTML, or a page with no main text, yields an empty string. Malformed
    markup is parsed on a best-effort basis. A node with a probability of exactly 0.5 is dropped. All rows and
    other columns are preserved.
    """

    def extract(html: pa.Array) -> pa.Array:
        nodes = _parse_nodes(html)
        forest = nodes.forest
        main_nodes = np.flatnonzero(
            nodes.decode(predict_log_odds(trees, nodes.features())) & (nodes.chars > 0)
        )
        per_page = np.split(main_nodes, np.searchsorted(main_nodes, forest.roots[1:]))
        return pa.array(
            [
                "\n".join(forest.texts[node] for node in page.tolist())
                for page in per_page
            ],
            pa.string(),
        )

    return pages.withColumn(output_col, chunked_text_udf(extract, "string")("html"))


def _parse_nodes(html: pa.Array) -> NodeArrays:
    return NodeArrays(
        DomForest(page.decode(errors="replace") for page in as_bytes(html))
    )


def _build_training_examples(chunk: pa.RecordBatch) -> dict:
    nodes = _parse_nodes(chunk["text"])
    main_texts = zip(nodes.forest.roots, chunk["main_text"].to_pylist())
    main_blocks = {root: set(text.split("\n")) for root, text in main_texts}
    is_main = np.array(
        [
            text in main_blocks[root]
            for text, root in zip(nodes.forest.texts, nodes.roots)
        ]
    )
    has_text = nodes.below(nodes.chars) > 0
    features = nodes.features().T[has_text]
    return {
        "features": to_binaries(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        ),
        "is_main": nodes.below(is_main * nodes.chars)[has_text] > 0,
    }
