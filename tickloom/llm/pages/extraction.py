"""Extract the main text of web pages.

Boosted trees predict the log-odds that each node contains main text. Decoding then finds the most likely labelling
in which a node is kept only if its parent is kept, and an element only if at least one of its children is.
"""

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickloom.llm.frames import hash_sample, expand_struct
from tickloom.llm.pages.boosting import BoostedTrees, fit_trees
from tickloom.llm.pages.dom import TEXT, Node, parse
from tickloom.llm.pages.features import Forest, build_node_features
from tickloom.llm.pages.layouts import SyntheticLayout
from tickloom.llm.ragged import RaggedArray
from tickloom.llm.tasks import Columns, map_slices, sliced_udf, sanitize_text
from tickloom.operators.reuse import materialize

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_NODES = 300_000
LAYOUTS_PER_PAGE = 10
MAX_WORD_LENGTH = 30


def generate_synthetic_pages(
    pages_df: DataFrame, num_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Generate about ``num_pages`` annotated pages by rendering words from sampled ``html`` in random layouts."""

    def render_pages(htmls: pa.Array, seeds: pa.Array) -> pa.Array:
        words_by_html = {
            html: [
                word[:MAX_WORD_LENGTH]
                for node in parse(html).nodes
                for word in node.text.split()
            ]
            for html in htmls.unique().to_pylist()
        }
        html_seed_pairs = zip(htmls.to_pylist(), seeds.to_pylist(), strict=True)
        return pa.array(
            [
                SyntheticLayout(words_by_html[html], seed).html()
                for html, seed in html_seed_pairs
            ]
        )

    sample_size = math.ceil(num_pages / LAYOUTS_PER_PAGE)
    distinct_df = hash_sample(
        pages_df.select(sanitize_text("html").alias("html")), "html", 2 * sample_size
    ).distinct()
    sample_df = materialize(distinct_df.orderBy(xxhash64("html")).limit(sample_size))
    if sample_df.isEmpty():
        sample_df = pages_df.sparkSession.range(1).selectExpr("'' AS html")
    variants_df = sample_df.selectExpr(
        "html",
        f"explode(sequence(1, {max(num_pages // sample_df.count(), 1)})) AS variant",
    )
    seeded_df = variants_df.selectExpr("html", "xxhash64(html, variant) AS seed")
    repartitioned_df = seeded_df.repartition(
        pages_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.select(
        sliced_udf(render_pages, "string")("html", "seed").alias("html")
    )


def train_extractor(
    annotated_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
) -> BoostedTrees:
    """Train on pages whose ``html`` has ``data-main="1"`` on the article and ``"0"`` on boilerplate inside it.

    Pages may be hand-annotated, come from ``generate_synthetic_pages``, or both. About ``max_pages`` are sampled and
    featurized on the executors; up to about ``max_nodes`` of their nodes are collected to the driver for training.
    """

    def featurize(page_keys: pa.Array, htmls: pa.Array) -> Columns:
        forest = Forest(list(map(parse, htmls.to_pylist())))
        features = build_node_features(forest)
        page_ids = np.repeat(
            np.asarray(page_keys), [len(page.nodes) for page in forest.pages]
        )
        return {
            "page": page_ids,
            "node": forest.places - forest.roots,
            "label": forest.subtree_sums(
                forest.field("label") * (forest.field("kind") == TEXT)
            )
            > 0,
            "features": RaggedArray.of_lengths(
                features.T.ravel(), np.full(len(page_ids), len(features))
            ).to_bytes(np.float32),
        }

    sample_df = hash_sample(
        annotated_df.select(sanitize_text("html").alias("html")), "html", max_pages
    )
    keyed_df = materialize(sample_df.select(xxhash64("html").alias("page"), "html"))
    nodes_df = materialize(
        map_slices(
            keyed_df, featurize, "page bigint, node int, label boolean, features binary"
        )
    )
    examples = hash_sample(nodes_df, "page, node", max_nodes).toArrow()
    examples = examples.sort_by([("page", "ascending"), ("node", "ascending")])
    features = RaggedArray.of_bytes(
        examples["features"].combine_chunks(), np.float32
    ).values
    feature_matrix = np.ascontiguousarray(features.reshape(max(len(examples), 1), -1).T)
    return fit_trees(feature_matrix, examples["label"].to_numpy())


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``text``, the main text of the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, and blocks are joined in document order with whitespace collapsed to single
    spaces. Null, empty and textless pages yield an empty string, and malformed markup is tolerated. Rows are processed
    independently, so duplicate rows get the same result. Existing columns with these names are overwritten.
    """
    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(model)

    def extract(htmls: pa.Array) -> Columns:
        texts = extract_text_batch(htmls.to_pylist(), broadcast_model.value)
        return {"text": texts, "n_chars": list(map(len, texts))}

    return expand_struct(
        pages_df,
        sliced_udf(extract, "text string, n_chars bigint")(sanitize_text("html")),
    )


def extract_text_batch(htmls: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = list(map(parse, htmls))
    log_odds = RaggedArray.of_lengths(
        model.log_odds(build_node_features(Forest(pages))),
        [len(page.nodes) for page in pages],
    )
    return [
        join_text_nodes(page.nodes, decode(page.nodes, scores.tolist()))
        for page, scores in zip(pages, log_odds, strict=True)
    ]


def decode(nodes: list[Node], log_odds: list[float]) -> list[bool]:
    """Return the mask of nodes to keep that maximizes total log-odds, subject to the parent-child constraints.

    The bottom-up pass scores each node as its own log-odds plus its children's positive scores, or its best child's
    score if none is positive. The top-down pass then backtracks to select the nodes that contributed.
    """
    scores = [0.0] * len(nodes)
    positive_sums = [0.0] * len(nodes)
    best_scores = [-math.inf] * len(nodes)
    best_child = [0] * len(nodes)
    for idx in reversed(range(len(nodes))):
        parent = nodes[idx].parent
        scores[idx] = log_odds[idx] + (
            0 if nodes[idx].kind == TEXT else positive_sums[idx] or best_scores[idx]
        )
        positive_sums[parent] += max(scores[idx], 0)
        if idx and scores[idx] >= best_scores[parent]:
            best_scores[parent], best_child[parent] = scores[idx], idx
    keep_mask = [scores[0] > 0]
    for idx, node in enumerate(nodes[1:], 1):
        keep_mask.append(
            keep_mask[node.parent]
            and (scores[idx] > 0 or best_child[node.parent] == idx)
        )
    return keep_mask


def join_text_nodes(nodes: list[Node], keep_mask: list[bool]) -> str:
    """Concatenate the selected text runs, with a single space between blocks and between words."""
    runs = (
        node
        for node, keep in zip(nodes, keep_mask, strict=True)
        if keep and node.kind == TEXT
    )
    lines = (
        "".join(run.text for run in line)
        for _, line in groupby(runs, key=lambda run: run.line)
    )
    return " ".join(" ".join(lines).split())
