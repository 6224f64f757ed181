"""Tests for both exact similarity joins against brute force. Tiny blocks force skewed cells to split into many tiles."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    random_words,
)
from tests.support import diff_tables, collect_rows
from tickloom.llm.definitions import EMBEDDING_DUPLICATES_SQL, SHINGLE_DUPLICATES_SQL
from tickloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tickloom.llm.queries import embedding_duplicates, shingle_duplicates
from tickloom.llm.tiles import find_components_in_tiles, join_in_tiles
from tickloom.llm.vector_join import link_embeddings


def reference_components_and_degrees(ids, edges):
    component_ids = reference_components(ids, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [(component_ids[node], degrees[node]) for node in ids]


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def make_similar_texts():
    rng = random.Random(2)
    footer = random_words(1, 80)
    large_cluster = [
        apply_random_edits(random_words(2, 120), seed, seed % 5) for seed in range(150)
    ]
    small_clusters = [
        apply_random_edits(
            random_words(10 + seed % 20, 4 + 9 * (seed % 20)), seed, seed % 3
        )
        for seed in range(120)
    ]
    chain = [random_words(3, 260)[start : start + 100] for start in range(0, 160, 4)]
    mostly_footer = [random_words(100 + seed, seed % 14) + footer for seed in range(60)]
    small_vocabulary = [rng.choices("abc", k=rng.randrange(40)) for _ in range(80)]
    at_threshold = [random_words(4, count) for count in (11, 12, 14)]
    texts = [
        " ".join(words)
        for words in large_cluster
        + small_clusters
        + chain
        + mostly_footer
        + small_vocabulary
        + at_threshold
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\vWORDS",
        " two  words\n",
        "É é",
        "é é",
        "two words",
    ]
    return rng.sample(texts, len(texts))


def embeddings(spark, vectors, labels, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    columns = {
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(
        pa.table({"vec_id": ids, **columns, "digest": ids, "cell": ids})
    ).repartition(3)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_jaccard_join_matches_brute_force(spark, width, percent):
    texts = make_similar_texts()
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    docs_df = documents(spark, texts)
    actual, without_counts = (
        collect_rows(
            cluster_near_duplicates(
                docs_df, width, percent / 100, count_links=count_links, block_sets=16
            ),
            "doc_id",
        )
        for count_links in (True, False)
    )
    assert [row["component_id"] for row in without_counts] == [
        row["component_id"] for row in actual
    ]
    assert [row["n_shingles"] for row in actual] == list(map(len, sets))
    assert [
        (row["component_id"], row["n_links"]) for row in actual
    ] == reference_components_and_degrees(list(range(len(texts))), edges)


def test_drop_near_duplicates_keeps_one_document_per_cluster_and_preserves_columns(
    spark,
):
    docs_df = make_edge_case_documents(spark)
    near_duplicate_df = docs_df.filter("doc_id < 0").withColumns(
        {"doc_id": docs_df.doc_id + 1, "text": docs_df.text.substr(99, 10**6)}
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(near_duplicate_df))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == collect_rows(
        docs_df.distinct(), "doc_id"
    )


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.98), (24, 0.9)])
def test_cosine_range_join_matches_brute_force(spark, dimensions, min_cosine):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(200, dimensions))[
        np.maximum(rng.integers(-100, 200, 900), 0)
    ]
    vectors = centroids + rng.choice((0, 0.02, 0.3), (900, 1)) * rng.normal(
        size=centroids.shape
    )
    labels = np.maximum(rng.integers(-3, 3, 900), 0)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= min_cosine) & (labels[:, None] == labels),
            1,
        )
    ).tolist()
    actual = collect_rows(
        link_embeddings(
            embeddings(spark, list(vectors), labels), min_cosine, block_vectors=16
        ),
        "vec_id",
    )
    assert [
        (row["component_id"], row["n_links"]) for row in actual
    ] == reference_components_and_degrees(list(range(900)), edges)
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-320, 1e-320],
        [1.0, 1.0, 0.0],
        *invalid_vectors,
        *[[1.0, 1.0]] * 5,
    ]
    labels = [*[1] * 16, None, None, 2, 1, 1]
    ids = [*range(19), 0, None]
    actual = collect_rows(
        link_embeddings(embeddings(spark, vectors, labels, ids)), "vec_id"
    )
    assert [(row["component_id"], row["n_links"]) for row in actual] == [(0, 2)] * 3 + [
        (n, 0) for n in range(3, 19)
    ]


def test_skewed_cell_is_split_into_small_tiles_that_compare_each_pair_once(spark):
    def match_all(tile, candidate_mask):
        assert len(tile) < 250
        return candidate_mask

    assignments_df = spark.range(900).selectExpr(
        "id", "0 AS cell", "id < 600 AS resident", "1L AS copies"
    )
    actual = collect_rows(
        join_in_tiles(assignments_df, ["cell"], "1", 100, match_all), "id"
    )
    assert [(row["component"], row["n_links"]) for row in actual] == [
        (0, 899)
    ] * 600 + [(0, 600)] * 300


def test_dense_component_needs_few_comparisons_and_finds_single_edge_to_outlier(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_pairs(tile, candidate_mask):
        comparison_count.add(int(candidate_mask.sum()))
        ids = tile["id"].to_numpy()
        low = np.minimum.outer(ids[: len(candidate_mask)], ids)
        high = np.maximum.outer(ids[: len(candidate_mask)], ids)
        return candidate_mask & ((low >= 5) | (low == 2) & (high == 7777))

    assignments_df = spark.range(20_000).selectExpr(
        "id", "0 AS cell", "TRUE AS resident", "1L AS copies"
    )
    actual = collect_rows(
        find_components_in_tiles(assignments_df, ["cell"], "1", 100, match_pairs), "id"
    )
    assert actual == [{"id": node_id, "component": 2} for node_id in range(5, 20_000)]
    assert comparison_count.value < 100 * 20_000


def test_handles_empty_input(spark):
    assert (
        collect_rows(cluster_near_duplicates(documents(spark, [])))
        == collect_rows(link_embeddings(embeddings(spark, [], [])))
        == []
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (embedding_duplicates, EMBEDDING_DUPLICATES_SQL),
        (shingle_duplicates, SHINGLE_DUPLICATES_SQL),
    ],
    ids=["embeddings", "shingles"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        assert not diff_tables(
            query(spark, sample_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )
