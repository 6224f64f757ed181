"""Test the batch and graph helpers against naive reference implementations."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_components, documents
from tests.support import collect_rows
from tickloom.llm.components import connected_components, local_connected_components
from tickloom.llm.frames import salted_join, deduplicate_by_id
from tickloom.llm.hashing import sliding_minimum, split_words, build_translation_table
from tickloom.llm.ragged import RaggedArray
from tickloom.llm.tasks import iter_batch_slices, sanitize_text
from tickloom.session import scoped_settings

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(st.lists(st.none() | st.text("aAb \n\0é", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    column = pa.array(["sliced off", *texts])[1:]
    hashes = split_words(
        RaggedArray.of_bytes(column), build_translation_table(b" \n")
    ).hashes()
    words = [(text or "").encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@property_test_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_sliding_minimum(values, window_size):
    expected = [
        min(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert sliding_minimum(np.array(values), window_size).tolist() == expected


def test_batch_slices_are_bounded_and_preserve_all_rows():
    texts = pa.array(["x" * size for size in (10, 5000, 0, 900, 900, 900)] + [None])
    batches = [batch for (batch,) in iter_batch_slices([texts], 2000)]
    assert pa.concat_arrays(batches) == texts
    assert all(
        sum(len(text or "") for text in batch.to_pylist()[:-1]) < 2000
        for batch in batches
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(150), 150)
    edges = list(zip(path, path[1:], strict=False)) + [
        (399, node) for node in range(150, 400)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = reference_components(list(range(600)), edges)
    assert local_connected_components(600, *np.array(edges).T).tolist() == list(
        expected.values()
    )
    actual = connected_components(
        spark.createDataFrame(pa.table(list(np.array(edges).T), ["node", "other"]))
    )
    assert sorted(map(tuple, actual.collect())) == [
        (node, label) for node, label in expected.items() if node != label
    ]


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    docs = documents(
        spark,
        ["a", "b", "b", None, "c", "c"],
        [1, 1, 1, 2, None, None],
        place=list("uvvwxx"),
    )
    actual = [
        tuple(row.values())
        for row in collect_rows(deduplicate_by_id(docs, "doc_id", "text"), "doc_id")
    ]
    assert actual == [(1, "b", "v"), (2, None, "w"), (None, "c", "x"), (None, "c", "x")]


def test_sanitize_text_replaces_invalid_utf8(spark):
    assert (
        spark.sql("SELECT string(X'61FF62') AS text").select(sanitize_text()).first()[0]
        == "a�b"
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 4) AS key"
    )
    key_counts = skewed_df.groupBy("key").count().filter("count > 2")
    spark_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, spark_conf):
        joined_df = salted_join(skewed_df, key_counts, "key", lane_rows=50)
        assert collect_rows(joined_df, "id") == collect_rows(
            skewed_df.join(key_counts, "key"), "id"
        )
        partition_counts = collect_rows(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    assert max(row["count"] for row in partition_counts) < 2500
