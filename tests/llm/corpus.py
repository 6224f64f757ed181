"""Helpers for building small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.vocabulary import resolve_tokenizer_path

BYTE_TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")
WORD_TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "x",
    "12345 67.89",
    "It's  they'll   '''s \n\n  end  ",
    "a  <|endoftext|>  b<|endoftext|><|startoftext|>",
    "Ünḯcode ΣΊΣΥΦΟΣ İstanbul ́   nbsp  em\u0085 \x00 nul\x1c sep",
    "漢字かな交じり文。　 改行\n😀👩‍👩‍👧 " * 20,
    "a" * 3001,
    "ab " * 1000,
)

# Column names that collide with operators' intermediate or output columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "Score",
    "result",
    "count",
    "id",
    "size",
    "digest",
    "start",
    "edges",
    "place",
    "rest",
    "a.b",
    "c`d",
)


def random_words(
    seed: int, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words in which repeated word bigrams are very unlikely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random deletions, substitutions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            ("new", "other"), k=rng.randint(0, 1)
        )
    return words


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless ``ids`` is given."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    return spark.createDataFrame(
        pa.table({**columns, "text": pa.array(texts, pa.string()), **extra_columns})
    ).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, a very long text, a duplicate row, a null ID and conflicting columns."""
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(0, 60_000)),
        "said twice",
        "said twice",
        "no id",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), -(2**62), 2**62, 2**62, None]
    return documents(
        spark,
        texts,
        ids,
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, ["kept"] * len(texts)),
    )


def reference_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    labels = {node: node for node in ids}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
