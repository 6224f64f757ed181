"""Near-duplicate detection for embeddings using an exact range join with pivot-based partitioning.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance ``r``. Each vector is
assigned to the Voronoi cell of its nearest pivot (its home cell). If two vectors within ``r`` are in different
cells, the line between them crosses the hyperplane that bisects their pivots. By the triangle inequality their
distances to that hyperplane sum to at most ``r``, so one of them is within ``r / 2`` of it. Each vector is
therefore replicated to every cell whose bisector is within ``r / 2``, and the cells can be joined independently
without missing a pair.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickloom.functions.sql import exprs, is_finite, aliased_columns
from tickloom.llm.frames import hash_sample, measured, deduplicate_by_id, expand_struct
from tickloom.llm.ragged import RaggedArray
from tickloom.llm.tasks import Columns, sliced_udf
from tickloom.llm.tiles import join_in_tiles
from tickloom.operators.reuse import materialize

MIN_COSINE = 0.98
BLOCK_VECTORS = 1024
MAX_PIVOT_BYTES = 64 << 20
ASSIGNMENT_SLICE_BYTES = 64 << 10

# Widens the replication threshold so that floating-point rounding can't drop a pair.
ROUNDING_TOLERANCE = 1e-6


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    max_pivots: int = 16_384,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``min_cosine``.

    Expects ``vec_id``, ``embedding`` and ``label``. Returns one row per vector with ``vec_id``, ``n_links`` (the
    number of direct neighbors), ``component_id`` (the minimum id in its connected component) and ``kept``
    (whether ``vec_id`` equals ``component_id``).

    A vector has no links if its label is null, or if it is null, all zeros or has a null or non-finite element.
    Vectors with different dimensions never link. Rows with a null id are dropped and the rest are deduplicated by id.
    Pivots are sampled, up to ``max_pivots`` vectors and 64 MB. They affect performance but not the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding").filter(
        "vec_id IS NOT NULL"
    )
    df = deduplicate_by_id(df, "vec_id", "label", "embedding")
    all_finite = f"forall(embedding, x -> coalesce({is_finite('x')}, FALSE))"
    is_valid = f"label IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    df = df.withColumns(
        exprs(
            digest=f"if({is_valid}, unhex(sha2(to_json(struct(label, embedding)), 256)), NULL)"
        )
    )
    distinct_df = materialize(
        df.filter(is_valid)
        .groupBy("digest")
        .agg(
            *aliased_columns(
                id="min(vec_id)",
                copies="count(*)",
                label="first(label)",
                embedding="first(embedding)",
            )
        )
    )

    def match_pairs(tile: pa.Table, candidate_mask: np.ndarray) -> np.ndarray:
        unit_vectors = _l2_normalize_rows(
            RaggedArray.of_lists(tile["embedding"]).values.reshape(len(tile), -1)
        )
        num_left_rows = len(candidate_mask)
        return (
            candidate_mask
            & (unit_vectors[:num_left_rows] @ unit_vectors.T >= min_cosine)
            & ~_is_duplicate_pair(tile, num_left_rows)
        )

    assigned_df = _assign_to_cells(
        distinct_df.drop("digest"), math.sqrt(2 - 2 * min_cosine), max_pivots
    )
    linked_df = join_in_tiles(
        assigned_df, ["label", "dimensions", "cell"], "1", block_vectors, match_pairs
    )
    duplicates_df = distinct_df.join(linked_df, "id", "left").filter(
        "copies > 1 OR n_links > 0"
    )
    duplicates_df = duplicates_df.selectExpr(
        "digest",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component",
    )
    return (
        df.selectExpr("vec_id", "coalesce(digest, binary(string(vec_id))) AS digest")
        .join(measured(duplicates_df), "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumns(exprs(kept="vec_id = component_id"))
    )


def place(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of the other cells it is replicated to."""
    similarities = unit_vectors @ pivots.T
    home_cells = similarities.argmax(axis=1)
    squared_norms = np.einsum("ij,ij->i", pivots, pivots)
    pivot_distances = np.sqrt(
        np.maximum(
            squared_norms[home_cells, None]
            + squared_norms
            - 2 * pivots[home_cells] @ pivots.T,
            0,
        )
    )
    replica_mask = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= radius / 2 * pivot_distances + ROUNDING_TOLERANCE
    )
    replica_mask[np.arange(len(unit_vectors)), home_cells] = False
    return home_cells, replica_mask


def _assign_to_cells(
    distinct_df: DataFrame, radius: float, max_pivots: int
) -> DataFrame:
    """Return one row per vector and assigned cell. A label with n vectors uses about the first sqrt(n) / 2 pivots."""
    vectors = distinct_df.withColumns(exprs(dimensions="size(embedding)"))
    budgets_df = measured(
        vectors.groupBy("label", "dimensions").agg(
            *aliased_columns(budget="int(ceil(sqrt(count(*)) / 2))")
        )
    )
    max_budget, max_dimensions = budgets_df.selectExpr(
        "coalesce(max(budget), 1)", "coalesce(max(dimensions), 1)"
    ).first()
    num_pivots = max(
        min(max_budget, max_pivots, MAX_PIVOT_BYTES // (8 * max_dimensions)), 1
    )
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(
        _sample_pivots(distinct_df, num_pivots, max_dimensions)
    )

    def assign_batch(embeddings: pa.Array, pivot_budgets: pa.Array) -> Columns:
        batch = RaggedArray.of_lists(embeddings)
        pivot_budgets = np.asarray(pivot_budgets)
        home_cells = np.zeros(len(batch), np.int32)
        replica_cells = [None] * len(batch)
        for dimensions, budget in set(
            zip(batch.lengths.tolist(), pivot_budgets.tolist(), strict=True)
        ):
            rows = np.flatnonzero(
                (batch.lengths == dimensions) & (pivot_budgets == budget)
            )
            unit_vectors = _l2_normalize_rows(
                batch.take(rows).values.reshape(-1, dimensions)
            )
            home_cells[rows], replica_mask = place(
                unit_vectors, broadcast_pivots.value[:budget, :dimensions], radius
            )
            for row, row_mask in zip(rows, replica_mask, strict=True):
                replica_cells[row] = np.flatnonzero(row_mask).astype(np.int32)
        return {"home": home_cells, "visits": replica_cells}

    cells_col = sliced_udf(
        assign_batch, "home int, visits array<int>", ASSIGNMENT_SLICE_BYTES
    )("embedding", "budget")
    return (
        materialize(
            expand_struct(
                vectors.join(budgets_df, ["label", "dimensions"]), cells_col
            ).drop("budget")
        )
        .withColumns(exprs(cell="explode(array_append(visits, home))"))
        .withColumns(
            exprs(
                resident="cell = home",
                visits="if(cell = home, filter(visits, x -> x < home), NULL)",
            )
        )
    )


def _sample_pivots(
    distinct_df: DataFrame, num_pivots: int, dimensions: int
) -> np.ndarray:
    """Sample unit vectors as pivots, zero-padded to ``dimensions``. The choice of pivots doesn't affect the links."""
    sample_df = hash_sample(distinct_df, "id", 4 * num_pivots + 16).orderBy(
        xxhash64("id")
    )
    embeddings = RaggedArray.of_lists(
        sample_df.limit(num_pivots).select("embedding").toArrow()["embedding"]
    )
    pivots = np.zeros((max(len(embeddings), 1), dimensions))
    for pivot, vector in zip(pivots, embeddings, strict=False):
        pivot[: len(vector)] = _l2_normalize_rows(vector[None, :])[0]
    return pivots


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length. Rows are first scaled by a power of two, which is exact, to avoid overflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _is_duplicate_pair(tile: pa.Table, num_left_rows: int) -> np.ndarray:
    """Flag pairs also compared in a lower-numbered cell, so vectors replicated to each other's cells count once."""
    lower_replica_cells = RaggedArray.of_lists(tile["visits"][:num_left_rows])
    cells, cell_indices = np.unique(
        np.concatenate([tile["home"].to_numpy(), lower_replica_cells.values]),
        return_inverse=True,
    )
    replica_mask = np.zeros((num_left_rows, len(cells)), bool)
    replica_mask[lower_replica_cells.owners(), cell_indices[len(tile) :]] = True
    return replica_mask[:, cell_indices[: len(tile)]]
