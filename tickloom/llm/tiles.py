"""Similarity joins within cells, partitioned into size-bounded tiles to handle skew.

Each item has one primary cell, where ``resident`` is true, and may be replicated to others as a probe. Within a
cell, residents are compared with each other and with the probes. Oversized cells are hash-partitioned into blocks,
and a *tile* pairs one block of residents (``host_block``) with one block to compare against (``guest_block``). Each
candidate pair is compared in exactly one tile. A tile emits one row per matched item rather than one per pair.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, aliased_columns
from tickloom.llm.components import connected_components, local_connected_components
from tickloom.llm.frames import measured
from tickloom.llm.tasks import Columns, map_groups
from tickloom.operators.ranking import top_n_per_key
from tickloom.operators.reuse import materialize

# Cells with more than HOT_CELL_BLOCKS blocks get a pre-pass to find their core (largest) component, in which
# NUM_ANCHORS of their items are replicated to every block.
HOT_CELL_BLOCKS = 3
NUM_ANCHORS = 16

# Takes a tile with host rows first and a (hosts x rows) mask of candidate pairs. Returns the mask of matching pairs.
Matcher = Callable[[pa.Table, np.ndarray], np.ndarray]


def join_in_tiles(
    items_df: DataFrame,
    cell_keys: Sequence[str],
    weight_expr: str,
    block_capacity: int,
    matcher: Matcher,
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component`` for every item that matches at least one other item.

    ``items_df`` has one row per item and cell, with the ``cell_keys`` columns, ``id``, the ``resident`` flag,
    ``copies`` (the number of duplicates the row represents) and any columns the matcher needs. ``weight_expr`` sums
    to about ``block_capacity`` per block. ``n_links`` is the total ``copies`` of the directly matched items.
    """
    edges_df = _match_tiles(
        _replicate_to_tiles(items_df, cell_keys, weight_expr, block_capacity),
        cell_keys,
        matcher,
    )
    return (
        edges_df.groupBy("node")
        .agg(*aliased_columns(n_links="sum(n_links)"))
        .join(connected_components(edges_df), "node", "left")
        .selectExpr("node AS id", "n_links", "coalesce(component, node) AS component")
    )


def find_components_in_tiles(
    items_df: DataFrame,
    cell_keys: Sequence[str],
    weight_expr: str,
    block_capacity: int,
    matcher: Matcher,
) -> DataFrame:
    """Find the same components as ``join_in_tiles``, without counting links.

    Returns ``id`` and ``component`` for all items except the one with the minimum id in each component.

    Without link counts, items already known to be connected need not be compared. Each block of a hot cell is first
    joined with itself and a few shared anchors. The largest resulting component is the cell's *core*, whose items
    then only probe the remaining ones. A large cluster of near-duplicates thus takes linear rather than quadratic time.
    """
    cell_sizes_df = items_df.groupBy(*cell_keys).agg(
        *aliased_columns(blocks=f"int(ceil(sum({weight_expr}) / {block_capacity}))")
    )
    hot_cells_df = measured(cell_sizes_df.filter(f"blocks > {HOT_CELL_BLOCKS}"))
    edge_dfs = []
    if not hot_cells_df.isEmpty():
        hot_items_df = materialize(items_df.join(hot_cells_df, list(cell_keys)))
        edge_dfs.append(
            _match_tiles(
                _build_anchor_tiles(hot_items_df, cell_keys), cell_keys, matcher
            )
        )
        non_core_flags_df = _flag_non_core_items(
            hot_items_df, cell_keys, connected_components(edge_dfs[0])
        )
        items_df = items_df.join(
            non_core_flags_df, [*cell_keys, "id"], "left"
        ).withColumns(exprs(resident="coalesce(outside, resident)"))
    edge_dfs.append(
        _match_tiles(
            _replicate_to_tiles(items_df, cell_keys, weight_expr, block_capacity),
            cell_keys,
            matcher,
        )
    )
    return connected_components(reduce(DataFrame.union, edge_dfs)).withColumnRenamed(
        "node", "id"
    )


def _match_tiles(
    tiled_df: DataFrame, cell_keys: Sequence[str], matcher: Matcher
) -> DataFrame:
    def join_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by(
            [("host", "descending"), ("id", "ascending")]
        ).combine_chunks()
        num_hosts = np.count_nonzero(tile["host"])
        is_self_join = tile["host_block"][0] == tile["guest_block"][0]
        candidate_starts = (
            np.arange(num_hosts) + 1 if is_self_join else np.full(num_hosts, num_hosts)
        )
        candidate_mask = np.arange(len(tile)) >= candidate_starts[:, None]
        left_indices, right_indices = np.nonzero(
            matcher(tile, candidate_mask) if candidate_mask.any() else candidate_mask
        )
        return _summarize_tile_links(
            tile["id"].to_numpy(),
            tile["copies"].to_numpy(),
            left_indices,
            right_indices,
        )

    tile_keys = [*cell_keys, "host_block", "guest_block"]
    return materialize(
        map_groups(
            tiled_df, tile_keys, join_tile, "node bigint, other bigint, n_links bigint"
        )
    )


def _build_anchor_tiles(hot_items_df: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Build one all-pairs tile per block, containing the block's items and the cell's anchors."""
    bucketed_df = hot_items_df.withColumns(exprs(own="int(pmod(xxhash64(id), blocks))"))
    anchors_df = top_n_per_key(
        bucketed_df, cell_keys, ["xxhash64(id)"], NUM_ANCHORS, "rank"
    ).drop("rank")
    anchor_replicas_df = anchors_df.withColumns(
        exprs(host_block="explode(sequence(0, blocks - 1))")
    ).filter("host_block <> own")
    combined_df = bucketed_df.withColumns(exprs(host_block="own")).union(
        anchor_replicas_df
    )
    return combined_df.withColumns(exprs(guest_block="host_block", host="TRUE"))


def _flag_non_core_items(
    hot_items_df: DataFrame, cell_keys: Sequence[str], components_df: DataFrame
) -> DataFrame:
    """Flag whether each item is ``outside`` its cell's core, only for cells with fewer non-core items than residents."""
    members_df = hot_items_df.select(*cell_keys, "id", "resident").join(
        components_df.withColumnRenamed("node", "id"), "id", "left"
    )
    labelled_df = materialize(
        members_df.withColumns(exprs(component="coalesce(component, id)"))
    )
    cores_df = (
        labelled_df.groupBy(*cell_keys, "component")
        .agg(*aliased_columns(items="count(*)", residents="count_if(resident)"))
        .groupBy(*cell_keys)
        .agg(
            *aliased_columns(
                core="max(struct(items, component)).component",
                pays="sum(items) - max(items) < sum(residents)",
            )
        )
        .filter("pays")
    )
    return measured(
        labelled_df.join(cores_df, list(cell_keys)).select(
            *cell_keys, "id", *aliased_columns(outside="component <> core")
        )
    )


def _replicate_to_tiles(
    items_df: DataFrame, cell_keys: Sequence[str], weight_expr: str, block_capacity: int
) -> DataFrame:
    """Replicate each row to its tiles. The first block of probes shares each resident block's self-join tile."""

    def block_count_expr(condition: str) -> str:
        return f"int(greatest(ceil(sum(if({condition}, {weight_expr}, 0)) / {block_capacity}), 1))"

    cell_sizes_df = items_df.groupBy(*cell_keys).agg(
        *aliased_columns(
            homes=block_count_expr("resident"), parties=block_count_expr("NOT resident")
        )
    )
    oversized_cells_df = measured(cell_sizes_df.filter("homes > 1 OR parties > 1"))
    return (
        items_df.join(oversized_cells_df, list(cell_keys), "left")
        .fillna(1, ["homes", "parties"])
        .withColumns(
            exprs(block="int(pmod(xxhash64(id), if(resident, homes, parties)))")
        )
        .withColumns(
            exprs(
                partner="explode(sequence(0, if(resident, homes + parties - 2, homes - 1)))"
            )
        )
        .withColumns(
            exprs(
                host="resident AND block <= partner",
                host_block="if(resident, least(block, partner), partner)",
                guest_block="CASE WHEN resident THEN greatest(block, partner) "
                "WHEN block = 0 THEN partner ELSE homes + block - 1 END",
            )
        )
        .drop("homes", "parties", "block", "partner")
    )


def _summarize_tile_links(
    ids: np.ndarray,
    copies: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> Columns:
    """Return each matched item with its link count and the minimum id of its connected component within the tile."""
    link_counts = np.bincount(
        left_indices, copies[right_indices], len(ids)
    ) + np.bincount(right_indices, copies[left_indices], len(ids))
    sorted_ids = np.sort(ids)
    ranks = np.searchsorted(sorted_ids, ids)
    component_ids = sorted_ids[
        local_connected_components(len(ids), ranks[left_indices], ranks[right_indices])[
            ranks
        ]
    ]
    is_linked = link_counts > 0
    return {
        "node": ids[is_linked],
        "other": component_ids[is_linked],
        "n_links": link_counts[is_linked].astype(np.int64),
    }
