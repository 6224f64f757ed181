"""Pointer doubling: traverse chains of any length in a logarithmic number of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.sql import aliased_columns
from tickloom.operators.reuse import stored


def find_reachable_nodes(
    start_nodes_df: DataFrame,
    pointers_df: DataFrame,
    keys: Sequence[str],
    node_column: str,
) -> DataFrame:
    """Return the keys and ``node_column`` of every node reachable from each key's start node, including the start.

    Each node must have at most one ``_target``, and chains must be acyclic. Each iteration adds the targets of
    all nodes reached so far, then doubles the distance that every pointer jumps.
    """
    reached_df = start_nodes_df.select(*keys, node_column)
    pointers_df = pointers_df.select(*keys, node_column, "_target").dropna(
        subset="_target"
    )
    while not (pointers_df := stored(pointers_df)).isEmpty():
        reached_df = reached_df.join(pointers_df, [*keys, node_column], "left").select(
            *keys,
            *aliased_columns(
                **{
                    node_column: f"explode(array_compact(array({node_column}, _target)))"
                }
            ),
        )
        next_hop_df = pointers_df.withColumnRenamed(node_column, "_via")
        pointers_df = (
            pointers_df.withColumnRenamed("_target", "_via")
            .join(next_hop_df, [*keys, "_via"])
            .drop("_via")
        )
    return reached_df
