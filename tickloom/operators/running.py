"""Running aggregates and as-of joins that avoid sorting all rows of a key in one task."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    exprs,
    aliased_columns,
    window_spec,
)
from tickloom.functions.times import slot
from tickloom.operators.reuse import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate function that can merge its own partial results, and its input expression."""

    function: Literal["sum", "min", "max"]
    value: str


def add_balanced_spans(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_span``, which range-partitions the ordered rows into roughly equal sizes regardless of time skew.

    Tied rows stay in the same span. Range boundaries are sampled and can differ between evaluations, so the
    result is materialized.
    """
    partitioned_df = rows.repartitionByRange(*map(expr, [*keys, *order]))
    return materialize(partitioned_df.withColumns(exprs(_span="spark_partition_id()")))


def running(
    rows: DataFrame,
    keys: Sequence[str],
    span: str,
    order: Sequence[str],
    *,
    frame: str = ROWS_THROUGH_CURRENT,
    **folds: MergeableAggregate,
) -> DataFrame:
    """Add a running aggregate for each entry in ``folds``, from the key's first row to the end of ``frame``.

    ``span`` splits a key into sub-partitions and must be non-decreasing along ``order``. Each sub-partition
    is reduced with map-side aggregation, and only the partial aggregates are scanned per key. The aggregate
    of all preceding sub-partitions is then prepended to each one as a carry row.
    """

    def build_agg_exprs(over_clause: str = "") -> dict[str, str]:
        return {
            name: f"{aggregate.function}({name}) {over_clause}"
            for name, aggregate in folds.items()
        }

    input_exprs = {name: aggregate.value for name, aggregate in folds.items()}
    input_df = rows.withColumns(exprs(_piece=span, _carried="FALSE", **input_exprs))
    over_preceding_spans = (
        f"OVER ({window_spec(keys, ['_piece'])} {ROWS_BEFORE_CURRENT})"
    )
    carry_df = (
        input_df.groupBy(*keys, "_piece")
        .agg(*aliased_columns(**build_agg_exprs()))
        .select(
            *keys,
            "_piece",
            *aliased_columns(_carried="TRUE", **build_agg_exprs(over_preceding_spans)),
        )
    )
    span_window = window_spec([*keys, "_piece"], ["_carried DESC", *order])
    return (
        input_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(exprs(**build_agg_exprs(f"OVER ({span_window} {frame})")))
        .filter("NOT _carried")
        .drop("_piece", "_carried")
    )


def as_of_join(
    probes_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: str = "ts",
    fact_time: str = "ts",
    forward: bool = False,
    span_width: int | None = None,
    **value_exprs: str,
) -> DataFrame:
    """Add to each probe row the maximum of each value over the key's fact rows at or before the probe's time.

    With ``forward``, use the minimum over fact rows at or after that time. To get the nearest fact, pass a
    struct whose first field is the fact's timestamp. Unmatched probes get null. Both sides are unioned into
    one timeline rather than joined, so the cost is linear regardless of how distant the match is.

    The timeline is range-partitioned into balanced spans. If a fixed time interval is known to hold few rows
    per key, pass it as ``span_width`` to skip that step.
    """
    agg_function, sign, direction = (
        ("min", "-", "DESC") if forward else ("max", "", "ASC")
    )
    aggregated_facts_df = facts_df.groupBy(
        *keys, *aliased_columns(_instant=fact_time)
    ).agg(
        *aliased_columns(
            **{name: f"{agg_function}({value})" for name, value in value_exprs.items()}
        )
    )
    timeline_df = probes_df.withColumns(
        exprs(_instant=probe_time, _probe="TRUE")
    ).unionByName(aggregated_facts_df, allowMissingColumns=True)
    if span_width:
        timeline_df = timeline_df.withColumns(exprs(_span=slot("_instant", span_width)))
    else:
        # At equal timestamps, facts must precede probes in scan order. Tied probes can be split across spans.
        tiebreaker = "isnull(_probe)" if forward else "isnotnull(_probe)"
        timeline_df = add_balanced_spans(
            timeline_df,
            keys,
            ["_instant", tiebreaker, f"xxhash64({', '.join(probes_df.columns)})"],
        )
    filled_df = running(
        timeline_df,
        keys,
        f"{sign}_span",
        [f"_instant {direction}", "_probe NULLS FIRST"],
        **{name: MergeableAggregate(agg_function, name) for name in value_exprs},
    )
    return filled_df.filter("_probe").drop("_instant", "_probe", "_span")
