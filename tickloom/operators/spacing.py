"""Event throttling: keep an event only if the cooldown has elapsed since the last kept event.

Each decision depends on the previous one, but only within a *run* (session): after a gap of at least
the cooldown, the next event is always kept. Short runs are processed with a single array aggregation.
Long runs use pointer doubling, which takes a logarithmic number of distributed joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.sql import (
    ROWS_THROUGH_CURRENT,
    exprs,
    aliased_columns,
    window_spec,
)
from tickloom.functions.times import micros_between, add_micros, slot
from tickloom.operators.pointers import find_reachable_nodes
from tickloom.operators.reuse import materialize
from tickloom.operators.running import as_of_join

# A run is short if it has at most this many distinct timestamps and lasts at most this many cooldowns.
MAX_SHORT_RUN_TIMESTAMPS = 100_000
MAX_SHORT_RUN_COOLDOWNS = 1024

COOLDOWNS_PER_SPAN = 12


def throttle_events(
    events_df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    cooldown_micros: int,
    max_short_run_timestamps: int = MAX_SHORT_RUN_TIMESTAMPS,
) -> DataFrame:
    """Add ``kept_id``, the ID of the key's latest kept event up to and including the current one.

    Events are ordered by ``(ts, id_column)``. An event is kept, and ``kept_id`` is its own ID, if it occurs
    at least ``cooldown_micros`` after the last kept event.
    """
    if cooldown_micros <= 0:
        raise ValueError("wait must be positive")
    timestamps_df = events_df.groupBy(*keys, "ts").agg(
        *aliased_columns(kept_id=f"min({id_column})")
    )
    timestamps_df = materialize(_sessionize(timestamps_df, keys, cooldown_micros))
    run_keys = [*keys, "_run_start"]
    is_short_run = f"_run_instants <= {max_short_run_timestamps} AND _run_waits <= {MAX_SHORT_RUN_COOLDOWNS}"

    kept_events_df = _throttle_short_runs(
        timestamps_df.filter(is_short_run), run_keys, cooldown_micros
    )
    long_runs_df = timestamps_df.filter(f"NOT ({is_short_run})")
    if not long_runs_df.isEmpty():
        kept_events_df = kept_events_df.unionByName(
            _throttle_long_runs(long_runs_df, run_keys, cooldown_micros)
        )

    # A slot one cooldown wide holds at most one kept event, so each event joins to at most two candidates.
    slot_index = slot("ts", cooldown_micros)
    cooldowns_df = kept_events_df.select(
        *keys,
        "kept_id",
        *aliased_columns(
            _kept_at="ts", _slot=f"explode(array({slot_index}, {slot_index} + 1))"
        ),
    )
    return (
        events_df.withColumns(exprs(_slot=slot_index))
        .join(cooldowns_df, [*keys, "_slot"])
        .filter(
            f"{micros_between('_kept_at', 'ts')} BETWEEN 0 AND {cooldown_micros - 1}"
        )
        .drop("_slot", "_kept_at")
    )


def _sessionize(
    timestamps_df: DataFrame, keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    """Add the start, size and duration of each timestamp's run, computed from per-span aggregates."""
    with_span_df = timestamps_df.withColumns(
        exprs(_span=slot("ts", cooldown_micros * COOLDOWNS_PER_SPAN))
    )
    key_window = window_spec(keys, ["_span"])
    run_window = window_spec([*keys, "_run_start"])
    gap_micros = micros_between(f"lag(_last) OVER ({key_window})", "_first")
    runs_df = (
        with_span_df.groupBy(*keys, "_span")
        .agg(*aliased_columns(_first="min(ts)", _last="max(ts)", _instants="count(*)"))
        .withColumns(
            exprs(_opening=f"if({gap_micros} < {cooldown_micros}, NULL, _first)")
        )
        .withColumns(
            exprs(
                _run_start=f"max(_opening) OVER ({key_window} {ROWS_THROUGH_CURRENT})"
            )
        )
        .select(
            *keys,
            "_span",
            "_run_start",
            *aliased_columns(
                _run_instants=f"sum(_instants) OVER ({run_window})",
                _run_waits=f"{micros_between('_run_start', f'max(_last) OVER ({run_window})')} div {cooldown_micros}",
            ),
        )
    )
    return with_span_df.join(runs_df, [*keys, "_span"]).drop("_span")


def _throttle_short_runs(
    timestamps_df: DataFrame, run_keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    kept_events_expr = f"""aggregate(members, slice(members, 1, 1), (kept, next) ->
        if({micros_between("element_at(kept, -1).ts", "next.ts")} >= {cooldown_micros}, concat(kept, array(next)), kept))"""
    return (
        timestamps_df.groupBy(*run_keys)
        .agg(*aliased_columns(members="sort_array(collect_list(struct(ts, kept_id)))"))
        .selectExpr(*run_keys, f"inline({kept_events_expr})")
    )


def _throttle_long_runs(
    timestamps_df: DataFrame, run_keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    """Link each timestamp to the first one at least a cooldown later, then follow the pointers from the run start."""
    nodes_df = timestamps_df.select(*run_keys, "ts")
    pointers_df = as_of_join(
        nodes_df,
        nodes_df,
        run_keys,
        probe_time=add_micros("ts", cooldown_micros),
        forward=True,
        _target="ts",
    )
    reached_df = find_reachable_nodes(
        nodes_df.filter("ts = _run_start"), pointers_df, run_keys, "ts"
    )
    return timestamps_df.join(reached_df, [*run_keys, "ts"], "left_semi").select(
        *run_keys, "ts", "kept_id"
    )
