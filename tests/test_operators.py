"""Test the skew-safe operators against plain Python loops, using tiny chunks to exercise chunk boundaries."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.support import at, collect_rows
from tickloom.functions.sql import ROWS_BEFORE_CURRENT, exprs
from tickloom.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND, slot
from tickloom.operators.chunks import (
    apply_chunked_window,
    join_span_offsets,
    apply_grid_window,
    add_span_offsets,
    compute_span_sizes,
)
from tickloom.operators.clipping import SigmaClipRule, find_clipped_outliers
from tickloom.operators.percentiles import exact_percentiles
from tickloom.operators.recurrences import add_decayed_sums, add_previous_state
from tickloom.operators.reuse import broadcast_if_small
from tickloom.operators.running import MergeableAggregate, as_of_join, running
from tickloom.operators.spacing import throttle_events


def generate_events(seed, count=400, steps=(0, 0.5, 1, 7, 60, 5000)):
    """Generate rows sorted by key and time, skewed towards one hot key, with bursts, ties and long gaps."""
    rng = random.Random(seed)
    rows = []
    for key, size in (("hot", count), ("lone", 1), ("warm", count // 8)):
        seconds = accumulate(rng.choices(steps, k=size))
        rows += [
            {"key": key, "id": len(rows) + n, "ts": at(s), "value": rng.uniform(-5, 5)}
            for n, s in enumerate(seconds)
        ]
    return rows


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row["key"])]


def make_shuffled_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(random.Random(0).sample(rows, len(rows)))
    )


def column(df, name):
    return [row[name] for row in collect_rows(df, "id")]


def test_running_totals(spark):
    rows = generate_events(1)
    args = (
        make_shuffled_df(spark, rows),
        ["key"],
        slot("ts", MICROS_PER_MINUTE),
        ["ts", "id"],
    )
    values = [[row["value"] for row in group] for group in group_by_key(rows)]
    totals_df = running(*args, total=MergeableAggregate("sum", "value"))
    peaks_df = running(
        *args, frame=ROWS_BEFORE_CURRENT, peak=MergeableAggregate("max", "value")
    )
    assert column(totals_df, "total") == pytest.approx(
        [total for group in values for total in accumulate(group)]
    )
    assert column(peaks_df, "peak") == [
        peak for group in values for peak in [None, *accumulate(group[:-1], max)]
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_match_across_any_gap(spark, forward):
    left_rows = generate_events(2)
    right_rows = [
        row
        for row in generate_events(2)[::3] + generate_events(3)
        if row["key"] != "lone"
    ]
    joined_df = as_of_join(
        make_shuffled_df(spark, left_rows),
        make_shuffled_df(spark, right_rows),
        ["key"],
        forward=forward,
        match="struct(ts, value)",
    )

    def find_nearest_match(left_row):
        candidates = [
            (row["ts"], row["value"])
            for row in right_rows
            if row["key"] == left_row["key"]
        ]
        if forward:
            return min(
                (
                    candidate
                    for candidate in candidates
                    if candidate[0] >= left_row["ts"]
                ),
                default=None,
            )
        return max(
            (candidate for candidate in candidates if candidate[0] <= left_row["ts"]),
            default=None,
        )

    assert [
        match and tuple(match.values()) for match in column(joined_df, "match")
    ] == list(map(find_nearest_match, left_rows))


@pytest.mark.parametrize(
    ("reach", "chunk_rows", "ahead"),
    [(1, 1, False), (5, 5, False), (9, 32, False), (6, 8, True)],
)
def test_lag_and_lead_cross_chunk_boundaries(spark, reach, chunk_rows, ahead):
    rows = generate_events(4, steps=(1, 1, 1, 1, 1, 1, 2, 5000))
    df = make_shuffled_df(spark, rows)
    with_offsets_df = join_span_offsets(
        df,
        add_span_offsets(compute_span_sizes(df, ["key"], MICROS_PER_SECOND), ["key"]),
        ["key"],
        MICROS_PER_SECOND,
    )

    def add_shifted_id(chunk_df, window_spec):
        return chunk_df.withColumns(
            exprs(
                other=f"{'lead' if ahead else 'lag'}(id, {reach}) OVER ({window_spec})"
            )
        )

    offset = reach if ahead else -reach
    expected = [
        group[i + offset]["id"] if 0 <= i + offset < len(group) else None
        for group in group_by_key(rows)
        for i in range(len(group))
    ]
    assert (
        column(
            apply_chunked_window(
                with_offsets_df,
                ["key"],
                reach,
                add_shifted_id,
                ahead=ahead,
                chunk_rows=chunk_rows,
            ),
            "other",
        )
        == expected
    )


def test_grid_window_finds_adjacent_rows_despite_unaligned_timestamps(spark):
    rows = generate_events(5, steps=(7, 53, 60, 60, 120))
    event_keys = {(row["key"], row["ts"]) for row in rows}

    def add_gap(chunk_df, window_spec):
        return chunk_df.withColumns(
            exprs(
                gap=f"unix_seconds(lead(ts) OVER ({window_spec})) - unix_seconds(lag(ts) OVER ({window_spec}))"
            )
        )

    gaps = column(
        apply_grid_window(
            make_shuffled_df(spark, rows),
            ["key"],
            MICROS_PER_MINUTE,
            1,
            add_gap,
            chunk_rows=3,
        ),
        "gap",
    )
    expected = [
        all(
            (row["key"], row["ts"] + timedelta(minutes=offset)) in event_keys
            for offset in (-1, 1)
        )
        for row in rows
    ]
    assert [gap == 120 for gap in gaps] == expected
    assert any(expected)


def test_decayed_sums_propagate_spike_across_many_blocks(spark):
    rows = generate_events(6, count=4000)
    rows[3]["value"] = 1e60
    for group in group_by_key(rows):
        for i, row in enumerate(group):
            row["place"] = i
    sums_df = add_decayed_sums(
        make_shuffled_df(spark, rows), ["key"], "place", "value", fast=0.5, slow=0.98
    )
    for name, decay in (("fast", 0.5), ("slow", 0.98)):
        expected_by_group = (
            accumulate(
                (row["value"] for row in group), lambda acc, x, d=decay: acc * d + x
            )
            for group in group_by_key(rows)
        )
        assert column(sums_df, name) == pytest.approx(
            [total for totals in expected_by_group for total in totals],
            rel=1e-10,
            abs=1e-11,
        )


@pytest.mark.parametrize("block_rows", [7, 400])
def test_linear_recurrence_composes_across_block_levels(spark, block_rows):
    rng = random.Random(7)
    rows, expected = generate_events(7), []
    for group in group_by_key(rows):
        state = 0.0
        for i, row in enumerate(group):
            row.update(
                _place=i,
                _factor=rng.choices((1.0, 0.99, 0.0), (50, 50, 1))[0],
                _term=row["value"],
            )
            expected.append(state)
            state = row["_factor"] * state + row["_term"]
    assert column(
        add_previous_state(make_shuffled_df(spark, rows), ["key"], 400, block_rows),
        "_state",
    ) == pytest.approx(expected)


def test_percentiles_are_exact(spark):
    rng = random.Random(8)
    groups = {
        "crowded far out": [10**15 + rng.randrange(10**9) for _ in range(700)],
        "equal": [5] * 40,
        "lone": [-3],
        "mixed": [
            rng.choice((-1, 0, 1)) * rng.randrange(10 ** rng.randrange(1, 15))
            for _ in range(901)
        ],
        "pair": [0, 10**12],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.95, "greatest": 1.0}
    actual = collect_rows(
        exact_percentiles(make_shuffled_df(spark, rows), ["key"], "value", **quantiles),
        "key",
    )
    for row, values in zip(actual, groups.values(), strict=True):
        assert (row["row_count"], row["maximum"]) == (len(values), max(values))
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(values, list(quantiles.values())), rel=1e-15
        )


@pytest.mark.parametrize("short_run", [0, 60, 10_000])
def test_throttling_with_sequential_fold_and_pointer_doubling(spark, short_run):
    rows = generate_events(9, steps=(0, 1, 4, 5, 9.5) * 8 + (10, 5000))
    expected = []
    for group in group_by_key(rows):
        last_emitted = group[0]
        for row in group:
            if row["ts"] - last_emitted["ts"] >= timedelta(seconds=10):
                last_emitted = row
            expected.append(last_emitted["id"])
    assert (
        column(
            throttle_events(
                make_shuffled_df(spark, rows),
                ["key"],
                "id",
                10 * MICROS_PER_SECOND,
                short_run,
            ),
            "kept_id",
        )
        == expected
    )


@pytest.mark.parametrize("small_group", [70, 1000])
def test_sigma_clipping_with_single_pass_and_iterative_execution(spark, small_group):
    groups = {
        "ladder": [100.0, 100.5] * 40 + [100.0 + 30.0**power for power in range(1, 14)],
        "two steps": [100.0, 100.5] * 30 + [130.0, 9000.0],
        "settles early": [100.0, 100.5] * 50 + [0.0, 0.0],
        "equal": [1e17] * 30,
    }
    expected = []
    for key, values in groups.items():
        inliers = np.array(values)
        for clip_round in range(1, 11):
            is_outlier = np.abs(inliers - inliers.mean()) > 4 * inliers.std() + 0.01
            expected += [(key, value, clip_round) for value in inliers[is_outlier]]
            inliers = inliers[~is_outlier]
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    outliers = collect_rows(
        find_clipped_outliers(
            make_shuffled_df(spark, rows),
            ["key"],
            "value",
            SigmaClipRule(4.0, 0.01, 10),
            small_group,
        )
    )
    assert sorted(
        (row["key"], row["value"], row["clip_round"]) for row in outliers
    ) == sorted(expected)
    assert max(clip_round for *_, clip_round in expected) == 10


@pytest.mark.parametrize(
    ("limit_bytes", "broadcast"), [(100_000, True), (5_000, False)]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, capsys, limit_bytes, broadcast
):
    df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    broadcast_if_small(df, limit_bytes).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) is broadcast
