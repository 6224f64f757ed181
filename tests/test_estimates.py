"""Tests that approximate queries stay within their error bounds relative to exact results."""

import math

from tests.support import connect_duckdb, collect_rows
from tickloom.plans.features.queries import approx_feature_quantiles
from tickloom.plans.ticks.queries import (
    approx_feed_cardinality,
    approx_latency_percentiles,
)


def run_exact_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()


def assert_within_rank_error(estimate, sorted_values, quantile, rank_error):
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_hourly_latency_percentiles_within_error_bounds(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT date_trunc('hour', ingestion_timestamp) AS hour_start,
                  list_sort(list((epoch_us(ingestion_timestamp) - epoch_us(ts)) / 1e6)) AS latencies
           FROM market_ticks GROUP BY 1 ORDER BY 1""",
    )
    for row, exact_row in zip(
        collect_rows(approx_latency_percentiles(spark, data_dir), "hour_start"),
        exact_rows,
        strict=True,
    ):
        values = exact_row["latencies"]
        assert (row["hour_start"], row["tick_count"], row["max_seconds"]) == (
            exact_row["hour_start"],
            len(values),
            values[-1],
        )
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile}_seconds"], values, percentile / 100, 0.002
            )


def test_feed_cardinality_within_error_bounds(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT grain, date_trunc(grain, ingestion_timestamp) AS period_start, count(*) AS row_count,
                  count(DISTINCT symbol) AS approx_symbols, count(DISTINCT (symbol, ts, price, volume)) AS approx_ticks
           FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM market_ticks) GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    for row, exact_row in zip(
        collect_rows(approx_feed_cardinality(spark, data_dir), "grain", "period_start"),
        exact_rows,
        strict=True,
    ):
        for name, value in exact_row.items():
            assert (
                abs(row[name] - value) <= max(2, 0.05 * value)
                if name.startswith("approx")
                else row[name] == value
            )


def test_feature_quantiles_within_error_bounds(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT bar_interval, feature_name, ts::DATE AS bar_date, list_sort(list(newest)) AS sorted
           FROM (SELECT symbol, bar_interval, ts, feature_name,
                        last(feature_value ORDER BY computed_at, feature_value) AS newest
                 FROM market_features GROUP BY ALL)
           WHERE isfinite(newest) GROUP BY ALL ORDER BY ALL""",
    )
    key_columns = ("bar_interval", "feature_name", "bar_date")
    for row, exact_row in zip(
        collect_rows(approx_feature_quantiles(spark, data_dir), *key_columns),
        exact_rows,
        strict=True,
    ):
        values = exact_row["sorted"]
        assert [row[name] for name in key_columns] == [
            exact_row[name] for name in key_columns
        ]
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (5, 50, 95):
            assert_within_rank_error(
                row[f"p{percentile:02d}"], values, percentile / 100, 0.01
            )
