"""Iterative sigma clipping for per-group outlier detection.

Each pass computes a *band* around the mean of the group's remaining values. A value is clipped by
the first band it falls outside of, so a short list of bands fully describes a group's result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, literal, aliased_columns, struct_of
from tickloom.operators.reuse import broadcast_if_small, evaluate_once, materialize

MAX_SMALL_GROUP_ROWS = 100_000

EMPTY_BANDS_EXPR = "CAST(array() AS ARRAY<STRUCT<mean: DOUBLE, reach: DOUBLE>>)"


@dataclass(frozen=True)
class SigmaClipRule:
    """Clip values more than ``deviations * sigma + slack`` from the mean, for up to ``passes`` iterations."""

    deviations: float
    slack: float
    passes: int

    def band(self, mean: str, stddev: str) -> str:
        """Return SQL for the band struct given a mean and a standard deviation."""
        half_width = f"{literal(self.deviations)} * {stddev} + {literal(self.slack)}"
        return f"named_struct('mean', {mean}, 'reach', {half_width})"


def find_clipped_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rule: SigmaClipRule,
    max_small_group_rows: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return the outlier rows, with the number of the pass that clipped each one in ``clip_round``.

    The first pass is a plain aggregation that rules out most groups. Of the rest, small groups are
    clipped in a single step, while large groups need one distributed aggregation per pass.
    """
    outlier_groups_df = broadcast_if_small(
        _compute_bands_with_outliers(df, keys, value_column, rule).select(
            *keys, "_rows"
        )
    )
    large_groups_df = outlier_groups_df.filter(f"_rows > {max_small_group_rows}")
    small_group_rows_df = df.join(
        outlier_groups_df.filter(f"_rows <= {max_small_group_rows}"),
        list(keys),
        "left_semi",
    )
    outliers_df = _clip_small_groups(small_group_rows_df, keys, value_column, rule)
    if not large_groups_df.isEmpty():
        large_group_rows_df = materialize(
            df.join(large_groups_df, list(keys), "left_semi")
        )
        outliers_df = outliers_df.unionByName(
            _clip_large_groups(large_group_rows_df, keys, value_column, rule)
        )
    return outliers_df


def _is_outside_band(value: str, band: str) -> str:
    return f"abs({value} - {band}.mean) > {band}.reach"


def _clip_round_expr(value_column: str) -> str:
    """Return SQL for the 1-based index of the first band in ``_bands`` that excludes the value, or 0 if none does."""
    return f"int(array_position(transform(_bands, band -> {_is_outside_band(value_column, 'band')}), TRUE))"


def _compute_bands_with_outliers(
    df: DataFrame, keys: Sequence[str], value_column: str, rule: SigmaClipRule
) -> DataFrame:
    """Compute each group's next band, keeping only groups with values outside it."""
    band = rule.band(f"avg({value_column})", f"stddev_pop({value_column})")
    return (
        df.groupBy(*keys)
        .agg(
            *aliased_columns(
                _rows="count(*)",
                _band=band,
                _least=f"min({value_column})",
                _greatest=f"max({value_column})",
            )
        )
        .filter(
            f"{_is_outside_band('_least', '_band')} OR {_is_outside_band('_greatest', '_band')}"
        )
    )


def _clip_small_groups(
    df: DataFrame, keys: Sequence[str], value_column: str, rule: SigmaClipRule
) -> DataFrame:
    mean = "total / size(state.kept)"
    band = rule.band(mean, "sqrt(squares / size(state.kept))")
    next_state = f"""aggregate(state.kept, 0D, (total, x) -> total + x, total ->
        aggregate(state.kept, 0D, (squares, x) -> squares + (x - {mean}) * (x - {mean}), squares ->
            transform(array({band}), band -> named_struct(
                'kept', filter(state.kept, x -> NOT {_is_outside_band("x", "band")}),
                'earlier_size', size(state.kept),
                'bands', array_append(state.bands, band)))[0]))"""
    bands_expr = f"""aggregate(
        sequence(1, {rule.passes}),
        named_struct('kept', members.{value_column}, 'earlier_size', 0, 'bands', {EMPTY_BANDS_EXPR}),
        (state, number) -> if(size(state.kept) IN (0, state.earlier_size), state, {next_state})).bands"""
    non_key_columns = [column for column in df.columns if column not in keys]
    grouped_df = df.groupBy(*keys).agg(
        *aliased_columns(members=f"collect_list({struct_of(*non_key_columns)})")
    )
    outliers_expr = f"filter(members, member -> exists(_bands, band -> {_is_outside_band(f'member.{value_column}', 'band')}))"
    return (
        evaluate_once(grouped_df, _bands=bands_expr)
        .selectExpr(*keys, "_bands", f"inline({outliers_expr})")
        .withColumns(exprs(clip_round=_clip_round_expr(value_column)))
        .drop("_bands")
    )


def _clip_large_groups(
    df: DataFrame, keys: Sequence[str], value_column: str, rule: SigmaClipRule
) -> DataFrame:
    def apply_bands(bands_df: DataFrame) -> DataFrame:
        return df.join(bands_df, list(keys)).withColumns(
            exprs(clip_round=_clip_round_expr(value_column))
        )

    initial_bands_df = _compute_bands_with_outliers(df, keys, value_column, rule)
    bands_df = broadcast_if_small(
        initial_bands_df.select(*keys, *aliased_columns(_bands="array(_band)"))
    )
    for completed_passes in range(1, rule.passes):
        unconverged_df = bands_df.filter(f"size(_bands) = {completed_passes}")
        if unconverged_df.isEmpty():
            break
        next_bands_df = _compute_bands_with_outliers(
            apply_bands(unconverged_df).filter("clip_round = 0"),
            keys,
            value_column,
            rule,
        )
        bands_df = broadcast_if_small(
            next_bands_df.join(bands_df, list(keys), "right").select(
                *keys,
                *aliased_columns(_bands="array_compact(array_append(_bands, _band))"),
            )
        )
    return apply_bands(bands_df).filter("clip_round > 0").drop("_bands")
