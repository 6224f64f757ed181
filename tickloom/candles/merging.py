"""Upsert newly published candles into the stored candles."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, aliased_columns, struct_of
from tickloom.market import CANDLE_KEY
from tickloom.schemas import CANDLE_VERSIONS
from tickloom.sources.folders import conform_to_schema

MERGED_SCHEMA = {**CANDLE_VERSIONS, "revision": "bigint", "incoming": "boolean"}


def merge_candles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` and return the current candles, each with its ``outcome``.

    Incoming candles are ordered by ``(created_at, message_id)`` and replace a stored candle unless it
    is strictly newer. The outcome is ``inserted``, ``replaced``, ``kept`` or ``untouched``.
    """
    stored_versions = conform_to_schema(
        stored.withColumns(exprs(incoming="FALSE")), MERGED_SCHEMA
    )
    incoming_versions = conform_to_schema(
        incoming.withColumns(exprs(incoming="TRUE", revision="message_id")),
        MERGED_SCHEMA,
    )
    value_struct = struct_of(
        *(column for column in MERGED_SCHEMA if column not in CANDLE_KEY)
    )
    outcome_expr = """CASE WHEN all_incoming THEN 'inserted' WHEN winner.incoming THEN 'replaced'
                      WHEN any_incoming THEN 'kept' ELSE 'untouched' END"""
    return (
        stored_versions.unionByName(incoming_versions)
        .groupBy(*CANDLE_KEY)
        .agg(
            *aliased_columns(
                winner=f"max_by({value_struct}, struct(created_at, incoming, revision, ingest_seq))",
                any_incoming="bool_or(incoming)",
                all_incoming="bool_and(incoming)",
            )
        )
        .select(*CANDLE_KEY, "winner.*", *aliased_columns(outcome=outcome_expr))
        .drop("incoming")
    )
