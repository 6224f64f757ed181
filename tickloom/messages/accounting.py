"""Routing and validation counts for candle messages."""

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, literal, lookup, aliased_columns
from tickloom.functions.times import utc_date
from tickloom.market import CANDLE_TOPIC_PREFIX
from tickloom.messages.decoding import validate
from tickloom.messages.encoding import SOURCE_FROM_TOPIC_EXPR
from tickloom.messages.formats import CANDLE_FORMAT
from tickloom.sources.lake import CANDLE_PREFIXES

IS_CANDLE_TOPIC = f"startswith(topic, {literal(CANDLE_TOPIC_PREFIX)})"


def summarize_candle_routing(messages: DataFrame) -> DataFrame:
    """Return the lake prefix and the written, rejected and source-mismatch counts per candle topic and day."""
    return (
        validate(messages.filter(IS_CANDLE_TOPIC), CANDLE_FORMAT)
        .withColumns(
            exprs(
                publish_date=utc_date("published_at"), routed_as=SOURCE_FROM_TOPIC_EXPR
            )
        )
        .groupBy("topic", "publish_date", "routed_as")
        .agg(
            *aliased_columns(
                lake_prefix=lookup("routed_as", CANDLE_PREFIXES),
                written="count_if(strictly_valid)",
                rejected="count_if(NOT strictly_valid)",
                other_source="count_if(strictly_valid AND source <> routed_as)",
            )
        )
    )
