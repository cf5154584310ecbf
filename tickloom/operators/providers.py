"""Standardize trades from different providers to a common schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from tickloom.conventions import UTC_OFFSET_TEXT
from tickloom.functions.clock import from_local_timestamp
from tickloom.functions.numeric import nan_to_null
from tickloom.functions.text import lookup_label, coalesce_unknown
from tickloom.operators.quality import conform_to_schema

# The aggressor side of a trade, or the opening (ato) or closing (atc) auction.
SIDES = ("buy", "sell", "ato", "atc")


@dataclass(frozen=True)
class ProviderConfig:
    """Mapping from a provider's trade format to the standard schema.

    `names` maps provider column names to standard ones, and `sides` maps lowercase provider labels
    to `SIDES`. Prices are divided by `price_scale`. If `time_zone` is set, timestamps are local
    times in that zone; otherwise they are absolute instants.
    """

    names: Mapping[str, str] = field(default_factory=dict)
    sides: Mapping[str, str] = field(default_factory=dict)
    price_scale: float = 1
    time_zone: str | None = None


PROVIDERS = {
    "VCI": ProviderConfig(),
    "KBS": ProviderConfig(price_scale=1000, time_zone=UTC_OFFSET_TEXT),
    "MAS": ProviderConfig(names={"ticker": "symbol"}),
}


def standardize_trades(
    df: DataFrame, provider: ProviderConfig
) -> tuple[DataFrame, DataFrame]:
    """Return trades in the standard schema, and the rows that fail to cast, with a reason.

    `id` is null if the provider does not supply one, and unmapped sides become "unknown".
    """
    df = df.withColumnsRenamed(dict(provider.names))
    if "id" not in df.columns:
        df = df.withColumn("id", lit(None).cast("bigint"))
    timestamp_type = "timestamp_ntz" if provider.time_zone else "timestamp"
    accepted, rejected = conform_to_schema(
        df,
        f"id bigint, symbol string, time {timestamp_type}, price double, volume bigint, match_type string",
    )
    side_mapping = {side: side for side in SIDES} | dict(provider.sides)
    standard_columns = {
        "time": (
            from_local_timestamp("time", provider.time_zone)
            if provider.time_zone
            else col("time")
        ),
        "price": nan_to_null("price") / provider.price_scale,
        "side": coalesce_unknown(lookup_label(lower("match_type"), side_mapping)),
    }
    return accepted.withColumns(standard_columns).drop("match_type"), rejected
