"""Instrument filters, lookups and summaries based on the listing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    exists,
    explode,
    lower,
    trim,
    upper,
    when,
)

from tickloom.conventions import MAIN_EXCHANGE
from tickloom.functions.numeric import total
from tickloom.functions.text import equals_ignore_case, is_full_match, coalesce_unknown


def exchange_code() -> Column:
    """Return the listing's `exchange` column, trimmed and uppercased."""
    return upper(trim("exchange"))


def stocks(listing: DataFrame) -> DataFrame:
    """Filter the listing to stocks."""
    return listing.filter(equals_ignore_case("type", "stock"))


def filter_eligible_stocks(
    listing: DataFrame, exchange: str = MAIN_EXCHANGE
) -> DataFrame:
    """Return the symbols eligible for market breadth: an exchange's stocks with three-letter symbols.

    Some providers list a single exchange or type and omit that column; its filter is then skipped.
    """
    eligible = listing.filter(is_full_match("symbol", r"\p{L}{3}"))
    for col_name, value in {"exchange": exchange, "type": "stock"}.items():
        if col_name in listing.columns:
            eligible = eligible.filter(equals_ignore_case(col_name, value))
    return eligible.select("symbol")


def _distinct_basket_names() -> Column:
    return array_distinct(array_compact("baskets"))


def basket_members(listing: DataFrame) -> DataFrame:
    """Explode the listing into (basket, symbol) pairs, deduplicating each row's baskets."""
    return listing.select(explode(_distinct_basket_names()).alias("basket"), "symbol")


def standardize_listing(listing: DataFrame) -> DataFrame:
    """Add `asset_type` and `category` (fund type for funds, otherwise sector); normalize `exchange`."""
    asset_type = lower(trim("type"))
    column_exprs = {
        "asset_type": asset_type,
        "exchange": exchange_code(),
        "category": when(asset_type == "fund", col("fund_type")).otherwise(
            col("sector")
        ),
    }
    return listing.withColumns(
        {
            name: coalesce_unknown(when(expr != "", expr))
            for name, expr in column_exprs.items()
        }
    )


def instruments(
    listing: DataFrame,
    asset_type: str | None = None,
    exchange: str | None = None,
    industry: str | None = None,
    basket: str | None = None,
) -> DataFrame:
    """Return the instruments that match all given filters; only `basket` is case-sensitive."""
    for col_name, value in {
        "type": asset_type,
        "exchange": exchange,
        "industry": industry,
    }.items():
        if value is not None:
            listing = listing.filter(equals_ignore_case(trim(col_name), value))
    return (
        listing if basket is None else listing.filter(array_contains("baskets", basket))
    )


def with_listing(
    df: DataFrame, listing: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left join listing columns, such as industry, on symbol; they are null for unlisted symbols."""
    return df.join(listing.select("symbol", *columns), "symbol", "left")


def with_instrument_type(df: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the lowercased listing type as `instrument`, the partition column of the price stores."""
    enriched = with_listing(
        df.drop("instrument"), listing, lower("type").alias("instrument")
    )
    return enriched.withColumn("instrument", coalesce_unknown("instrument"))


def search_symbols(listing: DataFrame, keyword: str, limit: int = 10) -> DataFrame:
    """Return the first `limit` instruments, ordered by symbol, whose symbol or names contain `keyword`."""
    search_fields = array("symbol", "organ_name", "en_organ_name")
    matches = listing.filter(
        exists(search_fields, lambda text: lower(text).contains(keyword.lower()))
    )
    columns = ("symbol", "organ_name", "en_organ_name", "exchange", "type")
    return matches.select(*columns).orderBy("symbol").limit(limit)


def category_stats(
    standardized_listing: DataFrame,
    by: Sequence[str] = ("asset_type", "exchange", "category"),
) -> DataFrame:
    """Count instruments, industries and basket memberships, and average fund fees, per group."""
    return standardized_listing.groupBy(*by).agg(
        count("*").alias("instruments"),
        count_distinct("icb_code").alias("industries"),
        total(array_size(_distinct_basket_names())).alias("memberships"),
        avg("management_fee").alias("mean_fee"),
    )
