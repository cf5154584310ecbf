"""Financial statements: line item normalization, growth, ratios and daily valuation.

Statement values are in millions and prices in thousands, hence the factors of 1000.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    expr,
    lit,
    lower,
    regexp_replace,
    row_number,
    sort_array,
    translate,
    trim,
    try_divide,
    when,
)

from tickloom.conventions import BAR_KEY
from tickloom.functions.text import lookup_label, is_full_match, snake_case
from tickloom.operators.bars import filter_priced_bars
from tickloom.operators.universe import with_listing
from tickloom.relational.combine import as_of_join, unpivot_to_long, pivot_to_wide
from tickloom.relational.keys import latest_per_key, top_n

LINE_KEY = ("symbol", "report", "period", "line_no")
QUARTER_PATTERN = r"\d{4}-Q[1-4]"
YEAR_OR_QUARTER_PATTERN = r"\d{4}(-Q[1-4])?"

# Scorecard items in output order, mapped to the company type they apply to (None for all types).
SCORECARD_ITEMS = {
    "revenue": None,
    "gross_profit": "generic",
    "net_interest_income": "banking",
    "brokerage_revenue": "securities",
    "premium_revenue": "insurance",
    "net_profit": None,
    "total_assets": None,
    "liabilities": None,
    "equity": None,
    "operating_cash_flow": None,
}

# Maps normalized English labels (lowercase letters and single spaces) to standard item IDs.
STANDARD_ITEMS = {
    "net takings": "revenue",
    "gross profit loss": "gross_profit",
    "interest net": "net_interest_income",
    "broking custody fees": "brokerage_revenue",
    "premiums earned": "premium_revenue",
    "profit after tax": "net_profit",
    "all assets": "total_assets",
    "debts due within months": "liabilities",
    "debts due later": "liabilities",
    "owners funds": "equity",
    "cash from operations": "operating_cash_flow",
}
ITEM_KEY = ("symbol", "report", "item_id")


def get_latest_lines(statements: DataFrame) -> DataFrame:
    """Return the latest restatement of each report line."""
    return latest_per_key(statements, LINE_KEY)


def period_year() -> Column:
    """Extract the year from a period such as 2022 or 2022-Q3."""
    return expr("try_cast(left(period, 4) AS INT)")


def period_quarter() -> Column:
    """Extract the quarter from a period, or null for an annual period."""
    return expr("IF(length(period) = 7, try_cast(right(period, 1) AS INT), NULL)")


def safe_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio that is null unless the denominator is positive."""
    return f"{numerator} / IF({denominator} > 0, {denominator}, NULL)"


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add `base_id` from the English label (falling back to the local one) and a unique `line_id`."""
    label = when(trim("item_en") != "", col("item_en")).otherwise(col("item"))
    id_window = Window.partitionBy("symbol", "report", "period", "base_id").orderBy(
        "line_no"
    )
    return (
        lines.withColumn("base_id", snake_case(label))
        .withColumn("base_id", expr("IF(base_id != '', base_id, 'item')"))
        .withColumn("repeat", row_number().over(id_window) - 1)
        .withColumn(
            "line_id", expr("IF(repeat = 0, base_id, concat(base_id, '_', repeat))")
        )
        .drop("repeat")
    )


def map_item_ids(
    lines: DataFrame, aliases: Mapping[str, str] = STANDARD_ITEMS
) -> DataFrame:
    """Set `item_id` by looking up each line's normalized English label, ignoring case.

    Labels not in `aliases` fall back to their snake_case form, and missing labels to "unlabelled".
    """
    label = trim(regexp_replace(lower("item_en"), "[^a-z]+", " "))
    mapped_id = lookup_label(
        label, {alias.lower(): item for alias, item in aliases.items()}
    )
    fallback_id = when(label != "", translate(label, " ", "_"))
    return lines.withColumn(
        "item_id", coalesce(mapped_id, fallback_id, lit("unlabelled"))
    )


def pivot_periods(lines: DataFrame) -> DataFrame:
    """Pivot to one row per report and item, with a column per period such as 2022 or 2022-Q3.

    `periods` lists the periods in which the item has lines, since a null cell could mean either
    a missing line or a null value.
    """
    lines = lines.filter(is_full_match("period", YEAR_OR_QUARTER_PATTERN))
    periods = sorted(row.period for row in lines.select("period").distinct().collect())
    reported_periods = sort_array(collect_set("period")).alias("periods")
    return pivot_to_wide(lines, ITEM_KEY, "period", periods, also=[reported_periods])


def unpivot_periods(wide_df: DataFrame) -> DataFrame:
    """Reverse `pivot_periods`, returning one row per item and `period` in which it has lines."""
    # Add a placeholder column so the unpivot also works when there are no period columns.
    padded_df = wide_df.withColumn("none", lit(None).cast("double"))
    long_df = unpivot_to_long(padded_df, [*ITEM_KEY, "periods"])
    return long_df.filter("array_contains(periods, period)").drop("periods")


def pivot_quarters_by_year(items: DataFrame) -> DataFrame:
    """Pivot to one row per item and year, with columns `q1` to `q4` and `annual`."""
    pivot_label = coalesce(concat(lit("q"), period_quarter()), lit("annual"))
    labeled = items.withColumns({"year": period_year(), "part": pivot_label})
    return pivot_to_wide(
        labeled, [*ITEM_KEY, "year"], "part", ["q1", "q2", "q3", "q4", "annual"]
    )


def quarterly_items(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    """Aggregate to one row per symbol and quarter, summing each item's lines into a column.

    `quarter_index` numbers calendar quarters consecutively, and `public_date` is the latest
    publication date of the quarter's lines.
    """
    sums = (
        F.sum(when(col("item_id") == item, col("value"))).alias(item) for item in items
    )
    return (
        lines.filter(is_full_match("period", QUARTER_PATTERN))
        .groupBy("symbol", "period")
        .agg(F.max("public_date").alias("public_date"), *sums)
        .withColumn("quarter_index", period_year() * 4 + period_quarter())
    )


def with_ttm(quarters: DataFrame, *items: str) -> DataFrame:
    """Add `ttm_<item>`, the sum of the last four calendar quarters, or null if any is missing."""
    window = "(PARTITION BY symbol ORDER BY quarter_index RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)"
    sums = (
        f"IF(count({i}) OVER {window} = 4, sum({i}) OVER {window}, NULL) AS ttm_{i}"
        for i in items
    )
    return quarters.selectExpr("*", *sums)


def scorecard(
    lines: DataFrame,
    listing: DataFrame,
    quarters: int = 4,
    items: Mapping[str, str | None] = SCORECARD_ITEMS,
) -> DataFrame:
    """Return the latest quarters in a fixed schema, nulling items for other company types."""
    recent = top_n(
        quarterly_items(lines, list(items)), [desc("period")], quarters, ["symbol"]
    )
    is_known_type = col("com_type").isin(*filter(None, items.values()))
    company_type = when(is_known_type, col("com_type")).otherwise("generic")
    item_cols = (
        (
            when(company_type == required_type, col(item)).alias(item)
            if required_type
            else item
        )
        for item, required_type in items.items()
    )
    enriched = with_listing(recent, listing, "com_type")
    return enriched.select(
        "symbol", "period", company_type.alias("scorecard"), *item_cols
    )


def period_growth(lines: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year percent growth of each top-level item.

    Base periods are matched by calendar offset, so a missing period yields null instead of a
    comparison with an older one.
    """
    items = (
        lines.filter("levels = 1 AND item_id IS NOT NULL")
        .filter(is_full_match("period", YEAR_OR_QUARTER_PATTERN))
        .groupBy("symbol", "item_id", "period")
        .agg(F.sum("value").alias("value"))
    )
    period_index = period_year() * 4 + coalesce(period_quarter(), lit(0))
    window = Window.partitionBy("symbol", "item_id", "annual").orderBy("place")

    def growth_pct(quarters: int) -> Column:
        base = F.max("value").over(window.rangeBetween(-quarters, -quarters))
        return try_divide((col("value") - base) * 100, base)

    indexed = items.withColumns(
        {"annual": period_quarter().isNull(), "place": period_index}
    )
    return indexed.select(
        *items.columns, growth_pct(1).alias("qoq_pct"), growth_pct(4).alias("yoy_pct")
    )


def financial_ratios(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute TTM profitability, per-share metrics and leverage per company and quarter."""
    income_items = ("revenue", "gross_profit", "net_profit")
    quarters = quarterly_items(
        lines, [*income_items, "total_assets", "liabilities", "equity"]
    )
    ratios = {
        "eps": ("1000 * ttm_net_profit", "listed_shares"),
        "bvps": ("1000 * equity", "listed_shares"),
        "roe": ("100 * ttm_net_profit", "equity"),
        "roa": ("100 * ttm_net_profit", "total_assets"),
        "net_margin": ("100 * ttm_net_profit", "ttm_revenue"),
        "gross_margin": ("100 * ttm_gross_profit", "ttm_revenue"),
        "debt_to_equity": ("liabilities", "equity"),
    }
    return with_listing(
        with_ttm(quarters, *income_items), listing, "listed_shares"
    ).selectExpr(
        "symbol",
        "period",
        "ttm_revenue",
        "ttm_net_profit AS ttm_profit",
        *(
            f"{safe_ratio_sql(*operands)} AS {name}"
            for name, operands in ratios.items()
        ),
    )


def valuation_inputs(lines: DataFrame) -> DataFrame:
    """Return each quarter's equity and TTM net profit, the denominators of P/B and P/E."""
    return with_ttm(quarterly_items(lines, ["net_profit", "equity"]), "net_profit")


def daily_valuation(bars: DataFrame, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute market cap, P/E and P/B per bar, using the latest quarter published by that date."""
    latest_first = Window.partitionBy("symbol").orderBy(desc("quarter_index"))
    superseded_date = F.min("public_date").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Drop quarters published on or after a later quarter: they are never the latest available.
    published = (
        valuation_inputs(lines)
        .withColumn("overtaken", superseded_date)
        .filter(
            "public_date IS NOT NULL AND (overtaken IS NULL OR public_date < overtaken)"
        )
        .selectExpr(
            "symbol", "public_date AS time", "period", "ttm_net_profit", "equity"
        )
    )
    shares = listing.filter("listed_shares > 0").select("symbol", "listed_shares")
    market_caps = filter_priced_bars(bars).join(shares, "symbol")
    market_caps = market_caps.selectExpr(
        *BAR_KEY, "close * listed_shares / 1000 AS market_cap"
    )
    return as_of_join(market_caps, published, "time").selectExpr(
        *BAR_KEY,
        "period",
        "market_cap",
        f"{safe_ratio_sql('market_cap', 'ttm_net_profit')} AS pe",
        f"{safe_ratio_sql('market_cap', 'equity')} AS pb",
    )
