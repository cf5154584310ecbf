"""Investment fund screening and asset allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lower, max_by, row_number

from tickloom.functions.numeric import percent_change, round_six_decimals
from tickloom.functions.text import equals_ignore_case, coalesce_unknown
from tickloom.operators.performance import close_as_of
from tickloom.operators.series import NAV_GROUP, get_latest_revisions
from tickloom.operators.universe import with_listing
from tickloom.relational.keys import top_n


def nav_to_bars(series: DataFrame) -> DataFrame:
    """Convert positive fund NAVs to the bar schema so that return metrics can be reused."""
    navs = get_latest_revisions(series.filter(col("group_name") == NAV_GROUP)).filter(
        "value > 0"
    )
    return navs.selectExpr("name AS symbol", "report_time AS time", "value AS close")


def select_top_funds(
    navs: DataFrame,
    listing: DataFrame,
    limit: int = 10,
    min_return: float = 20.0,
    max_fee: float = 1.5,
    fee_weight: float = 5.0,
) -> DataFrame:
    """Filter funds by return and fee, and select the best by 12-month return less a fee penalty."""
    returns = (
        navs.withColumn("nav_date", F.max("time").over(Window.partitionBy("symbol")))
        .groupBy("symbol", "nav_date")
        .agg(
            max_by("close", "time").alias("nav"),
            close_as_of(add_months("nav_date", -12)).alias("base"),
        )
        .withColumn("nav_change_12m", percent_change("nav", "base"))
    )
    fees = listing.filter(equals_ignore_case("type", "fund")).select(
        "symbol", "management_fee"
    )
    scored = (
        returns.join(fees, "symbol")
        .filter(round_six_decimals("nav_change_12m") > min_return)
        .filter(round_six_decimals("management_fee") < max_fee)
        .withColumn("score", col("nav_change_12m") - col("management_fee") * fee_weight)
    )
    return top_n(scored, [round_six_decimals("score").desc(), "symbol"], limit).select(
        "symbol", "rank", "nav_date", "nav", "nav_change_12m", "management_fee", "score"
    )


def asset_allocation(
    stakes: DataFrame, listing: DataFrame, top_holdings: int = 10
) -> DataFrame:
    """Break down each fund's assets by industry and asset type, and list its top holdings."""
    positions = stakes.filter(
        "holder_type = 'fund' AND net_asset_percent > 0"
    ).selectExpr("holder AS fund", "symbol", "net_asset_percent")
    order_by = [round_six_decimals("net_asset_percent").desc(), "label"]
    rank_window = Window.partitionBy("fund", "breakdown").orderBy(*order_by)
    breakdowns = (
        with_listing(positions, listing, "industry", lower("type").alias("asset_type"))
        .unpivot(
            ["fund", "net_asset_percent"],
            ["industry", "asset_type"],
            "breakdown",
            "label",
        )
        .groupBy("fund", "breakdown", coalesce_unknown("label").alias("label"))
        .agg(F.sum("net_asset_percent").alias("net_asset_percent"))
        .withColumn("rank", row_number().over(rank_window))
    )
    holdings = positions.selectExpr(
        "fund", "'holding' AS breakdown", "symbol AS label", "net_asset_percent"
    )
    fund_totals = positions.groupBy("fund").agg(
        F.sum("net_asset_percent").alias("invested")
    )
    return (
        breakdowns.unionByName(top_n(holdings, order_by, top_holdings, ["fund"]))
        .join(fund_totals, "fund")
        .withColumn("weight", expr("net_asset_percent / invested"))
        .select("fund", "breakdown", "label", "rank", "net_asset_percent", "weight")
    )
