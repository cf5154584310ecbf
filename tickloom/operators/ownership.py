"""Company ownership structure and ultimate parent resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, lit, when

from tickloom.functions.numeric import percent_of, positive_or_null, total
from tickloom.operators.universe import with_listing
from tickloom.relational.keys import first_per_key, latest_per_key, top_n
from tickloom.session import materialize

CONTROLLING_STAKE_CONDITION = "share_own_percent > 50"


def get_latest_stakes(holdings: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the latest stake per holder and symbol by report date, optionally `as_of` a date."""
    reported = holdings if as_of is None else holdings.filter(col("update_at") <= as_of)
    return latest_per_key(reported, ["holder", "symbol"], by=["update_at", "seq"])


def holder_concentration(stakes: DataFrame, n: int = 10) -> DataFrame:
    """Sum the stakes of each company's `n` largest holders."""
    stake_pcts = stakes.select("symbol", "share_own_percent")
    top_stakes = top_n(stake_pcts, [desc("share_own_percent")], n, ["symbol"])
    return top_stakes.groupBy("symbol").agg(
        total("share_own_percent").alias(f"top{n}_pct")
    )


def ownership_bands(stakes: DataFrame) -> DataFrame:
    """Aggregate each company's holder count, shares by stake size and foreign-owned shares."""
    stake = col("share_own_percent")
    return stakes.groupBy("symbol").agg(
        count("*").alias("holders"),
        total(stake).alias("total_pct"),
        total("quantity", stake > 5).alias("shares_above_5"),
        total("quantity", stake.between(1, 5)).alias("shares_1_to_5"),
        total("quantity", stake < 1).alias("shares_below_1"),
        total("quantity", col("holder_type") == "foreign").alias("foreign_shares"),
    )


def with_foreign_room(bands: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the foreign ownership percentage and the shares remaining under the foreign limit."""
    foreign_room = expr("shares * foreign_limit_pct / 100 - foreign_shares")
    shares = positive_or_null("listed_shares").alias("shares")
    return with_listing(bands, listing, shares, "foreign_limit_pct").select(
        *bands.columns,
        percent_of("foreign_shares", "shares").alias("foreign_pct"),
        when(foreign_room < 0, 0.0).otherwise(foreign_room).alias("foreign_room"),
    )


def parent_links(stakes: DataFrame) -> DataFrame:
    """Find each subsidiary's `parent`: the other company with the largest controlling `stake`."""
    controlling_stakes = (
        stakes.filter("holder_type = 'company' AND holder != symbol")
        .filter(CONTROLLING_STAKE_CONDITION)
        .selectExpr("symbol", "holder AS parent", "share_own_percent AS stake")
    )
    return first_per_key(controlling_stakes, ["symbol"], [desc("stake"), "parent"])


def resolve_ultimate_parents(links: DataFrame) -> DataFrame:
    """Resolve each company's ultimate parent at any depth, and flag chains that lead to a cycle.

    Uses pointer jumping: each iteration replaces a company's ancestor with that ancestor's own
    ancestor, doubling the path length, so a chain of n links takes log2(n) joins. An acyclic chain
    has members at every smaller depth, so once an iteration resolves no new paths, all remaining
    paths must lead to a cycle.
    """
    # A holding company can be the ancestor of much of the market, which skews the join key. It
    # appears only once on the right of each join, so Spark can split the skewed left partitions.
    initial_paths = materialize(
        links.selectExpr(
            "symbol", "parent", "parent AS ancestor", "1 AS depth", "stake"
        )
    )
    paths = initial_paths.withColumn("at_top", lit(False))
    unresolved_count = initial_paths.count()
    while unresolved_count:
        ancestor_paths = paths.selectExpr("symbol AS ancestor", "struct(*) AS up")
        extended_paths = (
            paths.filter("NOT at_top")
            .join(ancestor_paths, "ancestor", "left")
            .selectExpr(
                "symbol",
                "parent",
                "coalesce(up.ancestor, ancestor) AS ancestor",
                "depth + coalesce(up.depth, 0) AS depth",
                "IF(up IS NULL, stake, stake * up.stake / 100) AS stake",
                "up IS NULL OR up.at_top AS at_top",
            )
        )
        paths = materialize(
            paths.filter("at_top").unionByName(extended_paths).hint("rebalance")
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT at_top").count()
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        "symbol",
        "parent",
        "IF(at_top, ancestor, NULL) AS ultimate_parent",
        "IF(at_top, depth, NULL) AS depth",
        "IF(at_top, stake, NULL) AS effective_pct",
        "NOT at_top AS in_loop",
    )
