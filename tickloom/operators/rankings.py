"""Daily rankings. Metrics are compared at six decimals, with ties broken by symbol."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    desc_nulls_first,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    try_avg,
    try_multiply,
    when,
)

from tickloom.conventions import BAR_KEY
from tickloom.functions.numeric import positive_or_null, round_six_decimals, total
from tickloom.functions.rolling import Rolling
from tickloom.operators.bars import filter_priced_bars
from tickloom.operators.flows import get_latest_flows
from tickloom.operators.market import with_price_changes
from tickloom.relational.combine import as_of_join, filter_by_symbols
from tickloom.relational.keys import top_n


def top_n_by_scores(
    df: DataFrame,
    scores: Mapping[str, Column],
    limit: int,
    partition_by: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Return the rows with the highest positive values for each named score, in a single pass."""
    score_structs = (
        struct(lit(k).alias(label_col), v.alias("_score")) for k, v in scores.items()
    )
    scored = df.select("*", inline(array(*score_structs))).filter("_score > 0")
    order = [round_six_decimals("_score").desc(), "symbol"]
    return top_n(scored, order, limit, [*partition_by, label_col]).drop("_score")


def top_movers(
    changes: DataFrame, limit: int = 10, partition_by: Sequence[str] = ("exchange",)
) -> DataFrame:
    """Rank each day's gainers, losers and most traded stocks from `market.stock_changes` output."""
    df = changes.withColumn("traded_value", expr("close * volume"))
    change_pct = col("change_pct")
    scores = {"gainer": change_pct, "loser": -change_pct, "value": col("traded_value")}
    return top_n_by_scores(
        df, scores, limit, ["time", *partition_by], "ranking"
    ).select(
        "time",
        *partition_by,
        "ranking",
        "rank",
        "symbol",
        "close",
        "change_pct",
        "traded_value",
    )


def basket_summary(bars: DataFrame, members: DataFrame, limit: int = 10) -> DataFrame:
    """Summarize advances, declines and turnover per basket and day, with `top_movers` as arrays."""
    priced_bars = filter_by_symbols(filter_priced_bars(bars, "volume"), members)
    changes = with_price_changes(priced_bars).join(members, "symbol")
    counts = changes.groupBy("basket", "time").agg(
        count("*").alias("stocks"),
        expr("count_if(close > previous_close) AS advances"),
        expr("count_if(close < previous_close) AS declines"),
        expr("count_if(close = previous_close) AS unchanged"),
        total(col("close") * positive_or_null("volume")).alias("total_value"),
    )
    ranking_columns = {"gainer": "gainers", "loser": "losers", "value": "most_traded"}

    def collect_ranked_symbols(ranking: str) -> Column:
        entries = collect_list(
            when(col("ranking") == ranking, struct("rank", "symbol"))
        )
        return sort_array(entries).symbol.alias(ranking_columns[ranking])

    movers = top_movers(changes, limit, ["basket"])
    mover_lists = movers.groupBy("basket", "time").agg(
        *map(collect_ranked_symbols, ranking_columns)
    )
    summary = counts.join(mover_lists, ["basket", "time"], "left")
    return summary.withColumns(
        {name: coalesce(name, array()) for name in ranking_columns.values()}
    )


def top_spikes(
    bars: DataFrame, flows: DataFrame, limit: int = 10, window: int = 20
) -> DataFrame:
    """Rank each day's matched and negotiated volumes as a percentage of their rolling mean."""
    deals = get_latest_flows(flows, "deal").selectExpr(
        "symbol", "trading_date AS time", "trading_date", "buy_vol"
    )
    # Unlike an equi-join on symbol and date, the as-of join shares a shuffle with the windows below.
    daily_volumes = as_of_join(
        bars.filter("volume >= 0").select(*BAR_KEY, "volume"), deals, "time"
    )
    volume_exprs = {
        "matched": "volume",
        "deal": "IF(trading_date = time, coalesce(buy_vol, 0), 0)",
    }
    w = Rolling()
    volume_structs = (
        f"""struct(
            '{kind}' AS kind, {volume} AS volume,
            {w.whole_total(volume, window)} / {window} AS mean)"""
        for kind, volume in volume_exprs.items()
    )
    spikes = (
        w.select(
            daily_volumes, {"kinds": f"array({', '.join(volume_structs)})"}, BAR_KEY
        )
        .select(*BAR_KEY, inline("kinds"))
        .filter("volume > 0 AND mean > 0")
        .withColumn("spike_pct", expr("100 * volume / mean"))
    )
    ranked = top_n(
        spikes,
        [round_six_decimals("spike_pct").desc(), "symbol"],
        limit,
        ["time", "kind"],
    )
    return ranked.selectExpr(
        "time",
        "kind",
        "rank",
        "symbol",
        "volume",
        f"mean AS mean_volume_{window}",
        "spike_pct",
    )


def top_net_flow(
    flows: DataFrame, flow_type: str = "foreign", limit: int = 20
) -> DataFrame:
    """Rank each day's largest net buys and sells by value. Net sells keep their negative sign."""
    net_flows = get_latest_flows(flows, flow_type).withColumn(
        "net_value", expr("buy_val - sell_val")
    )
    scores = {"buy": col("net_value"), "sell": -col("net_value")}
    ranked = top_n_by_scores(net_flows, scores, limit, ["trading_date"], "side")
    return ranked.select("trading_date", "side", "rank", "symbol", "net_value")


def with_mover_flags(
    ranking: DataFrame, changes: DataFrame, limit: int = 20
) -> DataFrame:
    """Flag rows that are also among that day's top gainers or losers across all exchanges."""
    scores = {"gainer": col("change_pct"), "loser": -col("change_pct")}
    movers = top_n_by_scores(changes, scores, limit, ["time"], "move")
    movers = movers.selectExpr("time AS trading_date", "symbol", "move")
    return ranking.join(movers, ["trading_date", "symbol"], "left").selectExpr(
        *ranking.columns,
        "move <=> 'gainer' AS top_gainer",
        "move <=> 'loser' AS top_loser",
    )


def liquid_universe(
    bars: DataFrame, candidates: DataFrame, lookback_days: int = 50, limit: int = 300
) -> DataFrame:
    """Return the top candidates by mean traded value over the last `lookback_days` calendar days."""
    cutoff_date = bars.agg(date_sub(F.max("time"), lookback_days)).scalar()
    recent_bars = filter_priced_bars(bars, "volume").filter(
        (col("volume") >= 0) & (col("time") > cutoff_date)
    )
    # Use decimal arithmetic so that equal means tie regardless of summation order. A mean that
    # overflows the decimal type falls back to its double value and ranks ahead of the rest.
    decimal_mean = try_avg(
        try_multiply(col("close").try_cast("decimal(38,6)"), "volume")
    )
    liquidity = (
        filter_by_symbols(recent_bars, candidates)
        .groupBy("symbol")
        .agg(
            count("*").alias("sessions"),
            decimal_mean.alias("exact"),
            expr("avg(close * volume) AS mean"),
        )
        .withColumn("mean_value", expr("coalesce(double(exact), mean)"))
    )
    ranked = top_n(
        liquidity, [desc_nulls_first("exact"), desc("mean_value"), "symbol"], limit
    )
    return ranked.select("symbol", "rank", "sessions", "mean_value")
