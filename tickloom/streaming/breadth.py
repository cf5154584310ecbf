"""Intraday market breadth computed from streaming ticks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit

from tickloom.conventions import BAR_KEY, BREADTH_LENGTHS
from tickloom.functions.clock import HOUR, trading_date
from tickloom.functions.numeric import exact_difference, split_fixed_point
from tickloom.functions.rolling import Rolling
from tickloom.operators.breadth import unpivot_by_ma_length
from tickloom.operators.ticks import (
    SESSION_KEY,
    SPAN_KEY,
    TRADE_ORDER,
    span_close_candidates,
)
from tickloom.relational.combine import filter_by_symbols
from tickloom.sources.datasets import PartitionSpec, OverwritableDataset
from tickloom.streaming.live import IncrementalTable, get_partition_dates


def _partial_sum_columns(length: int) -> tuple[str, str]:
    return f"coarse_sum{length}", f"fine_sum{length}"


class LiveBreadth(IncrementalTable):
    """Hourly share of `universe` above its moving averages, using the latest price as the close.

    The prior closes in each average do not change during a day. Their sums are computed from
    `bars` when the day's first tick arrives, so later batches do not rescan the price history.
    """

    CLOSES_SCHEMA = """
        symbol string, trading_date date, span_start timestamp, time timestamp, id bigint,
        close double"""
    SCHEMA = """
        hour_start timestamp, ma_length int, total_stocks bigint, valid bigint, above bigint,
        pct_above double, trading_date date"""

    def __init__(
        self,
        bars: DataFrame,
        universe: DataFrame,
        folder: str,
        lengths: Sequence[int] = BREADTH_LENGTHS,
    ) -> None:
        spark = bars.sparkSession
        super().__init__(folder)
        self.bars = bars
        self.universe = universe
        self.lengths = lengths
        partial_sums_ddl = ", ".join(
            f"{name} bigint" for n in lengths for name in _partial_sum_columns(n)
        )
        sums_schema = f"symbol string, trading_date date, {partial_sums_ddl}"
        self.closes = OverwritableDataset(
            spark, f"{folder}/closes", self.CLOSES_SCHEMA, ["trading_date"]
        )
        self.sums = OverwritableDataset(
            spark, f"{folder}/earlier_closes", sums_schema, ["trading_date"]
        )
        self.breadth = OverwritableDataset(
            spark, f"{folder}/breadth", self.SCHEMA, ["trading_date"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return span_close_candidates(df, HOUR).withColumn(
            "trading_date", trading_date("time")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        latest_first = [desc(name) for name in TRADE_ORDER]
        partitions = self.closes.merge(
            filter_by_symbols(batch, self.universe), SPAN_KEY, latest_first
        )
        existing_partitions = self.sums.partitions()
        if new_partitions := [
            partition
            for partition in partitions
            if partition not in existing_partitions
        ]:
            self.sums.replace_partitions(self._earlier_closes(new_partitions))
        prices = self.closes.read(partitions).join(
            self.sums.read(partitions), list(SESSION_KEY), "left"
        )
        self.breadth.replace(self._hourly(prices), partitions)

    def read(self) -> DataFrame:
        return self.breadth.read().drop("trading_date")

    def _earlier_closes(self, partitions: Sequence[PartitionSpec]) -> DataFrame:
        """Sum the previous N-1 closes per symbol and day, for each moving average length N."""
        dates = get_partition_dates(partitions)
        window = Rolling()
        sums = {
            name: window.whole_total(part, n - 1)
            for n in self.lengths
            for name, part in zip(_partial_sum_columns(n), split_fixed_point("close"))
        }
        bars = filter_by_symbols(
            self.bars.filter(col("time") < max(dates)), self.universe
        )
        valid_until = coalesce("next_time", lit(date.max))
        return (
            window.select(bars, {**sums, "next_time": window.lag("time", -1)}, BAR_KEY)
            .filter(valid_until >= min(dates))
            .withColumn("trading_date", explode(lit(dates)))
            .filter(
                (col("time") < col("trading_date"))
                & (col("trading_date") <= valid_until)
            )
        )

    def _hourly(self, prices: DataFrame) -> DataFrame:
        """Compute breadth from each symbol's hourly prices.

        A symbol's status carries forward through hours with no trades. Each price therefore
        contributes only a delta to the counts, and the deltas are summed cumulatively over the day.
        """
        flag_exprs = {"total_stocks": "1"}
        for n in self.lengths:
            ma_diff = exact_difference(
                split_fixed_point("close"), n - 1, _partial_sum_columns(n), 1
            )
            flag_exprs[f"valid_ma{n}"] = f"IF({ma_diff} IS NULL, 0, 1)"
            flag_exprs[f"gt_ma{n}"] = f"IF({ma_diff} > 0, 1, 0)"
        window = Rolling(SESSION_KEY, "span_start")
        delta_exprs = {
            name: f"coalesce({window.change(sql)}, {sql})"
            for name, sql in flag_exprs.items()
        }
        hourly_deltas = (
            window.select(prices, delta_exprs)
            .groupBy("trading_date", col("span_start").alias("hour_start"))
            .agg(*(F.sum(name).alias(name) for name in flag_exprs))
        )
        window = Rolling(["trading_date"], "hour_start")
        counts = window.select(
            hourly_deltas, {name: window.running(f"sum({name})") for name in flag_exprs}
        )
        return unpivot_by_ma_length(
            counts, ["trading_date", "hour_start"], self.lengths
        )
