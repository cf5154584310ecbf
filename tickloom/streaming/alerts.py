"""Streaming RSI and MACD alerts on each symbol's one-minute closes.

An exponential moving average is fully described by an observation count and its current level,
so this state is stored with every minute. For each affected symbol, a batch resumes from the last
minute before the change and appends the recomputed minutes: usually one, or more after a late
tick. Alerts invalidated by a late tick are retracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, every, isnotnull, lag, lit, when

from tickloom.conventions import TIE_TOLERANCE
from tickloom.functions.clock import MINUTE
from tickloom.indicators.histories import Histories, ratio
from tickloom.operators.signals import OVERBOUGHT, OVERSOLD
from tickloom.operators.ticks import SPAN_KEY, TRADE_ORDER, span_close_candidates
from tickloom.relational.combine import broadcast_if_small
from tickloom.relational.keys import latest_per_key
from tickloom.session import materialize
from tickloom.sources.datasets import (
    MergeOnReadTable,
    PartitionSpec,
    collect_partitions,
)
from tickloom.streaming.live import (
    HOURLY_PARTITION_COLUMNS,
    HOURLY_SCHEMA,
    IncrementalTable,
    with_hourly_partitions,
)

# Matches minutes with a current or retracted alert. Rows stored without the flag are included
# because they may have had one.
EVER_RAISED_FILTER = "ever_raised OR ever_raised IS NULL"

# Alerts are rare, so small Parquet pages let reads skip most minutes without one.
PAGE_ROWS = 2000


class ReplayBatch:
    """A batch of minute closes where each symbol's first row may be saved state to resume from."""

    def __init__(self, table: pa.Table) -> None:
        self.minutes = history = Histories(table)
        self.saved = ~np.isnan(history["seen"])
        self.seen = (
            history.spread(np.nan_to_num(history["seen"][history.starts], nan=1))
            + history.position
        )
        self.state = {"seen": self.seen}

    def average(
        self, name: str, values: np.ndarray, length: int, alpha: float, skipped: int = 0
    ) -> np.ndarray:
        """Return the exponential moving average of `values` and store its level in `state[name]`.

        `skipped` is the number of closes that precede the first value.
        """
        counts = self.seen - skipped
        inputs = np.where(self.saved, self.minutes[name], values)
        self.state[name] = self.minutes.levels(inputs, counts, length, alpha)
        return np.where(counts >= length, self.state[name], np.nan)


@dataclass(frozen=True)
class RsiZoneRule:
    """Alert when the RSI enters its oversold or overbought zone."""

    LEVELS: ClassVar = ("gain", "loss")
    SHOWN: ClassVar = ("rsi",)

    length: int = 14
    oversold: float = OVERSOLD
    overbought: float = OVERBOUGHT

    def evaluate(self, replay: ReplayBatch) -> tuple[dict, dict]:
        """Return the indicator values and a boolean row mask for each alert type."""
        history = replay.minutes
        change = history["close"] - history.lag(history["close"])
        gain, loss = (
            replay.average(
                name, np.maximum(deltas, 0), self.length, 1 / self.length, skipped=1
            )
            for name, deltas in zip(self.LEVELS, (change, -change))
        )
        rsi = 100 * ratio(gain, gain + loss)
        zone_margins = {
            "OVERSOLD": self.oversold - rsi,
            "OVERBOUGHT": rsi - self.overbought,
        }
        return {"rsi": rsi}, {
            zone: (margin > TIE_TOLERANCE) & ~(history.lag(margin) > TIE_TOLERANCE)
            for zone, margin in zone_margins.items()
        }


@dataclass(frozen=True)
class MacdCrossoverRule:
    """Alert when the MACD crosses its signal line."""

    LEVELS: ClassVar = ("fast_level", "slow_level", "signal_level")
    SHOWN: ClassVar = ("macd", "macd_signal")

    fast: int = 12
    slow: int = 26
    signal: int = 9

    def evaluate(self, replay: ReplayBatch) -> tuple[dict, dict]:
        """Return the indicator values and a boolean row mask for each alert type."""

        def ema(
            name: str, values: np.ndarray, length: int, skipped: int = 0
        ) -> np.ndarray:
            return replay.average(name, values, length, 2 / (length + 1), skipped)

        history = replay.minutes
        macd_line = ema("fast_level", history["close"], self.fast) - ema(
            "slow_level", history["close"], self.slow
        )
        signal_line = ema(
            "signal_level", macd_line, self.signal, max(self.fast, self.slow) - 1
        )
        diffs = {"BUY": macd_line - signal_line, "SELL": signal_line - macd_line}
        crossovers = {
            alert: (diff > TIE_TOLERANCE) & (history.lag(diff) < -TIE_TOLERANCE)
            for alert, diff in diffs.items()
        }
        return {"macd": macd_line, "macd_signal": signal_line}, crossovers


def _replay_from_state(
    minutes: DataFrame, rule: RsiZoneRule | MacdCrossoverRule
) -> DataFrame:
    """Compute indicator state and alerts for the minutes after each symbol's saved state.

    Each Arrow batch resumes from the last row of the previous one, so a task never holds more
    than one batch of a symbol's rows in memory.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*carryover, batch]).combine_chunks()
            replay = ReplayBatch(table)
            indicators, alert_masks = rule.evaluate(replay)
            labels = np.select(list(alert_masks.values()), list(alert_masks), None)
            for name, values in {**replay.state, **indicators, "alert": labels}.items():
                column = pa.array(values, from_pandas=True).cast(table.field(name).type)
                table = table.set_column(
                    table.column_names.index(name), table.field(name), column
                )
            carryover = table[-1:].to_batches()
            yield from table.filter(~replay.saved).to_batches()

    previous_start = lag("span_start").over(
        Window.partitionBy("symbol").orderBy("span_start")
    )
    sorted_minutes = minutes.withColumn(
        "previous_start", previous_start
    ).sortWithinPartitions(*SPAN_KEY)
    return sorted_minutes.mapInArrow(evaluate_batches, minutes.schema)


def _hour_sort_key(hour: PartitionSpec) -> tuple[str, int]:
    return hour["trading_date"], int(hour["hour"])


class IndicatorAlerts(IncrementalTable):
    """An incrementally maintained table of the alerts raised by a rule.

    Each minute references its predecessor, and `ends` stores each symbol's latest minute. The
    minute to resume from is therefore a direct lookup, however long the symbol has been inactive.

    Files are sorted by `ever_raised`, so `read` can skip minutes that never raised an alert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: RsiZoneRule | MacdCrossoverRule
    ) -> None:
        super().__init__(folder)
        self.rule = rule
        key_ddl = "symbol string, span_start timestamp"
        numeric_ddl = ", ".join(
            f"{name} double" for name in ("close", *rule.SHOWN, *rule.LEVELS)
        )
        schema = f"""{key_ddl}, time timestamp, id bigint, {numeric_ddl}, seen bigint, alert string,
            ever_raised boolean, previous_start timestamp, batch_id bigint, {HOURLY_SCHEMA}"""
        latest_first = [desc("batch_id")]
        layout = {
            "partition_by": HOURLY_PARTITION_COLUMNS,
            "sort_by": ["ever_raised"],
            "page_rows": PAGE_ROWS,
        }
        self.minutes = MergeOnReadTable(
            spark, f"{folder}/minutes", schema, SPAN_KEY, latest_first, **layout
        )
        self.ends = MergeOnReadTable(
            spark, f"{folder}/ends", key_ddl, ["symbol"], [desc("span_start")]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_hourly_partitions(span_close_candidates(df, MINUTE), "span_start")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        # A tick with a null timestamp gives its symbol a null restart point, which fails the batch.
        restart = when(every(isnotnull("span_start")), F.min("span_start"))
        range_aggs = [restart.alias("restart"), F.max("span_start").alias("end")]
        symbol_ranges = broadcast_if_small(batch.groupBy("symbol").agg(*range_aggs))
        restart_partitions = collect_partitions(
            with_hourly_partitions(symbol_ranges, "restart"), HOURLY_PARTITION_COLUMNS
        )
        if not restart_partitions:
            return
        earliest_hour = min(map(_hour_sort_key, restart_partitions))
        day_partitions = self.minutes.store.partitions_from(earliest_hour[0])
        hour_partitions = (
            day | {"hour": str(hour)} for day in day_partitions for hour in range(24)
        )
        replay_partitions = [
            hour for hour in hour_partitions if _hour_sort_key(hour) >= earliest_hour
        ]
        stored_minutes = self.minutes.read(
            replay_partitions, only=symbol_ranges.select("symbol")
        ).join(symbol_ranges, "symbol")
        stale_minutes = materialize(stored_minutes.where("span_start >= restart"))

        closes = latest_per_key(
            batch.union(stale_minutes.select(batch.columns)), SPAN_KEY, TRADE_ORDER
        )
        previously_raised = stale_minutes.where(EVER_RAISED_FILTER).selectExpr(
            *SPAN_KEY, "true AS ever_raised"
        )
        closes = closes.join(previously_raised, list(SPAN_KEY), "left")
        saved_states = self._saved_states(symbol_ranges, stale_minutes)
        replayed = _replay_from_state(
            saved_states.unionByName(closes, allowMissingColumns=True), self.rule
        )
        metadata_columns = {
            "ever_raised": coalesce("ever_raised", isnotnull("alert")),
            "batch_id": lit(batch_id).cast("bigint"),
        }
        self.minutes.record(replayed.withColumns(metadata_columns), replay_partitions)
        self.ends.record(symbol_ranges.selectExpr("symbol", "end AS span_start"))

    def read(self) -> DataFrame:
        alerts = self.minutes.read(lasting=EVER_RAISED_FILTER).dropna(
            subset=["symbol", "alert"]
        )
        columns = (
            "symbol",
            "span_start AS minute_start",
            "alert",
            "close",
            *self.rule.SHOWN,
        )
        return alerts.selectExpr(*columns)

    def _saved_states(
        self, symbol_ranges: DataFrame, stale_minutes: DataFrame
    ) -> DataFrame:
        """Return each symbol's last stored minute before its `restart` timestamp."""
        latest_minutes = self.ends.read(only=symbol_ranges.select("symbol")).join(
            symbol_ranges, "symbol"
        )
        candidates = latest_minutes.select(*SPAN_KEY, "restart").union(
            stale_minutes.select("symbol", "previous_start", "restart")
        )
        state_keys = materialize(
            candidates.where("span_start < restart").select(*SPAN_KEY)
        )
        return self.minutes.read(
            collect_partitions(
                with_hourly_partitions(state_keys, "span_start"),
                HOURLY_PARTITION_COLUMNS,
            ),
            only=state_keys,
        )
