"""Streaming trade aggregations, which must count each trade exactly once."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from tickloom.functions.clock import DAY, MINUTE, span_start
from tickloom.operators.ticks import (
    SESSION_KEY,
    TRADE_COLUMNS,
    TRADE_ORDER,
    VALID_TICK_CONDITION,
    build_candles,
    merge_candles,
)
from tickloom.relational.portions import spread, estimate_row_count
from tickloom.session import changed_settings, materialize
from tickloom.sources.datasets import (
    PartitionedDataset,
    MergeOnReadTable,
    PartitionFilter,
    collect_partitions,
)
from tickloom.sources.folders import HadoopDirectory
from tickloom.streaming.live import (
    HOURLY_PARTITION_COLUMNS,
    HOURLY_SCHEMA,
    IncrementalTable,
    with_hourly_partitions,
)

TICK_LOG_SCHEMA = (
    "id bigint, symbol string, time timestamp, price double, volume bigint"
)
CANDLE_KEY = ("symbol", "cell_start")
CANDLE_SCHEMA = f"""
    symbol string, cell_start timestamp, open double, high double, low double, close double,
    trades bigint, volume bigint, traded_value double, max_volume bigint, last_time timestamp,
    {HOURLY_SCHEMA}"""

# Keep splits small: a task buffers its entire output for a wide shuffle, where ticks take up
# ten times their on-disk size.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def _create_trade_summary_table(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
) -> MergeOnReadTable:
    """Create a merge-on-read table that keeps the row with the highest trade count per key.

    Trades are never retracted, so the highest count identifies the latest version.
    """
    return MergeOnReadTable(spark, path, schema, keys, [desc("trades")], partition_cols)


@dataclass(frozen=True)
class CandleUpdate:
    """The candle changes produced by a batch of `ticks`."""

    ticks: DataFrame
    count: int
    # Distinct `cell_start` values and the hourly partitions that contain them.
    starts: DataFrame
    hours: PartitionFilter
    # Updated state of each affected candle, not yet materialized.
    cells: DataFrame


class CandleTable(IncrementalTable):
    """Base table for results derived from candles of a few minutes each, stored in `cells`.

    Ticks, including duplicates, are appended to a tick log (`tape`) on arrival. Each affected
    candle is then recomputed from the deduplicated trades in its hourly partition of the log,
    rather than incremented, so no trade is counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str, candle_seconds: int) -> None:
        super().__init__(folder)
        self.cell_seconds = candle_seconds
        log_schema = f"{TICK_LOG_SCHEMA}, cell_start timestamp, {HOURLY_SCHEMA}"
        self.tape = PartitionedDataset(
            spark, f"{folder}/tape", log_schema, HOURLY_PARTITION_COLUMNS
        )
        self.cells = _create_trade_summary_table(
            spark,
            f"{folder}/cells",
            CANDLE_SCHEMA,
            CANDLE_KEY,
            HOURLY_PARTITION_COLUMNS,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return self._in_cells(df.filter(VALID_TICK_CONDITION))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # There is only one row per time interval, so a single task can aggregate without a shuffle.
        starts_df = materialize(batch_df.groupBy("cell_start").count()).coalesce(1)
        hours = collect_partitions(
            with_hourly_partitions(starts_df, "cell_start"), HOURLY_PARTITION_COLUMNS
        )
        batch_count = starts_df.agg(F.sum("count")).first()[0] or 0
        affected_keys_df = batch_df.select(*CANDLE_KEY).distinct()
        existing_df = self.tape.read(hours).join(
            affected_keys_df, list(CANDLE_KEY), "left_semi"
        )
        estimated_rows = batch_count + estimate_row_count(existing_df)
        # Each range partition spans few hours, which keeps tasks small and the file count low.
        partitioned_df = spread(
            batch_df.select(*TRADE_COLUMNS), *TRADE_ORDER, size=batch_count, ranged=True
        )
        self.tape.append(self._in_cells(partitioned_df))
        # Duplicate trades share a candle key, so one shuffle covers deduplication and aggregation.
        trades_df = spread(
            batch_df.unionByName(existing_df).drop(*HOURLY_PARTITION_COLUMNS),
            *CANDLE_KEY,
            size=estimated_rows,
        ).distinct()
        candles_df = with_hourly_partitions(
            build_candles(trades_df, CANDLE_KEY), "cell_start"
        )
        self.record(CandleUpdate(batch_df, batch_count, starts_df, hours, candles_df))

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        with changed_settings(stream_df.sparkSession, SMALL_SPLIT_SETTINGS):
            return super().catch_up(stream_df)

    @abstractmethod
    def record(self, change: CandleUpdate) -> None:
        """Write the changed candles and update the derived result."""

    def _in_cells(self, ticks_df: DataFrame) -> DataFrame:
        candle_start = span_start("time", self.cell_seconds).alias("cell_start")
        return with_hourly_partitions(
            ticks_df.select(*TRADE_COLUMNS, candle_start), "cell_start"
        )


class PriceBoard(CandleTable):
    """Latest price per symbol, with the session's open, high, low, average price and volume."""

    SCHEMA = """
        symbol string, trading_date date, last_time timestamp, open_price double,
        high_price double, low_price double, last_price double, average_price double,
        total_volume bigint, trades bigint"""

    def __init__(
        self, spark: SparkSession, folder: str, candle_seconds: int = 30 * MINUTE
    ) -> None:
        super().__init__(spark, folder, candle_seconds)
        self.board = _create_trade_summary_table(
            spark, f"{folder}/board", self.SCHEMA, SESSION_KEY, ["trading_date"]
        )

    def record(self, change: CandleUpdate) -> None:
        self.cells.record(change.cells, change.hours)
        self.derive(change.ticks)

    def derive(self, batch_df: DataFrame) -> None:
        """Update the board by merging the stored candles of each session the batch affects."""
        days = collect_partitions(batch_df, ["trading_date"])
        # A session has a bounded number of candles, so one shuffle can both select their latest
        # versions and merge them.
        candles_df = self.cells.read_groups(batch_df.select(*SESSION_KEY), days)
        board_df = merge_candles(candles_df, SESSION_KEY).selectExpr(
            *SESSION_KEY,
            "last_time",
            "open AS open_price",
            "high AS high_price",
            "low AS low_price",
            "close AS last_price",
            "traded_value / volume AS average_price",
            "volume AS total_volume",
            "trades",
        )
        self.board.record(board_df, days)

    def read(self) -> DataFrame:
        return self.board.read()


class VolumeSpikes(CandleTable):
    """Sliding windows whose largest trade volume exceeds `factor` times their mean trade volume.

    A new window is written only if it is a spike. Updates to an existing window are always
    written, since they may retract a spike. If the table is opened with a lower factor than it was
    written with, spikes are recomputed from the candles on read.
    """

    KEY = ("symbol", "window_start")
    SCHEMA = f"""
        symbol string, window_start timestamp, trades bigint, total_volume bigint,
        max_volume bigint, {HOURLY_SCHEMA}"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 30 * MINUTE,
        slide_seconds: int = 10 * MINUTE,
        factor: float = 5,
    ) -> None:
        if (
            window_seconds % slide_seconds
            or DAY % slide_seconds
            or window_seconds > DAY
        ):
            raise ValueError(
                "the slide must divide both a day and a window of at most a day"
            )
        super().__init__(spark, folder, slide_seconds)
        self.window_seconds = window_seconds
        self.factor = factor
        self.windows = _create_trade_summary_table(
            spark, f"{folder}/windows", self.SCHEMA, self.KEY, HOURLY_PARTITION_COLUMNS
        )
        self.factors = HadoopDirectory(spark, f"{folder}/factors")

    def record(self, change: CandleUpdate) -> None:
        candles_df = materialize(change.cells)
        self.derive(candles_df, change)
        self.cells.record(candles_df, change.hours)

    def derive(self, candles_df: DataFrame, change: CandleUpdate) -> None:
        """Recompute the windows that overlap the changed candles, before those are written."""
        overlap_seconds = self.window_seconds - self.cell_seconds
        neighbor_starts_df = change.starts.select(
            self._slid(-overlap_seconds, overlap_seconds).alias("cell_start")
        )
        hours = collect_partitions(
            with_hourly_partitions(neighbor_starts_df, "cell_start"),
            HOURLY_PARTITION_COLUMNS,
        )
        existing_df = self.cells.store.read(hours).withColumn("known", lit(True))
        changed_df = candles_df.withColumn("changed", lit(True))
        versions_df = existing_df.unionByName(changed_df, allowMissingColumns=True)
        totals_df = self._totals(
            versions_df,
            ["known", "changed"],
            change.count + estimate_row_count(existing_df),
        )
        updates_df = totals_df.filter("changed").filter(self._is_spike() | col("known"))
        if not self.factors.has(str(self.factor)):
            self.factors.create(str(self.factor))
        self.windows.record(with_hourly_partitions(updates_df, "window_start"), hours)

    def read(self) -> DataFrame:
        if all(
            float(stored_factor) <= self.factor
            for stored_factor in self.factors.find("*")
        ):
            windows_df = self.windows.read().drop(*HOURLY_PARTITION_COLUMNS)
        else:
            windows_df = self._totals(self.cells.store.read())
        spike_ratio = expr("max_volume * 1D * trades / total_volume")
        return windows_df.filter(self._is_spike()).withColumn(
            "spike_ratio", spike_ratio
        )

    def _is_spike(self) -> Column:
        return expr(f"max_volume * 1BD * trades > total_volume * {self.factor}BD")

    def _slid(self, min_offset: int, max_offset: int) -> Column:
        """Explode the candle starts `min_offset` to `max_offset` seconds after `cell_start`."""
        start = unix_seconds("cell_start")
        offsets = range(min_offset, max_offset + 1, self.cell_seconds)
        return explode(
            array(*(timestamp_seconds(start + offset) for offset in offsets))
        )

    def _totals(
        self,
        versions_df: DataFrame,
        flag_cols: Sequence[str] = (),
        estimated_rows: int | None = None,
    ) -> DataFrame:
        """Aggregate candle versions into sliding windows.

        Each of `flag_cols` is true for a window if it is true for any candle version in it.
        """
        # A symbol has at most one candle per interval, so one shuffle by symbol serves both
        # aggregations. Candle metrics never decrease, so the maximum across versions is the latest.
        agg_cols = ("trades", "volume", "max_volume", *flag_cols)
        return (
            spread(
                versions_df.select(*CANDLE_KEY, *agg_cols),
                "symbol",
                size=estimated_rows,
            )
            .groupBy(*CANDLE_KEY)
            .agg(*(F.max(name).alias(name) for name in agg_cols))
            .withColumn(
                "window_start", self._slid(self.cell_seconds - self.window_seconds, 0)
            )
            .groupBy(*self.KEY)
            .agg(
                F.sum("trades").alias("trades"),
                F.sum("volume").alias("total_volume"),
                *(F.max(name).alias(name) for name in ("max_volume", *flag_cols)),
            )
        )
