"""Data quality checks and cleaning for stored bars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tickloom.conventions import BAR_FIELDS, BAR_KEY
from tickloom.functions.numeric import exceeds, is_true
from tickloom.functions.rolling import Rolling, double
from tickloom.operators.bars import is_complete
from tickloom.relational.combine import anti_join


@dataclass(frozen=True)
class SchemaDiff:
    """Differences between a table's actual and expected schemas."""

    missing: list[str]
    mistyped: list[str]
    extra: list[str]

    @property
    def breaking(self) -> bool:
        """Whether missing or mistyped columns would corrupt a store. Extra columns are harmless."""
        return bool(self.missing or self.mistyped)


def compare_schema(df: DataFrame, schema: str) -> SchemaDiff:
    """Compare column names and types with the expected schema, without reading any data."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual = dict(df.dtypes)
    return SchemaDiff(
        missing=[name for name in expected if name not in actual],
        mistyped=[
            name for name, dtype in expected.items() if actual.get(name, dtype) != dtype
        ],
        extra=[name for name in actual if name not in expected],
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ValueError listing all required columns missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null for a valid row."""
    reasons = [when(condition, reason) for reason, condition in checks.items()]
    return coalesce(*reasons, lit(None).cast("string"))


def conform_to_schema(df: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows cast to `schema`, and the rejected rows unchanged except for a `reason`."""
    expected = StructType.fromDDL(schema)
    require_columns(df, expected.names)
    casts = {field.name: col(field.name).try_cast(field.dataType) for field in expected}
    checks = {
        f"mistyped {name}": isnotnull(name) & v.isNull() for name, v in casts.items()
    }
    checked = df.withColumn("reason", first_failed_check(checks))
    accepted = (
        checked.filter("reason IS NULL").withColumns(casts).select(expected.names)
    )
    return accepted, checked.filter("reason IS NOT NULL")


def null_values() -> Column:
    """Return an aggregate expression that counts nulls across the OHLCV columns."""
    return expr(" + ".join(f"count_if({name} IS NULL)" for name in BAR_FIELDS))


def validate_bars(bars: DataFrame) -> DataFrame:
    """Count check failures per symbol. Zero volume is flagged but does not fail validation."""
    require_columns(bars, (*BAR_KEY, *BAR_FIELDS))
    checks = {
        "high_below_low": "high < low",
        "invalid_ohlc": "(open <= high AND low <= close) IS NOT TRUE",
        "negative_volume": "volume < 0",
        "zero_volume": "volume = 0",
    }
    counts = bars.groupBy("symbol").agg(
        count("*").alias("row_count"),
        null_values().alias("null_values"),
        *(
            expr(f"count_if({condition})").alias(name)
            for name, condition in checks.items()
        ),
    )
    return counts.selectExpr(
        "*",
        "null_values + high_below_low + invalid_ohlc + negative_volume = 0 AS passed",
        "negative_volume + zero_volume = 0 AS volume_ok",
    )


def drop_invalid_symbols(df: DataFrame, rule: Column) -> DataFrame:
    """Keep only the symbols whose rows all satisfy `rule`."""
    return anti_join(df, df.filter(~is_true(rule)), "symbol")


def with_gaps(bars: DataFrame) -> DataFrame:
    """Add `gap_days`, the calendar days since the symbol's previous bar."""
    w = Rolling()
    return w.select(bars, {"gap_days": f"datediff(time, {w.lag('time')})"})


def audit_store(
    bars: DataFrame,
    long_gap_days: int = 5,
    stale_days: int = 5,
    as_of: date | None = None,
) -> DataFrame:
    """Report each symbol's coverage, gaps and staleness, by default as of the latest stored date.

    Market sessions are numbered, one row per date, so missing sessions can be counted by
    subtraction instead of a cross join of symbols and dates.
    """
    # Negate gap_days so that min() picks the largest gap, breaking ties by earliest date.
    max_gap = expr("min(IF(gap_days IS NULL, NULL, struct(-gap_days, time)))")
    coverage = (
        with_gaps(bars.select(*BAR_KEY))
        .groupBy("symbol")
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("gap_days").alias("max_gap_days"),
            max_gap["time"].alias("max_gap_end"),
            count_if(col("gap_days") > long_gap_days).alias("long_gaps"),
        )
    )
    global_window = Window.partitionBy()
    as_of_col = F.max("time").over(global_window) if as_of is None else lit(as_of)
    sessions = bars.select("time").distinct()
    sessions = sessions.withColumn(
        "session", row_number().over(global_window.orderBy("time"))
    )
    first_sessions = sessions.toDF("first_time", "first_session")
    last_sessions = sessions.withColumn("days_behind", datediff(as_of_col, "time"))
    last_sessions = last_sessions.toDF("last_time", "last_session", "days_behind")
    return (
        coverage.join(broadcast(first_sessions), "first_time")
        .join(broadcast(last_sessions), "last_time")
        .selectExpr(
            *coverage.columns,
            "last_session - first_session + 1 - row_count AS missing_sessions",
            "days_behind",
            f"days_behind > {stale_days} AS stale",
        )
    )


def fill_missing(
    bars: DataFrame, method: str, columns: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """Handle nulls by dropping rows ("drop"), forward-filling ("forward") or imputing ("mean")."""
    if method == "drop":
        return bars.filter(is_complete(columns))
    w = Rolling()
    if method == "forward":
        fill_exprs = {name: w.running(f"last({name}, true)") for name in columns}
    elif method == "mean":
        fill_exprs = {
            name: f"coalesce({name}, {w.overall(f'avg({name})')})" for name in columns
        }
    else:
        raise ValueError(f"unknown method {method!r}; use drop, forward or mean")
    return w.select(bars, fill_exprs).select(bars.columns)


def flag_outliers(
    bars: DataFrame,
    column: str = "close",
    iqr_multiplier: float = 1.5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Add per-symbol IQR fences and z-scores for `column`, with an outlier flag for each method."""
    w = Rolling()
    quartiles = w.overall(f"percentile({column}, array(0.25D, 0.75D))")
    margin = f"{double(iqr_multiplier)} * ({quartiles}[1] - {quartiles}[0])"
    mean = w.overall(f"avg({column})")
    stddev = w.overall(f"stddev_samp({column})")
    scored = w.select(
        bars,
        {
            "lower_fence": f"{quartiles}[0] - {margin}",
            "upper_fence": f"{quartiles}[1] + {margin}",
            "z_score": f"try_divide({column} - {mean}, {stddev})",
        },
    )
    return scored.withColumns(
        {
            "iqr_outlier": exceeds("lower_fence", column)
            | exceeds(column, "upper_fence"),
            "z_outlier": exceeds(F.abs("z_score"), z_threshold),
        }
    )


def profile(
    df: DataFrame, columns: Sequence[str] = BAR_FIELDS, by: str = "symbol"
) -> DataFrame:
    """Compute each column's count, mean, min, max and null rate in a single aggregation."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
            expr(f"(count(*) - count({name})) / count(*)").alias("null_share"),
        )
        for name in columns
    ]
    aggregated = df.groupBy(by).agg(array(*summaries).alias("summaries"))
    return aggregated.select(by, inline("summaries"))
