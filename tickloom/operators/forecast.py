"""Next-quarter revenue forecast using a ridge regression pooled across all companies.

A single company has too few quarters to fit its own model. Log revenue growth is therefore
regressed, across the market, on features from each company's history: its average seasonal growth
into that quarter (`step`) and a mean-reversion term, the gap to its recent average (`pull`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tickloom.functions.rolling import double
from tickloom.operators.fundamentals import quarterly_items
from tickloom.session import materialize

# `doubt` is the uncertainty of the seasonal estimate, 1 / (1 + prior years observed). Its
# interaction terms let the model give `step` more weight as history grows.
FEATURE_EXPRS = (
    "1D",
    "step",
    "step * doubt",
    "pull",
    "pull * doubt",
    "pull * doubt * doubt",
)

# A small L2 penalty keeps the fit solvable on little data. With no data, it predicts zero growth.
L2_REGULARIZATION = 1e-3

# Log growth beyond this magnitude is an outlier, such as a merger, and is clipped in model inputs.
MAX_GROWTH = 1.5


def _clip_growth_sql(expr: str) -> str:
    return f"signum({expr}) * least(abs({expr}), {double(MAX_GROWTH)})"


def _build_training_examples(quarters: DataFrame) -> DataFrame:
    """Build point-in-time features and the next-quarter `growth` label per company and quarter."""
    range_window = "PARTITION BY symbol ORDER BY quarter_index RANGE BETWEEN"
    seasonal_window = """PARTITION BY symbol, quarter_index % 4 ORDER BY quarter_index
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return (
        quarters.withColumn("level", F.expr("IF(revenue > 0, ln(revenue), NULL)"))
        .selectExpr(
            "*",
            f"max(revenue) OVER ({range_window} 1 FOLLOWING AND 1 FOLLOWING) AS next_revenue",
            f"avg(level) OVER ({range_window} 3 PRECEDING AND CURRENT ROW) AS recent",
        )
        .selectExpr(
            "*",
            f"IF(next_revenue > 0, {_clip_growth_sql('ln(next_revenue) - level')}, NULL) AS growth",
            f"{_clip_growth_sql('recent - level')} AS pull",
        )
        .selectExpr(
            "symbol",
            "period",
            "quarter_index",
            "revenue",
            "next_revenue",
            "growth",
            "pull",
            f"coalesce(avg(growth) OVER ({seasonal_window}), 0) AS step",
            f"1 / (1 + count(growth) OVER ({seasonal_window})) AS doubt",
        )
    )


def _fit_ridge_regression(examples: DataFrame) -> np.ndarray:
    """Solve the normal equations for the weights, aggregating their sums in one Spark pass."""
    sums = [
        f"coalesce(sum(({a}) * ({b})), 0)"
        for a in FEATURE_EXPRS
        for b in (*FEATURE_EXPRS, "growth")
    ]
    moments = np.reshape(examples.selectExpr(*sums).first(), (len(FEATURE_EXPRS), -1))
    weights = np.linalg.solve(
        moments[:, :-1] + L2_REGULARIZATION * np.eye(len(FEATURE_EXPRS)), moments[:, -1]
    )
    # Floating-point sums vary with task order, so round to keep the forecast deterministic.
    return weights.round(6)


def revenue_forecast(lines: DataFrame) -> DataFrame:
    """Predict the latest quarter's revenue from earlier quarters only, alongside the actual."""
    examples = materialize(
        _build_training_examples(quarterly_items(lines, ["revenue"]))
    )
    period, target_index = examples.agg(F.max("period"), F.max("quarter_index")).first()
    quarters_ahead = lit(target_index).cast("int") - col("quarter_index")
    weights = _fit_ridge_regression(
        examples.filter((quarters_ahead > 1) & isnotnull("growth"))
    )
    growth_sql = " + ".join(
        f"{double(weight)} * {term}" for weight, term in zip(weights, FEATURE_EXPRS)
    )
    return examples.filter((quarters_ahead == 1) & (col("revenue") > 0)).select(
        "symbol",
        lit(period).cast("string").alias("period"),
        col("revenue").alias("previous_revenue"),
        col("next_revenue").alias("actual_revenue"),
        F.expr(f"revenue * exp({growth_sql})").alias("predicted_revenue"),
    )
