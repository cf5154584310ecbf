"""Technical indicators computed for all symbols at once.

    from tickloom.indicators import momentum, trend, with_indicators

    with_indicators(bars, trend.sma(20).pick(sma20="sma"), momentum.rsi(), momentum.macd())

Any combination costs one shuffle and one sort. Fixed-window indicators are Spark window
expressions. Recursive indicators depend on their own previous value, which window functions
cannot express, so they share one vectorized pass over Arrow batches.
"""

from tickloom.indicators.core import (
    Indicator,
    latest_indicators,
    recursive,
    windowed,
    with_indicators,
)

__all__ = ["Indicator", "latest_indicators", "recursive", "windowed", "with_indicators"]
