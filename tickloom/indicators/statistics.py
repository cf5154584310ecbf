"""Typical prices, dispersion and direction flags."""

from __future__ import annotations

from tickloom.functions.rolling import Rolling
from tickloom.indicators.core import windowed

HL2 = "((high + low) / 2)"
HLC3 = "((high + low + close) / 3)"
OHLC4 = "((open + high + low + close) / 4)"


def midpoint(w: Rolling, length: int) -> str:
    """Return SQL for the midpoint of the highest high and lowest low over `length` bars."""
    return f"(({w.highest('high', length)} + {w.lowest('low', length)}) / 2)"


@windowed
def hl2(w: Rolling):
    """Median price: the mean of high and low."""
    return {"hl2": HL2}


@windowed
def hlc3(w: Rolling):
    """Typical price: the mean of high, low and close."""
    return {"hlc3": HLC3}


@windowed
def ohlc4(w: Rolling):
    """Average price: the mean of open, high, low and close."""
    return {"ohlc4": OHLC4}


@windowed
def midprice(w: Rolling, length: int = 14):
    """Midpoint of the highest high and lowest low over `length` bars."""
    return {"midprice": midpoint(w, length)}


@windowed
def mad(w: Rolling, length: int = 30):
    """Rolling mean absolute deviation of the close."""
    return {"mad": w.mean_distance("close", length)}


@windowed
def variance(w: Rolling, length: int = 30, ddof: int = 1):
    """Rolling sample variance of the close, or population variance if `ddof` is 0."""
    return {"variance": w.variance("close", length, ddof)}


@windowed
def increasing(w: Rolling, length: int = 1):
    """1 if the close is higher than it was `length` bars earlier, otherwise 0."""
    return {"increasing": f"IF(close > {w.lag('close', length)}, 1, 0)"}


@windowed
def decreasing(w: Rolling, length: int = 1):
    """1 if the close is lower than it was `length` bars earlier, otherwise 0."""
    return {"decreasing": f"IF(close < {w.lag('close', length)}, 1, 0)"}
