"""Rolling-window metrics over each symbol's history, built as Spark window expressions.

Spark recomputes a sliding frame for every row, so a 252-bar mean costs 252 steps. This module
instead uses `lag` to combine blocks of 1, 4, 16, ... rows, which takes about a dozen steps.
Unlike a difference of cumulative sums, a block carries no rounding error from rows that have
left the window.

Each symbol has one bar per date, so window partition size is bounded by the number of dates
regardless of the number of symbols, and Spark's window operator spills to disk if needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.numeric import exact_difference, split_fixed_point
from tickloom.relational.portions import spread

BLOCK_GROWTH = 4


def double(value: float) -> str:
    """Format a SQL double literal. Spark would parse a bare `0.5` as a decimal."""
    return f"{float(value)!r}D"


def _split_window(length: int) -> Iterator[tuple[int, int]]:
    """Split a window into smaller (lag offset, size) blocks, newest and smallest first."""
    offset, size = 0, 1
    while offset < length:
        next_size = size * BLOCK_GROWTH
        if (length - offset) % next_size == 0 and next_size < length:
            size = next_size
        else:
            yield offset, size
            offset += size


class Rolling:
    """Builder that collects and deduplicates window expressions, then adds them to a DataFrame.

    Methods take and return Spark SQL expressions, so metrics can be nested:

        w = Rolling()
        fast = w.mean("close", 5)
        w.select(bars, {"fast": fast, "smoother": w.mean(fast, 3)})

    All expressions share one shuffle and one sort, and those at the same nesting depth share
    one window pass. A window ends at the current row and returns null until it is full.
    """

    def __init__(self, keys: Sequence[str] = ("symbol",), order: str = "time") -> None:
        self._keys = tuple(keys)
        self._order = order
        self._restarts = False
        # Maps (window passes needed, projections after the last pass) to {SQL: column alias}.
        self._steps: dict[tuple[int, int], dict[str, str]] = {}

    def select(
        self,
        df: DataFrame,
        columns: Mapping[str, str],
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Select the `keep` columns of `df` (all by default), followed by the given expressions."""
        passthrough_cols = [
            name
            for name in (df.columns if keep is None else keep)
            if name not in columns
        ]
        output_exprs = [
            f"{self.named(sql)} AS `{name}`" for name, sql in columns.items()
        ]
        if self._restarts:
            # Repartition up front, or Spark would shuffle again for each finer partitioning.
            df = self.by_history(df)
        for _, step in sorted(self._steps.items()):
            df = df.selectExpr("*", *(f"{sql} AS {name}" for sql, name in step.items()))
        return df.selectExpr(*(f"`{name}`" for name in passthrough_cols), *output_exprs)

    def by_history(self, df: DataFrame) -> DataFrame:
        """Repartition by the window keys, matching the output partitioning of `select`."""
        # Each set of restart keys needs its own sort, and a task holds all those sorts at once.
        return (
            spread(df, *self._keys) if self._restarts else df.repartition(*self._keys)
        )

    def row_number(self) -> str:
        """Return the 1-based row number within the window partition."""
        return self._over("row_number()", f"ORDER BY {self._order}")

    def lag(self, value: str, offset: int = 1) -> str:
        """Return the value `offset` rows earlier. A negative offset looks ahead."""
        if offset == 0:
            return self.named(value)
        return self._over(f"lag({value}, {offset})", f"ORDER BY {self._order}")

    def change(self, value: str, offset: int = 1) -> str:
        """Return the difference from the value `offset` rows earlier."""
        return f"(({value}) - {self.lag(value, offset)})"

    def growth(self, value: str, offset: int = 1) -> str:
        """Return the fractional change from `offset` rows earlier, or null if the base is zero."""
        return f"(try_divide({value}, {self.lag(value, offset)}) - 1)"

    def running(self, aggregate: str, restart_keys: Sequence[str] = ()) -> str:
        """Return a cumulative aggregate, additionally partitioned by `restart_keys`."""
        frame = (
            f"ORDER BY {self._order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        )
        self._restarts |= bool(restart_keys)
        return self._over(aggregate, frame, restart_keys)

    def overall(self, aggregate: str) -> str:
        """Return an aggregate over the entire window partition, including later rows."""
        frame = f"ORDER BY {self._order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return self._over(aggregate, frame)

    def total(self, value: str, length: int) -> str:
        """Return the sum of the last `length` values, or null if any is null."""
        return self._fold(value, length, " + ".join)

    def whole_total(self, value: str, length: int, present: str | None = None) -> str:
        """Return `total` for integers, using exact cumulative sums and two lags at any length.

        Values that are null on the same rows can share one lag by passing the same `present`.
        """

        def aggregate_over_window(aggregate: str) -> str:
            cumulative = self.running(aggregate)
            return f"({cumulative} - coalesce({self.lag(cumulative, length)}, 0))"

        count = aggregate_over_window(f"count({present or value})")
        return f"IF({count} = {length}, {aggregate_over_window(f'sum({value})')}, NULL)"

    def exact_total(self, price: str, length: int) -> Sequence[str]:
        """Sum the `split_fixed_point` parts of the last `length` prices; null if any is null."""
        parts = split_fixed_point(price)
        if length == 1:
            return parts
        return [
            self.named(self.whole_total(part, length, present=price)) for part in parts
        ]

    def exact_lead(self, price: str, short: int, long: int) -> str:
        """Return a value with the exact sign of the `short` moving average minus the `long` one."""
        short_sum = self.exact_total(price, short)
        long_sum = self.exact_total(price, long)
        return exact_difference(short_sum, long, long_sum, short)

    def mean(self, value: str, length: int) -> str:
        """Return the mean of the last `length` values, or null if any is null."""
        return f"({self.total(value, length)} / {length})"

    def highest(self, value: str, length: int) -> str:
        """Return the maximum of the last `length` values, ignoring nulls."""
        return self._extreme("greatest", value, length)

    def lowest(self, value: str, length: int) -> str:
        """Return the minimum of the last `length` values, ignoring nulls."""
        return self._extreme("least", value, length)

    def variance(self, value: str, length: int, ddof: int = 1) -> str:
        """Return the variance of the last `length` values; exactly 0 if they are all equal."""
        _, sum_squares = self._moments(value, length)
        return f"try_divide({sum_squares}, {length - ddof})"

    def deviation(self, value: str, length: int, ddof: int = 1) -> str:
        """Return the rolling standard deviation: sample by default, population with `ddof=0`."""
        return f"sqrt({self.variance(value, length, ddof)})"

    def recent(self, value: str, length: int) -> list[str]:
        """Return one expression for each of the last `length` values, newest first."""
        return [self.lag(value, offset) for offset in range(length)]

    def weighted_total(self, value: str, weights: Sequence[float]) -> str:
        """Return the rolling weighted sum, with `weights` ordered from oldest to newest."""
        terms = zip(reversed(weights), self.recent(value, len(weights)))
        return self.named(
            " + ".join(f"{double(weight)} * {term}" for weight, term in terms)
        )

    def weighted_mean(self, value: str, weights: Sequence[float]) -> str:
        """Return `weighted_total` divided by the sum of the weights."""
        return f"({self.weighted_total(value, weights)} / {double(sum(weights))})"

    def mean_distance(self, value: str, length: int) -> str:
        """Return the mean absolute deviation of the last `length` values."""
        terms = self.recent(value, length)
        window_mean = self.named(f"({' + '.join(terms)}) / {length}")
        deviations = (f"abs({term} - {window_mean})" for term in terms)
        return self.named(f"({' + '.join(deviations)}) / {length}")

    def named(self, sql: str) -> str:
        """Alias an expression, computing it once and early so later passes can prune its inputs."""
        return sql if sql.isidentifier() else self._add(sql, is_window=False)

    def _add(self, sql: str, is_window: bool) -> str:
        dependencies = [
            (int(a), int(b)) for a, b in re.findall(r"\b_step(\d+)_(\d+)_", sql)
        ]
        passes, projections = max(dependencies, default=(0, 0))
        passes, projections = (
            (passes + 1, 0) if is_window else (max(passes, 1), projections + 1)
        )
        step = self._steps.setdefault((passes, projections), {})
        return step.setdefault(sql, f"_step{passes}_{projections}_{len(step)}")

    def _over(self, function: str, frame: str, extra_keys: Sequence[str] = ()) -> str:
        keys = ", ".join((*self._keys, *extra_keys))
        return self._add(
            f"{function} OVER (PARTITION BY {keys} {frame})", is_window=True
        )

    def _fold(
        self, value: str, length: int, combine: Callable[[list[str]], str]
    ) -> str:
        if length < 1:
            raise ValueError(f"a window needs at least one row, not {length}")
        if length == 1:
            return value if value.isidentifier() else f"({value})"
        parts = [
            self.lag(self._fold(value, size, combine), offset)
            for offset, size in _split_window(length)
        ]
        return self.named(combine(parts))

    def _extreme(self, function: str, value: str, length: int) -> str:
        extreme = self._fold(
            value, length, lambda parts: f"{function}({', '.join(parts)})"
        )
        return f"IF({self.row_number()} >= {length}, {extreme}, NULL)"

    def _moments(self, value: str, length: int) -> tuple[str, str]:
        """Return the window's mean and sum of squared deviations by merging those of its blocks.

        Deviations are taken from the newest block's mean to avoid catastrophic cancellation.
        """
        if length < 1:
            raise ValueError(f"a window needs at least one row, not {length}")
        if length == 1:
            return value, f"(0D * ({value}))"
        means, squares = [], []
        for offset, size in _split_window(length):
            block_mean, block_squares = self._moments(value, size)
            means.append((size, self.lag(block_mean, offset)))
            if size > 1:
                squares.append(self.lag(block_squares, offset))
        (_, ref_mean), *older_blocks = means
        delta_sum = " + ".join(
            f"{size}D * ({mean} - {ref_mean})" for size, mean in older_blocks
        )
        squares += [
            f"{size}D * ({mean} - {ref_mean}) * ({mean} - {ref_mean})"
            for size, mean in older_blocks
        ]
        return (
            self.named(f"{ref_mean} + ({delta_sum}) / {length}"),
            self.named(
                f"{' + '.join(squares)} - ({delta_sum}) * ({delta_sum}) / {length}"
            ),
        )
