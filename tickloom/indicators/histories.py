"""Vectorized array operations for recursive indicators, run inside Spark tasks.

Spark shuffles and sorts the bars. Each task then processes many symbols at once in contiguous
arrays, so no Python code runs per row or per symbol. Long histories are split into chunks, with
state carried from one chunk to the next. NaN represents null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of rows a task holds in memory at once.
CHUNK_ROWS = 100_000


def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning null where the denominator is zero."""
    return np.divide(
        numerator,
        denominator,
        out=np.full(len(denominator), np.nan),
        where=denominator != 0,
    )


def _find_symbol_offsets(symbols: pa.Array | pa.ChunkedArray) -> np.ndarray:
    is_boundary = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1])


class Histories:
    """A chunk of rows for one or more symbols, grouped by symbol and sorted by time.

    Unless `whole` is set, the first row may overlap the last row of the previous chunk (`earlier`),
    and the last symbol may continue in the next chunk (`goes_on`). Each method call then resumes
    from the state saved by the matching call on the previous chunk, so formulas must make the same
    calls in the same order on every chunk.
    """

    def __init__(
        self,
        table: pa.Table,
        whole: bool = True,
        earlier: Histories | None = None,
        goes_on: bool = False,
    ) -> None:
        self.table = table
        self.whole = whole
        self.goes_on = goes_on
        self.repeated_rows = 1 if earlier else 0
        self.starts = _find_symbol_offsets(table["symbol"])
        self.lengths = np.diff(self.starts, append=len(table))
        self.ends = self.starts + self.lengths - 1
        self.position = np.arange(len(table)) - self.spread(self.starts)
        if earlier:
            self.position[: self.lengths[0]] += earlier.position[-1]
        self._inherited = iter(earlier._handed_on if earlier else [])
        self._handed_on: list = []

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy().astype(np.float64, copy=False)

    def blank(self) -> np.ndarray:
        """Return an all-null column."""
        return np.full(len(self), np.nan)

    def spread(self, per_symbol: np.ndarray) -> np.ndarray:
        """Broadcast one value per symbol to all of that symbol's rows."""
        return np.repeat(per_symbol, self.lengths)

    def is_last(self) -> np.ndarray:
        """Return a boolean mask marking the last row of each symbol."""
        mask = np.zeros(len(self), bool)
        mask[self.ends] = True
        mask[-1] = not self.goes_on
        return mask

    def lag(self, values: np.ndarray, offset: int = 1) -> np.ndarray:
        """Return the value `offset` rows earlier within each symbol."""
        return np.where(
            self.position >= offset,
            self._with_past(values, offset)[: len(self)],
            np.nan,
        )

    def trailing(self, ufunc: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
        """Reduce a rolling window of `length` rows with `ufunc`, e.g. `np.add`; nulls propagate."""
        result = values.astype(np.float64)
        padded = self._with_past(values, length - 1)
        for offset in range(1, length):
            ufunc(result, padded[length - 1 - offset : -offset], out=result)
        return np.where(self.position >= length - 1, result, np.nan)

    def quantiles(self, values: np.ndarray, *probabilities: float) -> list[np.ndarray]:
        """Return per-symbol linearly interpolated quantiles on every row, ignoring nulls."""
        self._need_whole("quantiles")
        sorted_values = values[np.lexsort((values, self.spread(self.starts)))]
        max_rank = np.maximum(self.count(values)[self.ends] - 1, 0)
        results = []
        for rank in (probability * max_rank for probability in probabilities):
            lower = sorted_values[self.starts + np.floor(rank).astype(int)]
            upper = sorted_values[self.starts + np.ceil(rank).astype(int)]
            results.append(self.spread(lower + rank % 1 * (upper - lower)))
        return results

    def count(self, values: np.ndarray) -> np.ndarray:
        """Return the running count of non-null values within each symbol."""
        non_null = (~np.isnan(values)).astype(np.int64)
        non_null[0] = next(self._inherited, non_null[0])
        running_count = np.cumsum(non_null)
        running_count -= self.spread(running_count[self.starts] - non_null[self.starts])
        self._handed_on.append(running_count[-1])
        return running_count

    def accumulate(
        self, decay: np.ndarray | float, increment: np.ndarray
    ) -> np.ndarray:
        """Solve the linear recurrence `y[i] = decay[i] * y[i-1] + increment[i]` for each symbol.

        Uses the Hillis-Steele parallel scan: each pass doubles the lookback, so a history of
        n rows takes log2(n) array operations.
        """
        decay = np.where(self.position > 0, decay, 0.0)
        result = increment.astype(np.float64)
        result[0] = next(self._inherited, result[0])
        stride = 1
        while stride < self.lengths.max():
            result[stride:] += decay[stride:] * result[:-stride]
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
        self._handed_on.append(result[-1])
        return result

    def levels(
        self, values: np.ndarray, counts: np.ndarray, length: int, alpha: float
    ) -> np.ndarray:
        """Apply exponential smoothing with `alpha`, seeded by the mean of the first `length` values.

        `counts` is the running count of values, and nulls leave the level unchanged. Each symbol's
        first row gets full weight, so it can hold the final level from a previous run.
        """
        weights = np.where(counts > length, alpha, 1 / np.maximum(counts, 1))
        weights[self.starts] = 1
        is_null = np.isnan(values)
        weights[is_null] = 0
        return self.accumulate(1 - weights, np.where(is_null, 0, weights * values))

    def ema(self, values: np.ndarray, length: int) -> np.ndarray:
        """Return the exponential moving average, with alpha = 2/(length+1)."""
        return self._average(values, length, 2 / (length + 1))

    def rma(self, values: np.ndarray, length: int) -> np.ndarray:
        """Return Wilder's moving average, with alpha = 1/length."""
        return self._average(values, length, 1 / length)

    def steps(self, start_position: int, *state: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of all symbols at each position, beginning at `start_position`.

        Use this for formulas that branch on their own state and so must advance bar by bar.
        `state` lists the arrays that the formula writes and whose previous row it reads.
        """
        if not state:
            self._need_whole("steps that name no state")
        for values in state:
            values[0] = next(self._inherited, values[0])
        offsets = start_position - self.position[self.starts]
        offsets[0] = max(offsets[0], self.repeated_rows)
        order = np.argsort(offsets - self.lengths, kind="stable")
        starts = (self.starts + offsets)[order]
        remaining = (self.lengths - offsets)[order]
        for step, num_active in enumerate(
            np.searchsorted(-remaining, -np.arange(remaining[0]))
        ):
            yield starts[:num_active] + step
        self._handed_on += [values[-1] for values in state]

    def _with_past(self, values: np.ndarray, lookback: int) -> np.ndarray:
        """Prepend the values of the `lookback` rows before this chunk, or nulls if there are none."""
        padded = np.concatenate(
            [next(self._inherited, np.full(lookback, np.nan)), values]
        )
        self._handed_on.append(padded[len(self) - 1 : -1].copy())
        return padded

    def _need_whole(self, operation: str) -> None:
        if not self.whole:
            raise ValueError(
                f"{operation} need an indicator that is declared with whole_history=True"
            )

    def _average(self, values: np.ndarray, length: int, alpha: float) -> np.ndarray:
        # Treat overflowed values as null; otherwise they would propagate to subsequent symbols.
        values = np.where(np.isfinite(values), values, np.nan)
        counts = self.count(values)
        is_valid = (counts >= length) & ~np.isnan(values)
        return np.where(is_valid, self.levels(values, counts, length, alpha), np.nan)


def iter_history_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int = CHUNK_ROWS, whole: bool = False
) -> Iterator[Histories]:
    """Regroup batches sorted by symbol into chunks of at most `chunk_rows` rows.

    Only histories longer than `chunk_rows` are split, and always at the same rows, so results do
    not depend on partitioning. With `whole`, histories are never split and a chunk may exceed
    `chunk_rows`.
    """
    if chunk_rows < 2 and not whole:
        raise ValueError("chunks overlap by a row, so they need at least two")
    buffer: list[pa.RecordBatch] = []
    buffered_rows, previous_chunk = 0, None
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        while buffered_rows > chunk_rows:
            table = pa.Table.from_batches(buffer)
            boundary = int(
                _find_symbol_offsets(
                    table["symbol"][: buffered_rows if whole else chunk_rows + 1]
                )[-1]
            )
            if whole and not boundary:
                break
            chunk_table = table[: boundary or chunk_rows].combine_chunks()
            chunk = Histories(
                chunk_table, whole, earlier=previous_chunk, goes_on=not boundary
            )
            yield chunk
            consumed_rows, previous_chunk = (
                (boundary, None) if boundary else (chunk_rows - 1, chunk)
            )
            buffer = table[consumed_rows:].to_batches()
            buffered_rows = buffered_rows - consumed_rows
    if buffered_rows:
        yield Histories(
            pa.Table.from_batches(buffer).combine_chunks(), whole, previous_chunk
        )
