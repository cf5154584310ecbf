"""Decorators for defining indicators, and functions for computing them on bars."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from tickloom.conventions import BAR_KEY
from tickloom.functions.rolling import Rolling
from tickloom.indicators.histories import Histories, iter_history_chunks

# Supported output types for recursive indicators, as (Spark type, Arrow type) pairs.
RESULT_TYPES = {
    "double": (DoubleType(), pa.float64()),
    "int": (IntegerType(), pa.int32()),
    "boolean": (BooleanType(), pa.bool_()),
    "date": (DateType(), pa.date32()),
}


@dataclass(frozen=True, kw_only=True)
class Indicator:
    """A formula with bound parameters and an optional mapping of output column names."""

    formula: Callable[[Any], Mapping[str, Any]]
    names: Mapping[str, str] | None = None

    def pick(self, *outputs: str, **aliases: str) -> Self:
        """Select a subset of outputs; `pick("adx", plus="di_plus")` also renames the second."""
        name_map = {name: name for name in outputs} | aliases
        if self.names is not None:
            name_map = {new: self.names[old] for new, old in name_map.items()}
        return replace(self, names=name_map)

    def on(self, source: Rolling | Histories) -> dict[str, Any]:
        """Evaluate the formula on `source`, e.g. to use its outputs in another indicator."""
        return self._named(self.formula(source))

    def _named(self, outputs: Mapping[str, Any]) -> dict[str, Any]:
        if self.names is None:
            return dict(outputs)
        return {new: outputs[old] for new, old in self.names.items()}


@dataclass(frozen=True, kw_only=True)
class RecursiveIndicator(Indicator):
    """An indicator that is computed from `Histories` rather than from window expressions."""

    reads: tuple[str, ...]
    returns: Mapping[str, str]
    whole_history: bool = False

    def types(self) -> dict[str, str]:
        """Return the type name of each output column."""
        return self._named(self.returns)


def windowed(formula: Callable[..., Mapping[str, str]]) -> Callable[..., Indicator]:
    """Define an indicator from a function that returns SQL expressions keyed by output name.

    The formula's first parameter is a `Rolling`; callers pass only the remaining arguments.
    """

    @wraps(formula)
    def wrapper(*args, **kwargs) -> Indicator:
        return Indicator(formula=lambda w: formula(w, *args, **kwargs))

    return wrapper


def recursive(
    reads: str, returns: str, whole_history: bool = False
) -> Callable[[Callable], Callable[..., RecursiveIndicator]]:
    """Define an indicator from a function that returns arrays keyed by output name.

    The formula's first parameter is a `Histories`; callers pass only the remaining arguments.
    `reads` lists the input columns and `returns` the output columns, both comma-separated.
    An output is a double unless a type follows its name.

    Long histories are processed in chunks to bound memory use. Set `whole_history` if the formula
    accesses other rows except through the `Histories` methods that carry state across chunks.
    """
    fields = (field.strip().partition(" ") for field in returns.split(","))
    output_types = {name: type_name or "double" for name, _, type_name in fields}
    input_cols = tuple(name.strip() for name in reads.split(","))

    def decorator(
        formula: Callable[..., Mapping[str, Any]],
    ) -> Callable[..., RecursiveIndicator]:
        @wraps(formula)
        def wrapper(*args, **kwargs) -> RecursiveIndicator:
            return RecursiveIndicator(
                formula=lambda h: formula(h, *args, **kwargs),
                reads=input_cols,
                returns=output_types,
                whole_history=whole_history,
            )

        return wrapper

    return decorator


def with_indicators(
    bars: DataFrame,
    *indicators: Indicator,
    keep: Sequence[str] | None = None,
    only: str | None = None,
) -> DataFrame:
    """Return the `keep` columns of `bars` (default: all), followed by the indicator columns.

    `bars` must have one row per symbol and time, with no nulls in the indicators' input columns;
    see `operators.bars.filter_complete_bars`. `only` names a boolean output to filter on. Rows
    where it is not true are dropped before being serialized back from the Python workers.
    """
    keep = list(bars.columns if keep is None else keep)
    w = Rolling()
    window_exprs: dict[str, str] = {}
    recursive_indicators: list[RecursiveIndicator] = []
    output_cols = list(keep)
    for indicator in indicators:
        if isinstance(indicator, RecursiveIndicator):
            recursive_indicators.append(indicator)
            output_cols += indicator.types()
        else:
            exprs = indicator.on(w)
            window_exprs |= exprs
            output_cols += exprs
    duplicates = sorted({name for name in output_cols if output_cols.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"the columns {duplicates} would appear twice; rename them with pick()"
        )

    if not recursive_indicators:
        df = w.select(bars, window_exprs, keep)
        return df.where(only).drop(only) if only else df
    input_cols = [
        *BAR_KEY,
        *keep,
        *(name for ind in recursive_indicators for name in ind.reads),
    ]
    df = w.select(bars, window_exprs, list(dict.fromkeys(input_cols)))
    # After a window over the same keys, Spark optimizes away this shuffle and the following sort.
    df = _add_recursive_indicators(
        w.by_history(df), recursive_indicators, [*keep, *window_exprs], only
    )
    return df.selectExpr(*(f"`{name}`" for name in output_cols if name != only))


@recursive("time", "is_last boolean")
def _is_last(h: Histories):
    return {"is_last": h.is_last()}


def latest_indicators(
    bars: DataFrame, *indicators: Indicator, keep: Sequence[str] | None = None
) -> DataFrame:
    """Apply `with_indicators` and return only the latest bar for each symbol."""
    return with_indicators(bars, *indicators, _is_last(), keep=keep, only="is_last")


def _add_recursive_indicators(
    df: DataFrame,
    indicators: Sequence[RecursiveIndicator],
    passthrough_cols: Sequence[str],
    only: str | None,
) -> DataFrame:
    types = {
        name: RESULT_TYPES[dtype]
        for ind in indicators
        for name, dtype in ind.types().items()
    }
    new_fields = [
        StructField(name, spark_type) for name, (spark_type, _) in types.items()
    ]
    schema = StructType([*(df.schema[name] for name in passthrough_cols), *new_fields])
    whole_history = any(indicator.whole_history for indicator in indicators)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for histories in iter_history_chunks(batches, whole=whole_history):
            table = histories.table.select(passthrough_cols)
            for indicator in indicators:
                for name, values in indicator.on(histories).items():
                    column = pa.array(values, from_pandas=True).cast(types[name][1])
                    table = table.append_column(name, column)
            table = table[histories.repeated_rows :]
            yield from (table.filter(table[only]) if only else table).to_batches()

    return df.sortWithinPartitions(*BAR_KEY).mapInArrow(compute_partition, schema)
