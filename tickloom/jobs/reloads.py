"""Full reloads of price histories that were restated by a split or dividend."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from tickloom.conventions import BAR_FIELDS, BAR_KEY
from tickloom.operators import incremental
from tickloom.relational.combine import filter_by_symbols, anti_join
from tickloom.relational.keys import latest_per_key, upsert
from tickloom.session import materialize
from tickloom.sources.datasets import (
    OverwritableDataset,
    append_deduplicated,
    collect_partitions,
    overwrite_dataset,
)
from tickloom.sources.tables import SCHEMAS

# Takes the symbols to reload (with their `factor`) and the stored bars; returns full histories.
HistorySource = Callable[[DataFrame, DataFrame], DataFrame]

BAR_COLUMNS = (*BAR_KEY, *BAR_FIELDS)


def reloaded_store(spark: SparkSession, base_dir: str) -> OverwritableDataset:
    """Return the store maintained by `reload_restated`. Each bar records its symbol's last reload."""
    schema = f"{SCHEMAS['bars']}, reload struct<seq bigint, factor double>, year int"
    return OverwritableDataset(spark, f"{base_dir}/prices", schema, ["year"], BAR_KEY)


def reload_restated(
    fetches: DataFrame,
    history_source: HistorySource,
    output_dir: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Replace the full history of each restated symbol, upsert the others, and return all stored bars.

    A new store is seeded with `history`. Every restatement is logged in `restatements`, pending ones
    are written to `to_reload`, and the bars that `history_source` returns for them are staged in
    `landed`. If no history is returned for a symbol, it keeps its stored bars, receives no new ones,
    and remains pending. Each reload is recorded in the bars it writes, so rerunning an interrupted
    job cannot apply it twice.
    """
    store = reloaded_store(fetches.sparkSession, output_dir)
    if history is not None and not store.exists():
        null_reload = lit(None).cast(store.schema["reload"].dataType)
        store.replace(
            history.withColumns({"reload": null_reload, "year": year("time")})
        )
    stored_bars = store.read()
    valid_bars = materialize(
        incremental.validate_fetched_bars(fetches).filter("reason IS NULL")
    )
    factors = incremental.restatement_factors(
        valid_bars, incremental.filter_overlapping_bars(stored_bars, fetches)
    )
    restatements = latest_per_key(
        append_deduplicated(factors, f"{output_dir}/restatements"), ["symbol"]
    )
    applied_reloads = materialize(
        stored_bars.filter("reload IS NOT NULL").select("symbol", "reload").distinct()
    )
    pending = restatements.join(applied_reloads, "symbol", "left").filter(
        "NOT (seq <=> reload.seq)"
    )
    to_reload = overwrite_dataset(pending.drop("reload"), f"{output_dir}/to_reload")

    full_histories = history_source(to_reload, stored_bars.select(*BAR_COLUMNS)).select(
        *BAR_COLUMNS
    )
    staged_bars = overwrite_dataset(
        filter_by_symbols(full_histories, to_reload), f"{output_dir}/landed"
    )
    new_reloads = filter_by_symbols(to_reload, staged_bars).selectExpr(
        "symbol", "struct(seq, factor) AS reload"
    )
    updates = anti_join(
        valid_bars, anti_join(to_reload, staged_bars, "symbol"), "symbol"
    )
    # If nothing is reloaded, only the year partitions with new bars need to be rewritten.
    updates_with_year = updates.withColumn("year", year("time"))
    partitions = (
        collect_partitions(updates_with_year, ["year"])
        if staged_bars.isEmpty()
        else None
    )
    retained_bars = anti_join(store.read(partitions), new_reloads, "symbol").select(
        *BAR_COLUMNS
    )
    bars = upsert(retained_bars.union(staged_bars), updates, BAR_KEY).withColumn(
        "year", year("time")
    )
    store.replace(
        bars.join(upsert(applied_reloads, new_reloads, ["symbol"]), "symbol", "left"),
        partitions,
    )
    return store.read().selectExpr(
        *BAR_COLUMNS, "reload IS NOT NULL AS reloaded", "reload.factor"
    )
