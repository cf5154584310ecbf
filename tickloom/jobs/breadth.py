"""Weekly market breadth job: refresh the price panel, then write the reports."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.conventions import BREADTH_LENGTHS, REPORT_START
from tickloom.jobs.prices import csv_panel, refresh_bars, seed_store
from tickloom.operators.bars import index_level
from tickloom.operators.breadth import (
    join_index_close,
    daily_breadth,
    select_chart_series,
)
from tickloom.operators.incremental import DEFAULT_SOURCE, normalize_fetched_bars
from tickloom.operators.universe import filter_eligible_stocks
from tickloom.relational.combine import filter_by_symbols
from tickloom.relational.keys import upsert
from tickloom.session import materialize
from tickloom.sources.datasets import OverwritableDataset, overwrite_dataset

log = logging.getLogger(__name__)

REPORTS = {"all_lines": BREADTH_LENGTHS, "short_term": (10, 20), "long_term": (50, 200)}


def build_weekly_breadth(
    listing: DataFrame,
    history: DataFrame,
    fetches: DataFrame,
    folder: str,
    panel: OverwritableDataset | None = None,
    start: date = REPORT_START,
) -> DataFrame:
    """Refresh the panel, write the three reports, and return breadth joined with the index close.

    A new panel is seeded with the `history` of eligible stocks and of delisted symbols, which are
    included to avoid survivorship bias. The panel is stored as CSV unless `panel` is given; for a
    large market pass `prices.bar_store`, which is refreshed year by year.
    """
    universe = filter_eligible_stocks(listing)
    panel = panel or csv_panel(listing.sparkSession, f"{folder}/panel")
    ineligible = listing.select("symbol").join(universe, "symbol", "left_anti")
    seed_store(panel, history.join(ineligible, "symbol", "left_anti"))
    refresh_bars(panel, filter_by_symbols(fetches, universe))

    fetched_index = index_level(
        normalize_fetched_bars(fetches.filter(col("source") == DEFAULT_SOURCE))
    )
    index = upsert(index_level(history), fetched_index, ["time"])
    # The result has only one row per date, so each report is written as a single sorted file.
    breadth = join_index_close(daily_breadth(panel.read()), index, start)
    breadth = materialize(breadth.repartition(1).sortWithinPartitions("time"))
    if universe.isEmpty() or breadth.isEmpty():
        log.warning(
            "no eligible stocks, prices or index levels; the reports stay as they are"
        )
        return breadth
    for name, lengths in REPORTS.items():
        overwrite_dataset(
            select_chart_series(breadth, lengths),
            f"{folder}/reports/{name}",
            file_format="csv",
        )
    return breadth
