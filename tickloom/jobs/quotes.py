"""Jobs that load and export prices as JSON."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from tickloom.conventions import BAR_KEY
from tickloom.functions.json_values import Fields
from tickloom.indicators import momentum, trend, volatility, with_indicators
from tickloom.operators.bars import to_records_json
from tickloom.operators.quality import first_failed_check, drop_invalid_symbols
from tickloom.relational.keys import latest_per_key
from tickloom.session import materialize
from tickloom.sources.datasets import append_deduplicated, overwrite_dataset
from tickloom.sources.folders import HadoopDirectory
from tickloom.sources.replies import (
    QUOTE_FIELDS,
    filter_successful_responses,
    validate_load_schemas,
    explode_records,
    with_records,
)

Step = Callable[[DataFrame], DataFrame]

BASELINE_FILE = "baseline.json"
VERDICT_COLUMNS = (
    "seq",
    "symbol",
    "verdict",
    "record_count",
    "missing_columns",
    "mistyped_columns",
    "extra_columns",
)


def _select_quote_responses(responses: DataFrame) -> DataFrame:
    return filter_successful_responses(responses, "quotes").selectExpr(
        "seq", "target AS symbol", "body"
    )


def validate_quote_loads(
    responses: DataFrame, output_dir: str, baseline: Fields = QUOTE_FIELDS
) -> DataFrame:
    """Append valid price loads to `records` and invalid ones to `quarantine`; return the verdicts.

    The first run saves the `baseline` schema, and later runs validate against the saved copy.
    """
    directory = HadoopDirectory(responses.sparkSession, output_dir)
    if not directory.find(BASELINE_FILE):
        directory.write_text(BASELINE_FILE, json.dumps(dict(baseline)))
    baseline = json.loads(directory.read_text(BASELINE_FILE))

    validated = validate_load_schemas(
        with_records(_select_quote_responses(responses), "quotes"), baseline
    )
    loads = materialize(validated)
    valid_loads = loads.filter("verdict IN ('safe', 'warning')")
    records = explode_records(valid_loads, baseline, "seq", "symbol")
    append_deduplicated(records, f"{output_dir}/records", ["seq", "position"])
    invalid_loads = loads.filter("verdict IN ('breaking', 'unreadable')").select(
        *VERDICT_COLUMNS, "body"
    )
    append_deduplicated(invalid_loads, f"{output_dir}/quarantine")
    return overwrite_dataset(loads.select(*VERDICT_COLUMNS), f"{output_dir}/verdicts")


def standard_enrichment(bars: DataFrame) -> DataFrame:
    """Add two moving averages, RSI and 30-bar volatility."""
    return with_indicators(
        bars,
        trend.sma(20).pick(sma20="sma"),
        trend.sma(50).pick(sma50="sma"),
        momentum.rsi(14),
        volatility.return_stdev(30).pick(volatility_30d="return_stdev"),
    )


def enrich_quotes(
    responses: DataFrame,
    output_dir: str,
    faults: Mapping[str, Column] | None = None,
    steps: Sequence[Step] = (standard_enrichment,),
) -> DataFrame:
    """Explode each symbol's latest price response, apply `steps`, and write the result to `enriched`.

    One invalid record rejects the whole symbol, because indicators computed over a history with
    gaps would be misleading. Rejected symbols are written to `rejected`. A record is invalid if a
    field is missing or mistyped, or if it matches a named condition in `faults` (by default,
    non-positive volume).
    """
    faults = {"volume not positive": expr("volume <= 0")} if faults is None else faults
    null_checks = {f"no valid {name}": isnull(name) for name in QUOTE_FIELDS}
    loads = with_records(
        latest_per_key(_select_quote_responses(responses), ["symbol"]), "quotes"
    )
    records = explode_records(loads, QUOTE_FIELDS, "symbol")
    reason = first_failed_check(
        {"unreadable reply": isnull("position"), **null_checks, **faults}
    )
    validated = materialize(records.withColumn("reason", reason))
    rejected_symbols = (
        validated.filter("reason IS NOT NULL").select("symbol", "reason").distinct()
    )
    overwrite_dataset(rejected_symbols, f"{output_dir}/rejected")
    valid_records = drop_invalid_symbols(validated, isnull("reason"))
    # A symbol's records all come from one response, so every step can reuse one shuffle by symbol.
    bars = latest_per_key(valid_records.repartition("symbol"), BAR_KEY, by=["position"])
    bars = bars.select("symbol", *QUOTE_FIELDS)
    for step in steps:
        bars = bars.transform(step)
    return overwrite_dataset(bars, f"{output_dir}/enriched")


def export_payloads(
    bars: DataFrame, output_dir: str, exported_at: datetime | None = None
) -> DataFrame:
    """Write each symbol's history as one line of JSON for downstream consumers."""
    payloads = materialize(to_records_json(bars, exported_at or datetime.now(UTC)))
    overwrite_dataset(
        payloads.select("payload"), f"{output_dir}/payloads", file_format="text"
    )
    return payloads
