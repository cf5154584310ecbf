"""Parsing of the live feed's JSON messages into typed columns with standard names.

Everything here works on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    from_json,
    isnull,
    json_object_keys,
    map_filter,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tickloom.functions.json_values import parse_integer_field, with_parsed_json
from tickloom.functions.timestamps import parse_local_timestamp
from tickloom.relational.combine import prepare_for_skew_join

BOOK_LEVELS = 10
BOOK_SIDES = {"B": "bid", "S": "ask"}
MARKET_CODES = {"10": "HOSE", "02": "HNX"}
TRADE_TYPES = ("stock", "stockps")
BOOK_TYPES = ("board", "boardps")

# The schema of each event type, using the feed's field names. Display flags carry no data and are
# not declared.
FLAG_FIELD_PATTERN = r"(^|_)flag(_\d+)?$"
COMMON_FIELDS = {"timestamp": "string", "symbol": "string", "side": "string"}
TRADE_FIELDS = {
    "stock_id": "bigint",
    "last_price": "double",
    "last_volume": "bigint",
    "change": "double",
    "change_percent": "double",
    "total_volume": "bigint",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "average_price": "double",
    "ceiling_actual": "double",
    "session_id": "string",
}
BOOK_FIELDS = {"stock_id": "bigint"} | {
    f"{measure}_{level}": dtype
    for level in range(1, BOOK_LEVELS + 1)
    for measure, dtype in (("price", "double"), ("volume", "bigint"))
}
ADVANCE_DECLINE_FIELDS = dict.fromkeys(
    ("advances", "declines", "no_change", "unchanged"), "bigint"
)
ODD_LOT_LEVELS = [(side, level) for side in BOOK_SIDES.values() for level in (1, 2, 3)]


def _build_turnover_fields(*prefixes: str) -> dict[str, str]:
    """Return the volume and value field types for each turnover prefix."""
    measures = {"volume": "bigint", "value": "double"}
    return {
        f"{prefix}_{measure}": dtype
        for prefix in prefixes
        for measure, dtype in measures.items()
    }


TOTAL_FIELDS = _build_turnover_fields("total") | ADVANCE_DECLINE_FIELDS
FLOW_FIELDS = _build_turnover_fields("buy", "sell", "net")
FOREIGN_FIELDS = _build_turnover_fields("foreign_buy", "foreign_sell", "foreign_net")
MESSAGE_FIELDS = {
    "stock": TRADE_FIELDS,
    "stockps": TRADE_FIELDS,
    "board": BOOK_FIELDS,
    "boardps": BOOK_FIELDS,
    "index": {
        "index_id": "bigint",
        "market_code": "string",
        "open_index": "double",
        "current_index": "double",
        "change": "double",
        "percent_change": "double",
        "volume": "bigint",
        "value": "double",
        "status": "string",
        **ADVANCE_DECLINE_FIELDS,
    },
    "spt": {
        "transaction_id": "bigint",
        "transaction_type": "string",
        "price": "double",
        "volume": "bigint",
        "value": "double",
        "market_id": "string",
        "firm_no": "string",
    },
    "soddlot": {
        "stock_id": "bigint",
        "market_id": "string",
        "market_code": "string",
        "ceiling_price": "double",
        "floor_price": "double",
        "reference_price": "double",
        "last_price": "double",
        "last_volume": "bigint",
        "lot": "bigint",
        **{f"{side}_price_{level}": "double" for side, level in ODD_LOT_LEVELS},
        **{f"{side}_volume_{level}": "bigint" for side, level in ODD_LOT_LEVELS},
    },
    "aggregatemarket": TOTAL_FIELDS
    | _build_turnover_fields("put_through")
    | FOREIGN_FIELDS,
    "aggregateps": {
        **dict.fromkeys(("lot", "bid_volume", "ask_volume", "open_interest"), "bigint"),
        **FOREIGN_FIELDS,
    },
    "aggregatecw": TOTAL_FIELDS,
    "aggregateetf": TOTAL_FIELDS,
    "aggregateforeigngroup": {"group": "string", **FLOW_FIELDS},
    "aggregateforeignmarket": {
        "market_code": "string",
        "room": "bigint",
        "current_room": "bigint",
        **FLOW_FIELDS,
    },
}

# Maps the feed's legacy field names to standard column names.
STANDARD_NAMES = {
    "stock_id": "id",
    "index_id": "id",
    "transaction_id": "id",
    "last_price": "price",
    "last_volume": "volume",
    "change": "price_change",
    "change_percent": "percent_change",
    "ceiling_actual": "ceiling_price",
    "open_index": "open_price",
    "current_index": "close_price",
    "status": "session_status",
    "unchanged": "no_change",
    **{
        f"{side}_volume_{level}": f"{side}_vol_{level}"
        for side, level in ODD_LOT_LEVELS
    },
}


def _build_standard_column_exprs(field_names: Iterable[str]) -> list[str]:
    """Build SQL that selects fields of the `message`, `bid` and `ask` structs under standard names."""
    source_fields = defaultdict(list)
    for name in field_names:
        measure, _, level = name.partition("_")
        if level.isdigit():
            label = "vol" if measure == "volume" else measure
            for side in BOOK_SIDES.values():
                source_fields[f"{side}_{label}_{level}"].append(f"{side}.{name}")
        elif name != "timestamp":
            source_fields[STANDARD_NAMES.get(name, name)].append(f"message.`{name}`")
    return [
        f"coalesce({', '.join(fields)}) AS `{name}`"
        for name, fields in source_fields.items()
    ]


def parse_messages(
    events_df: DataFrame, event_types: Sequence[str], keep_extra: bool = False
) -> DataFrame:
    """Add `time`, `symbol` and the standard fields of the given event types to raw events.

    A message is valid if it is a JSON object with a valid timestamp; otherwise `time` is null.
    Missing fields, text in numeric fields and fractions in integer fields become null. Order book
    levels become `bid_price_N` and `bid_vol_N`, or the `ask` equivalents, depending on the message's
    side. With `keep_extra`, the `extra` map holds the text of every field not mapped to a column.
    """
    field_types = dict(COMMON_FIELDS)
    for event_type in event_types:
        field_types |= MESSAGE_FIELDS[event_type]
    message = col("message")
    read_types = {
        name: "double" if dtype == "bigint" else dtype
        for name, dtype in field_types.items()
    }

    def cast_field(name: str) -> Column:
        is_integer = field_types[name] == "bigint"
        return (
            parse_integer_field(message[name], "payload", name)
            if is_integer
            else message[name]
        )

    derived_cols = {
        side: when(message.side == code, message) for code, side in BOOK_SIDES.items()
    }
    derived_cols["time"] = parse_local_timestamp(message.timestamp)
    # Wrapping the struct in a generator evaluates it once, however many columns are selected from it.
    parsed_df = (
        with_parsed_json(events_df, "message", "payload", read_types)
        .withColumn(
            "message",
            explode(array(struct(*(cast_field(n).alias(n) for n in field_types)))),
        )
        .withColumns(derived_cols)
    )
    columns = [*events_df.columns, "time", *_build_standard_column_exprs(field_types)]
    if keep_extra:
        return _with_extra_fields(parsed_df).selectExpr(*columns, "extra")
    return parsed_df.selectExpr(columns)


def _with_extra_fields(parsed_df: DataFrame) -> DataFrame:
    def is_extra(name: Column, value: Column) -> Column:
        is_level_without_side = (
            name.rlike(r"^(price|volume)_\d+$") & isnull("bid") & isnull("ask")
        )
        return (
            value.isNotNull()
            & ~name.rlike(FLAG_FIELD_PATTERN)
            & (is_level_without_side | ~array_contains("taken", name))
        )

    payload_fields = from_json("payload", "map<string, string>")
    return parsed_df.withColumn(
        "taken", json_object_keys(to_json("message"))
    ).withColumn(
        "extra", when(array_size("taken") > 0, map_filter(payload_fields, is_extra))
    )


def fingerprint() -> Column:
    """Return a content hash for deduplicating replays; the feed's ID only identifies a channel."""
    return unhex(sha2(concat_ws(" ", "event_type", "payload"), 256))


def latest_first_order() -> list[Column]:
    """Return the sort order that puts the latest message first, breaking ties by `seq`."""
    return [desc("time"), desc("seq")]


def parse_valid_messages(events_df: DataFrame, *event_types: str) -> DataFrame:
    """Parse messages of the given event types and drop invalid ones; see `parse_messages`."""
    filtered_df = events_df.filter(col("event_type").isin(*event_types))
    return parse_messages(filtered_df, event_types).filter("time IS NOT NULL")


def resolve_symbols(messages_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Replace each futures contract alias with its listed symbol, using the smallest if several match."""
    aliases_df = (
        listing_df.filter("contract_alias IS NOT NULL")
        .groupBy("contract_alias")
        .agg(F.min("symbol"))
        .toDF("symbol", "listed_symbol")
    )
    return (
        messages_df.join(prepare_for_skew_join(aliases_df), "symbol", "left")
        .withColumn("symbol", coalesce("listed_symbol", "symbol"))
        .select(messages_df.columns)
    )
