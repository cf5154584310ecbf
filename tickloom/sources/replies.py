"""Parse JSON responses from the price and calendar APIs into typed records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    from_json,
    lit,
    lower,
    map_contains_key,
    octet_length,
    posexplode_outer,
    replace,
    sort_array,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)

from tickloom.functions.json_values import (
    Fields,
    null_non_objects,
    parse_typed_fields,
    with_parsed_json,
)
from tickloom.functions.timestamps import parse_iso_date
from tickloom.relational.keys import latest_per_key

QUOTE_FIELDS = {
    "time": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}

EVENT_FIELDS = {
    "symbol": "string",
    "event_type": "string",
    "event_title": "string",
    "public_date": "date",
    "ex_right_date": "date",
    "record_date": "date",
    "payout_date": "date",
    "value": "double",
}
EVENT_KEY = ("symbol", "event_type", "public_date")
EVENT_TYPES = ("dividend", "insider", "agm")
OTHER_EVENT_TYPE = "others"

HTTP_OK = 200


def filter_successful_responses(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return the HTTP 200 responses of the given kinds."""
    return responses.filter(col("kind").isin(*kinds) & (col("status") == HTTP_OK))


def with_records(responses: DataFrame, array_field: str) -> DataFrame:
    """Add `records`: the elements of the body's `array_field`, if present, as JSON strings.

    Elements that are not JSON objects become null.
    """
    parsed = with_parsed_json(
        responses, "records", "body", {array_field: "array<string>"}
    )
    records = null_non_objects(col("records")[array_field], "body", array_field)
    return parsed.withColumn("records", explode(array(records)))


def _parse_record(record: Column, fields: Fields) -> Column:
    # Read dates as strings: Spark's date parser also accepts years, year-months and timestamps.
    read_schema = {
        name: "string" if dtype == "date" else dtype for name, dtype in fields.items()
    }
    return parse_typed_fields(record, read_schema)


def _value(parsed: Column, name: str, fields: Fields) -> Column:
    return parse_iso_date(parsed[name]) if fields[name] == "date" else parsed[name]


def explode_records(
    loads: DataFrame, fields: Fields, *keep_columns: Column | str
) -> DataFrame:
    """Return one row per record with its `position`. Missing or mistyped fields are null.

    An unparseable load produces one row with a null position so that it can be reported.
    """
    return (
        loads.filter("records IS NULL OR array_size(records) > 0")
        .select(*keep_columns, posexplode_outer("records").alias("position", "record"))
        .withColumn("record", _parse_record(col("record"), fields))
        .withColumns({name: _value(col("record"), name, fields) for name in fields})
        .drop("record")
    )


def validate_load_schemas(
    loads: DataFrame, expected_fields: Fields = QUOTE_FIELDS
) -> DataFrame:
    """Add each load's `verdict`, `record_count` and schema drift from `expected_fields`.

    Records are first parsed with the expected schema. The few that have a null value, or more
    colons than expected fields, are parsed again as string maps. A value that is non-null only in
    the second pass has the wrong type.
    """

    def parse_with_schema(record: Column) -> Column:
        return struct(
            record.alias("raw"), _parse_record(record, expected_fields).alias("typed")
        )

    def needs_reparse(parsed: Column) -> Column:
        null_checks = (
            _value(parsed.typed, name, expected_fields).isNull()
            for name in expected_fields
        )
        colon_count = octet_length(parsed.raw) - octet_length(
            replace(parsed.raw, lit(":"))
        )
        return reduce(or_, null_checks, colon_count > len(expected_fields))

    def reparse_as_map(parsed: Column) -> Column:
        return parsed.withField("raw", from_json(parsed.raw, "map<string, string>"))

    def is_missing(name: str) -> Column:
        return exists("suspects", lambda parsed: ~map_contains_key(parsed.raw, name))

    def is_mistyped(name: str) -> Column:
        return exists(
            "suspects",
            lambda parsed: parsed.raw[name].isNotNull()
            & _value(parsed.typed, name, expected_fields).isNull(),
        )

    all_objects_sql = "forall(records, record -> record IS NOT NULL)"
    records_to_reparse = F.filter(
        transform("records", parse_with_schema), needs_reparse
    )
    observed_fields = expr("flatten(transform(suspects, read -> map_keys(read.raw)))")
    schema_drift = {
        "missing_columns": [
            when(is_missing(name), name) for name in sorted(expected_fields)
        ],
        "mistyped_columns": [
            when(is_mistyped(name), name) for name in sorted(expected_fields)
        ],
        "extra_columns": [
            sort_array(array_except(observed_fields, lit(list(expected_fields))))
        ],
    }
    verdict_sql = """CASE
        WHEN records IS NULL THEN 'unreadable'
        WHEN record_count = 0 THEN 'empty'
        WHEN missing_columns != '' OR mistyped_columns != '' THEN 'breaking'
        WHEN extra_columns != '' THEN 'warning'
        ELSE 'safe' END"""
    return (
        loads.withColumn("records", expr(f"IF({all_objects_sql}, records, NULL)"))
        .withColumn("suspects", transform(records_to_reparse, reparse_as_map))
        .withColumn("record_count", zeroifnull(array_size("records")).cast("bigint"))
        .withColumns(
            {name: concat_ws(",", *parts) for name, parts in schema_drift.items()}
        )
        .withColumn("verdict", expr(verdict_sql))
        .drop("suspects")
    )


def parse_calendar_events(loads: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Parse calendar loads into events with normalized event types, keeping invalid events."""
    event_type = lower("event_type")
    return explode_records(loads, EVENT_FIELDS, *keep_columns).withColumns(
        {
            "event_type": when(event_type.isin(*EVENT_TYPES), event_type).otherwise(
                OTHER_EVENT_TYPE
            ),
            "year": year("public_date"),
        }
    )


def get_latest_events(responses: DataFrame) -> DataFrame:
    """Return the latest version of each valid event in the calendar responses."""
    events = parse_calendar_events(
        with_records(filter_successful_responses(responses, "calendar"), "events"),
        "seq",
    )
    return latest_per_key(
        events.dropna(subset=list(EVENT_KEY)), EVENT_KEY, ["seq", "position"]
    )
