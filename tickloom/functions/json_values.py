"""Strict JSON parsing that rejects truncated documents and never coerces strings to numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get_json_object,
    json_array_length,
    lit,
    map_filter,
    regexp_replace,
    replace,
    rint,
    schema_of_variant,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from tickloom.functions.numeric import to_column, is_true

Fields = Mapping[str, str]

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON object.

    Spark's parsers stop at the end of the first value. Parsing the text as the first element
    of a two-element array detects any trailing content.
    """
    wrapped = concat(lit("["), text, lit(",0]"))
    return is_true(
        to_column(text).rlike(r"\A\s*\{") & (json_array_length(wrapped) == 2)
    )


def parse_typed_fields(text: Column | str, fields: Fields) -> Column:
    """Parse JSON into a struct of the declared fields. Missing or mistyped fields are null."""
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    return from_json(text, schema, STRICT_JSON_OPTIONS)


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, fields: Fields
) -> DataFrame:
    """Add the `parse_typed_fields` struct as `output_col`, null if the input is not an object."""
    parsed = when(is_json_object(json_col), parse_typed_fields(json_col, fields))
    # Predicate pushdown inlines a projected expression into every downstream filter, but not a
    # generator's output. Wrapping it in explode ensures each document is parsed only once.
    return df.withColumn(output_col, explode(array(parsed)))


def parse_integer_field(value: Column, text: Column | str, field: str) -> Column:
    """Convert a field parsed as a double to bigint, or null if fractional (100.0 is accepted).

    The rare values that exceed double precision are re-parsed from the JSON text.
    """
    exact = (
        get_json_object(text, f"$.{field}").try_cast("decimal(38)").try_cast("bigint")
    )
    return when(F.abs(value) >= 2**53, exact).when(
        value == rint(value), value.cast("bigint")
    )


def null_non_objects(elements: Column, text: Column | str, field: str) -> Column:
    """Null out the `elements` of an array field, parsed as strings, that are not JSON objects.

    Once parsed as a string, an object is indistinguishable from a JSON string containing one. To
    tell them apart, the array is re-parsed with a space before every literal or escaped opening
    brace. Only strings preserve that space.
    """
    padded_json = regexp_replace(
        replace(text, lit("{"), lit(" {")), "u007[bB]", "u0020"
    )
    padded_elements = parse_typed_fields(padded_json, {field: "array<string>"})[field]
    return zip_with(
        elements, padded_elements, lambda raw, padded: when(padded.startswith("{"), raw)
    )


def parse_variant_map(text: Column | str) -> Column:
    """Parse all top-level fields of a JSON object into a map of variants, without a schema."""
    return try_variant_get(try_parse_json(text), "$", "map<string, variant>")


def get_string_field(fields: Column, name: str) -> Column:
    """Return a field from a `parse_variant_map` result, or null if it is not a JSON string."""
    return when(
        schema_of_variant(fields[name]) == "STRING", fields[name].cast("string")
    )


def get_numeric_fields(fields: Column) -> Column:
    """Return the numeric fields of a `parse_variant_map` result as a map of doubles."""
    numeric_type_pattern = "^(BIGINT|DECIMAL|DOUBLE)"
    numeric_fields = map_filter(
        fields, lambda _, value: schema_of_variant(value).rlike(numeric_type_pattern)
    )
    return transform_values(numeric_fields, lambda _, value: value.cast("double"))
