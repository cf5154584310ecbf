"""Apply a Python parser to response bodies on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def parse_bodies(
    responses: DataFrame, parse: Callable[[str, str], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Replace `body` with the columns in `schema`, which `parse(body, source)` returns by name.

    Spark's built-in XML functions reject malformed markup and cannot select by CSS class, so HTML
    bodies are sent to Python in Arrow batches and only the extracted fields are returned.
    """
    parsed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = (body.as_py() or "" for body in batch["body"])
            rows = list(map(parse, bodies, batch["source"].to_pylist()))
            result = batch.drop_columns("body")
            parsed_batch = pa.RecordBatch.from_pylist(rows, arrow_schema)
            for field, values in zip(arrow_schema, parsed_batch.columns):
                result = result.append_column(field, values)
            yield result

    return responses.mapInArrow(
        parse_batches, StructType([*responses.drop("body").schema, *parsed_schema])
    )
