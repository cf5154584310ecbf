"""Read and write plain CSV and Parquet files for data exchange with other systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# CSV preserves whitespace, escapes quotes by doubling, and fails on malformed rows instead of
# returning nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "csv": {
        "header": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the schema's columns from CSV files, matching by header name rather than position."""
    expected_schema = StructType.fromDDL(schema)
    header = spark.read.csv(path, **FORMAT_OPTIONS["csv"]).columns
    missing_columns = [name for name in expected_schema.names if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    fields = [
        (
            expected_schema[name]
            if name in expected_schema.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    return spark.read.csv(path, StructType(fields), **FORMAT_OPTIONS["csv"]).select(
        expected_schema.names
    )


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> DataFrame:
    """Read CSV or Parquet files with an explicit schema."""
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return spark.read.load(path, file_format, schema).select(
        StructType.fromDDL(schema).names
    )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV or Parquet files to a path that must not already exist."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.options(**FORMAT_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(path, file_format)


def convert_format(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    schema: str,
    to: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Convert CSV files to Parquet (`to="parquet"`) or Parquet files to CSV (`to="csv"`)."""
    source_format = {"parquet": "csv", "csv": "parquet"}[to]
    write_files(
        read_files(spark, source_path, schema, source_format),
        target_path,
        to,
        partition_by,
    )
