"""Builders for small test tables. Omitted columns are null, except `seq`, which auto-increments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.datasets import PartitionedDataset
from tickloom.sources.tables import SCHEMAS

Rows = Iterable[Mapping]

EXCHANGE_ZONE = timezone(timedelta(hours=7))
MONDAY = date(2023, 1, 2)


def day(number: int) -> date:
    return MONDAY + timedelta(number)


def at(time_of_day: str, number: int = 0) -> datetime:
    """Return a timestamp in the exchange time zone, `number` days after `MONDAY`."""
    return datetime.fromisoformat(f"{day(number)} {time_of_day}").replace(
        tzinfo=EXCHANGE_ZONE
    )


def arrow_table(table_name: str, rows: Rows) -> pa.Table:
    rows_with_seq = [{"seq": seq, **row} for seq, row in enumerate(rows, start=1)]
    return pa.Table.from_pylist(
        rows_with_seq, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def frame(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def append_table_file(data_dir: Path, table_name: str, rows: Rows) -> None:
    """Atomically add a file to a source table, so a running stream never reads a partial file."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path / "_arriving")
    (path / "_arriving").rename(path / f"{len(list(path.iterdir())):03d}.parquet")


def make_bar(symbol: str, time: date | datetime, close: float | None, **values) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {"symbol": symbol, "time": time, **prices, "volume": 100, **values}


def history(symbol: str, closes: Iterable[float | None], first: int = 0) -> list[dict]:
    return [
        make_bar(symbol, day(first + offset), close)
        for offset, close in enumerate(closes)
    ]


def make_bar_fetch(
    symbol: str, number: int, close: float | None, source: str = "KBS", **values
) -> dict:
    return make_bar(symbol, at("07:00", number), close, source=source, **values)


def stock(symbol: str, **columns) -> dict:
    return {"symbol": symbol, "id": 1, "exchange": "HOSE", "type": "stock", **columns}


def make_tick(
    number: int, time: datetime, price: float | None, volume: int | None = 100
) -> dict:
    return {
        "id": number,
        "symbol": "AAA",
        "time": time,
        "price": price,
        "volume": volume,
    }


def article(url: str, title: str | None, **columns) -> dict:
    return {
        "url": url,
        "title": title,
        "source": "site",
        "fetched_at": at("12:00"),
        **columns,
    }


def make_response(kind: str, body: str | None, target: str = "AAA", **columns) -> dict:
    request = {
        "kind": kind,
        "target": target,
        "source": "site",
        "fetched_at": at("12:00"),
    }
    return {**request, "status": 200, "body": body, **columns}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = df.select(*columns or df.columns).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows), key=lambda r: [(v is None, v) for v in r]
    )


def collect_values(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect one column, sorted by `order_by` if given and by its own values otherwise."""
    return [row[-1] for row in collect_rows(df, *filter(None, [order_by, column]))]


def list_data_files(directory: str) -> set[Path]:
    """List all part files under a directory, including those in hidden subdirectories."""
    return set(Path(directory).rglob("part-*"))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_write(number: int) -> Iterator[None]:
    """Simulate a crash of the enclosed job just before its `number`-th write (1-based)."""
    original_save = PartitionedDataset._save
    write_counter = count(1)

    def save_or_fail(dataset: PartitionedDataset, df: DataFrame, path: str) -> None:
        if next(write_counter) == number:
            raise Stopped
        original_save(dataset, df, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(PartitionedDataset, "_save", save_or_fail)
        yield
    assert "Stopped" in f"{exc_info.typename} {exc_info.value}"
