from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import desc

from tests.builders import (
    Stopped,
    make_bar,
    list_data_files,
    day,
    frame,
    collect_rows,
    table,
    collect_values,
)
from tickloom.session import get_shared_dir
from tickloom.sources import datasets
from tickloom.sources.datasets import (
    PartitionedDataset,
    MergeOnReadTable,
    OverwritableDataset,
)
from tickloom.sources.files import convert_format, read_csv, read_files, write_files
from tickloom.sources.folders import HadoopDirectory
from tickloom.sources.tables import SCHEMAS

SCHEMA = "key bigint, value bigint, part string"


def test_merge_rewrites_only_affected_partitions(spark, folder):
    dataset = OverwritableDataset(spark, folder, SCHEMA, ["part"])
    assert not dataset.exists() and dataset.read().isEmpty()
    dataset.merge(frame(spark, key=[1, 2, 3], value=[1, 1, 1], part="aab"), ["key"])
    unaffected_files = list_data_files(f"{folder}/part=b")
    assert dataset.merge(frame(spark, key=[2], value=[2], part="a"), ["key"]) == [
        {"part": "a"}
    ]
    assert collect_rows(dataset.read()) == [(1, 1, "a"), (2, 2, "a"), (3, 1, "b")]
    assert collect_rows(spark.read.parquet(folder)) == collect_rows(dataset.read())
    assert list_data_files(f"{folder}/part=b") == unaffected_files


def test_merge_and_replace_can_empty_a_partition(spark, folder):
    dataset = OverwritableDataset(spark, folder, SCHEMA, ["part"])
    dataset.replace(frame(spark, key=[1], value=[1], part="a"))
    moved_df = frame(spark, key=[1], value=[2], part="b")
    dataset.merge(moved_df, ["key"], touched=[{"part": "a"}, {"part": "b"}])
    assert collect_rows(dataset.read()) == [(1, 2, "b")]
    dataset.replace(moved_df.limit(0))
    assert collect_rows(dataset.read()) == []


def test_edge_case_partition_values_round_trip(spark, folder):
    partition_values = [
        "",
        " x ",
        "02",
        "a/b=c",
        "100%",
        "{x}",
        "*",
        "đêm",
        "a+b",
        "a:b",
    ]
    df = frame(
        spark,
        key=range(len(partition_values)),
        value=[1] * len(partition_values),
        part=partition_values,
    )
    dataset = OverwritableDataset(spark, folder, SCHEMA, ["part"])
    dataset.merge(df, ["key"])
    dataset.merge(df.selectExpr("key + 100 AS key", "value", "part"), ["key"])
    assert collect_values(dataset.read(), "part", "key") == partition_values * 2


def test_failed_write_leaves_dataset_unchanged(spark, folder):
    dataset = OverwritableDataset(spark, folder, SCHEMA, ["part"])
    dataset.replace(frame(spark, key=[1], value=[1], part="a"))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "id AS key",
        "IF(id = 7, raise_error('lost executor'), id) AS value",
        "'a' AS part",
    )
    with pytest.raises(Exception, match="lost executor"):
        dataset.replace(failing_df)
    assert collect_rows(dataset.read()) == [(1, 1, "a")]
    dataset.replace(failing_df.filter("key < 2"))
    assert collect_values(dataset.read(), "key") == [0, 1]


@pytest.mark.parametrize("layout", [[], ["part"]])
def test_recovers_commit_interrupted_after_any_rename(
    spark, tmp_path, monkeypatch, layout
):
    old_df = frame(spark, key=[1, 2], value=[1, 1], part="ab").coalesce(1)
    new_df = frame(spark, key=[2, 3], value=[2, 2], part="bc").coalesce(1)
    original_rename = HadoopDirectory.rename
    for fail_after in range(1, 6 if layout else 3):
        path, rename_counter = str(tmp_path / str(fail_after)), count(1)
        OverwritableDataset(spark, path, SCHEMA, layout).replace(old_df)

        def failing_rename(*args, rename_counter=rename_counter, fail_after=fail_after):
            original_rename(*args)
            if next(rename_counter) == fail_after:
                raise Stopped

        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(HadoopDirectory, "rename", failing_rename)
            OverwritableDataset(spark, path, SCHEMA, layout).replace(new_df)
        assert collect_rows(
            OverwritableDataset(spark, path, SCHEMA, layout).read()
        ) == collect_rows(new_df)
        assert collect_rows(spark.read.parquet(path)) == collect_rows(new_df)


@pytest.mark.parametrize("layout", [[], ["part"]])
def test_replace_archives_files_from_previous_runs_and_deletes_only_its_own(
    spark, folder, layout
):
    def make_snapshot(value):
        return frame(spark, key=[1], value=[value], part="a").coalesce(1)

    OverwritableDataset(spark, folder, SCHEMA, layout).replace(make_snapshot(0))
    initial_files = list_data_files(folder)
    dataset = OverwritableDataset(spark, folder, SCHEMA, layout)
    dataset.replace(make_snapshot(0))
    assert list_data_files(folder) == initial_files
    for value in (1, 2, 3):
        dataset.replace(make_snapshot(value))
    assert collect_rows(spark.read.parquet(folder)) == [(1, 3, "a")]
    assert {path.name for path in list_data_files(f"{folder}/_retired")} == {
        path.name for path in initial_files
    }
    assert len(list_data_files(folder)) == 2


def test_merge_on_read_table_appends_and_compacts_at_write_threshold(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(datasets, "WRITES_PER_PARTITION", 3)
    dataset = MergeOnReadTable(
        spark, folder, SCHEMA, ["key"], [desc("value")], ["part"]
    )
    row_counts = []
    for keys, value in (([1, 2], 1), ([1], 3), ([1], 2)):
        dataset.record(
            frame(spark, key=keys, value=[value] * len(keys), part="ab"[: len(keys)])
        )
        row_counts.append(spark.read.parquet(folder).count())
    assert row_counts == [2, 3, 2]
    assert collect_rows(dataset.read()) == [(1, 3, "a"), (2, 1, "b")]


def test_direct_write_handles_more_partitions_than_open_writers(spark, folder):
    partition_values = "abcdefghijkl"
    df = frame(
        spark, key=range(36), value=range(36), part=partition_values * 3
    ).coalesce(1)
    dataset = PartitionedDataset(spark, folder, SCHEMA, ["part"], direct=True)
    dataset.append(df)
    assert collect_rows(dataset.read()) == collect_rows(df)
    assert len(list_data_files(folder)) == len(partition_values)


def test_add_missing_skips_existing_keys_and_writes_plain_parquet(spark, folder):
    dataset = PartitionedDataset(spark, folder, SCHEMA, ["part"])
    dataset.add_missing(frame(spark, key=[1], value=[1], part="a"), ["key"])
    dataset.add_missing(frame(spark, key=[1, 2], value=[2, 2], part="ab"), ["key"])
    assert collect_rows(spark.read.parquet(folder)) == [(1, 1, "a"), (2, 2, "b")]
    assert collect_rows(dataset.read([{"part": "b"}])) == [(2, 2, "b")]


def test_write_text_rejects_overwrite(spark, folder):
    directory = HadoopDirectory(spark, folder)
    directory.write_text("note.txt", "giá")
    with pytest.raises(FileExistsError):
        directory.write_text("note.txt", "other")
    assert directory.read_text("note.txt") == "giá"


def test_bars_round_trip_between_csv_and_parquet(spark, folder):
    rows = [
        make_bar(' A,"B" ', day(0), 0.1 + 0.2),
        make_bar("NULL", day(1), None, volume=2**62),
    ]
    bars = table(spark, "bars", rows)
    schema = SCHEMAS["bars"]
    write_files(bars, f"{folder}/first", "csv")
    convert_format(
        spark, f"{folder}/first", f"{folder}/second", schema, "parquet", ["time"]
    )
    convert_format(spark, f"{folder}/second", f"{folder}/third", schema, "csv")
    assert collect_rows(
        read_files(spark, f"{folder}/third", schema, "csv")
    ) == collect_rows(bars)
    with pytest.raises(AnalysisException, match="already exists"):
        write_files(bars, f"{folder}/first", "csv")


def test_read_csv_resolves_columns_by_name_and_casts_timestamps_to_dates(
    spark, tmp_path
):
    path = tmp_path / "bars.csv"
    path.write_text("time,close,note,symbol\n2023-01-02 07:00:00,1.5,x,AAA\n")
    bars = read_csv(spark, str(path), "symbol string, time date, close double")
    assert collect_rows(bars) == [("AAA", day(0), 1.5)]
    with pytest.raises(ValueError, match="volume"):
        read_csv(spark, str(path), SCHEMAS["bars"])


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///checkpoints/"
    assert get_shared_dir(mock_spark) == "hdfs:///checkpoints"
