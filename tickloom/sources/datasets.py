"""Output datasets: plain partitioned directories, each with one writer at a time.

A `PartitionedDataset` is append-only. An `OverwritableDataset` also supports replacing partitions.
Overwriting in place would lose data if the job failed midway, so new partitions are staged in a
hidden directory and then swapped in by renaming. A `MergeOnReadTable` suits rows that change with
every micro-batch: it appends new row versions and periodically compacts away the old ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, struct, xxhash64
from pyspark.sql.types import StringType, StructType

from tickloom.relational.combine import MAX_BROADCAST_ROWS
from tickloom.relational.keys import SortOrder, first_per_key, upsert
from tickloom.relational.portions import spread, estimate_row_count
from tickloom.session import changed_settings, materialize
from tickloom.sources.files import FORMAT_OPTIONS
from tickloom.sources.folders import HadoopDirectory

# String values for some or all partition columns; a spec matches every partition with those values.
PartitionSpec = Mapping[str, str]
PartitionFilter = Sequence[PartitionSpec] | None

# Spark's placeholder for an empty partition value in a directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DATA_FILE_GLOB = "part-*"

# Readers ignore names that start with an underscore.
STAGING_DIR = "_staged"
OUTGOING_DIR = "_outgoing"
RETIRED_DIR = "_retired"
SUCCESS_MARKER = "_SUCCESS"

# A `MergeOnReadTable` partition is compacted once it holds files from this many writes.
WRITES_PER_PARTITION = 64

# A task writes rows unsorted until it has this many files open, then sorts only the remaining rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[PartitionSpec]:
    """Collect the distinct partitions in `df`: one spec per directory, regardless of row count."""
    if not columns:
        return [] if df.isEmpty() else [{}]
    partitions_df = (
        df.select(*columns).distinct().select([col(c).cast("string") for c in columns])
    )
    return [row.asDict() for row in partitions_df.collect()]


def _parse_partition_values(entry: str) -> dict[str, str]:
    pairs = (part.split("=", 1) for part in entry.split("/") if "=" in part)
    return {
        name: "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }


def _filter_partition_paths(
    entries: Iterable[str], partitions: PartitionFilter
) -> list[str]:
    if partitions is None:
        return list(entries)
    columns = list(partitions[0]) if partitions else []
    target_values = {
        tuple(partition[name] for name in columns) for partition in partitions
    }
    return [
        entry
        for entry in entries
        if tuple(map(_parse_partition_values(entry).get, columns)) in target_values
    ]


class PartitionedDataset:
    """An append-only dataset with a declared schema, partitioned by non-null columns.

    Each task writes a file to every partition it has rows for. When a write spans many
    partitions, `gather` adds a shuffle to avoid producing many small files.

    A task first sorts its rows by partition, which buffers them all. When each task writes to
    only a few partitions and there is no `sort_by`, `direct` skips that sort.

    Filters on `sort_by` can skip whole Parquet pages, which hold at most `page_rows` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        gather: bool = False,
        direct: bool = False,
        page_rows: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.file_format = file_format
        self.gather = gather
        self.direct = direct and not sort_by
        self.page_rows = page_rows

    def partitions(self) -> list[PartitionSpec]:
        """List the non-empty partitions, parsed from their directory names."""
        return [_parse_partition_values(entry) for entry in self._current()]

    def partitions_from(self, first: str) -> list[PartitionSpec]:
        """List the top-level partitions, such as dates, whose value sorts at or after `first`."""
        column = self.partition_by[0]
        specs = map(_parse_partition_values, self._settled().find(f"{column}=*"))
        return [partition for partition in specs if partition[column] >= first]

    def read(self, partitions: PartitionFilter = None) -> DataFrame:
        """Read all rows or the given partitions. The result is empty before the first write."""
        return self._load(self.folder, self._current(partitions))

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating."""
        self._save(df, self._settled().path)

    def add_missing(
        self, df: DataFrame, keys: Sequence[str], partitions: PartitionFilter = None
    ) -> None:
        """Append rows whose key is not stored yet, so that a rerun completes an interrupted write.

        `df` must be unique on `keys`. If its keys can only occur in certain `partitions`, pass
        those to limit the scan.
        """
        self.append(
            df.join(self.read(partitions).select(*keys), list(keys), "left_anti")
        )

    def crowded(
        self, min_writes: int, partitions: PartitionFilter = None
    ) -> list[PartitionSpec]:
        """Return those of `partitions` that hold files from at least `min_writes` writes."""
        # Files from the same write share the UUID that follows the task number in their names.
        files = self._entries(self._settled(), partitions, files=True)
        partition_writes = {
            re.fullmatch(r"(.*)part-\d+-(.{36}).*", name).groups() for name in files
        }
        write_counts = Counter(folder for folder, _ in partition_writes)
        return [
            _parse_partition_values(folder)
            for folder, count in write_counts.items()
            if count >= min_writes
        ]

    def size(self) -> int:
        """Return the total size of the data files in bytes."""
        return sum(map(self.folder.size, self._current()))

    def _current(self, partitions: PartitionFilter = None) -> list[str]:
        return self._entries(self._settled(), partitions)

    def _settled(self) -> HadoopDirectory:
        return self.folder

    def _entries(
        self,
        folder: HadoopDirectory,
        partitions: PartitionFilter = None,
        files: bool = False,
    ) -> list[str]:
        """List partition directories, or data files if `files` is set or there is no partitioning."""

        def build_partition_glob(column: str) -> str:
            values = sorted(
                {partition.get(column, "") for partition in partitions or [{}]}
            )
            is_glob_safe = all(
                re.fullmatch(r"[\w-]+", value, re.ASCII) for value in values
            )
            return f"{column}={{{','.join(values)}}}" if is_glob_safe else f"{column}=*"

        if partitions is not None and not partitions:
            return []
        partition_globs = [*map(build_partition_glob, self.partition_by)]
        pattern = "/".join(
            partition_globs + [DATA_FILE_GLOB] * (files or not partition_globs)
        )
        return _filter_partition_paths(folder.find(pattern), partitions)

    def _load(self, folder: HadoopDirectory, entries: Sequence[str]) -> DataFrame:
        if not entries:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.load(
            (
                [f"{folder.path}/{entry}" for entry in entries]
                if self.partition_by
                else folder.path
            ),
            self.file_format,
            self.schema,
            basePath=folder.path,
            **FORMAT_OPTIONS[self.file_format],
        ).select(self.schema.names)
        # Spark reads an empty partition value back as null.
        string_cols = [
            n
            for n in self.partition_by
            if isinstance(self.schema[n].dataType, StringType)
        ]
        return df.fillna("", string_cols) if string_cols else df

    def _save(self, df: DataFrame, path: str) -> None:
        df = df.select(self.schema.names)
        if self.gather:
            # Unlike repartitioning, rebalancing still splits a large partition across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.partition_by and not self.direct:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        elif self.sort_by:
            df = df.orderBy(*self.sort_by)
        writer = df.write.options(**FORMAT_OPTIONS[self.file_format])
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if self.page_rows:
            writer = writer.option("parquet.page.row.count.limit", self.page_rows)
        with changed_settings(
            df.sparkSession, CONCURRENT_WRITER_SETTINGS if self.direct else {}
        ):
            writer.partitionBy(*self.partition_by).save(
                path, self.file_format, "append"
            )


class OverwritableDataset(PartitionedDataset):
    """A dataset whose partitions can be overwritten. An interrupted swap is completed on next use.

    Data from previous runs is never deleted: it moves to `_retired`, which readers ignore. As with
    any plain directory, a scan that is running while its partition is replaced must be restarted.
    """

    def __init__(self, *args, **layout) -> None:
        super().__init__(*args, **layout)
        self._swapping = Lock()

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._settled().has(SUCCESS_MARKER)

    def replace(self, df: DataFrame, partitions: PartitionFilter = None) -> None:
        """Overwrite the whole dataset with `df`, or only `partitions` and those present in `df`."""
        outgoing = self._current(partitions)
        with self.folder.drafting(STAGING_DIR) as path:
            self._save(df, path)
            staging_dir = HadoopDirectory(self.spark, path, own=True)
            incoming = self._entries(staging_dir)
            outgoing = {*outgoing, *filter(self.folder.has, incoming)}
            unchanged = self._unchanged(staging_dir, incoming, outgoing)
            for entry in _filter_partition_paths(incoming, unchanged):
                staging_dir.discard_if_own(entry)
            # Empty directories act as tombstones for entries removed without a replacement.
            for entry in outgoing.difference(
                incoming, _filter_partition_paths(outgoing, unchanged)
            ):
                staging_dir.create(f"{OUTGOING_DIR}/{entry}")
        self._swap()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self.replace(df, partitions=[])

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        prefer: SortOrder = (),
        touched: PartitionFilter = None,
    ) -> Sequence[PartitionSpec]:
        """Upsert `df`, rewriting only the affected partitions, and return those partitions.

        For each key, the first row in `prefer` order is kept, whether existing or new. Without
        `prefer`, `df` must be unique on `keys` and its rows take precedence. Passing the `touched`
        partitions saves a scan of `df`; if a key changes partition, they must include its old one.
        """
        df = df.select(self.schema.names)
        if not self.exists():
            self.replace(first_per_key(df, keys, prefer) if prefer else df)
            return self.partitions()
        if touched is None:
            touched = collect_partitions(df, self.partition_by)
        if touched:
            self.replace(upsert(self.read(touched), df, keys, prefer), touched)
        return touched

    def keep_first(
        self, df: DataFrame, key: str, lookup_partitions: PartitionFilter = None
    ) -> None:
        """Store the row with the lowest `seq` per key, checking `lookup_partitions` for existing rows.

        New keys are appended. A partition is rewritten only if an earlier row arrives late.
        """
        updates_df = select_earliest_updates(
            df, self.read(lookup_partitions), key, self.partition_by
        )
        if updates_df.filter("old IS NOT NULL").isEmpty():
            self.append(updates_df)
        else:
            self.merge(
                updates_df,
                [key],
                touched=get_affected_partitions(updates_df, self.partition_by),
            )

    def _settled(self) -> HadoopDirectory:
        self._swap()
        return self.folder

    def _unchanged(
        self, staging_dir: HadoopDirectory, incoming: list[str], outgoing: set[str]
    ) -> list[PartitionSpec]:
        """Return the partitions from previous runs whose staged and stored checksums match."""
        previous_entries = [entry for entry in outgoing if not self.folder.owns(entry)]
        if not previous_entries:
            return []
        staged_df = self._load(
            staging_dir,
            _filter_partition_paths(
                incoming, [_parse_partition_values(entry) for entry in previous_entries]
            ),
        )
        row_hash = xxhash64(*self.schema.names, *map(isnull, self.schema.names))
        signed_hash_dfs = [
            df.select(
                *self.partition_by,
                (row_hash.cast("decimal(20)") * sign).alias("digest"),
            )
            for df, sign in (
                (staged_df, 1),
                (self._load(self.folder, previous_entries), -1),
            )
        ]
        combined_df = DataFrame.union(*signed_hash_dfs)
        checksum_diff_df = combined_df.groupBy(*self.partition_by).agg(
            F.sum("digest").alias("sum")
        )
        return collect_partitions(
            checksum_diff_df.filter("zeroifnull(sum) = 0"), self.partition_by
        )

    def _swap(self) -> None:
        with self._swapping:
            if not self.folder.has(STAGING_DIR):
                return
            staging_dir = HadoopDirectory(
                self.spark, f"{self.folder.path}/{STAGING_DIR}"
            )
            retired_path = f"{RETIRED_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            for entry in self._entries(
                HadoopDirectory(self.spark, f"{staging_dir.path}/{OUTGOING_DIR}")
            ):
                self._retire(entry, retired_path)
            for entry in self._entries(staging_dir):
                self._retire(entry, retired_path)
                self.folder.rename(f"{STAGING_DIR}/{entry}", entry)
            if not self.folder.has(SUCCESS_MARKER):
                self.folder.rename(f"{STAGING_DIR}/{SUCCESS_MARKER}", SUCCESS_MARKER)
            self._retire(STAGING_DIR, retired_path)

    def _retire(self, entry: str, retired_path: str) -> None:
        self.folder.discard_if_own(entry)
        if self.folder.has(entry):
            self.folder.rename(entry, f"{retired_path}/{entry}")


class MergeOnReadTable:
    """A table updated by appending; reads return the first row per key in `prefer` order.

    Write cost is therefore proportional to the changed rows. A key must never change partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        prefer: SortOrder,
        partition_by: Sequence[str] = (),
        **layout,
    ) -> None:
        self.keys, self.prefer = keys, prefer
        self.store = OverwritableDataset(
            spark, path, schema, partition_by, gather=True, **layout
        )

    def read(
        self,
        partitions: PartitionFilter = None,
        only: DataFrame | None = None,
        lasting: str = "",
    ) -> DataFrame:
        """Return the current row per key, optionally limited to keys matching `only` on its columns.

        `lasting` is a predicate pushed down to the scan, before deduplication. Once a row satisfies
        it, every row that supersedes that one must satisfy it too.
        """
        df = self.store.read(partitions)
        if lasting:
            df = df.filter(lasting)
        if only is not None:
            df = df.join(only.distinct(), only.columns, "left_semi").select(df.columns)
        return first_per_key(df, self.keys, self.prefer)

    def read_groups(
        self, groups: DataFrame, partitions: PartitionFilter = None
    ) -> DataFrame:
        """Return the current rows in `groups`, partitioned so that aggregating needs no more shuffles.

        All rows of a key must belong to the same group, and each group must fit in one task.
        """
        df = self.store.read(partitions)
        group_cols = groups.columns
        groups_df = materialize(groups.distinct())
        estimated_rows = estimate_row_count(df)
        if groups_df.count() <= MAX_BROADCAST_ROWS:
            df = spread(
                df.join(broadcast(groups_df), group_cols),
                *group_cols,
                size=estimated_rows,
            )
        else:
            # Spark would push a semi join below the repartition, and so shuffle the rows twice.
            df = spread(df, *group_cols, size=estimated_rows).join(
                spread(groups_df, *group_cols, size=estimated_rows), group_cols
            )
        return first_per_key(
            df, list(dict.fromkeys([*group_cols, *self.keys])), self.prefer
        )

    def record(self, df: DataFrame, touched: PartitionFilter = None) -> None:
        """Append rows, and compact any `touched` partitions that have reached the write threshold."""
        self.store.append(df)
        if partitions_to_compact := self.store.crowded(WRITES_PER_PARTITION, touched):
            self.store.replace(self.read(partitions_to_compact), partitions_to_compact)


def select_earliest_updates(
    df: DataFrame, existing_df: DataFrame, key: str, place: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `seq`, if the key is new or the row precedes the existing one.

    The `old` struct holds the `seq` and partition columns (`place`) of the row being replaced.
    """
    matched_df = existing_df.join(df.select(key).distinct(), key, "left_semi")
    return materialize(
        first_per_key(df, [key])
        .join(matched_df.select(key, struct("seq", *place).alias("old")), key, "left")
        .filter("old IS NULL OR seq < old.seq")
    )


def get_affected_partitions(
    updates_df: DataFrame, place: Sequence[str]
) -> list[PartitionSpec]:
    """Return the partitions of the rows from `select_earliest_updates` and of those they replace."""
    replaced_df = updates_df.filter("old IS NOT NULL").select("old.*")
    return collect_partitions(
        updates_df.select(replaced_df.columns).union(replaced_df), place
    )


def overwrite_dataset(df: DataFrame, path: str, **layout) -> DataFrame:
    """Overwrite the dataset at `path` with `df`, and return the data read back from it."""
    dataset = OverwritableDataset(df.sparkSession, path, df.schema, **layout)
    dataset.replace(df)
    return dataset.read()


def append_deduplicated(
    df: DataFrame, path: str, keys: Sequence[str] = ("seq",)
) -> DataFrame:
    """Append rows with new keys to the dataset at `path`, e.g. a quarantine, and return all its rows."""
    dataset = PartitionedDataset(df.sparkSession, path, df.schema, gather=True)
    new_df = materialize(df.join(dataset.read().select(*keys), list(keys), "left_anti"))
    if not (dataset.partitions() and new_df.isEmpty()):
        dataset.append(new_df)
    return dataset.read()
