"""Streaming news tables: articles deduplicated by URL, and daily trending phrases."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.news.articles import url_bucket, with_fetch_date
from tickloom.news.trends import headline_text, trending_phrases
from tickloom.sources.datasets import (
    MergeOnReadTable,
    OverwritableDataset,
    select_earliest_updates,
    collect_partitions,
    get_affected_partitions,
)
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming.live import IncrementalTable


class DeduplicatedArticleTable(IncrementalTable):
    """Base table that keeps the earliest fetch of each URL, however late duplicates arrive.

    An index, bucketed by URL hash, stores the partition of each earliest fetch. The index is
    written last, so an interrupted batch is reprocessed in full.
    """

    PLACE = ("source", "fetch_month", "fetch_date")
    LEDGER_SCHEMA = """
        url string, seq bigint, source string, fetch_month date, fetch_date date, bucket int"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.urls = MergeOnReadTable(
            spark, f"{folder}/urls", self.LEDGER_SCHEMA, ["url"], ["seq"], ["bucket"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_fetch_date(df).withColumn("bucket", url_bucket())

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = collect_partitions(batch_df, ["bucket"])
        existing_df = self.urls.read(buckets, only=batch_df.select("url"))
        updates_df = select_earliest_updates(batch_df, existing_df, "url", self.PLACE)
        if not updates_df.isEmpty():
            self.admit(updates_df)
            self.urls.record(updates_df, buckets)

    @abstractmethod
    def admit(self, updates_df: DataFrame) -> None:
        """Upsert the earliest fetch of each URL.

        If a later fetch was already stored, the `old` column holds its partition values.
        """


class UniqueArticles(DeduplicatedArticleTable):
    """Full articles, deduplicated by URL and partitioned by source and fetch month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['articles']}, fetch_month date"
        partition_cols = ["source", "fetch_month"]
        self.articles = OverwritableDataset(
            spark, f"{folder}/articles", schema, partition_cols, gather=True
        )

    def admit(self, updates_df: DataFrame) -> None:
        partitions = get_affected_partitions(updates_df, self.articles.partition_by)
        self.articles.keep_first(updates_df.drop("old"), "url", partitions)

    def read(self) -> DataFrame:
        return self.articles.read().drop("fetch_month")


class DailyTrends(DeduplicatedArticleTable):
    """Most frequent headline phrases per day, recomputed only for the days a batch affects."""

    HEADLINE_SCHEMA = (
        "url string, seq bigint, text string, fetch_date date, fetch_month date"
    )
    SCHEMA = "fetch_date date, phrase string, rank int, occurrences bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top: int = 20,
        stop_words: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.top, self.stop_words = top, stop_words
        write_options = {
            "partition_by": ["fetch_month"],
            "sort_by": ["fetch_date"],
            "gather": True,
        }
        self.headlines = OverwritableDataset(
            spark, f"{folder}/headlines", self.HEADLINE_SCHEMA, **write_options
        )
        self.trends = OverwritableDataset(
            spark, f"{folder}/trends", self.SCHEMA, ["fetch_date"], gather=True
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        headlines_df = super().prepare(df).withColumn("text", headline_text())
        return headlines_df.select(*self.urls.store.schema.names, "text")

    def admit(self, updates_df: DataFrame) -> None:
        months = get_affected_partitions(updates_df, ["fetch_month"])
        self.headlines.keep_first(updates_df.drop("old"), "url", months)
        days = get_affected_partitions(updates_df, ["fetch_date"])
        is_affected_day = col("fetch_date").isin(
            [lit(day["fetch_date"]).cast("date") for day in days]
        )
        trends_df = trending_phrases(
            self.headlines.read(months).filter(is_affected_day),
            "text",
            stop_words=self.stop_words,
            top=self.top,
            day="fetch_date",
        )
        self.trends.replace(trends_df, days)

    def read(self) -> DataFrame:
        return self.trends.read()
