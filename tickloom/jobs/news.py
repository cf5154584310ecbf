"""Jobs that store articles, feed links to crawl, and the category model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit, sha2, unix_micros

from tickloom.functions.clock import DAY, MICROS_PER_SECOND
from tickloom.news import categories
from tickloom.news.articles import (
    clean_articles,
    deduplicate_by_url,
    deduplicate_by_title,
    latest_fetch_time,
)
from tickloom.news.feeds import extract_feed_entries, parse_feeds
from tickloom.session import materialize
from tickloom.sources.datasets import PartitionedDataset, overwrite_dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveSyncResult:
    """The full archive after a sync, with the batch's counts of added and duplicate rows."""

    articles: DataFrame
    added: int
    repeats: int


def sync_articles(articles: DataFrame, folder: str) -> ArchiveSyncResult:
    """Append cleaned articles to the archive, deduplicating by URL and raw title.

    Batches must arrive in `seq` order. Seen URLs are tracked in a separate dataset, so a URL
    dropped for a duplicate title stays dropped if it reappears with a different title. That
    dataset is written last, so an interrupted batch is fully reprocessed on retry.
    """
    spark = articles.sparkSession
    seen_urls = PartitionedDataset(spark, f"{folder}/seen_urls", "url string")
    new_articles = deduplicate_by_url(articles).join(
        seen_urls.read(), "url", "left_anti"
    )
    title_key = coalesce(sha2("title", 256), lit("untitled"))
    cleaned = clean_articles(
        deduplicate_by_title(new_articles).withColumn("title_key", title_key)
    )
    archive = PartitionedDataset(
        spark, f"{folder}/articles", cleaned.schema, ["source"]
    )
    initial_count = archive.read().count()
    archive.add_missing(cleaned, ["title_key"])
    seen_urls.append(new_articles)

    stored = archive.read()
    added_count = stored.count() - initial_count
    duplicate_count = articles.count() - added_count
    log.info(
        "archived %d articles and removed %d repeats", added_count, duplicate_count
    )
    return ArchiveSyncResult(stored.drop("title_key"), added_count, duplicate_count)


def sync_feed_entries(responses: DataFrame, folder: str) -> DataFrame:
    """Write all feed links to `entries` and failed feeds to `failed_feeds`; return the entries."""
    feeds = materialize(parse_feeds(responses))
    overwrite_dataset(
        feeds.filter("problem IS NOT NULL").drop("entries"), f"{folder}/failed_feeds"
    )
    return overwrite_dataset(
        extract_feed_entries(feeds).drop("seq", "position"), f"{folder}/entries"
    )


def train_and_label(
    articles: DataFrame, folder: str, holdout_days: int = 7
) -> DataFrame:
    """Train and save a model on older labelled articles, then predict categories for the rest.

    Holdout articles keep their actual `category` alongside the prediction, for model evaluation.
    """
    age_micros = unix_micros(latest_fetch_time(articles)) - unix_micros("fetched_at")
    is_training = (age_micros > holdout_days * DAY * MICROS_PER_SECOND) & isnotnull(
        "category"
    )
    deduplicated = deduplicate_by_url(articles)
    model = overwrite_dataset(
        categories.train(deduplicated.filter(is_training)), f"{folder}/category_model"
    )
    return categories.predict(
        deduplicated.filter(~is_training), model, ("url", "category")
    )


def label_with_saved_model(articles: DataFrame, folder: str) -> DataFrame:
    """Predict article categories with the model last saved by `train_and_label`."""
    model = articles.sparkSession.read.parquet(f"{folder}/category_model")
    return categories.predict(deduplicate_by_url(articles), model)
