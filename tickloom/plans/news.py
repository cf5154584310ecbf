"""Plans for ingesting and analyzing market news."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import crawl
from tickloom.jobs import news as jobs
from tickloom.news import articles, feeds, pages, trends
from tickloom.operators.universe import stocks
from tickloom.session import resolve_work_dir
from tickloom.sources.datasets import overwrite_dataset
from tickloom.sources.tables import read_table, read_tables

# Regex for each research topic, matched case-insensitively anywhere in a headline.
TOPIC_PATTERNS = {
    "rates": "FED|lãi suất",
    "figures": "[0-9] ?%|[$][0-9]",
    "leader": "zqv",
    "terms": "ĐR[ƯỨƠ]|«ZƯ»",
}


def _read_deduplicated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles.deduplicate_by_url(read_table(spark, data_dir, "articles"))


def news_archive_sync(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Archive cleaned articles per site, deduplicated by URL and title, and return the archive."""
    sync_result = jobs.sync_articles(
        read_table(spark, data_dir, "articles"), resolve_work_dir(spark, folder)
    )
    return sync_result.articles.select(
        "url", "seq", "source", "publish_time", *articles.TEXT_FIELDS
    )


def news_feed_entries(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Store and return the combined article links from all RSS feeds and sitemaps."""
    responses = read_table(spark, data_dir, "replies")
    return jobs.sync_feed_entries(responses, resolve_work_dir(spark, folder))


def news_backfill_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article URLs that appear in feeds but have not been loaded yet."""
    return feeds.build_backfill_queue(
        *read_tables(spark, data_dir, "replies", "articles")
    )


def news_page_extract(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Store and return the title, summary, body, publish time and author of each fetched page."""
    extracted = pages.extract_articles(read_table(spark, data_dir, "replies"))
    return overwrite_dataset(extracted, f"{resolve_work_dir(spark, folder)}/extracted")


def news_page_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fetched page to Markdown without links or media, keeping tags and metadata."""
    return pages.to_markdown(read_table(spark, data_dir, "replies"))


def article_page_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each full article page to Markdown, with metadata from its script and meta tags."""
    article_pages = read_table(spark, data_dir, "article_pages")
    return pages.to_markdown(
        article_pages.selectExpr("*", "'page' AS kind", "url AS target")
    )


def news_history_build(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Join feed links to fetched pages, then store and return one year of dated articles."""
    return crawl.build_history(
        read_table(spark, data_dir, "replies"), resolve_work_dir(spark, folder)
    )


def news_publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize mixed-format article publish times to a timestamp and exchange-local time."""
    normalized = articles.normalize_times(read_table(spark, data_dir, "articles"))
    return normalized.select("seq", "url", "published", "local_time")


def news_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent headline words, per site and overall."""
    return trends.top_keywords(_read_deduplicated_articles(spark, data_dir))


def news_trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent n-grams of two to five words in titles and summaries."""
    return trends.trending_phrases(
        _read_deduplicated_articles(spark, data_dir), trends.headline_text()
    )


def approx_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent phrases in article bodies, with approximate counts of bounded error."""
    return trends.frequent_phrases(_read_deduplicated_articles(spark, data_dir))


def news_symbol_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline mention count, site count and mention dates for each listed stock."""
    listed_stocks = stocks(read_table(spark, data_dir, "listing"))
    return articles.symbol_mentions(
        _read_deduplicated_articles(spark, data_dir), listed_stocks
    )


def news_topic_tracker(
    spark: SparkSession, data_dir: str, topics: Mapping[str, str] = TOPIC_PATTERNS
) -> DataFrame:
    """Return each topic's headline mention count and date range, per site and overall."""
    return articles.topic_mentions(_read_deduplicated_articles(spark, data_dir), topics)


def news_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article counts, date range and field completeness per site and time frame."""
    return articles.source_coverage(read_table(spark, data_dir, "articles"))


def news_category_model(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Train and save a category classifier, then label last week's and uncategorized articles."""
    return jobs.train_and_label(
        read_table(spark, data_dir, "articles"), resolve_work_dir(spark, folder)
    )
