"""Historical news crawl: build a one-year article archive from raw feed and page responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, trim, trunc, unix_micros

from tickloom.functions.clock import DAY, MICROS_PER_SECOND, trading_date
from tickloom.functions.text import coalesce_unknown
from tickloom.functions.timestamps import parse_article_timestamp
from tickloom.news.articles import url_bucket
from tickloom.news.feeds import entry_priority_order, extract_feed_entries, parse_feeds
from tickloom.news.pages import extract_articles
from tickloom.relational.combine import anti_join
from tickloom.relational.keys import SortOrder
from tickloom.session import materialize
from tickloom.sources.datasets import (
    MergeOnReadTable,
    OverwritableDataset,
    append_deduplicated,
    collect_partitions,
)
from tickloom.sources.replies import HTTP_OK


def build_history(responses: DataFrame, folder: str, days: int = 365) -> DataFrame:
    """Merge a batch of responses into the archive of the last `days` days, and return the archive.

    The archive has one row per link seen in a feed, with a `status` of "loaded", "empty", "failed"
    or "pending". Links and pages are stored separately, so they can arrive in either order, and a
    batch rebuilds only the rows for its own URLs. Unusable responses are logged to `problems`.
    """
    feeds = materialize(parse_feeds(responses))
    pages = materialize(_parse_page_attempts(responses))
    problems = feeds.select("seq", "target", "problem").union(
        pages.select("seq", "url", "problem")
    )
    append_deduplicated(problems.filter("problem IS NOT NULL"), f"{folder}/problems")
    links = materialize(extract_feed_entries(feeds))
    urls = materialize(links.select("url").union(pages.select("url")).distinct())
    buckets = collect_partitions(urls.withColumn("bucket", url_bucket()), ["bucket"])

    def upsert_and_read(df: DataFrame, name: str, order_by: SortOrder) -> DataFrame:
        df = df.withColumn("bucket", url_bucket())
        path = f"{folder}/{name}"
        table = MergeOnReadTable(
            df.sparkSession, path, df.schema, ["url"], order_by, ["bucket"]
        )
        table.record(
            df.join(table.store.read(buckets), ["url", "seq"], "left_anti"), buckets
        )
        return table.read(buckets, only=urls)

    updates = _merge_article_fields(
        upsert_and_read(links, "links", entry_priority_order()),
        upsert_and_read(pages, "pages", [col("status") == "failed", desc("seq")]),
    )
    updates = materialize(updates)
    is_recent = _is_recent(responses, folder, days)
    partition_cols = ["source", "month"]
    archive = OverwritableDataset(
        responses.sparkSession,
        f"{folder}/articles",
        updates.schema,
        partition_cols,
        gather=True,
    )
    stale = archive.read().join(urls, "url", "left_semi")
    affected_partitions = collect_partitions(
        updates.filter(is_recent).unionByName(stale), partition_cols
    )
    unchanged = anti_join(archive.read(affected_partitions), urls, "url")
    archive.replace(
        unchanged.unionByName(updates).filter(is_recent), affected_partitions
    )
    return archive.read().filter(is_recent).drop("month")


def _parse_page_attempts(responses: DataFrame) -> DataFrame:
    """Return one row per page request, with its `status` and any extracted article fields."""
    extracted = extract_articles(responses, keep=["fetched_at"]).withColumns(
        {
            "published": parse_article_timestamp(trim("time_text"), col("fetched_at")),
            "status": expr("IF(content IS NULL, 'empty', 'loaded')"),
            "problem": expr("IF(content IS NULL, 'no article', NULL)"),
        }
    )
    failed = responses.filter(f"kind = 'page' AND NOT status <=> {HTTP_OK}").selectExpr(
        "seq", "target AS url", "'failed' AS status", "'request failed' AS problem"
    )
    return extracted.drop("time_text", "fetched_at").unionByName(
        failed, allowMissingColumns=True
    )


def _merge_article_fields(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join links to pages, preferring page fields and falling back to feed fields."""
    pages = pages.select("url", struct("*").alias("page"))
    articles = links.join(pages, "url", "left").selectExpr(
        "url",
        "source",
        "origin",
        "coalesce(page.status, 'pending') AS status",
        "coalesce(page.title, title) AS title",
        "page.short_description",
        "page.content",
        "page.author",
        "coalesce(page.published, published) AS published",
    )
    month = trunc(trading_date("published"), "month").cast("string")
    return articles.withColumn("month", coalesce_unknown(month))


def _is_recent(responses: DataFrame, folder: str, days: int) -> Column:
    """Record this batch's latest fetch time in `loads` and return the retention predicate.

    It matches articles that are undated or at most `days` older than the latest fetch of any batch.
    """
    batch_watermark = responses.agg(
        F.max(unix_micros("fetched_at")).alias("latest")
    ).dropna()
    watermark = (
        append_deduplicated(batch_watermark, f"{folder}/loads", ["latest"])
        .agg(F.max("latest"))
        .first()[0]
    )
    age_micros = lit(watermark).cast("bigint") - unix_micros("published")
    return age_micros.isNull() | (age_micros <= days * DAY * MICROS_PER_SECOND)
