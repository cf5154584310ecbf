"""Extract article links from RSS feeds and sitemaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    from_xml,
    get,
    isnull,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from tickloom.functions.timestamps import parse_rss_timestamp, parse_sitemap_timestamp
from tickloom.relational.keys import first_per_key, top_n
from tickloom.sources.replies import HTTP_OK

FEED_KINDS = ("rss", "sitemap")

# Fields are arrays because elements such as `link` and `atom:link` collide once namespaces are ignored.
FEED_XML_SCHEMA = """
    channel array<struct<item array<struct<
        link array<string>, title array<string>, pubDate array<string>>>>>,
    url array<struct<loc array<string>, lastmod array<string>>>,
    malformed string"""
XML_OPTIONS = {
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "malformed",
}

# Spark's XML parser ignores the root element's name and trailing content, so check both with regexes.
XML_MISC_PATTERN = (
    r"(?:\s++|<\?(?s:.*?)\?>|<!--(?s:.*?)-->|<!DOCTYPE[^>\[]*+(?:\[[^\]]*+\])?\s*+>)*+"
)
ROOT_TAG_PATTERN = rf"\A{XML_MISC_PATTERN}<(?:[^\s:/>]++:)?([^\s/>]++)"
CLOSED_ROOT_PATTERN = (
    rf"\A{XML_MISC_PATTERN}<([^\s/>]++)(?:[^>]*/>|(?s:.*)</\1\s*+>){XML_MISC_PATTERN}\z"
)


def _build_entry(**fields: Column) -> Column:
    """Build an entry struct from the first non-blank element of each field."""

    def first_non_blank(name: str) -> Column:
        texts = fields.get(name, lit(None).cast("array<string>"))
        trim_pattern = (
            r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
        )
        trimmed = transform(texts, lambda text: regexp_replace(text, trim_pattern, ""))
        return get(F.filter(trimmed, lambda text: text != ""), 0).alias(name)

    return struct(*map(first_non_blank, ("url", "title", "pub_date", "lastmod")))


def parse_feeds(responses: DataFrame) -> DataFrame:
    """Return one row per feed request, with its parsed `entries` or an error in `problem`."""
    is_success = col("status").eqNullSafe(HTTP_OK)
    feed_responses = responses.filter(col("kind").isin(*FEED_KINDS))
    is_well_formed = expr("feed IS NOT NULL AND feed.malformed IS NULL") & col(
        "body"
    ).rlike(CLOSED_ROOT_PATTERN)
    rss_entries = transform(
        flatten(array_compact("feed.channel.item")),
        lambda item: _build_entry(
            url=item.link, title=item.title, pub_date=item.pubDate
        ),
    )
    sitemap_entries = transform(
        "feed.url", lambda entry: _build_entry(url=entry["loc"], lastmod=entry.lastmod)
    )
    root_tag = regexp_extract("body", ROOT_TAG_PATTERN, 1)
    entries = when(root_tag == "rss", rss_entries).when(
        root_tag == "urlset", sitemap_entries
    )
    return (
        feed_responses.withColumn(
            "body", when(is_success, ltrim("body", lit("\ufeff")))
        )
        .withColumn(
            "feed", explode(array(from_xml("body", FEED_XML_SCHEMA, XML_OPTIONS)))
        )
        .withColumn(
            "problem",
            when(~is_success, "request failed").when(~is_well_formed, "malformed XML"),
        )
        .withColumn("entries", when(isnull("problem"), entries))
        .drop("body", "feed")
    )


def entry_priority_order() -> list[Column | str]:
    """Return sort keys that rank RSS items, which have titles, above sitemap entries, then by first seen."""
    return [col("origin") != "rss", "seq", "position"]


def extract_feed_entries(
    feeds: DataFrame, limit_per_feed: int | None = None
) -> DataFrame:
    """Return one entry per URL, keeping the first according to `entry_priority_order`."""
    entries = (
        feeds.selectExpr(
            "seq", "source", "kind", "posexplode(entries) AS (position, entry)"
        )
        .select("seq", "source", "kind", "position", "entry.*")
        .filter("url IS NOT NULL")
    )
    if limit_per_feed is not None:
        entries = top_n(entries, ["position"], limit_per_feed, ["seq"])
    published = coalesce(
        parse_rss_timestamp(col("pub_date")), parse_sitemap_timestamp(col("lastmod"))
    )
    enriched_entries = entries.withColumns(
        {"origin": col("kind"), "published": published}
    )
    columns = ("url", "source", "origin", "title", "published", "seq", "position")
    return first_per_key(
        enriched_entries.select(*columns), ["url"], entry_priority_order()
    )


def build_backfill_queue(responses: DataFrame, articles: DataFrame) -> DataFrame:
    """Return feed URLs that are neither archived nor successfully fetched, with failed attempt counts.

    Listings, fetch attempts and articles are unioned and aggregated once by URL, so a URL repeated
    in every feed is partially aggregated before the shuffle.
    """
    listings = parse_feeds(responses).selectExpr(
        "explode(array_distinct(array_compact(entries.url))) AS url",
        "struct(seq, source, fetched_at) AS listing",
    )
    attempts = responses.filter("kind = 'page'").selectExpr(
        "target AS url", f"status <=> {HTTP_OK} AS loaded"
    )
    fetch_results = attempts.unionByName(articles.selectExpr("url", "true AS loaded"))
    return (
        listings.unionByName(fetch_results, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.min("listing").alias("earliest"),
            count("listing").alias("times_listed"),
            count("loaded").alias("failed_attempts"),
            count_if("loaded").alias("successes"),
        )
        .filter("times_listed > 0 AND successes = 0")
        .selectExpr(
            "url",
            "earliest.source",
            "earliest.fetched_at AS first_listed_at",
            "times_listed",
            "failed_attempts",
        )
    )
