"""Deduplication, cleaning, timestamp normalization and monitoring of crawled articles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    trim,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from tickloom.conventions import WILDCARD
from tickloom.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    to_local_timestamp,
    trading_date,
)
from tickloom.functions.text import WORD_CHAR_PATTERN, clean_text, is_not_blank, tokens
from tickloom.functions.timestamps import parse_article_timestamp
from tickloom.relational.keys import first_per_key

TEXT_FIELDS = ("title", "short_description", "content")

# Lookback of each time frame in seconds. The implicit "all" frame includes every article.
TIME_FRAMES = {"24h": DAY, "7d": 7 * DAY, "30d": 30 * DAY}

# URL tracking tables are hash-partitioned into this many buckets, so a small batch scans only a few.
URL_BUCKETS = 32


def deduplicate_by_url(articles: DataFrame) -> DataFrame:
    """Keep the first fetched article for each URL."""
    return first_per_key(articles, ["url"])


def deduplicate_by_title(articles: DataFrame) -> DataFrame:
    """Keep the first article per title, since sites republish stories. Null titles count as equal."""
    return first_per_key(articles, ["title"])


def url_bucket() -> Column:
    """Return the URL's hash bucket, used to partition URL tracking tables."""
    return pmod(xxhash64("url"), URL_BUCKETS).cast("int")


def with_fetch_date(articles: DataFrame) -> DataFrame:
    """Add the local `fetch_date` and its `fetch_month`."""
    fetch_date = trading_date("fetched_at")
    return articles.withColumns(
        {"fetch_date": fetch_date, "fetch_month": trunc(fetch_date, "month")}
    )


def clean_articles(
    articles: DataFrame, columns: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Convert the text columns to plain text."""
    return articles.withColumns({name: clean_text(name) for name in columns})


def latest_fetch_time(articles: DataFrame) -> Column:
    """Return the latest `fetched_at` as a scalar subquery, used in place of the current time."""
    return articles.agg(F.max("fetched_at")).scalar()


def normalize_times(articles: DataFrame) -> DataFrame:
    """Add `published`, parsed from `publish_text` if needed, and its `local_time` as a string."""
    parsed_time = parse_article_timestamp(trim("publish_text"), col("fetched_at"))
    with_published = articles.withColumn(
        "published", coalesce("publish_time", parsed_time)
    )
    return with_published.withColumn(
        "local_time", to_local_timestamp("published").cast("string")
    )


def _publish_range_aggs() -> list[Column]:
    return [
        F.min("publish_time").alias("first_published"),
        F.max("publish_time").alias("last_published"),
    ]


def source_coverage(
    articles: DataFrame,
    as_of: datetime | None = None,
    time_frames: Mapping[str, int] = TIME_FRAMES,
) -> DataFrame:
    """Compute article count, publish time range and field fill rates per source and time frame.

    A drop in a fill rate indicates that the site has changed its layout.
    """
    is_populated = {name: is_not_blank(name) for name in (*TEXT_FIELDS, "author")}
    is_populated["publish_time"] = isnotnull("publish_time")
    # Reduce the text columns to flags first to avoid shuffling full text.
    flags = {f"{name}_share": flag.cast("int") for name, flag in is_populated.items()}
    now = latest_fetch_time(articles) if as_of is None else lit(as_of)
    age = col("age")
    labels = [
        when(age.between(0, seconds * MICROS_PER_SECOND), name)
        for name, seconds in time_frames.items()
    ]
    return (
        deduplicate_by_url(articles.withColumns(flags))
        .withColumn("age", unix_micros(now) - unix_micros("publish_time"))
        .withColumn("time_frame", explode(array_compact(array(*labels, lit("all")))))
        .groupBy("source", "time_frame")
        .agg(
            count("*").alias("article_count"),
            *_publish_range_aggs(),
            *(avg(n).alias(n) for n in flags),
        )
    )


def topic_mentions(
    articles: DataFrame, patterns: Mapping[str, str], text_col: str = "title"
) -> DataFrame:
    """Count articles matching each topic's pattern, ignoring case, per source and overall."""
    topic_matches = (
        struct(
            lit(topic).alias("topic"), col(text_col).rlike(f"(?iU){regex}").alias("hit")
        )
        for topic, regex in patterns.items()
    )
    return (
        articles.select("source", "publish_time", inline(array(*topic_matches)))
        .withColumn("publish_time", when(col("hit"), col("publish_time")))
        .withColumn("source", explode(array_distinct(array("source", lit(WILDCARD)))))
        .groupBy("topic", "source")
        .agg(
            count_if("hit").alias("article_count"),
            (count_if("hit") / count("*")).alias("share"),
            *_publish_range_aggs(),
        )
    )


def match_articles_to_symbols(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Join each URL's first fetched article to every `symbol` that exactly matches a word in it.

    Exploded words carry only the article's `seq`, and no text is shuffled to pick first fetches.
    """
    words = regexp_extract_all(
        concat_ws(" ", *TEXT_FIELDS), lit(f"{WORD_CHAR_PATTERN}+"), 0
    )
    candidates = articles.select("seq", explode(array_distinct(words)).alias("symbol"))
    return deduplicate_by_url(articles).join(
        candidates.join(symbols, "symbol", "left_semi"), "seq"
    )


def symbol_mentions(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count the headlines that contain each symbol as a word.

    Words are equi-joined to symbols, so the cost does not multiply with the number of symbols.
    """
    symbol_words = symbols.select("symbol", lower("symbol").alias("word"))
    title_words = articles.withColumn(
        "word", explode(array_distinct(tokens("title", 1)))
    )
    counts = (
        title_words.join(symbol_words, "word", "left_semi")
        .groupBy("word")
        .agg(
            count("*").alias("article_count"),
            count_distinct("source").alias("source_count"),
            *_publish_range_aggs(),
        )
    )
    return symbol_words.join(counts, "word", "left").drop("word").fillna(0)
