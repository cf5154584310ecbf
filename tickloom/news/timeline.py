"""Combine each company's profile, news and corporate events into one timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tickloom.functions.clock import trading_date
from tickloom.news.articles import match_articles_to_symbols
from tickloom.operators.scans import NameFilter, in_values
from tickloom.operators.universe import stocks

PROFILE_COLUMNS = ("symbol", "organ_name", "exchange", "industry", "listed_shares")


def company_timeline(
    listing: DataFrame,
    articles: DataFrame,
    events: DataFrame,
    symbols: NameFilter = None,
    kinds: NameFilter = None,
) -> DataFrame:
    """Return timeline records for listed companies; `kind` is "profile", "news" or an event type.

    Spark skips the articles scan when `kinds` excludes news.
    """
    companies = (
        stocks(listing).filter(in_values("symbol", symbols)).select(*PROFILE_COLUMNS)
    )
    news = match_articles_to_symbols(articles, companies).select(
        "symbol",
        lit("news").alias("kind"),
        trading_date(coalesce("publish_time", "fetched_at")).alias("event_date"),
        "title",
        "url",
    )
    event_records = events.selectExpr(
        "symbol",
        "event_type AS kind",
        "public_date AS event_date",
        "event_title AS title",
        "value",
    )
    records = news.unionByName(event_records, allowMissingColumns=True).unionByName(
        companies.selectExpr("symbol", "'profile' AS kind"), allowMissingColumns=True
    )
    return companies.join(records.filter(in_values("kind", kinds)), "symbol")
