"""Extract articles from ingested web pages as plain-text fields or Markdown."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_extract_all,
    split,
    transform,
    trim,
    try_element_at,
)

from tickloom.functions.text import is_not_blank
from tickloom.functions.timestamps import (
    parse_article_timestamp,
    parse_sitemap_timestamp,
)
from tickloom.news.bodies import parse_bodies
from tickloom.news.markup import Element, HtmlPage
from tickloom.sources.replies import filter_successful_responses

Selectors = Mapping[str, Sequence[str]]

# The `tag.class` selectors for each field, with fallbacks for other page layouts.
DEFAULT_SELECTORS = {
    "title": ("h1.title", "h1.detail-title"),
    "short_description": ("p.summary", "h2.detail-sapo"),
    "content": ("div.article-body", "div.detail-cmain"),
    "time_text": ("span.date", "div.detail-time"),
    "author": ("span.author", "div.author-name"),
}

# Maps each field to its keys in JSON-LD and analytics scripts, and to its meta tag names.
METADATA_NAMES = {
    "tags": ("keywords|tags|articleTags", ("news_keywords", "keywords", "article:tag")),
    "category": ("articleSection|articleCategory|category", ("article:section",)),
    "author": ("author|articleAuthor", ("author", "article:author")),
    "published": (
        "datePublished|articlePublishDate|published",
        ("article:published_time",),
    ),
    "headline": ("headline", ("og:title",)),
    "image": ("thumbnailUrl", ("og:image",)),
}
QUOTED_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""


def _select_pages(responses: DataFrame) -> DataFrame:
    pages = filter_successful_responses(responses, "page")
    return pages.selectExpr("seq", "target AS url", "source", "fetched_at", "body")


def _find_field_elements(
    page: HtmlPage, overrides: Selectors
) -> dict[str, Element | None]:
    return {
        name: page.find(overrides.get(name, selectors))
        for name, selectors in DEFAULT_SELECTORS.items()
    }


def extract_articles(
    responses: DataFrame,
    sites: Mapping[str, Selectors] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract each page's fields as plain text; `sites` overrides selectors by source and field.

    `keep` lists request columns to pass through: `source`, `fetched_at` or both.
    """
    sites = dict(sites or {})

    def extract_fields(body: str, source: str) -> dict:
        elements = _find_field_elements(HtmlPage(body), sites.get(source, {}))
        return {name: element and element.text() for name, element in elements.items()}

    schema = ", ".join(f"{name} string" for name in DEFAULT_SELECTORS)
    extracted = parse_bodies(_select_pages(responses), extract_fields, schema)
    return extracted.select("seq", "url", *keep, *DEFAULT_SELECTORS)


def _extract_metadata_values(field: str) -> Column:
    """Extract a field's values from a page's scripts, falling back to its meta tags.

    A script value may be a string, a list of strings, or an object with a `name` key. Blank
    values are ignored.
    """
    keys, meta_names = METADATA_NAMES[field]
    named_object = r"""(?:\[?\s*\{[^{}]*?\bname["']?\s*:\s*)?"""
    pattern = rf"""\b(?:{keys})["']?\s*:\s*{named_object}({QUOTED_STRING_PATTERN}|\[(?:\s*{QUOTED_STRING_PATTERN}\s*,?)++\s*\])"""

    def drop_blanks(values: Column) -> Column:
        return F.filter(values, lambda value: is_not_blank(value))

    def parse_literal(literal: Column) -> Column:
        json_array = concat(lit("["), btrim(literal, lit("[], \n")), lit("]"))
        return drop_blanks(from_json(json_array, "array<string>"))

    script_values = transform(
        regexp_extract_all("scripts", lit(pattern), 1), parse_literal
    )
    meta_values = array(
        *(drop_blanks(try_element_at("meta", lit(name))) for name in meta_names)
    )
    return get(
        F.filter(
            concat(script_values, meta_values), lambda values: array_size(values) > 0
        ),
        0,
    )


def to_markdown(
    responses: DataFrame, sites: Mapping[str, Selectors] | None = None
) -> DataFrame:
    """Convert each page's title, summary and body to Markdown, and extract tags and metadata."""
    sites = dict(sites or {})

    def convert_page(body: str, source: str) -> dict:
        page = HtmlPage(body)
        elements = _find_field_elements(page, sites.get(source, {}))
        elements["content"] = elements["content"] or page.find(["article"])
        parts_by_tag = {
            "h1": elements["title"],
            "p": elements["short_description"],
            "div": elements["content"],
        }
        parts = [
            Element(tag, children=part.children)
            for tag, part in parts_by_tag.items()
            if part
        ]
        texts = {
            name: part.text()
            for name, part in elements.items()
            if part and name != "content"
        }
        return {
            **texts,
            "markdown": Element("div", children=parts).markdown() or None,
            "scripts": "\n".join(script.text() for script in page.tagged("script")),
            "meta": list(page.meta().items()),
        }

    schema = """title string, time_text string, author string, markdown string, scripts string,
        meta map<string, array<string>>"""
    pages = parse_bodies(_select_pages(responses), convert_page, schema).withColumns(
        {
            f"declared_{field}": _extract_metadata_values(field)
            for field in METADATA_NAMES
        }
    )
    tags = transform(split(concat_ws(",", "declared_tags"), ","), lambda tag: trim(tag))
    published = coalesce(
        parse_sitemap_timestamp(get("declared_published", 0)),
        parse_article_timestamp(col("time_text"), col("fetched_at")),
    )
    return pages.select(
        "seq",
        "url",
        "source",
        coalesce("title", get("declared_headline", 0)).alias("title"),
        "markdown",
        array_distinct(array_remove(tags, "")).alias("tags"),
        get("declared_category", 0).alias("category"),
        coalesce("author", get("declared_author", 0)).alias("author"),
        published.alias("published"),
        get("declared_image", 0).alias("image_url"),
    )
