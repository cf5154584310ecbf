"""Test the news pipeline. All feeds, pages and articles, including malformed ones, are synthetic."""

import json
import re
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest

from tests.awkward import EdgeCaseMarket
from tests.builders import (
    article,
    at,
    day,
    frame,
    append_table_file,
    make_response,
    collect_rows,
    stock,
    stopped_at_write,
    table,
    collect_values,
)
from tickloom.functions.clock import to_local_timestamp
from tickloom.functions.text import clean_text, snake_case
from tickloom.jobs import news as jobs
from tickloom.jobs.crawl import build_history
from tickloom.news import articles, feeds, pages, trends
from tickloom.news.markup import HtmlPage
from tickloom.plans.lookups import company_timeline

RSS = """<rss xmlns:atom="urn:atom"><channel><link>home</link>
    <item><atom:link href="x"/><link> a?x=1&amp;y=2 </link><title><![CDATA[A <b>&]]></title>
        <pubDate>Fri, 02 Jan 2023 10:30:00 +0700</pubDate></item>
    <item><link>a?x=1&amp;y=2</link><title>Later</title></item>
    <item><link>b</link><title> </title><pubDate>Mon, 31 Feb 2023 10:30:00 GMT</pubDate></item>
    <item><link> </link></item><item/>
</channel></rss>"""

SITEMAP = """<?xml version="1.0" encoding="UTF-8"?><s:urlset xmlns:s="urn:sitemap">
    <s:url><s:loc>b</s:loc></s:url>
    <s:url><s:loc>c</s:loc><s:lastmod>2023-01-02</s:lastmod></s:url>
    <s:url><s:loc>đ</s:loc><s:lastmod>2023-01-02T10:30+07:00</s:lastmod></s:url>
</s:urlset>"""

FEEDS = [
    make_response("sitemap", SITEMAP, source="map"),
    make_response("rss", RSS),
    make_response("rss", RSS.replace("<link>b", "<link>cut")[:-5]),
    make_response("rss", RSS.replace("<link>b", "<link>failed"), status=500),
    make_response("sitemap", None, status=None),
]


def test_feed_sync_prefers_rss_over_sitemaps_and_logs_failed_feeds(spark, folder):
    assert collect_rows(
        jobs.sync_feed_entries(table(spark, "replies", FEEDS), folder)
    ) == [
        ("a?x=1&y=2", "site", "rss", "A <b>&", at("10:30")),
        ("b", "site", "rss", None, None),
        ("c", "map", "sitemap", None, datetime(2023, 1, 2, tzinfo=UTC)),
        ("đ", "map", "sitemap", None, at("10:30")),
    ]
    errors = collect_values(
        spark.read.parquet(f"{folder}/failed_feeds"), "problem", "seq"
    )
    assert errors == ["malformed XML", "request failed", "request failed"]


def test_parses_only_well_formed_feeds(spark):
    item = "<channel><item><link>x</link></item></channel>"
    expected_urls_by_body = {
        f"\ufeff<?xml version='1.0'?><!-- c --><!DOCTYPE rss><rss a='1'>{item}</rss>\n": [
            "x"
        ],
        "<urlset><url><image><loc>no</loc></image><loc>\u00a0x\n</loc></url></urlset>": [
            "x"
        ],
        "<urlset><url><loc>a <![CDATA[& ]]>b&#x41; &lt; c</loc></url></urlset>": [
            "a & bA < c"
        ],
        f"<html>{item}</html>": [],
        "<rss/>": [],
        f"<rss>{item}</rss>more": None,
        f"<rss>{item}</rss><rss/>": None,
        f"<rss>{item}": None,
        f"<rss>{item}<open></rss>": None,
        f"<rss>{item}<a>&nbsp;</a></rss>": None,
        "<rss><channel><item><link>a&b</link></item></channel></rss>": None,
        "no markup": None,
        "": None,
    }
    parsed_df = feeds.parse_feeds(
        table(
            spark,
            "replies",
            [make_response("rss", body) for body in expected_urls_by_body],
        )
    )
    urls_df = parsed_df.selectExpr(
        "seq", "IF(problem IS NULL, coalesce(entries.url, array()), NULL) u"
    )
    assert collect_values(urls_df, "u", "seq") == list(expected_urls_by_body.values())


def test_crawl_history_updates_incrementally_and_recovers_from_failure(spark, folder):
    page_template = "<h1 class=title>Own</h1><span class=date>{}</span><div class=article-body>Text</div>"
    responses = [
        *FEEDS,
        make_response("page", None, "b", status=500),
        make_response("page", "<p>Nothing", "c"),
        make_response("page", page_template.format("2 giờ trước"), "b"),
        make_response("page", None, "b", status=404),
        make_response("page", page_template.format("366 ngày trước"), "đ"),
        make_response("page", page_template, "named by no feed"),
    ]
    responses_df = table(spark, "replies", responses)
    columns = ("url", "status", "title", "published")
    initial_df = build_history(responses_df.filter("seq <= 7"), folder)
    assert collect_values(initial_df, "status", "url") == [
        "pending",
        "failed",
        "empty",
        "pending",
    ]
    with stopped_at_write(4):
        build_history(responses_df.filter("seq > 7"), folder)
    assert collect_rows(
        build_history(responses_df.filter("seq > 7"), folder), *columns
    ) == [
        ("a?x=1&y=2", "pending", "A <b>&", at("10:30")),
        ("b", "loaded", "Own", at("10:00")),
        ("c", "empty", None, datetime(2023, 1, 2, tzinfo=UTC)),
    ]
    assert collect_values(spark.read.parquet(f"{folder}/problems"), "seq") == [
        3,
        4,
        5,
        6,
        7,
        9,
    ]


def test_limits_entries_per_feed(spark):
    entries = feeds.extract_feed_entries(
        feeds.parse_feeds(table(spark, "replies", FEEDS)), 1
    )
    assert collect_rows(entries, "url", "origin") == [
        ("a?x=1&y=2", "rss"),
        ("b", "sitemap"),
    ]


def test_backfill_queue_excludes_archived_and_fetched_urls(spark):
    attempts = [("b", 404), ("b", None), ("c", 500), ("c", 200), ("unlisted", 404)]
    responses = FEEDS + [
        make_response("page", None, url, status=status) for url, status in attempts
    ]
    archived_df = table(spark, "articles", [article("đ", None), article("a", None)])
    assert collect_rows(
        feeds.build_backfill_queue(table(spark, "replies", responses), archived_df)
    ) == [
        ("a?x=1&y=2", "site", at("12:00"), 1, 0),
        ("b", "map", at("12:00"), 2, 2),
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P id=a class='wide lead'>One&nbsp; <i>t</i>wo &#38;</P>", "One two &"),
        (
            '<p class="leading">No</p><p class="lead">Yes</p><p class="lead">No</p>',
            "Yes",
        ),
        ("<p class=lead>Open<p>Next", "Open"),
        ("<div><p class=lead>Open <b>bold</div>After", "Open bold"),
        (
            "<p class=lead> </p><p class=lead>Second</p><div class=body>Fallback</div>",
            "Fallback",
        ),
        ("<div class=body>A<div>B</div><br><img src=x></i>C</div>D", "ABC"),
        (
            '<div class=body>A<script>"</div>"</script><style>p{}</style><!-- x -->B</div>',
            "AB",
        ),
        ("<div class=body>" + "<span>" * 5000 + "Deep", "Deep"),
        ("<div class=body>Kept</div><![broken", "Kept"),
        ("<span class=lead>Other tag</span>", None),
    ],
    ids=lambda value: str(value)[:20],
)
def test_selector_text_extraction_matches_browser_parsing(html, expected):
    element = HtmlPage(html).find(["p.lead", "div.body"])
    assert (element and element.text()) == expected


def test_extraction_applies_site_selector_overrides_and_tolerates_null_body(spark):
    html = "<h1 class=title>Usual</h1><h3>Own</h3><div class=author-name>An</div>"
    responses = [
        make_response("page", html),
        make_response("page", html, source="odd"),
        make_response("page", None),
    ]
    extracted_df = pages.extract_articles(
        table(spark, "replies", responses), {"odd": {"title": ["h3"]}}
    )
    assert collect_rows(extracted_df, "title", "author") == [
        ("Own", "An"),
        ("Usual", "An"),
        (None, None),
    ]


def test_markdown_keeps_structure_and_drops_links_and_media(spark):
    html = """<head><meta property="article:section" content="Markets">
        <script type="application/ld+json">{"keywords": "gold, gi\\u00e1 ,gold",
            "author": {"@type": "Person", "name": "An"}, "datePublished": "2023-01-02T03:30:00Z"}
        </script></head>
        <nav>Menu</nav><h1 class=title>Gold <i>up</i></h1><h2 class=detail-sapo>In short</h2>
        <div class=article-body><p>See<b> this </b><a href=/ad>page</a> for 2*3
        <figure><img src=a.jpg><figcaption>Photo</figcaption></figure>
        <h2>Why</h2><ul><li>Rates</li><li>Fear</li></ul><blockquote>Buy</blockquote></div>"""
    data_layer_html = """<script>dataLayer.push({articleTags: ['a', "b"], category: 'Banks'})</script>
        <span class=date>2 giờ trước</span><article>Text</article>"""
    responses_df = table(
        spark,
        "replies",
        [make_response("page", body) for body in (html, data_layer_html, None)],
    )
    columns = ("seq", "markdown", "tags", "category", "author", "published")
    expected_markdown = (
        "# Gold *up*\n\nIn short\n\nSee **this** page for 2\\*3\n\n"
        "## Why\n\n- Rates\n- Fear\n\n> Buy"
    )
    assert collect_rows(pages.to_markdown(responses_df), *columns) == [
        (1, expected_markdown, ["gold", "giá"], "Markets", "An", at("10:30")),
        (2, "Text", ["a", "b"], "Banks", None, at("10:00")),
        (3, None, [], None, None, None),
    ]


def test_clean_text_and_snake_case_normalize_text(spark):
    texts = frame(spark, text=["<b>Up</b> 5 % today", " Đầu \ttư😀 <> 𝐀! ", None])
    result = texts.select(
        snake_case("text").alias("id"), clean_text("text").alias("clean")
    )
    assert collect_rows(result) == [
        ("b_up_b_5_today", "Up 5  today"),
        ("dau_tu", "Đầu tư  𝐀!"),
        (None, ""),
    ]


def test_clean_text_handles_long_input_with_unclosed_tags(spark):
    cleaned_df = frame(spark, text=["<p>" + "<a" * 500_000]).select(clean_text("text"))
    assert cleaned_df.first()[0] == "a" * 500_000


def test_converts_timestamps_to_given_time_zone(spark):
    timestamps_df = frame(spark, time=[at("07:00:00.9"), at("07:00", 180)])
    local_df = timestamps_df.select(
        to_local_timestamp("time", "Europe/Paris").cast("string")
    )
    assert collect_rows(local_df.toDF("text")) == [
        ("2023-01-02 01:00:00",),
        ("2023-07-01 02:00:00",),
    ]


def test_urls_are_deduplicated_before_titles(spark, folder):
    rows = [article("1", "A"), article("1", "B"), article("2", "A"), article("3", "B")]
    archived_df = jobs.sync_articles(table(spark, "articles", rows), folder).articles
    assert collect_values(archived_df, "seq") == [1, 4]


def test_incremental_article_sync_with_failure_matches_full_load(spark, folder):
    articles_df = table(spark, "articles", EdgeCaseMarket(7).articles())
    full_load = jobs.sync_articles(articles_df, f"{folder}/whole")
    assert (full_load.added, full_load.repeats) == (
        full_load.articles.count(),
        articles_df.count() - full_load.added,
    )
    jobs.sync_articles(articles_df.filter("seq <= 60"), folder)
    with stopped_at_write(2):
        jobs.sync_articles(articles_df.filter("seq > 60"), folder)
    rerun = jobs.sync_articles(articles_df.filter("seq > 60"), folder)
    assert rerun.added == 0
    assert collect_rows(rerun.articles) == collect_rows(full_load.articles)


def test_topic_matching_is_case_insensitive(spark):
    rows = [article("1", "GIÁ VÀNG"), article("2", "vàng, bank"), article("3", None)]
    patterns = {"gold": "vàng", "banks": r"\bbank", "oil": "oil"}
    mentions = articles.topic_mentions(table(spark, "articles", rows), patterns)
    expected_counts = [("banks", 1, 1 / 3), ("gold", 2, 2 / 3), ("oil", 0, 0)]
    actual = collect_rows(mentions, "source", "topic", "article_count", "share")
    assert actual == [
        (source, *count) for source in ("*", "site") for count in expected_counts
    ]


def test_company_timeline_matches_symbols_as_case_sensitive_whole_words(
    spark, tmp_path
):
    rows = [
        article("1", "AAA, AAA"),
        article("1", "BBB"),
        article("2", "aaa AAA_ ĐAAA"),
    ]
    event = {
        "symbol": "AAA",
        "event_type": "AGM",
        "public_date": "2023-01-03",
        "value": 2,
    }
    append_table_file(
        tmp_path, "articles", [*rows, article("3", None, content="(BBB)")]
    )
    append_table_file(
        tmp_path, "listing", [stock("AAA"), stock("BBB"), stock("CCC", type="bond")]
    )
    append_table_file(
        tmp_path,
        "replies",
        [make_response("calendar", json.dumps({"events": [event]}))],
    )
    timeline_df = company_timeline(spark, str(tmp_path))
    assert collect_rows(
        timeline_df, "symbol", "kind", "event_date", "url", "value"
    ) == [
        ("AAA", "agm", day(1), None, 2),
        ("AAA", "news", day(0), "1", None),
        ("AAA", "profile", None, None, None),
        ("BBB", "news", day(0), "3", None),
        ("BBB", "profile", None, None, None),
    ]
    assert collect_values(
        company_timeline(spark, str(tmp_path), ["BBB"], ["news"]), "url"
    ) == ["3"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(0)
    words = [f"W{i}" for i in range(3000)]
    weights = [1 / (1 + rank) ** 1.3 for rank in range(3000)]
    lengths = [0, 1, 9000, *(rng.randrange(200) for _ in range(300))]
    return [None, *(" ".join(rng.choices(words[::-1], weights, k=k)) for k in lengths)]


def count_phrases(texts, sizes, stop_words=()) -> Counter:
    counts = Counter()
    for text in filter(None, texts):
        words = [
            word
            for word in re.findall(r"\w{3,}", text.lower())
            if word not in stop_words
        ]
        counts.update(
            " ".join(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)
        )
    return counts


@pytest.mark.parametrize("sizes", [(1, 3), (3, 4, 6)])
def test_pruned_trending_phrases_match_exact_counts(spark, texts, sizes):
    counts = count_phrases(texts, sizes, {"w2998"})
    texts_df = frame(spark, url=range(len(texts)), text=texts)
    top_phrases = trends.trending_phrases(
        texts_df, "text", sizes, stop_words=["W2998"], top=50
    )
    expected = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:50]
    assert [
        row[1:] for row in collect_rows(top_phrases, "rank", "phrase", "occurrences")
    ] == expected


@pytest.mark.parametrize(("share", "partitions"), [(2e-4, 1), (2e-3, 5)])
def test_frequent_phrase_estimates_are_within_error_bounds(
    spark, settings, texts, share, partitions
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    counts = count_phrases(texts, trends.PHRASE_SIZES)
    threshold = share * counts.total()
    texts_df = frame(spark, content=texts).repartition(partitions)
    estimates = collect_rows(
        trends.frequent_phrases(texts_df, share=share, chunk_words=8000)
    )
    assert (
        {row[0] for row in estimates}
        >= {p for p, n in counts.items() if n >= threshold}
        != set()
    )
    for phrase, estimate, total in estimates:
        assert total == counts.total()
        assert (
            0.75 * threshold <= estimate <= counts[phrase] <= estimate + threshold / 4
        )
