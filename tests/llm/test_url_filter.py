"""Test URL parsing, allow/block rules and the Bloom filter applied before the exact join."""

import pytest
from pyspark.sql.functions import col, count, count_if, format_string

from shelfpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    flag_bloom_candidates,
    canonical_url,
    filter_urls,
)
from tests.comparison import assert_same_rows
from tests.llm import corpora

PAGES_SCHEMA = "page_id long, url string"
RULES = [UrlRule(BLOCK, "test"), UrlRule(ALLOW, "shop.test", "/en/")]


def test_canonicalizes_url_variants(spark):
    # The username is a dummy value.
    canonical_by_url = {
        "HTTPS://user@WWW.Example.org:443/A/b/?utm_source=x&z=1&a=2#top": "example.org/A/b?a=2&z=1",
        "http://example.org./A/b?a=2&&z=1": "example.org/A/b?a=2&z=1",
        "http://example.org:8080/#?a=1": "example.org:8080",
        "http://m.example.org?gclid=1": "m.example.org",
        "example.org/a": None,
        "file:///a": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in canonical_by_url], "url string")
    assert_same_rows(
        urls.withColumn("canonical", canonical_url(col("url"))),
        canonical_by_url.items(),
    )


def test_rules_take_precedence_over_blocklist(spark):
    long_path = "/" + "a" * 100_000
    expected = [
        (
            1,
            "http://A.Shop.TEST/en/1?x=/de/",
            "a.shop.test",
            "/en/1",
            "shop.test/en/",
            ALLOW,
        ),
        (2, "http://myshop.test/en/1", "myshop.test", "/en/1", "test/", BLOCK),
        (3, "http://shop.test/en", "shop.test", "/en", "test/", BLOCK),
        (4, "http://shop.test?to=http://b/c", "shop.test", "", None, ALLOW),
        (
            5,
            "https://shop.test/en/listed",
            "shop.test",
            "/en/listed",
            "shop.test/en/",
            ALLOW,
        ),
        *[
            (
                6,
                "https://www.example.org/bad/#top",
                "www.example.org",
                "/bad/",
                None,
                BLOCK,
            )
        ]
        * 2,
        (7, "http://ÄB.example/\nx", "Äb.example", "/\nx", None, ALLOW),
        (8, f"http://example.org{long_path}", "example.org", long_path, None, ALLOW),
        (9, "example.org/bad", "", "", None, ALLOW),
        (None, "", "", "", None, ALLOW),
        (None, None, "", "", None, ALLOW),
    ]
    pages = spark.createDataFrame([row[:2] for row in expected], PAGES_SCHEMA)
    blocklist_urls = ["http://example.org/bad"] * 2 + [
        "http://shop.test/en/listed",
        "",
        None,
    ]
    blocklist = spark.createDataFrame([(url,) for url in blocklist_urls], "url string")
    verdicts = filter_urls(
        corpora.with_conflicting_columns(pages, "host", "listed"), blocklist, RULES
    )
    assert_same_rows(
        verdicts.select("page_id", "url", "host", "path", "rule", "verdict"), expected
    )
    corpora.assert_conflicting_columns_preserved(verdicts.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls = spark.range(60_000).withColumn(
        "_canonical", format_string("example.org/%d", "id")
    )
    candidates = flag_bloom_candidates(urls, urls.filter("id < 10000")).filter(
        "_may_be_listed"
    )
    n_true_positives, n_candidates = candidates.agg(
        count_if(col("id") < 10_000), count("*")
    ).first()
    assert n_true_positives == 10_000 and n_candidates < 10_150


@pytest.mark.parametrize("max_blocks", [1, 1_000])
def test_exact_join_removes_all_false_positives(spark, max_blocks):
    pages = spark.range(5_000).withColumn(
        "url", format_string("http://example.org/%d", "id")
    )
    verdicts = filter_urls(pages, pages.filter("id % 7 = 0"), max_blocks=max_blocks)
    expected = [(n, BLOCK if n % 7 == 0 else ALLOW) for n in range(5_000)]
    assert_same_rows(verdicts.select("id", "verdict"), expected)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://example.org/")], PAGES_SCHEMA)
    assert filter_urls(pages, pages.limit(0)).first().verdict == ALLOW
    assert not filter_urls(pages.limit(0), pages, RULES).collect()
