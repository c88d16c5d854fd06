import pytest
from pyspark.sql.functions import col, format_string

from rationlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    UrlRule,
    canonical_url,
    classify_urls,
)
from rationlens.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.net", "/en/"),
]


def make_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_equivalent_urls_share_canonical_form(spark):
    variants = [
        "http://example.com/a?x=1&y=2",
        "https://WWW.Example.COM:443/a/?y=2&x=1#top",
        "ftp://someone@example.com./a?utm_source=feed&x=1&&y=2",
    ]
    other_urls = [
        "http://example.com/A?x=1&y=2",
        "http://example.com:8080/a",
        "http://m.example.com/",
        "nothing",
        None,
    ]
    canonical = [
        row[0]
        for row in make_urls_df(spark, variants + other_urls)
        .select(canonical_url(col("url")))
        .collect()
    ]
    assert canonical[:3] == ["example.com/a?x=1&y=2"] * 3
    assert canonical[3:] == [
        "example.com/A?x=1&y=2",
        "example.com:8080/a",
        "m.example.com",
        None,
        None,
    ]


def test_rules_override_blocklist_and_edge_case_urls_are_classified(spark):
    long_path = "/" + "x" * 100_000
    expected = [
        (
            "http://A.Example.NET/en/1?q=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
            True,
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK, False),
        ("http://example.net?x", "example.net", "", None, ALLOW, False),
        ("http://planet/x", "planet", "/x", None, ALLOW, False),
        (
            "http://É.example.com/a\nb#://c",
            "É.example.com",
            "/a\nb",
            None,
            ALLOW,
            False,
        ),
        ("https://www.example.com/bad/", "www.example.com", "/bad/", None, BLOCK, True),
        ("https://www.example.com/bad/", "www.example.com", "/bad/", None, BLOCK, True),
        (f"x://example.org{long_path}", "example.org", long_path, None, ALLOW, False),
        ("example.net/en/", "", "", None, ALLOW, False),
        ("", "", "", None, ALLOW, False),
        (None, "", "", None, ALLOW, False),
    ]
    blocklist_df = make_urls_df(
        spark,
        ["http://a.example.net/en/1?q=/de/", *["http://example.com/bad"] * 2, "", None],
    )
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]),
        "host",
        "listed",
        "page",
        "canonical",
        "block",
    )
    classified_df = classify_urls(
        pages_df, with_conflicting_columns(blocklist_df, "canonical"), RULES
    )
    assert classified_df.columns == [
        "url",
        "page",
        "canonical",
        "block",
        "host",
        "path",
        "rule",
        "verdict",
        "listed",
    ]
    assert_same_rows(
        classified_df,
        [(row[0], "extra", "extra", "extra", *row[1:]) for row in expected],
    )


def test_handles_empty_input_or_blocklist(spark):
    urls_df = make_urls_df(spark, ["http://example.com/"])
    empty_df = make_urls_df(spark, [])
    assert classify_urls(empty_df, urls_df, RULES).collect() == []
    assert [row.verdict for row in classify_urls(urls_df, empty_df).collect()] == [
        ALLOW
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select(
        "id", col("id").cast("string").alias("canonical")
    )
    hits_df = (
        BlockedBloomFilter.of(keys_df.where("id < 5000"))
        .probe(keys_df)
        .where("possible_hit")
    )
    assert hits_df.where("id < 5000").count() == 5000
    assert hits_df.where("id >= 5000").count() < 75


@pytest.mark.parametrize("bits_per_url", [0.1, 16])
def test_bloom_filter_false_positives_do_not_block_urls(spark, bits_per_url):
    pages_df = spark.range(3000).select(
        "id", format_string("http://example.com/%d", "id").alias("url")
    )
    classified_df = classify_urls(
        pages_df, pages_df.where("id % 3 = 0"), bits_per_url=bits_per_url
    )
    assert sorted(
        row.id for row in classified_df.collect() if row.verdict == BLOCK
    ) == list(range(0, 3000, 3))
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
