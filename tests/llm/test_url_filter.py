import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif

from ordermill.llm.url_filter import BlockList, SiteRule, canonical_url, classify_urls
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tests.rows import make_df

RULES = [
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("allow", "example.com", "/en/"),
]


def pages(spark, urls):
    return with_conflicting_columns(
        make_df(spark, list(enumerate(urls)), "page_id long, url string")
    )


def test_longest_matching_rule_takes_precedence_with_block_list_fallback(spark):
    cases = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/listed": ("example.com", "/EN/listed", "com/", "allow"),
        "http://example.com?next=http://example.com/en/": (
            "example.com",
            "",
            None,
            "allow",
        ),
        "http://example.com:81/en/": ("example.com:81", "/en/", None, "allow"),
        "https://WWW.bad.example/x/#top": ("www.bad.example", "/x/", None, "block"),
        "x\n://ÄB.example/a\nb": ("Äb.example", "/a\nb", None, "allow"),
        "http://long.example/"
        + "a/" * 50_000: ("long.example", "/" + "a/" * 50_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    block_list_df = pages(
        spark,
        [
            "http://bad.example/x",
            "http://bad.example/x",
            "http://example.com/EN/listed",
            "",
            None,
        ],
    )
    pages_df = pages(spark, cases).withColumn("page_id", nullif("page_id", lit(0)))
    classified_df = classify_urls(
        pages_df.union(pages_df), BlockList.of(block_list_df), RULES
    )
    assert to_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == Counter([*cases.values()] * 2)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified_df))


def test_equivalent_urls_share_a_canonical_url(spark):
    equivalent_urls = [
        "http://a.example/p/q?x=1&y=2",
        "https://me@WWW.A.example.:443//p/./q/?y=2&utm_source=z&x=1#top",
    ]
    distinct_urls = [
        "http://a.example/P/q?x=1&y=2",
        "http://a.example:81/p/q?x=1&y=2",
        "http://a.example/p/q",
        "nothing",
    ]
    actual = [
        url
        for (url,) in to_tuples(
            pages(spark, equivalent_urls + distinct_urls).select(
                canonical_url(col("url"))
            )
        )
    ]
    assert (
        actual[:2] == ["a.example/p/q?x=1&y=2"] * 2
        and len(set(actual)) == 5
        and actual[-1] is None
    )


@pytest.mark.parametrize(
    ("bits_per_url", "false_hits"), [(16, range(20)), (2, range(1000, 3001))]
)
def test_exact_join_removes_filter_false_positives(
    spark, without_broadcasts, bits_per_url, false_hits
):
    urls = [f"http://site{n % 7}.example/{n}" for n in range(4000)]
    block_list = BlockList.of(pages(spark, urls[:1000]), bits_per_url)
    classified_rows = classify_urls(
        pages(spark, urls[:1] * 2000 + urls), block_list
    ).collect()
    assert sorted(
        row.page_id for row in classified_rows if row.verdict == "block"
    ) == list(range(3000))
    assert (
        len(classified_rows) == 6000
        and sum(row.possible_hit and not row.listed for row in classified_rows)
        in false_hits
    )


def test_handles_empty_block_list_and_empty_input(spark):
    empty_block_list = BlockList.of(pages(spark, []))
    assert to_tuples(
        classify_urls(pages(spark, ["http://a.example/"]), empty_block_list).select(
            "verdict"
        )
    ) == [("allow",)]
    assert classify_urls(pages(spark, []), empty_block_list, RULES).isEmpty()
