"""Tests for the Bloom filter cascade and URL rules, using synthetic sites."""

import pytest
from pyspark.sql.functions import col

from lossbook.llm.cascade import build_cascade
from lossbook.llm.urls import apply_url_rules
from tests.support import make_df, get_physical_plan, collect_sorted

RULES_SCHEMA = "verdict string, host string, path string"


def make_keys_df(spark, end, step=1):
    return spark.range(0, end, step).select("id", col("id").cast("string").alias("key"))


def test_later_levels_correct_every_false_positive(spark):
    universe_df = make_keys_df(spark, 60_000)
    cascade = build_cascade(
        make_keys_df(spark, 90_000, 7), universe_df.union(universe_df)
    )
    is_member = col("id") % 7 == 0
    assert len(cascade.levels) >= 3
    assert (
        universe_df.filter(cascade.levels[0].accepts(col("key")) & ~is_member).count()
        > 100
    )
    assert universe_df.filter(cascade.contains(col("key")) != is_member).isEmpty()
    assert cascade.size_bytes < 2 * 60_000 / 7


def test_cascade_exceeding_max_bytes_raises(spark):
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(
            make_keys_df(spark, 1_000), make_keys_df(spark, 2_000), max_bytes=100
        )


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    rules = [
        ("block", "Shop.test", "/"),
        ("allow", "shop.test", "/help"),
        ("block", "a.shop.test", "/he"),
        ("allow", "both.test", ""),
        ("block", "both.test", ""),
        ("allow", "bad.test", "/about"),
        (None, "test", "/"),
        ("block", "test", None),
    ]
    expected = [
        ("http://a.shop.test/help", "a.shop.test/he", "block"),
        ("http://b.shop.test/help/1", "shop.test/help", "allow"),
        ("http://bad.test/about", "bad.test/about", "allow"),
        ("http://both.test", "both.test", "block"),
        ("http://notbad.test/", None, "allow"),
        ("http://shop.test/x", "shop.test/", "block"),
        ("http://www.BAD.test?q", None, "block"),
        (None, None, "allow"),
        (None, None, "allow"),
    ]
    pages_df = make_df(
        spark, [(row[0], 1, 2) for row in expected], "url string, HOST int, verdict int"
    )
    blocklist_df = make_df(
        spark, [("bad.test",), ("bad.test",), (None,), ("",)], "host string"
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, rules * 2, RULES_SCHEMA), blocklist_df
    )
    assert collect_sorted(result_df, "url", "rule", "verdict") == expected
    assert "Join" not in get_physical_plan(result_df)


def test_empty_rules_and_blocklist_allow_all_urls(spark):
    pages_df = make_df(spark, [("http://a.test/",)], "url string")
    result_df = apply_url_rules(
        pages_df, make_df(spark, [], RULES_SCHEMA), make_df(spark, [], "host string")
    )
    assert collect_sorted(result_df, "rule", "verdict") == [(None, "allow")]
