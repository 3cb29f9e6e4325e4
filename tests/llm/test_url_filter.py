"""Test URL rule matching against hand-written expected verdicts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martline.llm import url_filter
from martline.llm.queries import URL_RULES
from martline.llm.url_filter import RuleIndex, find_keys, classify_urls

RULES_SCHEMA = "verdict string, host string, path string"

# All URLs are synthetic test data.
URL_VERDICT_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/en/#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?next=/es/", "example.org", "", None, "allow"),
    ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://Ü.com/de/ü\n://a.org/", "Ü.com", "/de/ü\n://a.org/", "com/de/", "block"),
    ("ftp://a.both.test", "a.both.test", "", "both.test", "block"),
    (
        f"http://{'a.' * 50_000}com/de/{'x' * 99_999}",
        f"{'a.' * 50_000}com",
        f"/de/{'x' * 99_999}",
        "com/de/",
        "block",
    ),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_find_keys_resolves_hash_collisions_by_comparing_keys():
    entries = pa.record_batch({"digest": [-5, 7, 7, 7], "key": ["a", "b", "c", "d"]})
    key_indices, entry_indices = find_keys(
        entries, pa.array(["d", "x", "a", "b", "y"]), np.array([7, 7, -5, 7, 9])
    )
    assert (key_indices.tolist(), entry_indices.tolist()) == ([0, 2, 3], [3, 0, 1])


@pytest.fixture(
    params=[{}, {"SEGMENT_BYTES": 100}, {"MAX_INDEX_BYTES": 100}],
    ids=["one file", "segments", "joined"],
)
def any_index_size(request, monkeypatch):
    for name, value in request.param.items():
        monkeypatch.setattr(url_filter, name, value)


def test_longest_matching_rule_takes_precedence(spark, any_index_size):
    edge_case_rules = [
        ("allow", "both.test", ""),
        ("block", "Both.test", None),
        ("block", None, "/"),
        (None, "com", "/"),
    ]
    rules = RuleIndex(
        spark.createDataFrame([*URL_RULES, *URL_RULES, *edge_case_rules], RULES_SCHEMA)
    )
    pages_df = spark.createDataFrame(
        [row[:1] for row in URL_VERDICT_CASES], "url string"
    )
    pages_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("host", "path", "rule", "verdict")}
    )
    assert Counter(classify_urls(pages_df, rules).collect()) == Counter(
        URL_VERDICT_CASES
    )


def test_longer_host_breaks_tie_between_equal_length_rules(spark, any_index_size):
    rules = RuleIndex(
        spark.createDataFrame(
            [("block", "test", "/ab"), ("allow", "a.test", "/")], RULES_SCHEMA
        )
    )
    pages_df = spark.createDataFrame(
        [("x://a.test/ab", 1, 2)], "url string, key int, domain int"
    )
    assert classify_urls(pages_df, rules).drop("url").collect() == [
        (1, 2, "a.test", "/ab", "a.test/", "allow")
    ]


def test_oversized_rule_index_is_not_distributed_to_executors(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", 100)
    files_before = set(spark.sparkContext.listFiles)
    RuleIndex(spark.createDataFrame(URL_RULES, RULES_SCHEMA))
    assert set(spark.sparkContext.listFiles) == files_before


def test_handles_empty_rules_and_empty_input(spark):
    rules = RuleIndex(spark.createDataFrame([], RULES_SCHEMA))
    pages_df = spark.createDataFrame([("a://b.test/",)], "url string")
    assert classify_urls(pages_df, rules, default="block").select(
        "rule", "verdict"
    ).collect() == [(None, "block")]
    assert classify_urls(pages_df.limit(0), rules).collect() == []
