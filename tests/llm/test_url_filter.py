"""Tests for URL filtering, checked against a linear scan of the rules. All URLs are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlift.llm.jobs import URL_RULES
from ledgerlift.llm.url_filter import MAX_INDEX_BYTES, DigestIndex, apply_url_rules
from ledgerlift.sources.tables import create_literal_table
from tests.llm.made_up import get_executed_plan, with_clashing_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://WWW.Example.COM/en/a?next=http://x.net/es/#top",
    "http://www.example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com/en",
    "http://example.com",
    "http://example.com?/en/",
    "http://example.com:80/en/",
    "http://É.net/fr/\nline",
    "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000,
    "ftp://net/es/",
    "ftp://net/es/",
]


def reference_match_rules(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        url,
        host,
        path,
        *(max(matching_rules)[2:] if matching_rules else (None, "allow")),
    )


def judged(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(
        pa.table({"url": pa.array(urls, pa.string())})
    ).coalesce(2)
    rules_df = create_literal_table(
        spark, rules, "verdict string, host string, path string"
    )
    result_df = apply_url_rules(with_clashing_columns(pages_df), rules_df, **options)
    return result_df.select("url", "host", "path", "rule", "verdict")


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 0])
def test_index_and_join_strategies_match_reference(spark, max_index_bytes):
    rng = random.Random(1)

    def random_host_and_path(max_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "".join(
            f"/{rng.choice(['', 'x', 'xy'])}" for _ in range(rng.randint(0, 3))
        )

    rules = [
        *URL_RULES,
        *(
            (rng.choice(["allow", "block"]), *random_host_and_path(3))
            for _ in range(120)
        ),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *("https://" + "".join(random_host_and_path(4)) for _ in range(600)),
    ]
    result_df = judged(spark, urls, rules, max_index_bytes=max_index_bytes)
    assert ("Exchange" in get_executed_plan(result_df)) == (max_index_bytes == 0)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        reference_match_rules(url, rules) for url in urls
    )


def test_digest_collisions_are_resolved_by_comparing_keys():
    class LengthIndex(DigestIndex):
        @staticmethod
        def digest(keys):
            return np.array(list(map(len, keys)), np.int64)

    keys = ["a", "bb", "cc", "dd", "eeee"]
    index = LengthIndex(
        pa.record_batch({"key": keys, "digest": LengthIndex.digest(keys)}), 4
    )
    assert index.find(["dd", "zz", "a", "zzzz", "zzzzz", ""]).tolist() == [
        3,
        -1,
        0,
        -1,
        -1,
        -1,
    ]


def test_rules_with_null_fields(spark):
    rules = [("allow", "Good.org", None), ("allow", None, "/"), (None, "org", "/")]
    result_df = judged(
        spark, ["x://good.org", "x://other.org/"], rules, default="block"
    ).sort("url")
    assert [(row.rule, row.verdict) for row in result_df.collect()] == [
        ("good.org", "allow"),
        (None, "block"),
    ]


def test_empty_rules_and_empty_pages(spark):
    assert judged(spark, ["x://a.com/"], []).first().verdict == "allow"
    assert judged(spark, [], URL_RULES).collect() == []


def test_malformed_rule_raises(spark):
    with pytest.raises(Exception, match="malformed URL rule: a.com/"):
        judged(spark, [], [("maybe", "a.com", "/")])
