"""Test indexed rule matching against a brute-force check of every rule on every URL."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from partflow.llm.queries import SITE_POLICY, filter_urls
from partflow.llm.url_filter import (
    UNWANTED_PATTERNS,
    index_by_rarest_token,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.building import make_df
from tests.llm.corpora import sort_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING"
SITES_SCHEMA = "verdict STRING, host STRING, path STRING"
PATTERNS_SCHEMA = "verdict STRING, pattern STRING"
# These URLs are synthetic test data.
URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "x://com",
        "x://com/",
        "x://telecom/",
        "x://a.com?/",
    ),
    *("HTTP://WWW.Example.COM/en/1", "x://example.com/EN/", "x://badexample.com/en/"),
    *(
        "x://a.www.example.com/en/",
        "x://example.com/en",
        "x://example.com:80/en/",
        "x://É.net/fr/",
    ),
    *("x://a.net/es/#/fr/", "x://a.org/?to=http://b.net/es/", "x://a.org/b.net/es/"),
    "x://a\n.com/",
    *("x://ads.a.org/", "x://roads.org/", "x://a.org/Setup.EXE", "x://a.org/a.exe.txt"),
    *(
        "x://a.org/banner/1/b.gif",
        "x://casino.com/",
        "x://my-casino.org",
        "x://casinos.org",
    ),
    *(
        "x://a.org/casino/history",
        "x://a.org/(a+b)",
        "x://wiki.org",
        "x://wiki.org.evil.io/",
    ),
]


def classify_url_brute_force(page_id, url, sites, patterns):
    url_match = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = url_match.groups() if url_match else ("", "", "")
    host = host.encode().lower().decode()
    site_matches = [
        (len(site + path_prefix), verdict, site + path_prefix)
        for verdict, site, path_prefix in sites
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    if site_matches:
        return page_id, host, path, max(site_matches)[2], max(site_matches)[1], None
    regex_by_symbol = {
        "||": r"^([^/?]*\.)?",
        "|": r"\Z",
        "*": ".*",
        "^": r"([^a-z0-9]|^|\Z)",
    }

    def pattern_to_regex(pattern):
        symbols = re.findall(r"\|\||.", pattern)
        return "".join(
            regex_by_symbol.get(symbol, re.escape(symbol)) for symbol in symbols
        )

    pattern_matches = [
        (len(pattern), verdict, pattern)
        for verdict, pattern in patterns
        if re.search(
            pattern_to_regex(pattern), host + path + query, re.IGNORECASE | re.DOTALL
        )
    ]
    return (
        page_id,
        host,
        path,
        None,
        *max(pattern_matches, default=(0, "allow", None))[1:],
    )


def test_stored_pages_match_brute_force(spark, data_root):
    pages = pq.read_table(data_root / "sf0.1/pages.parquet", columns=["page_id", "url"])
    patterns = [("block", pattern) for pattern in UNWANTED_PATTERNS]
    expected = [
        classify_url_brute_force(*p.values(), SITE_POLICY, patterns)
        for p in pages.to_pylist()
    ]
    assert sort_rows(filter_urls(spark, data_root / "sf0.1").collect()) == sort_rows(
        expected
    )


def test_edge_case_urls_and_rules_match_brute_force(any_spark):
    sites = [*SITE_POLICY, ("allow", "wiki.org", ""), ("allow", "net", "/fr/")]
    patterns = [
        ("block", pattern) for pattern in (*UNWANTED_PATTERNS, "(a+b)", "vil*o")
    ]
    patterns.append(("allow", "/casino/history|"))
    rules_df = compile_site_rules(
        make_df(any_spark, SITES_SCHEMA, [*sites, *sites, ("block", None, "/")])
    )
    rules_df = rules_df.union(
        compile_pattern_rules(
            make_df(any_spark, PATTERNS_SCHEMA, [*patterns, ("block", "")])
        )
    )
    rows = [*enumerate(URLS), *[(None, URLS[8])] * 20]
    conflicting_columns = dict.fromkeys(
        ["host", "rule", "token", "verdict"], lit("unrelated")
    )
    pages_df = make_df(any_spark, PAGES_SCHEMA, rows).withColumns(conflicting_columns)
    expected = [classify_url_brute_force(*row, sites, patterns) for row in rows]
    assert sort_rows(apply_url_rules(pages_df, rules_df).collect()) == sort_rows(
        expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = [("block", "||big.small.com/par"), ("block", "x*")]
    rules_df = compile_pattern_rules(make_df(spark, PATTERNS_SCHEMA, patterns))
    tokens_df = make_df(
        spark, "token STRING", [("com",)] * 3 + [("big",)] * 2 + [("small",)]
    )
    index = index_by_rarest_token(rules_df, tokens_df).collect()
    assert sorted(row.token for row in index) == ["", "small"]


def test_default_verdict_applies_without_rules(spark):
    rules_df = compile_site_rules(make_df(spark, SITES_SCHEMA, []))
    classified_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, [(1, "x://a/b")]), rules_df, default="block"
    )
    assert classified_df.collect() == [(1, "a", "/b", None, "block", None)]
