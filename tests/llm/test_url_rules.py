"""URL rules against a direct reading of their definition, and against SQL over the pages table."""

from __future__ import annotations

import os

import duckdb

from shopsight.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, page_verdicts_job

URLS = [
    None, "", "no scheme", "http://", "https://ORG", "https://org/", "https://a.org/x?y=/es/", "http://Example.ORG/es/1",
    "http://www.example.org/en/17", "http://www.example.org/en/27", "http://badexample.org/es/", "http://x.com/de/#f",
    "http://x.com/DE/", "http://x.com?/de/", "http://a..com/fr/\nb", "x://y://com/fr/", "http://org./", "http://É.com/de/",
    "http://example.org/es/1", "http://example.org/es/1", "http://" + "a." * 3000 + "com/de/" + "x" * 20000,
]
RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("EXAMPLE.org", "/en/1", "block"), ("com", "/fr/", "allow"),
    ("com", "/de/", "block"), ("com", "/de/", "allow"), ("x.com", None, "block"), (None, "/", "block"), ("com", "/", None),
]


def by_definition(url):
    """Host, path, rule and verdict of one URL, all rules tried in turn."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((i for i, c in enumerate(rest) if c in "/?#"), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    best = None
    for rule_host, rule_path, verdict in RULES:
        if rule_host is None or verdict is None or not host:
            continue
        rule_host, rule_path = rule_host.lower(), rule_path or ""
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            best = max(best or (0,), (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict))
    return (host, path, best[2], best[3]) if best else (host, path, None, "allow")


def test_rules_by_definition(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict").collect()
    assert len(found) == len(URLS)
    for row in found:
        assert tuple(row)[1:] == by_definition(URLS[row.page_id]), URLS[row.page_id]


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r)[1:] for r in judge_urls(pages, rules.limit(0)).collect()] == [("a.org", "/", None, "allow")]


def test_pages_table_against_sql(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
        expected = db.execute(PAGE_VERDICTS_SQL).fetchall()
    assert sorted(map(tuple, page_verdicts_job(spark, folder).collect())) == sorted(expected)
