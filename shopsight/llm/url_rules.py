"""Allow and block rules for web addresses, looked up by hashes.

Every URL is expanded into the expressions that a rule for it could have: a
suffix of its host and the beginning of its path.  Expressions and rules meet
by the first bytes of their digests, the whole digests confirm a hit, and of
all rules that fit, the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import stored
from shopsight.sources.storage import table_path

#: Rules that may go to every executor, under 20 MB.  Beyond it both sides are shuffled.
BROADCAST_RULES = 100_000

#: Hexadecimal digits of the short hashes by which expressions and rules are joined.
PREFIX_DIGITS = 8

#: The rules for the pages table: host, path and verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: str | Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # The blank keeps a host apart from the path: no rule's host ends where its path begins by chance.
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def hashed_rules(rules: DataFrame) -> DataFrame:
    """``prefix``, ``digest``, ``verdict``, and the number of labels and path characters of each rule.

    A null path is empty, so it fits the whole host.  Rules without a host or
    a verdict are left out, and of equal rules ``block`` wins.
    """
    host, path = _lower(F.col("host")), F.coalesce("path", F.lit(""))
    digest = _digest(host, path)
    rows = rules.where("host is not null and verdict is not null").select(
        F.left(digest, F.lit(PREFIX_DIGITS)).alias("prefix"),
        digest.alias("digest"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("characters"),
    )
    return rows.groupBy("prefix", "digest", "labels", "characters").agg(F.max("verdict").alias("verdict"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``: ``url``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's.  Of equally long rules the one with the longer host wins.
    URLs that no rule fits are left out.
    """
    known = stored(hashed_rules(rules), "url-rules")
    # One entry per shape that rules have, however many rules there are.
    shapes = [(r.labels, r.characters) for r in known.select("labels", "characters").distinct().collect()]
    if not shapes:
        return urls.select("url", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    shape = F.array(*(F.struct(F.lit(n).alias("labels"), F.lit(m).alias("characters")) for n, m in shapes))
    parts = urls.select("url").where(F.instr("url", "://") > 0).distinct()
    parts = parts.select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    labels = F.size(F.split("host", r"\."))
    fits = F.filter(shape, lambda s: (s.labels <= labels) & (s.characters <= F.length("path")))
    expression = F.transform(
        fits,
        lambda s: F.struct(
            F.call_function("substring_index", F.col("host"), F.lit("."), -s.labels).alias("host"),
            F.left(F.col("path"), s.characters).alias("path"),
        ),
    )
    expressions = parts.select("url", F.inline(expression)).select(
        "url", "host", "path", _digest(F.col("host"), F.col("path")).alias("own_digest")
    )
    expressions = expressions.withColumn("prefix", F.left("own_digest", F.lit(PREFIX_DIGITS)))
    known = known.select("prefix", "digest", "verdict")
    hits = expressions.join(F.broadcast(known) if known.count() <= BROADCAST_RULES else known, "prefix")
    rule = F.concat("host", "path")
    found = F.when(
        F.col("own_digest") == F.col("digest"),
        F.struct(F.length(rule).alias("length"), F.length("host").alias("host_length"), rule.alias("rule"), "verdict"),
    )
    best = hits.select("url", found.alias("found")).where("found is not null").groupBy("url").agg(F.max("found").alias("found"))
    return best.select("url", "found.rule", "found.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row by ``rules`` (``host``, ``path``, ``verdict``).

    Returns one row per input row, repeated rows included: ``row`` (a struct
    of all input columns, so no names clash), ``host``, ``path``, ``rule``
    (host and path of the longest fitting rule, or null) and ``verdict``
    (that rule's, or ``default``).  A null URL, or one without ``://``, has an
    empty host and path, and no rule fits it.  Empty tables of pages give no
    rows, and without rules every page gets ``default``.
    """
    best = stored(fitting_rules(pages, rules), "url-verdicts")
    best = best.select(F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.col("verdict").alias("_verdict"))
    judged = pages.join(best, pages["url"] == best["_url"], "left")
    return judged.select(
        F.struct(*(pages[c] for c in pages.columns)).alias("row"),
        url_host(pages["url"]).alias("host"),
        url_path(pages["url"]).alias("path"),
        F.col("_rule").alias("rule"),
        F.coalesce("_verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the page rules on every URL of the pages table."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
split AS (
    SELECT page_id, url,
           coalesce(translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT rule_host || rule_path FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
        ORDER BY length(rule_host || rule_path) DESC LIMIT 1) AS rule,
       coalesce((SELECT rule_verdict FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
        ORDER BY length(rule_host || rule_path) DESC LIMIT 1), 'allow') AS verdict
FROM split
"""
