"""Quality rules learned as a decision list: readable threshold conjunctions on text statistics."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import stored
from shopsight.sources.storage import table_path

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"

#: Statistics that rules may test, as SQL over the columns of :func:`text_statistics`.
FEATURES = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column, window: int = 8) -> Column:
    """Words that lie in a run of ``window`` words which the text holds twice or more."""

    def covered(runs: Column) -> Column:
        def count(ranked: Column) -> Column:
            same = lambda k, other: ranked[k]["run"] == F.get(ranked, other)["run"]
            twice = F.filter(
                F.sequence(F.lit(0), F.size(ranked) - 1),
                lambda k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)),
            )
            places = F.sort_array(F.transform(twice, lambda k: ranked[k]["at"]))
            # Each repeated run adds the words that the one before it didn't reach.
            start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
            return F.aggregate(
                places,
                start,
                lambda acc, at: F.struct(
                    (acc["n"] + F.least(F.lit(window), at - acc["last"])).alias("n"), at.alias("last")
                ),
                lambda acc: acc["n"],
            )

        ranked = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(ranked, count))

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - window + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, 0).otherwise(_let(hashes, lambda h: _let(runs(h), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text; a null text counts as empty.

    Words are runs without ASCII white space.  ``word_chars`` are their code
    points, ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside 8-word runs that occur twice or more.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    left_out = lambda chars: F.length("text") - F.length(F.translate("text", chars, ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, _BLANKS, "")) > 0)

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), _repeat_words(words).alias("repeated"))

    words = F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "")
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    counted = rows.select(
        "doc_id",
        _let(words, counts).alias("w"),
        of_lines.alias("l"),
        F.length(F.translate("text", _BLANKS, "")).cast("long").alias("word_chars"),
        left_out(SYMBOLS).cast("long").alias("n_symbols"),
        left_out("ABCDEFGHIJKLMNOPQRSTUVWXYZ!").cast("long").alias("n_capitals"),
    )
    return counted.select(
        "doc_id",
        F.col("w.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("l.n") - F.col("l.distinct")).cast("long").alias("n_dup_lines"),
        F.col("w.repeated").cast("long").alias("n_repeat_words"),
        "n_capitals",
        F.col("l.n").cast("long").alias("n_lines"),
    )


#: A condition on one feature's bin: (feature number, first bin, last bin).
Condition = tuple[int, int, int]


def _grow(cells: list, start: list[Condition], bins: int, features: int) -> list[Condition]:
    """Add the conditions that gain most information about bad rows, until only bad rows are left."""
    rule = list(start)
    while True:
        inside = [c for c in cells if _covers(rule, c[0])]
        bad, good = sum(c[1] for c in inside), sum(c[2] for c in inside)
        if not bad or not good or len(rule) >= 4:
            return rule
        base, best = log2(bad / (bad + good)), (0.0, None)
        for f in range(features):
            by_bin = [[0, 0] for _ in range(bins)]
            for key, b, g in inside:
                by_bin[key[f]][0] += b
                by_bin[key[f]][1] += g
            for cut in range(1, bins):
                for low, high in ((0, cut - 1), (cut, bins - 1)):
                    b, g = (sum(x[i] for x in by_bin[low : high + 1]) for i in (0, 1))
                    gain = b * (log2(b / (b + g)) - base) if b else 0.0
                    best = max(best, (gain, (f, low, high)), key=lambda x: x[0])
        if best[1] is None or best[0] < 1e-9:
            return rule
        rule.append(best[1])


def _covers(rule: list[Condition], key: tuple[int, ...]) -> bool:
    return all(low <= key[f] <= high for f, low, high in rule)


def _worth(rule: list[Condition], cells: list) -> tuple[float, int]:
    """Share of bad rows among those a rule covers (with one row added to each side), and their number."""
    inside = [c for c in cells if _covers(rule, c[0])]
    bad, good = sum(c[1] for c in inside), sum(c[2] for c in inside)
    return (bad + 1) / (bad + good + 2), bad


def learn_rules(cells: list, bins: int, features: int, precision: float = 0.85, most: int = 12) -> list[list[Condition]]:
    """Sequential covering over counted cells ``(bins, fold, bad, good)``.

    Each rule is grown on fold 0 and loses trailing conditions while that
    doesn't make it worse on fold 1.  Rows that it covers are then set aside.
    Learning ends when the next rule falls below ``precision`` over both folds.
    """
    rules: list[list[Condition]] = []
    while len(rules) < most:
        left = [c for c in cells if not any(_covers(r, c[0]) for r in rules)]
        folds = [[(key, b, g) for key, fold, b, g in left if fold == k] for k in (0, 1)]
        rule = _grow(folds[0], [], bins, features)
        while len(rule) > 1 and _worth(rule[:-1], folds[1])[0] >= _worth(rule, folds[1])[0]:
            rule = rule[:-1]
        share, bad = _worth(rule, folds[0] + folds[1])
        if not rule or share < precision or not bad:
            break
        rules.append(rule)
    return rules


def decision_list(statistics: DataFrame, labels: DataFrame, bins: int = 8) -> Column:
    """Learn when to reject a text, as one Spark condition over its statistics (true: keep).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  All labelled
    rows are counted by Spark in a grid of ``bins`` quantile bins per
    statistic; only this grid, at most ``4 * bins ** 5`` counts, reaches the
    driver.  Without labels every text is kept.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    rows = statistics.join(known.dropDuplicates(["doc_id"]), "doc_id").select(
        "doc_id", "quality", *[F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    )
    shares = [k / bins for k in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(name, shares, 10_000).alias(name) for name in FEATURES]).first()
    edges = [sorted(set(found[name] or [])) for name in FEATURES]
    binned = [
        reduce(lambda a, b: a + b, [(F.col(name) > edge).cast("int") for edge in e], F.lit(0))
        for name, e in zip(FEATURES, edges)
    ]
    counted = rows.groupBy(
        F.array(*binned).alias("bins"), F.pmod(F.xxhash64("doc_id"), F.lit(3)).eqNullSafe(0).cast("int").alias("fold")
    ).agg(F.count_if(F.col("quality") == 0), F.count_if(F.col("quality") == 1))
    cells = [(tuple(r[0]), r[1], r[2], r[3]) for r in counted.collect()]
    keep = F.lit(True)
    for rule in reversed(learn_rules(cells, bins, len(FEATURES))):
        condition = F.lit(True)
        for f, low, high in rule:
            value = F.expr(list(FEATURES.values())[f])
            if low and low <= len(edges[f]):
                condition &= value > edges[f][low - 1]
            if high < len(edges[f]):
                condition &= value <= edges[f][high]
        keep = F.when(condition, False).otherwise(keep)
    return keep


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document, whether it fails the base rules, and whether it is kept.

    Base rules: under 20 words, or over 30% of the words in repeated runs.
    What passes them goes through the learned decision list.  One row per
    input row; null and empty texts fail, an empty table gives no rows.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    keep = decision_list(statistics, labels)
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & keep).alias("kept"),
    )


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the documents table by rules learned from the labels table."""
    tables = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return quality_verdicts(*tables)
