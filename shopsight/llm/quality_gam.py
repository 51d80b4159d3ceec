"""Quality classifier: a generalised additive model with pairwise interactions.

Cyclic boosting of shallow trees learns one lookup table per text statistic
and one per pair of statistics.  A score adds up the table entries of a text's
bins, so each part of a decision can be read from the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.text import IS_SPACE, joined_bytes, mixed, run_hashes, span_hashes, text_slices, word_spans
from shopsight.sources.storage import table_path

#: What the model sees of a text, in the order of :func:`text_features`.
FEATURES = [
    "symbols_per_char", "capitals_per_char", "repeated_words", "repeated_lines", "chars_per_word", "words_per_line", "words",
]

#: Words of a run that counts as repeated if the text holds it twice.
RUN = 8

_SYMBOL, _CAPITAL = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!")] = True


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per feature and one column per text; null, empty and blank texts have only zeros."""
    data, offsets = joined_bytes(pc.fill_null(texts, ""))
    if not len(texts):
        return np.zeros((len(FEATURES), 0))
    starts, ends, first = word_spans(data, offsets)
    line_ends = np.flatnonzero(data == 0x0A)
    line_starts = np.append(0, line_ends[:-1] + 1)
    worded = np.diff(np.searchsorted(starts, np.append(line_starts, len(data)))) > 0
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    hashes = span_hashes(data, np.append(starts, line_starts), np.append(ends, line_ends))
    n_words, total = np.diff(first), lambda mask: np.add.reduceat(mask, offsets[:-1], dtype=np.int64)

    def in_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
        return mixed(values + mixed(text.astype(np.uint64) + np.uint64(1)))

    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    n_lines = np.bincount(line_text, minlength=len(texts))
    unlike = np.unique(in_text(hashes[len(starts) :], line_text), return_index=True)[1]
    repeated_lines = n_lines - np.bincount(line_text[unlike], minlength=len(texts))

    text = np.repeat(np.arange(len(texts)), n_words)
    runs = run_hashes(hashes[: len(starts)], RUN)
    whole = np.flatnonzero(text[: len(runs)] == text[len(text) - len(runs) :])
    runs = in_text(runs[whole], text[whole])
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    twice = whole[order[np.append(same, False) | np.append(False, same)]] if len(order) else order
    cover = np.bincount(twice, minlength=len(text) + 1) - np.bincount(twice + RUN, minlength=len(text) + 1)
    repeated_words = np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=len(texts))

    chars = total(~IS_SPACE[data] & ((data & 0xC0) != 0x80))
    per = lambda count, of: count / np.maximum(of, 1)
    return np.array([
        per(total(_SYMBOL[data]), chars), per(total(_CAPITAL[data]), chars), per(repeated_words, n_words),
        per(repeated_lines, n_lines), per(chars, n_words), per(n_words, n_lines), n_words.astype(float),
    ])


def _sliced_features(texts: pa.Array) -> np.ndarray:
    """:func:`text_features` of a whole batch, in slices of bounded size."""
    slices = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])])
    return np.concatenate([np.zeros((len(FEATURES), 0)), *(text_features(s.column("text")) for s in slices)], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges of each feature, its table of log-odds, and a table for some pairs of features."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Bin number of each value; the input has a row per feature."""
        return np.array([np.searchsorted(e, x, side="left") for e, x in zip(self.edges, features)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Sum of the table entries that each column of ``bins`` selects."""
        total = np.full(bins.shape[1], self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(features)), -30, 30)))


def _leaf(gradient, weight, ridge: float = 1.0):
    return gradient / (weight + ridge)


def _gain(gradient, weight, ridge: float = 1.0):
    return gradient**2 / (weight + ridge)


def _line_tree(gradient: np.ndarray, weight: np.ndarray, splits: int) -> np.ndarray:
    """Leaf value per bin of a tree that cuts one feature's bins at most ``splits`` times."""
    g, w = (np.concatenate(([0.0], np.cumsum(x))) for x in (gradient, weight))
    cuts = [0, len(gradient)]
    for _ in range(splits):
        best = (1e-9, None)
        for low, high in zip(cuts, cuts[1:]):
            at = np.arange(low + 1, high)
            if len(at):
                gains = _gain(g[at] - g[low], w[at] - w[low]) + _gain(g[high] - g[at], w[high] - w[at])
                gains = gains - _gain(g[high] - g[low], w[high] - w[low])
                best = max(best, (gains.max(), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([
        np.full(high - low, _leaf(g[high] - g[low], w[high] - w[low])) for low, high in zip(cuts, cuts[1:])
    ])


def _cross_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts both features of a pair once."""
    def quarters(x: np.ndarray) -> np.ndarray:
        upper = np.cumsum(np.cumsum(x, 0), 1)[:-1, :-1]
        rows, columns = np.cumsum(x.sum(1))[:-1, None], np.cumsum(x.sum(0))[None, :-1]
        return np.array([upper, rows - upper, columns - upper, x.sum() - rows - columns + upper])

    if min(gradient.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    g, w = quarters(gradient), quarters(weight)
    gains = _gain(g, w).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values, out = _leaf(g[:, i, j], w[:, i, j]), np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return float(gains[i, j] - _gain(gradient.sum(), weight.sum())), out


def fit_additive_model(
    features: np.ndarray, good: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.15, interactions: int = 4
) -> AdditiveModel:
    """Boost the tables feature by feature, then those of the pairs that still gain most.

    ``features`` has a row per feature and a column per text, ``good`` is 0 or
    1.  Without texts, or with only one kind, the score is constant.
    """
    shares = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x, shares)) if len(x) else np.zeros(0) for x in features]
    mean = (good.sum() + 0.5) / (len(good) + 1)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if not len(good) or good.min() == good.max():
        return model
    own = model.bins(features)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    total = model.log_odds(own)
    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            gradient, weight = (np.bincount(own[f], x, len(table)) for x in slopes())
            step = rate * _line_tree(gradient, weight, splits=3)
            table += step
            total += step[own[f]]

    def grid(a: int, b: int) -> list[np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cell = own[a] * shape[1] + own[b]
        return [np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in slopes()]

    gains = {pair: _cross_tree(*grid(*pair))[0] for pair in combinations(range(len(edges)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:interactions]
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in chosen}
    for _ in range(rounds // 2):
        for (a, b), table in model.pairs.items():
            step = rate * _cross_tree(*grid(a, b))[1]
            table += step
            total += step[own[a], own[b]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> AdditiveModel:
    """Fit on the labelled documents among ``docs``, at most about ``max_rows`` of them.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  With more
    labels, those with the smallest hashed ids are taken.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows pairs of numbers go to every executor, so the texts stay where they are.
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        values = pa.array(_sliced_features(texts).T.ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)), values)

    rows = labelled.select("quality", features(F.col("text").cast("string")).alias("features")).collect()
    table = np.array([(r.quality, *r.features) for r in rows], dtype=float).reshape(-1, 1 + len(FEATURES)).T
    order = np.lexsort(table)
    return fit_additive_model(table[1:, order], table[0, order])


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Score whole texts: the input rows in the struct ``row``, and ``score`` (0 to 1, higher is better).

    Null and empty texts are scored as texts without words.  Every input row
    gives one row; an empty table gives none.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_sliced_features(texts)))

    # Filters on the score then stay above it, so that it is computed once.
    score = score.asNondeterministic()
    return docs.select(F.struct(*docs.columns).alias("row"), score(F.col("text").cast("string")).alias("score"))


def held_out(divisor: int, remainder: int) -> F.Column:
    """True for documents kept out of training, chosen by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of each document by a model that never saw a third of the labels."""
    model = train_quality_model(docs.where(~held_out(3, 1)), labels)
    scored = quality_scores(docs.select("doc_id", "text"), model).select("row.doc_id", "score")
    return scored.select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table by its labels."""
    tables = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return document_quality(*tables)
