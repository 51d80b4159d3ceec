"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.quality_gam import held_out
from shopsight.llm.text import mixed, text_slices
from shopsight.sources.storage import table_path

#: Buckets that n-grams of one to three characters are hashed into.
BUCKETS = 1 << 15

_letters = np.full(0x110000, -1, np.int8)


def _is_letter(points: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter; each distinct one is looked up once."""
    known = _letters[points]
    if (known < 0).any():
        for p in np.unique(points[known < 0]).tolist():
            _letters[p] = chr(p).isalpha()
        known = _letters[points]
    return known.astype(bool)


def character_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, the text each belongs to, and whether each text has a letter.

    Letters count in lower case, everything else as a blank; n-grams of
    blanks only are left out.
    """
    # Two blanks after each text keep n-grams from spanning two texts.
    texts = [t.lower() + "\n\n" for t in texts.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter(points)
    points = np.where(letter, points, 0).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    grams, owners = [], []
    key, seen = points, letter
    for n in (1, 2, 3):
        if n > 1:
            key = key[:-1] * np.uint64(0x110000) + points[n - 1 :]
            seen = seen[:-1] | letter[n - 1 :]
        grams.append((mixed(key[seen] * np.uint64(3) + np.uint64(n)) & np.uint64(BUCKETS - 1)).astype(np.int32))
        owners.append(owner[: len(key)][seen])
    return np.concatenate(grams), np.concatenate(owners), np.bincount(owner[letter], minlength=len(texts)) > 0


@dataclass
class LanguageModel:
    """Languages in order, and for each the log-probability of every bucket and its own.

    ``limit`` and ``spread`` tell texts in these languages from others, by
    their mean log-probability per n-gram: the limit lies halfway between the
    language's own texts and those of the other languages, and ``spread`` is
    the standard deviation of a single n-gram.
    """

    languages: list[str]
    grams: np.ndarray
    prior: np.ndarray
    limit: np.ndarray
    spread: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of the likeliest language, its probability, whether the text has a letter and is familiar.

        A text is unfamiliar if its n-grams are as unlikely in that language
        as those of a foreign text.  Short texts get the benefit of chance.
        """
        grams, owner, lettered = character_grams(texts)
        sums = np.array([np.bincount(owner, own[grams], len(texts)) for own in self.grams]) + self.prior[:, None]
        best = sums.argmax(0)
        n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        mean = (sums.max(0) - self.prior[best]) / n
        familiar = mean >= self.limit[best] - 3 * self.spread[best] / np.sqrt(n)
        return best, 1 / np.exp(sums - sums.max(0)).sum(0), lettered, familiar


def train_language_model(docs: DataFrame, max_docs: int = 50_000, smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams per language over documents with a ``lang``, in Spark.

    About ``max_docs`` documents are used, those with the smallest hashed ids.
    The driver gets one count per language and bucket.
    """
    known = docs.where("lang is not null").select(
        F.col("doc_id"), F.col("lang").cast("string"), F.col("text").cast("string")
    )
    share = max_docs / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, limit=1 << 18):
            coded = pc.dictionary_encode(batch.column("lang"))
            names, lang = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            grams, owner, _ = character_grams(batch.column("text"))
            found = np.bincount(lang[owner] * BUCKETS + grams, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            docs_of = np.bincount(lang, minlength=len(names))
            for name, own, n in zip(names, found, docs_of):
                # The last place counts the documents.
                sums[name] = sums.get(name, 0) + np.append(own, n)
        for name, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(own[at], pa.int64())],
                ["lang", "bucket", "n"],
            )

    counts = known.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.lang for r in rows})
    table = np.zeros((len(languages), BUCKETS + 1))
    for r in rows:
        table[languages.index(r.lang), r.bucket] = r.n
    seen = table[:, :-1]
    grams = np.log((seen + smoothing) / (seen + smoothing).sum(1, keepdims=True))
    own = (seen * grams).sum(1) / np.maximum(seen.sum(1), 1)
    spread = np.sqrt((seen * (grams - own[:, None]) ** 2).sum(1) / np.maximum(seen.sum(1), 1))
    foreign = seen.sum(0) - seen
    # A language without others to compare with is held against n-grams that it never had.
    others = np.where(foreign.sum(1) > 0, (foreign * grams).sum(1) / np.maximum(foreign.sum(1), 1), grams.min(1, initial=0))
    prior = np.log(table[:, -1] / max(table[:, -1].sum(), 1))
    return LanguageModel(languages, grams, prior, (own + others) / 2, spread)


def identify_language(model: LanguageModel, text: str = "text") -> F.Column:
    """Struct of ``lang``, ``score`` and ``familiar`` for the whole text.

    A text that is null or has no letter gets ``und``, 0 and false.
    ``familiar`` is false too if the text is in none of the model's languages.
    """
    names = np.array([*model.languages, "und"], dtype=object)

    @F.arrow_udf("lang string, score double, familiar boolean")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores, known = [], [], []
        for batch in text_slices(iter([pa.record_batch([texts], ["text"])]), limit=1 << 18):
            if not model.languages:
                langs += ["und"] * batch.num_rows
                scores.append(np.zeros(batch.num_rows))
                known.append(np.zeros(batch.num_rows, dtype=bool))
                continue
            best, score, lettered, familiar = model.predict(batch.column("text"))
            langs += names[np.where(lettered, best, len(names) - 1)].tolist()
            scores.append(np.where(lettered, score, 0.0))
            known.append(lettered & familiar)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)])),
             pa.array(np.concatenate(known or [np.zeros(0, dtype=bool)]))],
            ["lang", "score", "familiar"],
        )

    # Filters on the result then stay above it, so that it is computed once.
    return identify.asNondeterministic()(F.col(text).cast("string"))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of each document by a model that never saw a quarter of them.

    One row per input row; repeated rows are predicted alike, and an empty
    table gives no rows.
    """
    model = train_language_model(docs.where(~held_out(4, 2)))
    found = docs.select("doc_id", identify_language(model).alias("found"))
    return found.select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of the documents table."""
    return document_languages(spark.read.parquet(table_path(data_dir, "documents")))
