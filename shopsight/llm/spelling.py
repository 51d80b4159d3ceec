"""Group spelling variants: rare words beside much more frequent words that differ by one character.

Two words one edit apart keep at least one of two disjoint halves of the
longer word, in place or moved by one.  So one word offers its halves
(chunks), the other its runs of the same lengths at the places within one
shift (grams), and an equi-join brings them together.  A common half would
still join many unlike words.  The rest of the word has the edit then, so the
same cut is made once more in the rest, and the key holds that part too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.tables import stored
from shopsight.llm.text import joined_bytes, text_slices

#: Text bytes whose words are counted together before they are shuffled.
COUNT_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to A-Z, a-z or U+00C0 to U+00FF (lead byte C3)."""
    lead = data == 0xC3
    inside = _LETTER[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def _words(texts: pa.Array) -> pa.Array:
    """All words of ``texts`` one after another, A-Z in lower case."""
    data, _ = joined_bytes(texts)
    inside = letter_bytes(data)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    sizes = edges[1::2] - edges[::2]
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]]))


def word_counts(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """How often each word of at least ``min_length`` characters stands in the ``text`` column: ``word`` and ``n``.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with only
    A-Z put in lower case.  Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=COUNT_BYTES):
            found = _words(batch.column("text")).value_counts()
            words, n = found.field("values"), found.field("counts")
            long = pc.greater_equal(pc.utf8_length(words), min_length)
            yield pa.RecordBatch.from_arrays([words.filter(long).cast(pa.string()), n.filter(long)], ["word", "n"])

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _keys(shift: int) -> F.Column:
    """Keys under which a word meets words of its length plus ``shift`` (0 or 1).

    The longer word is cut in halves and these in halves again.  Each key is
    the word without one of the four parts; a shorter word lacks one character there.
    """
    size = F.length("word") + shift
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    return F.array(*(
        F.struct(
            size.alias("size"),
            F.lit(part).alias("part"),
            F.concat(
                F.left(F.col("word"), cuts[part].cast("int")),
                F.substr(F.col("word"), (cuts[part + 1] - shift + 1).cast("int")),
            ).alias("kept"),
        )
        for part in range(4)
    ))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct ``word`` of at least four characters and ``n``.
    Returns each pair once, as ``a``, ``n_a``, ``b`` and ``n_b``.
    """
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.inline(_keys(0)))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.inline(F.concat(_keys(0), _keys(1))))
    met = chunks.join(grams, ["size", "part", "kept"])
    # Of two words of one length, each meets the other; one of the two ways is enough.
    once = (F.length("b") < F.length("a")) | (F.col("a") < F.col("b"))
    met = met.where(once & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "n_a", "b", "n_b").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the last form, doubling the steps; returns ``word`` and ``root``."""
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left")
        step = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        roots, moved = step.select("word", "root"), not step.where("moved").isEmpty()
    return roots


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Assign rare words to the frequent word that they are probably a misspelling of.

    Words are those of :func:`word_counts` with at least ``min_length`` (four
    or more) characters that occur ``min_count`` times or more in all texts
    together.  A word's ``form`` is the most frequent word one edit away
    (ties: the first in code-point order), if it is at least ``ratio`` times
    (more than one) as frequent.  ``root`` follows the forms to the last one.

    Returns one row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``
    (words one edit away) and ``form_n``.  A word without a form has null
    there and is its own root.  Null and empty texts have no words, repeated
    rows count as often as they occur, an empty table gives no rows, and all
    columns but ``text`` are ignored.
    """
    words = stored(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    best = both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form"))).alias("best")
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    judged = stored(judged, "forms")
    roots = _last_forms(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
