"""Byte-pair encoding and decoding in batched NumPy merge rounds.

The symbols of many words lie in one flat array.  Every round finds each
word's lowest-ranked neighbouring pair by binary search over the sorted pair
keys, and merges all its places at once, until no word has a known pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.text import ragged_take, text_slices
from shopsight.llm.tokens import WordStore, tokenizer_path
from shopsight.sources.storage import table_path

#: How byte-level tokenizers of this family split text before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that print in Latin-1 stand for themselves; the others take the
    characters from code point 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        # One sorted key for each mergeable pair, with its rank and the merged id.
        self.width = max([*vocab.values(), *self.special.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])[order]
        # The bytes of every id, back to back.
        texts = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        texts |= {i: token.encode("utf-8") for token, i in self.special.items()}
        pieces = [texts.get(i, b"") for i in range(self.width)]
        self.lengths = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _pair_places(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Place in the sorted keys of each symbol's pair with the next one, -1 if there is none."""
        places = np.full(len(symbols), -1)
        keys = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        places[:-1] = np.where((self.keys[at] == keys) & (word[:-1] == word[1:]), at, -1)
        return places

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of ``words`` and the number of ids of each; no merge crosses two words."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_words = [], []
        none = len(self.ranks)
        while len(symbols):
            places = self._pair_places(symbols, word)
            rank = np.where(places >= 0, self.ranks[places], none)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(first, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = lowest == none
            if over.any():
                done_ids.append(symbols[over])
                done_words.append(word[over])
                keep = ~over
                symbols, word, places = symbols[keep], word[keep], places[keep]
                rank, lowest = rank[keep], lowest[keep]
                if not len(symbols):
                    break
            hit = rank == lowest
            # In a run of overlapping places (as in "aaa") every second one merges.
            run = hit & np.concatenate(([False], hit[:-1]))
            if run.any():
                index = np.arange(len(hit))
                begin = np.maximum.accumulate(np.where(hit & ~run, index, 0))
                hit &= (index - begin) % 2 == 0
            symbols[hit] = self.merged[places[hit]]
            keep = ~np.concatenate(([False], hit[:-1]))
            symbols, word = symbols[keep], word[keep]
        if not done_ids:
            return np.zeros(0, np.uint32), sizes
        words_of = np.concatenate(done_words)
        order = np.argsort(words_of, kind="stable")
        return (
            np.concatenate(done_ids)[order].astype(np.uint32),
            np.bincount(words_of, minlength=len(words)),
        )

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of text units and the number of ids of each: split into words, then merge."""
        marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        words: list[str] = []
        counts = np.zeros(len(units), np.int64)
        own: list[tuple[int, int]] = []
        for i, unit in enumerate(units):
            text, at, before = unit.decode("utf-8"), 0, len(words)
            if "<|" in text:
                for m in marks.finditer(text):
                    words += SPLIT.findall(text[at : m.start()])
                    own.append((len(words), self.special[m[0]]))
                    words.append("")
                    at = m.end()
                text = text[at:]
            words += SPLIT.findall(text)
            counts[i] = len(words) - before
        flat, lengths = self.encode_words([w.encode("utf-8") for w in words])
        if own:
            parts = np.split(flat, np.cumsum(lengths)[:-1])
            for i, token in own:
                parts[i] = np.array([token], np.uint32)
            flat, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum(counts)]
        return flat, np.diff(ends, prepend=0)

    def decode(self, flat: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no valid UTF-8 become U+FFFD."""
        data = ragged_take(self.bytes, self.starts[flat], self.lengths[flat]).tobytes()
        at = np.concatenate(([0], np.cumsum(self.lengths[flat])))[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


_loaded: dict[str, tuple[ByteBpe, WordStore]] = {}


def byte_bpe(path: str) -> tuple[ByteBpe, WordStore]:
    """This worker's vocabulary at ``path`` and its store of encoded text units."""
    if path not in _loaded:
        bpe = ByteBpe(path)
        _loaded[path] = bpe, WordStore(bpe.encode_units, blanks=True)
    return _loaded[path]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode whole texts with the byte-level BPE file at path ``tokenizer``.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and
    ``n_tokens``, one row per input row, repeated rows included.  A null or
    empty text has no ids, a null ``doc_id`` stays null, an empty table gives
    no rows, and other input columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = byte_bpe(tokenizer)[1]
        for batch in text_slices(batches):
            flat, at = store.text_ids(batch.column("text"))
            data = flat.tobytes()
            ids = [data[4 * a : 4 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(np.diff(at), pa.int64())],
                ["doc_id", "ids", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Turn the ``ids`` of :func:`encode_documents` back into ``text``; its other columns stay.

    Special tokens keep their text, a null ``ids`` gives an empty text, and
    an existing column ``text`` is replaced.
    """
    kept = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)[0]
        for batch in text_slices(batches, "ids"):
            ids = batch.column("ids").to_pylist()
            at = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)))
            texts = bpe.decode(np.frombuffer(b"".join(ids), np.uint32), at)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"]
            )

    return kept.mapInArrow(decode, kept.withColumn("text", F.lit("")).schema)


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    path = tokenizer_path("byte_bpe_50k.json")
    return decode_documents(encode_documents(docs, path), path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the documents table."""
    return encoded_documents(spark.read.parquet(table_path(data_dir, "documents")))
