"""Align the tokens of two tokenizers over the same texts.

Both tokenize the whole text.  Where tokens of both end at the same byte and
the next ones begin with a blank, the text is cut into windows.  Most windows
are words that occur again and again, so a worker aligns each pair of token-id
windows once and looks it up from then on.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.bpe import byte_letters
from shopsight.llm.tables import stored
from shopsight.llm.text import joined_bytes, ragged_take, span_hashes, text_slices, unit_spans
from shopsight.llm.tokens import tokenizer_path
from shopsight.sources.storage import table_path

#: Pairs of tokens, the most frequent first, whose counts go to every executor: about 10 MB.
COMMON_PAIRS = 200_000

#: Windows that a worker remembers, which bounds its memory to about 100 MB.
REMEMBERED = 600_000

#: New windows that are tokenized as one text.
UNITS_AT_ONCE = 2000

#: Bits of a token id in the number of a pair: vocabularies may have about a million entries.
ID_BITS = 20

#: White space in a piece of the subword model.
BLANK = "\u2581"


class Runs:
    """Runs of values in one flat array, added many at a time and taken by their places."""

    def __init__(self, kind: type):
        self._flat, self._ends, self._used = np.zeros(1 << 16, kind), np.zeros(1 << 12, np.int64), 0

    def add(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        begin, used = self._ends[self._used], self._used + len(lengths)
        if begin + len(flat) > len(self._flat):
            self._flat = np.concatenate((self._flat, np.zeros(len(self._flat) // 4 + len(flat), self._flat.dtype)))
        if used >= len(self._ends):
            self._ends = np.concatenate((self._ends, np.zeros(used // 4 + len(lengths), np.int64)))
        self._flat[begin : begin + len(flat)] = flat
        self._ends[self._used + 1 : used + 1] = begin + np.cumsum(lengths)
        self._used = used

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs at ``places`` one after another, and the length of each."""
        begin = self._ends[places]
        lengths = self._ends[places + 1] - begin
        return ragged_take(self._flat, begin, lengths), lengths


class Vocabulary:
    """Tokenize texts that start with a blank, and tell the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self._encode, self._pieces = encode, pieces
        self._sizes = np.array([len(p) for p in pieces])

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids of ``units``, the number of ids of each, and which units their ids give back byte for byte."""
        texts = [u.decode("utf-8") for u in units]
        # Tokens never reach from one unit into the next, so many go through the tokenizer as one text.
        # A unit that ends in white space would join the next one's blank, and goes alone.
        alone = np.array([t[-1].isspace() or BLANK in t for t in texts], dtype=bool)
        counts, whole = np.zeros(len(units), np.int64), np.zeros(len(units), dtype=bool)
        parts, owners = [np.zeros(0, np.int64)], []
        rest = np.flatnonzero(~alone)
        for run in (rest[i : i + UNITS_AT_ONCE] for i in range(0, len(rest), UNITS_AT_ONCE)):
            at = run.tolist()
            ids = np.array(self._encode(["".join([texts[i] for i in at])])[0], np.int64)
            ends = np.append(0, self.ends(ids))
            cuts = np.searchsorted(ends, np.cumsum([len(units[i]) for i in at]))
            if b"".join(map(self._pieces.__getitem__, ids.tolist())) != b"".join([units[i] for i in at]):
                alone[run] = True
                continue
            counts[run], whole[run] = np.diff(cuts, prepend=0), True
            parts.append(ids)
            owners.append(run)
        single = np.flatnonzero(alone)
        for i, ids in zip(single.tolist(), self._encode([texts[i] for i in single.tolist()])):
            counts[i], whole[i] = len(ids), b"".join(map(self._pieces.__getitem__, ids)) == units[i]
            parts.append(np.array(ids, np.int64))
        owners = np.concatenate([*owners, single])
        # Back into the order of the units.
        return np.concatenate(parts)[np.argsort(np.repeat(owners, counts[owners]), kind="stable")], counts, whole

    def ends(self, flat: np.ndarray) -> np.ndarray:
        """Byte position at which each token ends."""
        return np.cumsum(self._sizes[flat])


def byte_level_vocabulary(path: str) -> Vocabulary:
    """The byte-level BPE file at ``path``; strings of special tokens in a text are plain text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    letters, pieces = byte_letters(), [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        pieces[i] = bytes(letters[c] for c in token if c in letters)
    return Vocabulary(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pieces)


def subword_vocabulary(path: str) -> Vocabulary:
    """The sentencepiece model at ``path``, which puts a blank before the text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(BLANK in name.lstrip(BLANK) for name in names):
        raise ValueError("pieces of this model reach across words, so words can't be tokenized on their own")
    pieces = [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(BLANK, " ").encode("utf-8")
        for i, name in enumerate(names)
    ]
    lone = [model.piece_to_id(BLANK)]

    def encode(texts: list[str]) -> list[list[int]]:
        # The model puts no blank before an empty text, so a blank alone is its own piece.
        return [ids or lone for ids in model.encode([t[1:] for t in texts], num_threads=1)]

    return Vocabulary(encode, pieces)


def _runs_of(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), values)


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id of a group once: groups, ids and how often each occurs."""
    keys, times = np.unique(group << ID_BITS | ids, return_counts=True)
    return keys >> ID_BITS, keys & ((1 << ID_BITS) - 1), times


class Aligner:
    """Windows of text that a worker has met, each with both tokenizers' ids aligned.

    A window goes from one blank after a word to the next, and tokens of both
    tokenizers end at its end.  So its text stands for its two runs of ids,
    and is what the store is searched by: by hash first, then byte for byte.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self._vocabularies = a, b
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._order = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self._units, self._texts = Runs(np.uint8), Runs(np.uint8)
        self._pairs, self._times = Runs(np.int64), Runs(np.int64)
        # Per window: tokens of both sides, groups, and whether the tokens give back the text.
        self._numbers = np.zeros((4, 0), np.int32)
        self._add(np.zeros(1, np.uint64), [b" "])

    def _add(self, hashes: np.ndarray, units: list[bytes]) -> None:
        """Tokenize and align new windows, all at once."""
        (a, n_a, whole_a), (b, n_b, whole_b) = (v.encode_units(units) for v in self._vocabularies)
        whole = whole_a & whole_b
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
        n_a, n_b = n_a * whole, n_b * whole
        ends_a, ends_b = (v.ends(x) for v, x in zip(self._vocabularies, (a, b)))
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        of_group = np.zeros(len(shared), np.int64)
        of_group[group_a] = np.repeat(np.arange(len(units)), n_a)
        n_groups = np.bincount(of_group, minlength=len(units))
        # Every distinct id of a group with every distinct one of the other side.
        (ga, ia, ta), (gb, ib, tb) = _distinct(group_a, a), _distinct(group_b, b)
        first, partners = np.searchsorted(gb, ga), np.bincount(gb, minlength=len(shared))[ga]
        pairs = np.repeat(ia, partners) << ID_BITS | ragged_take(ib, first, partners)
        times = np.repeat(ta, partners) * ragged_take(tb, first, partners)
        n_pairs = np.bincount(of_group[np.repeat(ga, partners)], minlength=len(units))
        sides = [
            pc.binary_join(_runs_of(pa.array(x).cast(pa.string()), np.bincount(g, minlength=len(shared))), ",")
            for x, g in ((a, group_a), (b, group_b))
        ]
        texts = pc.binary_join_element_wise(*sides, "|")
        texts, text_ends = joined_bytes(pc.binary_join(_runs_of(texts, n_groups), ";"), end=";")

        self._hashes = np.concatenate((self._hashes, hashes))
        self._order = np.concatenate((self._order, self._numbers.shape[1] + np.arange(len(units))))
        by_hash = np.argsort(self._hashes, kind="stable")
        self._hashes, self._order = self._hashes[by_hash], self._order[by_hash]
        self._units.add(np.frombuffer(b"".join(units), np.uint8), np.array([len(u) for u in units]))
        self._texts.add(texts, np.diff(text_ends))
        self._pairs.add(pairs, n_pairs)
        self._times.add(times, n_pairs)
        self._numbers = np.concatenate((self._numbers, np.stack((n_a, n_b, n_groups, whole)).astype(np.int32)), axis=1)

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of the windows ``data[starts:ends]`` in the store; new ones are added first."""
        hashes = span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        places, sizes = self._order[at], ends - starts
        stored_bytes, stored_sizes = self._units.take(places)
        same = (self._hashes[at] == hashes) & (stored_sizes == sizes)
        if same.any():
            equal = stored_bytes[np.repeat(same, stored_sizes)] == data[np.repeat(same, sizes)]
            same[same] = np.logical_and.reduceat(equal, np.cumsum(sizes[same]) - sizes[same])
        new = np.flatnonzero(~same)
        if not len(new):
            return places
        flat, edges = ragged_take(data, starts[new], sizes[new]), np.append(0, np.cumsum(sizes[new])).astype(np.int64)
        coded = pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(edges), pa.py_buffer(flat)])
        coded = coded.dictionary_encode()
        which = coded.indices.to_numpy()
        if self._numbers.shape[1] > REMEMBERED:
            self._forget()
            return self._places(data, starts, ends)
        example = np.zeros(len(coded.dictionary), np.int64)
        example[which] = new
        places[new] = self._numbers.shape[1] + which
        self._add(hashes[example], coded.dictionary.to_pylist())
        return places

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Token counts, groups and linked pairs of each text; see :func:`align_documents`."""
        count = len(texts)
        data, offsets = joined_bytes(pc.binary_join_element_wise("", texts, " "), end="")
        starts, _, _ = unit_spans(data, offsets, blanks=True)
        starts = starts[data[starts] == 0x20]
        places, first = self._places(data, starts, np.append(starts[1:], len(data))), np.searchsorted(starts, offsets)
        # A text whose tokens don't give back its bytes has no tokens, and neither has an empty one.
        whole = np.logical_and.reduceat(self._numbers[3, places] > 0, first[:-1]) & (np.diff(offsets) > 1)
        windows = np.diff(first) * whole
        places, owner = places[np.repeat(whole, np.diff(first))], np.repeat(np.arange(count), windows)
        numbers = [np.bincount(owner, n, count).astype(np.int64) for n in self._numbers[:3, places]]
        groups, sizes = self._texts.take(places)
        ends = np.cumsum(np.bincount(owner, sizes, count).astype(np.int64)).tolist()
        groups = groups.tobytes()
        pairs, n = self._pairs.take(places)
        times, keys = self._times.take(places)[0], np.repeat(owner, n) << 2 * ID_BITS
        # The same pair of a text once, with all its occurrences.
        keys |= pairs
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        keys = keys[new]
        times = np.add.reduceat(times, new) if len(new) else times
        owner = keys >> 2 * ID_BITS
        distinct = np.bincount(owner, minlength=count)
        return [
            *map(pa.array, numbers),
            pa.array(np.bincount(owner, times, count).astype(np.int64)),
            # Each window's groups end in a semicolon, the last one of a text doesn't.
            pa.array([groups[x : max(x, y - 1)] for x, y in zip([0, *ends], ends)], pa.binary()).cast(pa.string()),
            _runs_of(pa.array(keys & ((1 << 2 * ID_BITS) - 1)), distinct),
            _runs_of(pa.array(times), distinct),
        ]


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_level: str, subword: str) -> Aligner:
    """This worker's aligner for the two tokenizer files."""
    key = byte_level, subword
    if key not in _aligners:
        _aligners[key] = Aligner(byte_level_vocabulary(byte_level), subword_vocabulary(subword))
    return _aligners[key]


def align_documents(docs: DataFrame, byte_level: str, subword: str) -> DataFrame:
    """Align the tokens of a byte-level BPE file and of a sentencepiece model over whole texts.

    Both see the text after one blank.  Byte positions where tokens of both
    end cut them into groups, and every token of a group is linked with all of
    the other tokenizer's tokens in it.

    Returns one row per input row: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``),
    ``pairs`` (linked ids in one number, the first above the second's 20 bits, each once) and
    ``times`` (links of each pair).  A text that is null or empty, or that one
    of the tokenizers doesn't give back byte for byte, has no tokens.
    Repeated rows are aligned each, a null ``doc_id`` stays null, an empty
    table gives no rows, and other input columns are left out.
    """
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level, subword)
        for batch in text_slices(batches):
            columns = own.align(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        align,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>",
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair is linked: ``pair``, ``n``, and ``best``, whether no pair of its first id has more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    first = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))
    return counts.join(highest, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """How usual the links of each document are in the whole corpus.

    ``aligned`` has ``row`` (a distinct number), ``pairs`` and ``times``.
    Returns ``row``, ``n_best`` (links to a partner that is linked with their
    first id in the most documents) and ``count_sum`` (documents with the
    same pair, summed over the links).  Rows without links are left out.
    """
    counts = stored(pair_counts(aligned), "pair-counts")
    # Few pairs make up most links.  Their counts go to the links, and only links of rare pairs are shuffled.
    common = stored(counts.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS), "common-pairs")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    rare = links.join(F.broadcast(common.select("pair")), "pair", "left_anti")
    others = counts.join(F.broadcast(common.select("pair")), "pair", "left_anti")
    known = links.join(F.broadcast(common), "pair").unionByName(rare.join(others, "pair"))
    return known.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )


def alignment_statistics(docs: DataFrame, byte_level: str, subword: str) -> DataFrame:
    """Size and corpus-wide support of each document's alignment, its groups given by their checksum.

    One row per input row; documents without tokens have zeros and an empty checksum.
    """
    aligned = align_documents(docs, byte_level, subword)
    checksum = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
        checksum.alias("groups_sha256"), "pairs", "times",
    )
    aligned = stored(aligned, "alignments")
    support = stored(link_support(aligned), "link-support")
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(support, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def document_alignments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of the byte-level and the subword tokenizer over the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return alignment_statistics(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
