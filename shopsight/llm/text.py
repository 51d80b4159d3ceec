"""Vectorised text handling inside Arrow tasks: bounded slices, word spans, word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once by a task; a longer single text is handled whole.
SLICE_BYTES = 1 << 18

#: Odd base of the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII white space: blank, tab, newline, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows of about ``limit`` text bytes, nulls read as empty."""
    for batch in batches:
        place = batch.schema.get_field_index(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False))
        at, part = 0, None
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = batch.slice(at, stop - at)
            yield part.set_column(place, column, pc.fill_null(part.column(place), ""))
            at = stop
        # Workers stay alive between tasks and shouldn't hold on to the memory of past batches.
        del batch, part
        pa.default_memory_pool().release_unused()


def joined_bytes(texts: pa.Array, end: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, ``end`` after each, and the start of each text (plus the end)."""
    texts = texts.cast(pa.large_string())
    data = pc.binary_join_element_wise(texts, *pa.array(["", end], pa.large_string())) if end else texts
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int64)[data.offset : data.offset + len(data) + 1]
    whole = np.frombuffer(data.buffers()[2], dtype=np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of the first word of each text (plus the total).

    ``data`` and ``offsets`` come from :func:`joined_bytes`, so every text
    ends in white space and no word crosses from one text to the next.
    """
    blank = IS_SPACE[data]
    before = np.concatenate(([True], blank[:-1])) if len(blank) else blank
    starts = np.flatnonzero(~blank & before)
    ends = np.flatnonzero(blank & ~before)
    return starts, ends, np.searchsorted(starts, offsets)


# Byte classes for cutting text into units that tokenizers treat on their own.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True


def unit_spans(data: np.ndarray, offsets: np.ndarray, blanks: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where any word-splitting tokenizer also ends a word.

    That is before white space, and between an ASCII letter and an ASCII mark.
    Apostrophes (contractions) and the brackets of special tokens never cause
    a cut, nor does white space after a character that may be a wide blank.
    With ``blanks`` a unit keeps the white space before it; otherwise white
    space is dropped.  Returns starts, ends and the number of the first unit
    of each text (plus the total); ``data`` has no separators between texts.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    blank, letter, mark = IS_SPACE[data], _LETTER[data], _MARK[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    if blanks:
        # Wide blanks end in a continuation byte after one of these lead bytes.
        lead = np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
        wide = np.zeros(len(data), dtype=bool)
        wide[1:] = lead[:-1]
        wide[2:] |= lead[:-2]
        wide |= (data >= 0x1C) & (data <= 0x1F)
        cut[1:-1] |= blank[1:] & ~blank[:-1] & ~wide[:-1]
    else:
        cut[1:-1] |= blank[1:] != blank[:-1]
    cut[offsets] = True
    at = np.flatnonzero(cut)
    starts, ends = at[:-1], at[1:]
    if not blanks:
        word = ~blank[starts]
        starts, ends = starts[word], ends[word]
    return starts, ends, np.searchsorted(starts, offsets)


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base or its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(n, _BASE if kind == "up" else _INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, from prefix sums of one rolling polynomial."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (``len - size + 1`` values)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mixed(out)


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i] : starts[i] + lengths[i]]`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
