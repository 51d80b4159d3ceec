"""Token ids of whole texts with a public tokenizer, each distinct word encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shopsight.llm.text import joined_bytes, ragged_take, span_hashes, unit_spans


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordStore:
    """Token ids of the text units seen so far, found by 64-bit hash, then byte for byte, and kept flat.

    ``encode`` maps a list of units (UTF-8) to their flat ids and the number
    of ids of each.  ``blanks`` says whether white space belongs to the unit
    after it or is dropped.  The store is emptied once it holds ``limit``
    units, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable, blanks: bool, limit: int = 500_000):
        self._encode, self._blanks, self._limit = encode, blanks, limit
        self._clear()

    def _clear(self) -> None:
        self._index: dict[int, int] = {}
        self._flat = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1, np.int64)
        self._units = np.zeros(1 << 16, np.uint8)
        self._unit_ends = np.zeros(1, np.int64)

    def _add(self, hashes: list[int], units: list[bytes]) -> None:
        flat, lengths = self._encode(units)
        used = self._ends[-1]
        ends = used + np.cumsum(lengths)
        if ends[-1] > len(self._flat):
            self._flat = np.concatenate((self._flat[:used], np.zeros(int(ends[-1]), np.uint32)))
        self._flat[used : ends[-1]] = flat
        stops = self._unit_ends[-1] + np.cumsum([len(u) for u in units])
        if stops[-1] > len(self._units):
            self._units = np.concatenate((self._units, np.zeros(int(stops[-1]), np.uint8)))
        self._units[self._unit_ends[-1] : stops[-1]] = np.frombuffer(b"".join(units), np.uint8)
        self._unit_ends = np.concatenate((self._unit_ends, stops))
        self._index.update(zip(hashes, range(len(self._index), len(self._index) + len(hashes))))
        self._ends = np.concatenate((self._ends, ends))

    def _holds(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, place: np.ndarray) -> bool:
        """Whether the spans of ``data`` are the stored units at ``place``."""
        begin, sizes = self._unit_ends[place], ends - starts
        if not np.array_equal(self._unit_ends[place + 1] - begin, sizes):
            return False
        return np.array_equal(ragged_take(self._units, begin, sizes), ragged_take(data, starts, sizes))

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids of ``texts`` and the offset at which each text starts (plus the end)."""
        data, offsets = joined_bytes(texts, end="")
        starts, ends, first = unit_spans(data, offsets, self._blanks)
        hashes, example, which = np.unique(
            span_hashes(data, starts, ends), return_index=True, return_inverse=True
        )
        keys = hashes.tolist()
        if len(self._index) + len(keys) > self._limit:
            self._clear()
        if new := [i for i, h in enumerate(keys) if h not in self._index]:
            whole, at = data.tobytes(), example[new]
            spans = zip(starts[at].tolist(), ends[at].tolist())
            self._add([keys[i] for i in new], [whole[a:b] for a, b in spans])
        place = np.fromiter(map(self._index.__getitem__, keys), np.int64, len(keys))[which]
        if not self._holds(data, starts, ends, place):
            # Different units with one hash: encode this slice's units by their bytes.
            whole = data.tobytes()
            units = [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            number = {unit: i for i, unit in enumerate(dict.fromkeys(units))}
            flat, lengths = self._encode(list(number))
            at = np.fromiter(map(number.__getitem__, units), np.int64, len(units))
            begin, lengths = (np.cumsum(lengths) - lengths)[at], np.asarray(lengths)[at]
            return ragged_take(flat, begin, lengths), np.concatenate(([0], np.cumsum(lengths)))[first]
        begin = self._ends[place]
        lengths = self._ends[place + 1] - begin
        return ragged_take(self._flat, begin, lengths), np.concatenate(([0], np.cumsum(lengths)))[first]


_stores: dict[str, WordStore] = {}


def word_store(path: str, separator: str = "<|endoftext|>") -> WordStore:
    """This worker's store for the ``tokenizers`` file at ``path``, which must drop white space.

    Many words go through the tokenizer at once, set apart by its special
    token ``separator``.
    """
    if path in _stores:
        return _stores[path]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end = tokenizer.token_to_id(separator)

    def encode(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [u.decode("utf-8") for u in units]
        special = [i for i, w in enumerate(words) if "<|" in w]
        own = {i: tokenizer.encode(words[i], add_special_tokens=False).ids for i in special}
        for i in special:
            words[i] = ""
        # A few thousand words at a time: the library's results take much more room than the ids.
        ids = np.concatenate([
            np.asarray(tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids, np.uint32)
            for run in (separator.join([*words[i : i + 4000], ""]) for i in range(0, len(words), 4000))
        ])
        stops = np.flatnonzero(ids == end)
        lengths = np.diff(stops, prepend=-1) - 1
        flat = ids[ids != end]
        if not special:
            return flat, lengths
        parts = np.split(flat, np.cumsum(lengths)[:-1])
        for i, run in own.items():
            parts[i] = np.asarray(run, np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts])

    _stores[path] = WordStore(encode, blanks=False)
    return _stores[path]
