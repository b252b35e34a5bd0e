"""Vectorised words, lines of shingles and counts for a whole Arrow batch of texts.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Everything works on the batch's own bytes, so
nothing is done row by row in Python; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SAME = np.arange(256, dtype=np.uint8)

#: Bytes hashed at once; a longer word is hashed whole.
_SEGMENT = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, n of each."""
    if len(_POWERS["up"]) < n:
        size = max(n, _SEGMENT + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _POWERS[name] = np.multiply.accumulate(row)
    return _POWERS["up"], _POWERS["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the n + 1 places where they begin and end."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    places = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[places[0] : places[-1]], places - places[0]


def slices(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts have at most ``most_bytes`` together; a longer text is a part of its own."""
    places = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(places, places[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


@dataclass
class Words:
    """Words of a batch: byte range, hash and text number of each, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """64-bit hash of each stretch data[start:end]; stretches are in order."""
    letters = _LOWER if fold_case else _SAME
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + _SEGMENT, "right")))
        a, z = int(start[at]), int(end[stop - 1])
        up, down = _powers(z - a + 1)
        sums = np.zeros(z - a + 1, np.uint64)
        np.cumsum((letters[data[a:z]].astype(np.uint64) + np.uint64(1)) * up[: z - a], out=sums[1:])
        s = start[at:stop] - a
        out[at:stop] = (sums[end[at:stop] - a] - sums[s]) * down[s]
        at = stop
    return mixed(out)


def bounds(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of each text's first word."""
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[places] = True
    begins, ends = inside & cut[:-1], inside & cut[1:]
    begins[1:] |= inside[1:] & ~inside[:-1]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, places)


def words(data: np.ndarray, places: np.ndarray, fold_case: bool = True) -> Words:
    """All words; ``fold_case`` treats A-Z as a-z."""
    start, end, first = bounds(data, places)
    text = np.repeat(np.arange(len(places) - 1), np.diff(first))
    return Words(start, end, hashes(data, start, end, fold_case), text, first)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one text."""
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + w.hashes[i : i + n]
    at = np.flatnonzero(w.text[:n] == w.text[size - 1 :])
    return at, mixed(runs[at])


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, one text after another, and n + 1 places.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    at, runs = windows(w, size)
    owner = w.text[at]
    short = np.flatnonzero((w.counts > 0) & (w.counts < size))
    if len(short):
        whole = []
        for t in short:
            run = np.uint64(w.counts[t])
            for h in w.hashes[w.first[t] : w.first[t + 1]]:
                run = np.uint64((int(run) * _BASE + int(h)) & 0xFFFFFFFFFFFFFFFF)
            whole.append(run)
        owner, runs = np.concatenate([owner, short]), np.concatenate([runs, mixed(np.array(whole, np.uint64))])
    order = np.argsort(runs)
    order = order[np.argsort(owner[order], kind="stable")]
    owner, runs = owner[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    owner, runs = owner[new], runs[new]
    return runs, np.searchsorted(owner, np.arange(len(w.first)))


def counted(flags: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring places."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[places[1:]] - sums[places[:-1]]
