"""Fast exact encoding of whole texts with a file of the tokenizers library.

The vocabularies used here split a text at white space before anything else, so a
text's ids are those of its words, one after another.  ``TextEncoder`` encodes each
distinct word once, keeps its ids, and puts whole batches of texts together from
them.  A final sign after a Latin letter counts as a word of its own, as the
vocabulary splits there too.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from delaylens.llm import words as W

#: Words kept by an encoder before it starts afresh (about 20 MB).
KEPT_WORDS = 500_000
_SIGN = np.zeros(256, bool)
_SIGN[list(b".,;:!?")] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def ragged(flat: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches flat[begin : begin + length], one after another."""
    ends = np.cumsum(length)
    shift = np.repeat(begin - (ends - length), length)
    return flat[shift + np.arange(len(shift))]


class KeptIds:
    """Ids of words or other short texts, found by a hash of the text."""

    def __init__(self) -> None:
        self._keys, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._begin, self._length, self._flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return len(self._keys)

    def add(self, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        rows = len(self._length) + np.arange(len(keys))
        order = np.argsort(keys)
        at = np.searchsorted(self._keys, keys[order])
        self._keys, self._rows = np.insert(self._keys, at, keys[order]), np.insert(self._rows, at, rows[order])
        self._begin = np.concatenate([self._begin, len(self._flat) + np.cumsum(lengths) - lengths])
        self._length, self._flat = np.concatenate([self._length, lengths]), np.concatenate([self._flat, ids])

    def found(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and whether it is there."""
        at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        return at, (self._keys[at] == keys if len(self._keys) else np.zeros(len(keys), bool))

    def ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts at these places, one after another, and how many each has."""
        rows = self._rows[at]
        return ragged(self._flat, self._begin[rows], self._length[rows]), self._length[rows]


class TextEncoder:
    """Encodes batches of texts to unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._special = "|".join(re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values())
        vocab = self._tokenizer.get_vocab()
        self.vocab_size = max(vocab.values()) + 1
        self._word_end = np.zeros(self.vocab_size, bool)
        self._word_end[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self._fold_case = self._encoded(["A B"])[0] == self._encoded(["a b"])[0]
        self._kept = KeptIds()

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add new words.  Alphabetic ones are encoded in one text: each ends at its one word-end token."""
        plain = np.array([w.isalpha() and w.lower().isalpha() for w in words], bool)
        ids = np.array(self._encoded([" ".join(w for w, p in zip(words, plain) if p)])[0], np.uint32)
        ends = np.flatnonzero(self._word_end[ids]) + 1
        if len(ends) != plain.sum():
            plain[:] = False
            ids, ends = ids[:0], ends[:0]
        others = self._encoded([w for w, p in zip(words, plain) if not p])
        lengths = np.concatenate([np.diff(ends, prepend=0), np.array([len(x) for x in others], np.int64)])
        ids = np.concatenate([ids, np.array([i for x in others for i in x], np.uint32)])
        self._kept.add(np.concatenate([keys[plain], keys[~plain]]), lengths, ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and the places where texts begin and end.

        Null texts are empty.  The rare texts that hold a special token are encoded whole, so
        it gets its own id.
        """
        special = pc.match_substring_regex(texts, self._special).fill_null(False) if self._special else None
        if special is None or not pc.any(special).as_py():
            return self._encode(texts, end_id)
        ids, places = self._encode(pc.if_else(special, "", texts), end_id)
        parts = np.split(ids, places[1:-1])
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            self._tokenizer.encode_special_tokens = False
            whole = self._encoded([texts[i].as_py()])[0]
            self._tokenizer.encode_special_tokens = True
            parts[i] = np.array([*whole, end_id], np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data, places = W.text_bytes(texts)
        start, end, first = W.bounds(data, places)
        # Cut final signs off their words: two pieces instead of one.
        signed = end - start > 1
        signed[signed] = _SIGN[data[end[signed] - 1]] & _LETTER[data[end[signed] - 2]]
        pieces = np.cumsum(1 + signed)
        sign_at = pieces[signed] - 1
        word_at = pieces - 1 - signed
        starts, ends = np.empty(pieces[-1] if len(pieces) else 0, np.int64), np.empty(pieces[-1] if len(pieces) else 0, np.int64)
        starts[word_at], ends[word_at] = start, end - signed
        starts[sign_at], ends[sign_at] = end[signed] - 1, end[signed]
        first = np.concatenate([[0], pieces])[first]

        keys, one, number = np.unique(W.hashes(data, starts, ends, self._fold_case), return_index=True, return_inverse=True)
        if len(self._kept) > KEPT_WORDS:
            self._kept = KeptIds()
        at, known = self._kept.found(keys)
        if not known.all():
            raw, new = data.tobytes(), one[~known]
            self._learn(keys[~known], [raw[s:e].decode() for s, e in zip(starts[new].tolist(), ends[new].tolist())])
            at = self._kept.found(keys)[0]
        ids, length = self._kept.ids(at[number])
        texts_at = np.concatenate([[0], np.cumsum(length)])[first]
        return np.insert(ids, texts_at[1:], end_id), texts_at + np.arange(len(texts_at))


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The process's encoder; tasks that run in one process share its words."""
    return TextEncoder(path)
