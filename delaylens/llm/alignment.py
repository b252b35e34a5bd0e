"""Aligning two tokenizers over a corpus: which of their ids cover the same text.

Both tokenizers encode a space and the text.  Where a token of each ends at the same
byte, a group closes; all tokens of a group are linked with each other.  The ends of a
batch's tokens are two rising rows of numbers, and a binary search along each diagonal of
their merge cuts them into pieces of equal work, whatever the lengths of the texts.
Pieces are independent; a group that spans several is put together from their cuts.

Then every pair of ids is counted over all documents, and each document learns how common
its links are.

Texts that are null or empty, or that a tokenizer does not give back byte by byte, have no
tokens: zeros and an empty digest.  Repeated rows are documents of their own; an empty
table gives an empty result.  A task's memory grows with the tokens and the different
pairs of its longest text.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm import words as W
from delaylens.llm.storage import small_batches, stored
from delaylens.llm.tokens import KeptIds, ragged

#: Token ends merged in one piece.
PIECE = 1 << 16
#: A table of pairs is sent to all executors up to this many rows (about 30 MB), and joined by shuffle beyond.
MOST_BROADCAST = 500_000
#: Ids kept of the parts between spaces, which are encoded once.
KEPT_IDS = 2_000_000
#: Bits of an id in a pair of ids.
ID_BITS = 20
_SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
#: White space outside ASCII (and the characters next to it in meaning) may belong to a run with ASCII white space.
_OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]"

SCHEMA = (
    "_row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<struct<pair: long, links: long>>"
)


class _Vocabulary:
    """The bytes of every id, and its decimal number with the sign that follows it."""

    def __init__(self, tokens: list[bytes], last_in_group: str):
        self._length = np.array([len(t) for t in tokens], np.int64)
        self._begin = np.cumsum(self._length) - self._length
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.signed = np.array([[f"{i}," for i in range(len(tokens))], [f"{i}{last_in_group}" for i in range(len(tokens))]], object)

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        return self._length[ids]

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return ragged(self._bytes, self._begin[ids], self._length[ids])


def byte_signs() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PartTokens:
    """Ids of texts that are encoded part by part; each different part is encoded once."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], vocabulary: _Vocabulary):
        self._encode, self.vocabulary, self._kept = encode, vocabulary, KeptIds()
        self._ids = 0

    def encode(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts of ``data`` between the ``cuts``, and the number of ids before each cut."""
        starts, ends = cuts[:-1], cuts[1:]
        keys, one, number = np.unique(W.hashes(data, starts, ends, False), return_index=True, return_inverse=True)
        if self._ids > KEPT_IDS:
            self._kept, self._ids = KeptIds(), 0
        at, known = self._kept.found(keys)
        if not known.all():
            raw, new = data.tobytes(), one[~known]
            ids = self._encode([raw[s:e].decode() for s, e in zip(starts[new].tolist(), ends[new].tolist())])
            lengths = np.array([len(x) for x in ids], np.int64)
            self._kept.add(keys[~known], lengths, np.fromiter(chain.from_iterable(ids), np.uint32))
            self._ids += int(lengths.sum())
            at = self._kept.found(keys)[0]
        found, lengths = self._kept.ids(at[number])
        return found.astype(np.int64), np.append(0, np.cumsum(lengths))


def byte_level_tokens(path: str) -> PartTokens:
    """A tokenizers file with a byte-level vocabulary, for the parts of ``white_space_cuts``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    signs = byte_signs()
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    vocabulary = _Vocabulary([bytes(signs.get(c, 0) for c in name or "") for name in names], "|")
    return PartTokens(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], vocabulary)


def piece_tokens(path: str) -> PartTokens:
    """A sentencepiece model, for the parts of ``space_cuts``; it puts the first space of a part before it itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    if any("\u2581" in p.lstrip("\u2581") for p, _ in pieces):
        raise ValueError(f"{path} has pieces with a space inside, so texts can't be encoded part by part")
    tokens = [bytes([int(p[3:-1], 16)]) if is_byte else p.replace("\u2581", " ").encode() for p, is_byte in pieces]
    space = [model.piece_to_id("\u2581")]
    return PartTokens(lambda texts: [x or space for x in model.encode([t[1:] for t in texts], num_threads=1)], _Vocabulary(tokens, ";"))


def space_cuts(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where texts begin and end, and every run of spaces begins."""
    cut = np.zeros(len(data) + 1, bool)
    spaces = data == _SPACE
    cut[1:-1] = spaces[1:] & ~spaces[:-1]
    cut[places] = True
    return np.flatnonzero(cut)


def white_space_cuts(data: np.ndarray, places: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where a byte-level vocabulary cuts texts at ASCII white space; texts marked in ``whole`` stay whole.

    A word takes one space before it along.  What is left of a longer run is a part of its
    own, and so is a last character other than a space.
    """
    start, end, first = W.bounds(data, places)
    begins = np.zeros(len(data) + 1, bool)
    begins[places] = True
    inner = start[~begins[start]]
    last = inner - 1
    cut = begins.copy()
    cut[end] = cut[last] = True
    cut[inner[data[last] != _SPACE]] = True
    for i in np.flatnonzero(whole).tolist():
        cut[places[i] + 1 : places[i + 1]] = False
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: str) -> tuple[PartTokens, PartTokens]:
    """The process's tokenizers; tasks that run in one process share them."""
    return byte_level_tokens(byte_level), piece_tokens(pieces)


def diagonal_splits(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first d values of the merge of ``a`` and ``b`` come from ``a``, for each d; equal values of ``a`` come first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        first = a[np.where(searching, middle, 0)] <= b[np.where(searching, diagonals - middle - 1, 0)]
        low, high = np.where(searching & first, middle + 1, low), np.where(searching & ~first, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of ``a`` and of ``b`` up to each end that both have, from the pieces of their merge."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    in_a = diagonal_splits(a, b, diagonals)
    in_b = diagonals - in_a
    cuts = []
    for i, i_to, j, j_to in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:]):
        # The equal end of ``a`` comes before that of ``b``, perhaps as the last of the piece before.
        before = i + np.searchsorted(a[i:i_to], b[j:j_to], "right")
        closed = np.flatnonzero((before > 0) & (a[before - 1] == b[j:j_to]))
        cuts.append((before[closed], j + closed + 1))
    return np.concatenate([x for x, _ in cuts]), np.concatenate([y for _, y in cuts])


def _pair_counts(a: np.ndarray, b: np.ndarray, a_to: np.ndarray, b_to: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different id pairs of each document and how many links have them; and the places where the n documents begin and end."""
    a_from, b_from = np.append(0, a_to[:-1]), np.append(0, b_to[:-1])
    n_b = b_to - b_from
    links = (a_to - a_from) * n_b
    group = np.repeat(np.arange(len(links)), links)
    within = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    pairs = (doc[group] << 2 * ID_BITS) | (a[a_from[group] + within // n_b[group]] << ID_BITS) | b[b_from[group] + within % n_b[group]]
    pairs.sort()
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    places = np.searchsorted(pairs[first], np.arange(n + 1) << 2 * ID_BITS)
    return pairs[first] & ((1 << 2 * ID_BITS) - 1), np.diff(np.append(first, len(pairs))), places


def aligned(texts: pa.Array, one: PartTokens, other: PartTokens) -> list[np.ndarray | list[str]]:
    """Columns n_a, n_b, n_groups, n_links, groups_sha256 of the texts, then pairs, their links and places."""
    data, places = W.text_bytes(texts)
    full = np.diff(places) > 0
    data, places = np.insert(data, places[:-1][full], _SPACE), places + np.append(0, np.cumsum(full))
    whole = pc.match_substring_regex(texts, _OTHER_SPACE).fill_null(False).to_numpy(zero_copy_only=False)
    sides, right = [], full
    for tokens, cuts in ((one, white_space_cuts(data, places, whole)), (other, space_cuts(data, places))):
        ids, before = tokens.encode(data, cuts)
        at = before[np.searchsorted(cuts, places)]
        joined, ends = tokens.vocabulary.joined(ids), np.append(0, np.cumsum(tokens.vocabulary.lengths(ids)))[at]
        pieces = zip(ends[:-1], ends[1:], places[:-1], places[1:])
        right = right & np.fromiter((np.array_equal(joined[i:j], data[k:m]) for i, j, k, m in pieces), bool)
        sides.append((tokens.vocabulary, ids, at))
    # Texts that one of the two doesn't give back have no tokens.
    (one_vocabulary, a, a_at), (other_vocabulary, b, b_at) = (
        (v, ids[np.repeat(right, np.diff(at))], np.append(0, np.cumsum(np.diff(at) * right))) for v, ids, at in sides
    )
    a_to, b_to = common_ends(np.cumsum(one_vocabulary.lengths(a)), np.cumsum(other_vocabulary.lengths(b)))
    doc = np.searchsorted(a_at, a_to, "left") - 1
    n_a, n_b = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
    groups = np.searchsorted(doc, np.arange(len(full) + 1))
    all_links = np.append(0, np.cumsum(n_a * n_b))

    # Each group lists its ids of A, then those of B.
    listed = np.empty(len(a) + len(b), object)
    for vocabulary, own, to, shift in ((one_vocabulary, a, a_to, np.append(0, b_to)), (other_vocabulary, b, b_to, a_to)):
        last = np.zeros(len(own), np.int64)
        last[to - 1] = 1
        group = np.cumsum(last) - last
        listed[np.arange(len(own)) + shift[group]] = vocabulary.signed[last, own]
    starts = a_at + b_at
    digests = [
        hashlib.sha256("".join(listed[x:z])[:-1].encode()).hexdigest() if z > x else "" for x, z in zip(starts[:-1].tolist(), starts[1:].tolist())
    ]
    pairs = _pair_counts(a, b, a_to, b_to, doc, len(full))
    return [np.diff(a_at), np.diff(b_at), np.diff(groups), np.diff(all_links[groups]), digests, *pairs]


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, the counts of its tokens, groups and links, ``groups_sha256``,
    ``n_best`` (links as common as any of their A id) and ``count_sum`` (over its links, documents that have the pair).

    ``byte_level`` and ``pieces`` are the vocabulary files of A and B.
    """
    small_batches(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        one, other = _tokenizers(byte_level, pieces)
        for part in (part for batch in batches for part in W.slices(batch, 1, _SLICE_BYTES)):
            *columns, pair, links, at = aligned(part.column(1), one, other)
            fields = pa.StructArray.from_arrays([pa.array(pair), pa.array(links)], ["pair", "links"])
            rows = pa.array(number + np.arange(part.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), fields)
            names = ["_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]
            yield pa.record_batch([rows, part.column(0), *map(pa.array, columns), lists], names=names)
            number += part.num_rows

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(align, SCHEMA), "aligned-documents")
    linked = found.select("_row", F.inline("pairs"))
    counts = stored(linked.groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    highest = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("documents").alias("most"))
    table = counts.join(highest, F.shiftright("pair", ID_BITS) == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    table = F.broadcast(table) if counts.count() <= MOST_BROADCAST else table
    scored = linked.join(table, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return found.join(scored, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
