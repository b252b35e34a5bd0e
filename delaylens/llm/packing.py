"""Packing documents into fixed-length token sequences with a bounded number of open windows.

Each partition keeps a fixed number of open windows.  A document's ids go to the
window they fit best; when none has room, the fullest is emitted, topped up from
the arriving ids if its gap would be large.  What stays open at the end is merged:
first within the partition, down to one part-filled window, then those windows
across groups of partitions until one remains.

Null texts count as empty and hold the end id alone.  Repeated rows are packed as
often as they occur.  An empty table gives an empty result.  Documents longer than
a sequence are cut; every id lies in exactly one piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm import words as W
from delaylens.llm.storage import small_batches, stored
from delaylens.llm.tokens import text_encoder

SEQUENCE_TOKENS = 4096
ID_BYTES = 4
OPEN_WINDOWS = 64
#: A window is emitted with at most this share of it empty; larger gaps are filled by a cut.
MAX_GAP = 1 / 64
#: Leftover windows merged by one task of a merging round.
MERGED_WINDOWS = 1024
#: Bytes of text encoded at once; the encoder works with about a hundred times as much memory.
_SLICE_BYTES = 1 << 20

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean, part long"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
    + [("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_()), ("part", pa.int64())]
)

#: A piece of a document: id, position of its first token, its ids as bytes, tokens of the document.
Piece = tuple[int | None, int, bytes, int]


class WindowPacker:
    """Best-fit packing into a fixed number of open windows; ``done`` gathers the emitted ones."""

    def __init__(self, tokens: int, windows: int = OPEN_WINDOWS, max_gap: float = MAX_GAP):
        self._size, self._most, self._gap = tokens, windows, int(tokens * max_gap)
        self._open: list[tuple[int, int, list[Piece]]] = []  # free tokens, number, pieces; by free tokens
        self._made = 0
        self.done: list[list[Piece]] = []

    @staticmethod
    def _cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
        doc, start, ids, total = piece
        at = tokens * ID_BYTES
        return (doc, start, ids[:at], total), (doc, start + tokens, ids[at:], total)

    def _put(self, free: int, pieces: list[Piece]) -> None:
        if free:
            self._made += 1
            insort(self._open, (free, self._made, pieces))
        else:
            self.done.append(pieces)

    def add(self, piece: Piece) -> None:
        while (n := len(piece[2]) // ID_BYTES) >= self._size:
            full, piece = self._cut(piece, self._size)
            self.done.append([full])
        if not n:
            return
        at = bisect_left(self._open, (n,))
        if at < len(self._open):
            free, _, pieces = self._open.pop(at)
            self._put(free - n, [*pieces, piece])
        elif len(self._open) < self._most:
            self._put(self._size - n, [piece])
        else:
            free, _, pieces = self._open.pop(0)
            if free > self._gap:
                head, piece = self._cut(piece, free)
                self.done.append([*pieces, head])
                self.add(piece)
            else:
                self.done.append(pieces)
                self._put(self._size - n, [piece])

    def merge(self) -> list[Piece]:
        """Close all windows but one: small ones move into the gaps of full ones. Returns the last one's pieces."""
        held, self._open = self._open, []
        self._most = 1
        for _, _, pieces in held:
            for piece in pieces:
                self.add(piece)
        return self._open.pop()[2] if self._open else []


def _rows(sequences: list[list[Piece]], first: int, open_: bool, part: int) -> pa.RecordBatch:
    rows = []
    for i, pieces in enumerate(sequences):
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, ids, total, first + i, offset, open_, part))
            offset += len(ids) // ID_BYTES
    columns = list(zip(*rows)) or [[]] * len(_ARROW)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _emit(packer: WindowPacker, part: int, level: int, pieces: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
    """Pack all pieces; sequence numbers hold the merging round, the part and a counter."""
    number = (level << 58) | (part << 30)
    for some in pieces:
        for piece in some:
            packer.add(piece)
        yield _rows(packer.done, number, False, part)
        number += len(packer.done)
        packer.done = []
    last = packer.merge()
    yield _rows(packer.done, number, False, part)
    yield _rows([last] if last else [], number + len(packer.done), True, part)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """One row per piece: doc_id, start, ids (bytes), doc_tokens, sequence_id, offset.

    ``ids`` are little-endian unsigned 32-bit.  The packed partitions are written
    once, so that a repeated task cannot place a document twice.
    """
    small_batches(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)

        def pieces() -> Iterator[list[Piece]]:
            for batch in (part for whole in batches for part in W.slices(whole, 1, _SLICE_BYTES)):
                ids, places = encoder.encode(batch.column(1), end_id)
                raw, at = ids.astype("<u4").tobytes(), places.tolist()
                yield [
                    (doc, 0, raw[a * ID_BYTES : z * ID_BYTES], z - a)
                    for doc, a, z in zip(batch.column(0).to_pylist(), at, at[1:])
                ]

        yield from _emit(WindowPacker(sequence_tokens, windows), TaskContext.get().partitionId(), 0, pieces())

    def merge_level(level: int):
        def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
            pieces = [[(r["doc_id"], r["start"], r["ids"], r["doc_tokens"]) for r in rows]]
            packed = _emit(WindowPacker(sequence_tokens, windows), key[0].as_py(), level, iter(pieces))
            return pa.Table.from_batches(packed, schema=_ARROW)

        return merge

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    packed = stored(texts.mapInArrow(pack, SCHEMA), "packed")
    closed, level = packed.where("not open"), 1
    left = packed.where("open")
    while True:
        last = left.agg(F.max("part"), F.count_distinct("part")).first()
        if not last[1] or last[1] == 1:
            break
        groups = left.withColumn("part", F.floor(F.col("part") / MERGED_WINDOWS)).groupBy("part")
        packed = stored(groups.applyInArrow(merge_level(level), SCHEMA), "packed")
        closed, left, level = closed.unionByName(packed.where("not open")), packed.where("open"), level + 1
    return closed.unionByName(left).drop("open", "part")
