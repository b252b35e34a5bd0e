"""Token ids of a corpus as Arrow stream files of equal-length sequences.

The documents' ids, each closed by an end id, form one long row of tokens in
ascending document order.  Every partition writes one shard: a stream file whose
batches hold fixed-size lists ``ids`` and ``mask`` (false marks the padding of
the shard's last sequence), and an index file with each document's place.  All
batches but the last have the same number of sequences, so sequence i is found
by division, and a memory-mapped file gives it without copying.

Null texts count as empty and hold the end id alone.  Rows with equal document
ids stand next to each other, by text; a null document id comes first.  An empty
table gives a manifest without shards and an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.storage import small_batches
from delaylens.llm.tokens import text_encoder

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "shard int, tokens_file string, index_file string, n_tokens long, n_docs long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _open(path: str):
    """The file system of a path or URI, and the path in it."""
    if "://" not in path and not path.startswith("file:"):
        return pa.fs.LocalFileSystem(), path
    return pa.fs.FileSystem.from_uri(path)


class TokenFile:
    """Random access to the sequences and token ranges of one shard."""

    def __init__(self, path: str):
        import pyarrow.fs

        fs, inner = _open(path)
        local = isinstance(fs, pa.fs.LocalFileSystem)
        self._source = pa.memory_map(inner) if local else fs.open_input_file(inner)
        self._batches = list(pa.ipc.open_stream(self._source))
        self.sequence_tokens = self._batches[0].schema.field("ids").type.list_size if self._batches else 0
        self._rows = self._batches[0].num_rows if self._batches else 1

    def __len__(self) -> int:
        return sum(b.num_rows for b in self._batches)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (a view of the file) and mask of sequence i."""
        batch, row = self._batches[i // self._rows], i % self._rows
        return (
            batch.column("ids")[row].values.to_numpy(),
            batch.column("mask")[row].values.to_numpy(zero_copy_only=False),
        )

    def tokens(self, start: int, length: int) -> np.ndarray:
        """The ids from position ``start`` of the shard on; copied only where batches meet."""
        size, parts = self._rows * self.sequence_tokens, []
        while length:
            at = start % size
            part = self._batches[start // size].column("ids").flatten().to_numpy()[at : at + length]
            parts.append(part)
            start, length = start + len(part), length - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, "u4")])


class _ShardWriter:
    """Cuts a growing row of ids into batches of equal sequences."""

    def __init__(self, sink, id_type: pa.DataType, sequence_tokens: int):
        self._tokens, self._type, self._pending, self.written = sequence_tokens, id_type, [], 0
        self._held = 0
        self._schema = pa.schema(
            [("ids", pa.list_(id_type, sequence_tokens)), ("mask", pa.list_(pa.bool_(), sequence_tokens))]
        )
        self._writer = pa.ipc.new_stream(sink, self._schema)

    def add(self, ids: np.ndarray) -> None:
        self._pending.append(ids)
        self._held += len(ids)
        self.written += len(ids)
        size = BATCH_SEQUENCES * self._tokens
        if self._held >= size:
            row = np.concatenate(self._pending)
            whole = len(row) // size * size
            for at in range(0, whole, size):
                self._batch(row[at : at + size], size)
            self._pending, self._held = [row[whole:]], len(row) - whole

    def _batch(self, ids: np.ndarray, real: int) -> None:
        values = pa.array(ids.astype(self._type.to_pandas_dtype()), self._type)
        mask = pa.array(np.arange(len(ids)) < real)
        lists = [pa.FixedSizeListArray.from_arrays(x, self._tokens) for x in (values, mask)]
        self._writer.write_batch(pa.record_batch(lists, schema=self._schema))

    def close(self) -> None:
        if self._held:
            row = np.concatenate(self._pending)
            self._batch(np.pad(row, (0, -len(row) % self._tokens)), len(row))
        self._writer.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Encode whole texts and write the shards; returns the manifest, one row per shard.

    ``folder`` must be reachable from every executor.  File names hold the task
    attempt, and the manifest lists those of finished tasks, so a repeated task
    never mixes with an earlier one.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs

        encoder, context = text_encoder(tokenizer), TaskContext.get()
        shard = context.partitionId()
        name = f"{folder}/shard-{shard:06d}-{context.taskAttemptId()}"
        id_type = pa.uint16() if max(encoder.vocab_size, end_id + 1) <= 1 << 16 else pa.uint32()
        fs, tokens_path = _open(f"{name}.tokens.arrow")
        index_path = _open(f"{name}.docs.arrow")[1]
        fs.create_dir(tokens_path.rpartition("/")[0], recursive=True)
        n_docs = 0
        with fs.open_output_stream(tokens_path) as sink, fs.open_output_stream(index_path) as index_sink:
            shard_file = _ShardWriter(sink, id_type, sequence_tokens)
            with pa.ipc.new_stream(index_sink, INDEX_SCHEMA) as index:
                for batch in batches:
                    ids, places = encoder.encode(batch.column(1), end_id)
                    places = places + shard_file.written
                    index.write_batch(pa.record_batch([batch.column(0), places[:-1], np.diff(places)], schema=INDEX_SCHEMA))
                    shard_file.add(ids)
                    n_docs += batch.num_rows
            shard_file.close()
        yield pa.record_batch(
            [[shard], [f"{name}.tokens.arrow"], [f"{name}.docs.arrow"], [shard_file.written], [n_docs]],
            names=["shard", "tokens_file", "index_file", "n_tokens", "n_docs"],
        ).cast(pa.schema([("shard", pa.int32()), ("tokens_file", pa.string()), ("index_file", pa.string()), ("n_tokens", pa.int64()), ("n_docs", pa.int64())]))

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # One row per shard; collecting them fixes which task attempts count.
    shards = [r for r in ordered.mapInArrow(write, MANIFEST).collect() if r.n_docs]
    manifest = spark.createDataFrame(shards, MANIFEST).coalesce(1)
    manifest.write.json(f"{folder}/manifest")
    return manifest


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum, read from the shards below ``folder``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers the
    document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(MANIFEST).json(f"{folder}/manifest").orderBy("shard").collect()
    placed, base = [], 0
    for s in shards:
        placed.append((s.tokens_file, s.index_file, base))
        base += s.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs

        for row in (r for b in batches for r in b.to_pylist()):
            tokens = TokenFile(row["tokens_file"])
            fs, path = _open(row["index_file"])
            with fs.open_input_stream(path) as source:
                for docs in pa.ipc.open_stream(source):
                    starts, sizes = docs.column("start").to_numpy(), docs.column("n_tokens").to_numpy()
                    sums = [
                        zlib.crc32(tokens.tokens(s, n).astype("<u4"))
                        for s, n in zip(starts.tolist(), sizes.tolist())
                    ]
                    yield pa.record_batch(
                        [docs.column("doc_id"), pa.array(starts + row["base"]), docs.column("n_tokens"), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    files = spark.createDataFrame(placed, "tokens_file string, index_file string, base long")
    return files.repartition(max(1, len(placed))).mapInArrow(read, DOCUMENTS)
