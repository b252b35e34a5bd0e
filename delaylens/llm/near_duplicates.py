"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is the set of its distinct five-word shingles (words at white space,
A-Z as a-z); a shorter one is its whole word sequence.  Two documents are linked if
their sets' Jaccard similarity reaches ``SIMILARITY``.

1. Documents with equal sets form a class; one stands for all.
2. The MinHash values of a set, cut into bands, give candidates: documents that
   agree on a whole band.  The same values, folded into a parity bitmap (an odd
   sketch), estimate a pair's similarity from the bits in which two maps differ,
   which is precise where the similarity is high.
3. Within a band value every member is first compared with one leader: each document
   with its most frequent one, on the full sets.  Links join documents to components.
4. A document that shares a band value with another component, and is close to a
   member there by its sketch, is compared with the whole component; then those that are
   still apart are compared with each other, band value by band value.  Both steps cut
   the documents into blocks of limited size and intersect a block's full sets at once,
   so texts travel once a block, not once a pair.  No link between different texts is
   lost to a leader's choice, and copies are never expanded into pairs.

Texts without words (null, empty, white space) have empty sets and are linked with
nothing.  Repeated rows with one id are one document; a null id stays alone.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm import words as W
from delaylens.llm.components import connected_components
from delaylens.llm.storage import small_batches, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS = 32
BAND_VALUES = 4
#: MinHash values folded into a sketch; the first of them form the bands.
SKETCH_VALUES = 256
SKETCH_WORDS = 16
#: Documents and shingles (about) on each side of one block of exact comparisons.
BLOCK = 256
BLOCK_SHINGLES = 1 << 20
_SLICE_BYTES = 4 << 20

FEATURES = "id long, n_shingles long, set_hash long, set_check long, bands array<long>, sketch array<long>"


def _seeds(n: int, salt: int) -> np.ndarray:
    return W.mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt))


def min_hashes(sets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    full = places[:-1][np.diff(places) > 0]
    factors, shifts = _seeds(SKETCH_VALUES, 1) | np.uint64(1), _seeds(SKETCH_VALUES, 2)
    out = np.empty((len(full), len(factors)), np.uint64)
    if len(full):
        held = np.empty_like(sets)
        for i, (factor, shift) in enumerate(zip(factors, shifts)):
            np.multiply(sets, factor, out=held)
            np.bitwise_xor(held, shift, out=held)
            out[:, i] = np.minimum.reduceat(held, full)
    return out


def odd_sketches(values: np.ndarray) -> np.ndarray:
    """Fold each row of MinHash values into a parity bitmap of ``SKETCH_WORDS`` 64-bit words."""
    numbered = W.mixed(values + _seeds(values.shape[1], 3))
    bit = (numbered % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    out = np.zeros((len(values), SKETCH_WORDS), np.uint64)
    row = np.arange(len(values))
    for i in range(values.shape[1]):
        out[row, bit[:, i] >> 6] ^= np.uint64(1) << (bit[:, i] & 63).astype(np.uint64)
    return out


def most_differing_bits(similarity: float, deviations: float = 4.0) -> int:
    """Bits in which the maps of two sets of this similarity differ at most, but for rare chance."""
    size = 64 * SKETCH_WORDS
    differing = SKETCH_VALUES * (1 - similarity) + deviations * np.sqrt(SKETCH_VALUES * similarity * (1 - similarity))
    return int(np.ceil(size / 2 * (1 - np.exp(-4 * differing / size)) + 1.5 * deviations))


def features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Set size, set hashes, bands and sketch of every document with words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_described, W.slices(batch, 1, _SLICE_BYTES))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(describe, FEATURES)


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    lengths = np.where(present, rows.shape[1], 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(rows.reshape(-1).view(np.int64)))


def _described(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets, places = W.shingle_sets(W.words(*W.text_bytes(batch.column(1))), SHINGLE_WORDS)
    sizes = np.diff(places)
    present = sizes > 0
    values = min_hashes(sets, places)
    bands = np.zeros((len(values), BANDS), np.uint64)
    for i in range(BAND_VALUES):
        bands = W.mixed(bands * np.uint64(31) + values[:, i : BANDS * BAND_VALUES : BAND_VALUES])
    bands = W.mixed(bands + _seeds(BANDS, 4))
    hashes = np.zeros((2, len(sizes)), np.uint64)
    if present.any():
        starts = places[:-1][present]
        hashes[0, present] = np.add.reduceat(W.mixed(sets), starts)
        hashes[1, present] = np.bitwise_xor.reduceat(W.mixed(sets + np.uint64(7)), starts)
    return pa.record_batch(
        [batch.column(0), pa.array(sizes), *(pa.array(h.view(np.int64)) for h in hashes), _lists(bands, present), _lists(odd_sketches(values), present)],
        names=["id", "n_shingles", "set_hash", "set_check", "bands", "sketch"],
    )


def _similar(a: str, b: str) -> Column:
    """Whether two sketches and set sizes allow a similarity of ``SIMILARITY``."""
    bits = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") >= SIMILARITY * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return sizes & (bits <= most_differing_bits(SIMILARITY))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach ``SIMILARITY``."""
    one, other = (texts.select(F.col("id").alias(c), F.col("text").alias(f"{c}_text")) for c in ("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                (x, px), (y, py) = (
                    W.shingle_sets(W.words(*W.text_bytes(part.column(c))), SHINGLE_WORDS) for c in ("a_text", "b_text")
                )
                for j in range(part.num_rows):
                    s, t = x[px[j] : px[j + 1]], y[py[j] : py[j + 1]]
                    both = len(np.intersect1d(s, t, assume_unique=True))
                    keep.append(both >= SIMILARITY * (len(s) + len(t) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(one, "a").join(other, "b").select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    text = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
    return W.shingle_sets(W.words(*W.text_bytes(text)), SHINGLE_WORDS)


def _linked(members: pa.Table, others: pa.Table) -> pa.Table:
    """Confirmed links from ``others`` to ``members`` that join components, no more than are needed for that."""
    (x, px), (y, py) = _sets(members), _sets(others)
    owner = np.repeat(np.arange(members.num_rows), np.diff(px))
    order = np.argsort(x, kind="stable")
    x, owner, sizes = x[order], owner[order], np.diff(px)
    ids, component = members.column("id").to_numpy(), members.column("component").to_numpy()
    parents: dict[int, int] = {}

    def root(c: int) -> int:
        while c in parents:
            c = parents[c]
        return c

    links = []
    for j, (node, own_component) in enumerate(zip(others.column("id").to_pylist(), others.column("component").to_pylist())):
        own = y[py[j] : py[j + 1]]
        a, z = np.searchsorted(x, own, "left"), np.searchsorted(x, own, "right")
        at = np.repeat(a - (np.cumsum(z - a) - (z - a)), z - a) + np.arange(int((z - a).sum()))
        both = np.bincount(owner[at], minlength=len(sizes))
        near = np.flatnonzero((both > 0) & (both >= SIMILARITY * (len(own) + sizes - both)))
        for found, first in zip(*(v.tolist() for v in np.unique(component[near], return_index=True))):
            one, other = root(own_component), root(found)
            if one != other:
                parents[other] = one
                links.append((node, int(ids[near[first]])))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def linked_in_blocks(members: DataFrame, others: DataFrame, texts: DataFrame, same: bool = False) -> DataFrame:
    """Links (a, b) that join components, from ``others`` to the ``members`` of the same group.

    Both have (group, id, component, n_shingles).  ``same`` says that both are the same documents.
    """

    cell = ["group", "rows_at", "columns_at"]

    def blocks(side: DataFrame, name: str) -> DataFrame:
        most = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
        return side.groupBy("group").agg(F.ceil(most).alias(name))

    grid = stored(blocks(members, "rows").join(blocks(others, "columns"), "group"), "comparison-grid")

    def placed(side: DataFrame, own: str, other: str) -> DataFrame:
        cells = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        chosen = side.join(grid, "group").withColumn(f"{own}_at", F.pmod(F.xxhash64("id"), F.col(own))).withColumn(f"{other}_at", cells)
        chosen = chosen.where("rows_at <= columns_at") if same else chosen
        # New names, as both sides may come from one table.
        return chosen.join(texts, "id").select(*(F.col(c).alias(c) for c in [*cell, "id", "component", "text"]))

    left, right = placed(members, "rows", "columns"), placed(others, "columns", "rows")
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_linked, "a long, b long")


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component, n_shingles) after joining the components that ``links`` connect."""
    a, b = (labels.select(F.col("id").alias(c), F.col("component").alias(f"_{c}")) for c in ("a", "b"))
    named = connected_components(links.join(a, "a").join(b, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    named = named.select(F.col("node").alias("component"), F.col("component").alias("_now"))
    return labels.join(named, "component", "left").select("id", F.coalesce("_now", "component").alias("component"), "n_shingles")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component (the smallest id reachable over links)."""
    small_batches(docs.sparkSession)
    described = stored(features(docs, id_col, text_col), "shingle-sets")
    sets = described.where("n_shingles > 0 and id is not null")
    key = ["n_shingles", "set_hash", "set_check"]
    classes = sets.groupBy(*key).agg(F.min("id").alias("class"))
    members = stored(sets.select("id", *key).join(classes, key).select("id", "class").distinct(), "class-members")
    single = stored(sets.join(members.where("id = class").select("id").distinct(), "id", "left_semi"), "set-classes")
    # An id with several texts is one document, which links their classes.
    owners = members.groupBy("id").agg(F.min("class").alias("first"), F.count("*").alias("n"))
    twins = members.join(owners.where("n > 1"), "id").where("class <> first").select(F.col("class").alias("a"), F.col("first").alias("b"))

    # Band values that several classes share.
    values = single.select("id", F.posexplode("bands").alias("number", "band"))
    shared = values.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("id", "band"), F.col("id"))).alias("lead"))
    shared = shared.where("n > 1").select("band", F.col("lead.id").alias("leader"))
    values = stored(values.join(shared.hint("shuffle_hash"), "band"), "shared-bands")
    sketches = single.select("id", "n_shingles", "sketch", "bands")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def allowed(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.select(F.col("id").alias(c), F.struct("n_shingles", "sketch").alias(f"_{c}")) for c in ("a", "b"))
        return pairs.join(a, "a").join(b, "b").where(_similar("_a", "_b")).select("a", "b")

    # Each document's most frequent leader is its best candidate.
    led = values.where("id <> leader").groupBy(F.col("id").alias("a"), F.col("leader").alias("b")).count()
    best = led.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = stored(confirmed(allowed(best), texts).unionByName(twins), "near-links")
    alone = single.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")).withColumn("component", F.col("id"))
    labels = stored(joined(alone, links), "components")

    # Members of one band value that are not connected yet: first with the band's largest component ...
    tagged = values.select("band", "number", "id").join(labels, "id")
    sizes = tagged.groupBy("band", "component").count()
    largest = sizes.groupBy("band").agg(F.count("*").alias("n"), F.max_by("component", F.struct("count", "component")).alias("largest"))
    tagged = tagged.join(largest.where("n > 1").hint("shuffle_hash"), "band").select("band", "number", "id", "component", "largest")
    tagged = stored(tagged.join(sketches, "id"), "open-bands")
    few, main = tagged.where("component <> largest"), tagged.where("component = largest")
    same_band = F.col("x.band") == F.col("y.band")
    open_ = few.alias("x").join(main.alias("y"), same_band & _similar("x", "y"), "left_semi")
    open_ = open_.select(F.col("largest").alias("group"), "id", "component", "n_shingles").distinct()
    to_main = linked_in_blocks(labels.withColumn("group", F.col("component")), stored(open_, "open-documents"), texts)
    labels = stored(joined(labels, stored(to_main, "main-links")), "components")

    # ... then with each other.  Two documents meet in the first band they share, not in every one.
    few = stored(few.drop("component", "n_shingles").join(labels, "id"), "open-bands")
    earlier = (F.slice(F.col(f"{side}.bands"), F.lit(1), F.col("x.number")) for side in "xy")
    apart = (F.col("x.component") != F.col("y.component")) & _similar("x", "y") & ~F.arrays_overlap(*earlier)
    rest = few.alias("x").join(few.alias("y"), same_band & apart, "left_semi")
    rest = stored(rest.select(F.col("band").alias("group"), "id", "component", "n_shingles"), "open-documents")
    labels = joined(labels, stored(linked_in_blocks(rest, rest, texts, same=True), "other-links"))

    # Copies are in the component of their class.
    named = owners.join(labels.select(F.col("id").alias("first"), "component"), "first").select("id", "component")
    return described.select("id", "n_shingles").join(named, "id", "left").withColumn("component", F.coalesce("component", "id"))
