"""Mixing sources to target weights, in blocks of equal length.

The words of each source form one row, cut into blocks.  A source's target is its
weight's share of all words, but at most a multiple of its own size; what is over
is shared among the others by weight.  Every output shard draws its sources at
random by the targets; the k-th draw of a source takes the k-th block of a
pseudorandom permutation of its blocks, with a new permutation for every pass over
the source.  Draws and blocks meet in a join on source and block number.

Draws beyond a source's target are void, and what random draws leave missing fills
a closing shard, so the words taken reach the targets.  Everything follows from
hashes of the rows, so a rerun gives the same mix.

Null texts have no words and are taken 0 times; a null source is a source of its
own, last in order.  Repeated rows count as often as they occur.  An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.storage import stored

BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
#: Parts of a source whose sizes are summed before its documents get their places: at least so
#: many, and more where a part would have more documents than ``BUCKET_DOCUMENTS``.
BUCKETS = 4096
BUCKET_DOCUMENTS = 50_000
#: Swaps of the block permutation.
SWAPS = 24
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Columns that the mix adds; earlier ones of these names are replaced.
_ADDED = ["size", "source_size", "target", "taken", "parts"]
_WORK = ["_key", "_bucket", "_before", "_at", "_some", "_order"]
_SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    parts = F.size(F.split(text, _SPACES))
    outer = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(text.isNull() | (text == ""), 0).otherwise(F.greatest(parts - outer, F.lit(0))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size); weights repeat in order of the source."""
    every = Window.partitionBy()
    number = F.row_number().over(every.orderBy(F.col("source").isNull(), "source")) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    most = max_repeats * F.col("source_size")
    # In rising order of most / weight, sources reach their limit one after another.
    before = every.orderBy(most / F.col("weight"), "weight", F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("level", left / weight_left)
    level = F.max(F.when(most > F.col("level") * F.col("weight"), F.col("level"))).over(every)
    return rows.withColumn("target", F.least(most, F.coalesce(level * F.col("weight"), most)).cast("double")).drop("level", "weight")


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 .. size - 1.

    Each step pairs x with (key - x) mod size and lets a hash of the pair decide
    whether the two change places; this is a bijection for every size.
    """

    def swap(x: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(step, *seed), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), step, *seed).bitwiseAND(1) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), index.cast("long"), swap)


def draw_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """One row per draw: shard, source key, pass over the source, block, words taken of it."""
    spark = sources.sparkSession
    size, target = F.col("source_size"), F.round("target").cast("long")
    rest = target % size
    sources = sources.where("source_size > 0").select(
        "key",
        F.ceil(size / BLOCK_WORDS).alias("blocks"),
        rest.alias("rest"),
        F.floor(target / size).alias("passes"),
    )
    sources = sources.withColumn("quota", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS))
    running = Window.orderBy("key")
    ranges = sources.withColumn("to", F.sum("quota").over(running)).withColumn("from", F.col("to") - F.col("quota"))
    total = ranges.agg(F.max("to")).first()[0] or 0
    # A slot draws a number below the sum of all quotas; the range it falls into names the source.
    slots = spark.range(total).select(
        F.floor(F.col("id") / SHARD_BLOCKS).alias("shard"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1))).alias("drawn")
    )
    bounds = ranges.agg(F.sort_array(F.collect_list(F.struct("from", "to", "key"))).alias("all"))
    counts = (
        slots.crossJoin(F.broadcast(bounds))
        .select("shard", F.filter("all", lambda r: (r["from"] <= F.col("drawn")) & (F.col("drawn") < r["to"]))[0]["key"].alias("key"))
        .groupBy("shard", "key")
        .count()
    )
    earlier = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("first", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    closing = sources.join(counts.groupBy("key").agg(F.sum("count").alias("drawn")), "key", "left").select(
        F.lit(-1).cast("long").alias("shard"), "key", F.col("quota").alias("count"), F.coalesce("drawn", F.lit(0)).alias("first")
    )
    draws = counts.select("shard", "key", (F.col("first") + F.col("count")).alias("last"), "first").unionByName(
        closing.select("shard", "key", F.col("count").alias("last"), "first")
    )
    draws = draws.join(sources, "key").withColumn("last", F.least("last", "quota")).where("first < last")
    draws = draws.withColumn("k", F.explode(F.sequence("first", F.col("last") - 1)))
    turn = F.floor(F.col("k") / F.col("blocks"))
    used = F.when(turn < F.col("passes"), BLOCK_WORDS).otherwise(
        F.least(F.lit(BLOCK_WORDS), F.col("rest") - (F.col("k") % F.col("blocks")) * BLOCK_WORDS)
    )
    return draws.select(
        "shard", "key", turn.alias("turn"), permuted(F.col("k") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("key"), turn).alias("block"), used.alias("used")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 11
) -> DataFrame:
    """``docs`` with size, source_size, target, taken and ``parts``.

    ``parts`` lists what the mix takes of the document: (turn, start, words, shard),
    in words of its text; ``taken`` is their sum.
    """
    docs = docs.drop(*(c for c in _ADDED + _WORK if c not in (id_col, text_col, source_col)))
    # A key that tells a null source from every text.
    key = F.concat(F.when(F.col(source_col).isNull(), "-").otherwise("+"), F.coalesce(F.col(source_col), F.lit("")))
    order = F.xxhash64(id_col, text_col)
    sized = docs.withColumns({"size": word_count(F.col(text_col)), "_key": key, "_order": order})
    parts = max(BUCKETS, docs.count() // BUCKET_DOCUMENTS)
    sized = sized.withColumn("_bucket", F.pmod(F.col("_order"), F.lit(parts)))
    buckets = sized.groupBy(F.col("_key").alias("key"), F.col("_bucket").alias("bucket")).agg(F.sum("size").alias("words"))
    buckets = stored(buckets, "mix-buckets")
    named = buckets.groupBy("key").agg(F.sum("words").alias("source_size"))
    named = named.withColumn("source", F.when(F.col("key").startswith("+"), F.expr("substring(key, 2)")))
    sources = stored(source_targets(named).drop("source"), "mix-sources")
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("key", F.col("bucket").alias("_bucket"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_before"))
    offsets = offsets.join(sources, "key").withColumnRenamed("key", "_key")
    within = Window.partitionBy("_key", "_bucket").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.join(offsets, ["_key", "_bucket"]).withColumn("_at", F.col("_before") + F.sum("size").over(within) - F.col("size"))

    # The words of a document lie in one or more neighbouring blocks of its source.
    pieces = placed.where("size > 0").select(F.col("_key").alias("key"), F.col("_at").alias("at"), "size").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((F.col("at") + F.col("size") - 1) / BLOCK_WORDS)))
    )
    begin = F.greatest(F.col("at"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("at") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("used"))
    taken = (
        pieces.join(draw_blocks(sources, seed), ["key", "block"])
        .where(end > begin)
        .groupBy("key", "at")
        .agg(
            F.sum(end - begin).alias("taken"),
            F.sort_array(F.collect_list(F.struct("turn", (begin - F.col("at")).alias("start"), (end - begin).alias("words"), "shard"))).alias("parts"),
        )
        .withColumn("_some", F.lit(True))
        .withColumnsRenamed({"key": "_key", "at": "_at"})
    )
    result = placed.withColumn("_some", F.col("size") > 0).join(taken, ["_key", "_at", "_some"], "left")
    return result.select(*docs.columns, "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "parts")


def mixed_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: one row for each time a document is taken, holding the words taken.

    A document taken whole keeps its text unchanged; otherwise the taken words are
    joined by spaces.
    """
    turns = F.explode(F.array_distinct(F.transform("parts", lambda p: p["turn"])))
    rows = mixed.where("taken > 0").withColumn("_turn", turns)
    rows = rows.withColumn("_parts", F.filter("parts", lambda p: p["turn"] == F.col("_turn")))
    rows = rows.withColumn("_words", F.aggregate("_parts", F.lit(0).cast("long"), lambda n, p: n + p["words"]))
    words = F.filter(F.split(F.col(text_col), _SPACES), lambda x: x != "")
    chosen = F.filter(words, lambda _, i: F.exists("_parts", lambda p: (p["start"] <= i) & (i < p["start"] + p["words"])))
    text = F.when(F.col("_words") == F.col("size"), F.col(text_col)).otherwise(F.array_join(chosen, " "))
    return rows.withColumn(text_col, text).drop("_turn", "_parts", "_words")
