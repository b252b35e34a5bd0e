"""Finding passages of test items in a corpus, by winnowing.

Words are runs of digits, letters a-z (A-Z are lower-cased) and characters beyond ASCII.
An item is contained where ``WINDOW`` of its consecutive words stand in a document; an
item of fewer words must be there as a whole.

Of the ``GRAM``-word hashes in every such window, the smallest is its fingerprint.  Equal
windows have equal fingerprints, so a document that shares no fingerprint with an item
shares no window either, and only few fingerprints a document have to meet the items.
Documents with a hit are then extended: their windows meet those of the items whole, and
the words of all matching windows count.

A null text has no words.  An item without words is never found; one without an id is
found, but not listed.  Repeated rows get equal results; an empty table of documents gives
an empty result, and one of items leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.storage import stored

WINDOW = 10
GRAM = 5
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORK = ["_version", "_id", "_of", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]


def _word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), _BETWEEN), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _runs(values: Column, size: int, combined: Callable[..., Column]) -> Column:
    """``combined`` of every ``size`` consecutive values; ``values`` is a column, not a longer expression."""
    if size == 1:
        return values
    first = F.slice(values, 1, F.greatest(F.size(values) - size + 1, F.lit(0)))
    return F.transform(first, lambda x, i: combined(x, *(F.get(values, i + j) for j in range(1, size))))


def _with_marks(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``marks``: the different fingerprints of all windows of so many words in ``hashes``."""
    grams = {n: min(GRAM, n) for n in lengths}
    texts = texts.withColumns({f"_grams{g}": _runs(F.col("hashes"), g, F.xxhash64) for g in set(grams.values())})
    marks = [_runs(F.col(f"_grams{g}"), n - g + 1, F.least) for n, g in grams.items()]
    return texts.withColumn("marks", F.array_distinct(F.concat(*marks))).drop(*(f"_grams{g}" for g in grams.values()))


def _windows(texts: DataFrame, length: int, *kept: str) -> DataFrame:
    """One row per window of ``length`` words: the ``kept`` columns, place, length and hash."""
    rows = texts.select(*kept, F.posexplode(_runs(F.col("hashes"), length, F.xxhash64)).alias("place", "window"))
    return rows.select(*kept, "place", F.lit(length).alias("length"), F.xxhash64(F.lit(length), "window").alias("window"))


def _together(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _words_covered(places: Column) -> Column:
    """Words in any of the (place, length) windows, which are in order."""

    def add(seen: Column, w: Column) -> Column:
        end = F.greatest(seen["end"], w["place"] + w["length"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], w["place"])).alias("n"))

    return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda seen: seen["n"].cast("long"))


def _item_sets(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(window, items), where ``items`` names the set of items with that window; and (items, item), the sets' members."""
    own = windows.select("window", "item").distinct()
    mixed = F.xxhash64(F.count("item"), F.bit_xor(F.xxhash64("item")), F.bit_xor(F.xxhash64("item", F.lit(1))))
    named = stored(own.groupBy("window").agg(mixed.alias("items")), "item-windows")
    example = named.groupBy("items").agg(F.min("window").alias("window"))
    return named, stored(own.where("item is not null").join(example, "window").select("items", "item"), "item-sets")


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``docs`` without the text, with n_words, n_hit (words in windows of items), n_items and items_sha256 (of the sorted ids of
    items found, comma-joined) and ``contaminated``; columns of these names are replaced."""
    docs = docs.drop(*(c for c in _WORK if c not in (id_col, text_col)))
    wanted = items.select(F.col(item_id_col).cast("string").alias("item"), _word_hashes(F.col(item_text_col)).alias("hashes"))
    wanted = stored(wanted.where(F.size("hashes") > 0).withColumn("length", F.least(F.size("hashes"), F.lit(WINDOW))), "item-words")
    lengths = sorted(r["length"] for r in wanted.select("length").distinct().collect()) or [WINDOW]

    def of(length: int) -> DataFrame:
        return wanted.where(F.col("length") == length).drop("length")

    marks = _together([_with_marks(of(n), [n]).select(F.explode(F.array_distinct("marks")).alias("mark")) for n in lengths])
    marks = stored(marks.distinct(), "item-fingerprints")
    windows, members = _item_sets(_together([_windows(of(n), n, "item") for n in lengths]))

    # An id and a hash of the text tell documents apart.
    others = [c for c in docs.columns if c != text_col]
    hashed = docs.select(*others, F.hash(text_col).alias("_version"), _word_hashes(F.col(text_col)).alias("hashes"))
    n_words = F.coalesce(F.nullif(F.size("hashes"), F.lit(-1)), F.lit(0)).cast("long")
    marked = stored(_with_marks(hashed, lengths).select(*others, "_version", n_words.alias("n_words"), "marks"), "document-fingerprints")
    near = marked.select(F.col(id_col).alias("_id"), F.col("_version").alias("_of"), F.explode(F.array_distinct("marks")).alias("mark"))
    near = stored(near.join(marks, "mark", "left_semi").select("_id", "_of").distinct(), "documents-to-extend")
    texts = docs.select(F.col(id_col).alias("_id"), F.hash(text_col).alias("_of"), F.col(text_col).alias("text"))
    same = texts._id.eqNullSafe(near._id) & (texts._of == near._of)
    open_ = texts.join(near, same, "left_semi").select("_id", "_of", _word_hashes(F.col("text")).alias("hashes"))
    hits = _together([_windows(open_, n, "_id", "_of") for n in lengths]).join(windows, "window")
    found = hits.groupBy("_id", "_of").agg(
        F.sort_array(F.collect_set(F.struct("place", "length"))).alias("places"), F.sort_array(F.collect_set("items")).alias("sets")
    )
    found = stored(found.select("_id", "_of", _words_covered(F.col("places")).alias("n_hit"), "sets"), "documents-with-items")

    # Documents with the same sets of items share one list of them.
    listed = found.select("sets").distinct().select("sets", F.explode("sets").alias("items")).join(members, "items")
    listed = listed.groupBy("sets").agg(F.sort_array(F.collect_set("item")).alias("ids"))
    listed = listed.select("sets", F.size("ids").cast("long").alias("n_items"), F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"))
    found = found.join(listed, "sets", "left").drop("sets")

    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_of"))
    return marked.drop("marks").join(found, same, "left").select(
        *others,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
