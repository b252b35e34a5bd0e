"""Removing passages that repeat across a corpus, by overlapping windows of three lines.

A line ends at a line feed, after a sentence, and after about one in ``WORDS`` words,
chosen by their own hash.  The same words end lines wherever they stand, so a passage is
found whether it was wrapped or not, and also inside one long sentence.  Every three consecutive lines are hashed; a window that occurs
again anywhere in the corpus is removed there, and only its first occurrence (by
document id, then place) stays.  Overlapping windows merge into one removed stretch,
and the rest of the text keeps every character.

Null texts stay null; texts of fewer than three lines stay as they are.  A stretch is a
passage if it has ``MIN_CHARACTERS`` characters and ends three sentences or written lines,
or has ``LONG`` characters, as a few words in a row are often the same by chance; blank
lines count as none.  Repeated rows (same id and
text) are one document that occurs several times: all keep the same text.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.storage import stored

SENTENCE_ENDS = (".", "!", "?")
WORDS = 6
MIN_CHARACTERS = 40
LONG = 150
#: Documents looked at for common windows, and how many of these are spread over how many groups.
SAMPLE_DOCUMENTS = 5000
MOST_COMMON = 1000
SHARES = 64
_CUT, _ESCAPE = "\x01", "\x02"

def _cut(text: Column) -> Column:
    """The lines of a text without ``_CUT``."""

    def marked(piece: Column) -> Column:
        word = F.substring_index(piece, "\n", -1)
        chosen = (F.pmod(F.xxhash64(word), F.lit(WORDS)) == 0) & (word != "")
        return F.when(chosen | F.right(word, F.lit(1)).isin(*SENTENCE_ENDS), F.concat(piece, F.lit(_CUT))).otherwise(piece)

    words = F.array_join(F.transform(F.split(text, " "), marked), " ")
    return F.split(F.replace(words, F.lit("\n"), F.lit("\n" + _CUT)), _CUT)


def _lines(text: Column) -> Column:
    """The lines with their ends; joined, they give the text again."""
    safe = F.replace(F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE + "b")), F.lit(_CUT), F.lit(_ESCAPE + "a"))
    odd = F.transform(
        _cut(safe), lambda x: F.replace(F.replace(x, F.lit(_ESCAPE + "a"), F.lit(_CUT)), F.lit(_ESCAPE + "b"), F.lit(_ESCAPE))
    )
    return F.when(F.contains(text, F.lit(_CUT)), odd).otherwise(_cut(text))


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def _version(text_col: str) -> Column:
    return F.shiftleft(F.hash(text_col).cast("long"), 32)


def line_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per window: document, place and hash.

    A place is a hash of the text, to tell texts of one id apart, and below it the first line.
    """
    hashes = F.transform(_lines(F.col(text_col)), lambda x: F.xxhash64(_stripped(x)))
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("document"), _version(text_col).alias("version"), hashes.alias("lines")
    )
    count = F.greatest(F.size("lines") - 2, F.lit(0))
    triples = F.arrays_zip(*(F.slice("lines", i, count).alias(f"l{i}") for i in (1, 2, 3)))
    rows = lines.select("document", "version", F.posexplode(triples).alias("line", "w"))
    blank = F.xxhash64(F.lit(""))
    return rows.select("document", (F.col("version") + F.col("line")).alias("place"), F.xxhash64("w.l1", "w.l2", "w.l3").alias("window")).where(
        F.col("window") != F.xxhash64(blank, blank, blank)
    )


def _common_windows(docs: DataFrame, id_col: str, text_col: str) -> list[int]:
    """Windows so common that their occurrences would crowd one task, at most ``MOST_COMMON``.

    They are looked for in a sample; it decides only how rows are spread, never what is found.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    counts = line_windows(docs.sample(share, seed=5), id_col, text_col).groupBy("window").count()
    common = counts.where(F.col("count") > SAMPLE_DOCUMENTS / 100).orderBy(F.desc("count"), "window").limit(MOST_COMMON)
    return [row["window"] for row in common.collect()]


def _later_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every occurrence of a window but its first, as (document, place).

    All windows are shuffled once.  A common one is spread over ``SHARES`` groups; the
    first occurrences of its groups, a bounded number, are compared afterwards.
    """
    common = _common_windows(docs, id_col, text_col)
    share = F.when(F.col("window").isin(common), 1 + F.pmod(F.hash("document", F.shiftright("place", 32)), F.lit(SHARES))).otherwise(0)
    in_order = Window.partitionBy("window", "share").orderBy("document", "place")
    windows = line_windows(docs, id_col, text_col).withColumn("share", share if common else F.lit(0))
    found = windows.withColumn("rank", F.rank().over(in_order))
    columns = ["document", "place"]
    if not common:
        return found.where("rank > 1").select(*columns)
    group = F.when((F.col("rank") == 1) & (F.col("share") > 0), F.col("window"))
    found = stored(found.withColumn("heads", group).where("rank > 1 or heads is not null").select(*columns, "heads"), "later-windows")
    own = F.struct(*columns)
    heads = found.where("heads is not null")
    first = heads.groupBy("heads").agg(F.min(own).alias("first"))
    heads = heads.join(F.broadcast(first), "heads").where(~own.eqNullSafe(F.col("first")))
    return found.where("heads is null").select(*columns).unionByName(heads.select(*columns))


def _stretches(starts: Column) -> Column:
    """Runs of covered lines as (begin, end), from the sorted first lines of the windows."""
    begins = F.filter(starts, lambda x, i: (i == 0) | (x - F.get(starts, i - 1) > 3))
    lasts = F.filter(starts, lambda x, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) - x > 3))
    return F.zip_with(begins, lasts, lambda b, x: F.struct(b.alias("begin"), (x + 3).alias("end")))


def _is_passage(lines: Column) -> Column:
    """Whether these lines are long enough to be more than a chance repetition."""
    written = F.filter(lines, lambda x: _stripped(x) != "")
    characters = F.aggregate(written, F.lit(0), lambda n, x: n + F.length(x))
    ends = F.size(F.filter(written, lambda x: F.right(x, F.lit(1)).isin("\n", *SENTENCE_ENDS)))
    return (characters >= LONG) | (characters >= MIN_CHARACTERS) & (ends >= 3)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later occurrences cut from the text, and ``removed_lines`` (added or replaced)."""
    docs = docs.drop("removed_lines", "_version", "_document", "_of", "_starts", "_lines", "_cuts")
    later = _later_windows(docs, id_col, text_col)
    line = F.col("place").bitwiseAND((1 << 32) - 1)
    starts = later.groupBy(F.col("document").alias("_document"), (F.col("place") - line).alias("_of")).agg(
        F.sort_array(F.collect_set(line.cast("int"))).alias("_starts")
    )
    joined = docs.withColumn("_version", _version(text_col)).join(
        starts.hint("shuffle_hash"), F.col(id_col).eqNullSafe(F.col("_document")) & (F.col("_version") == F.col("_of")), "left"
    )
    joined = joined.withColumn("_lines", F.when(F.col("_starts").isNotNull(), _lines(F.col(text_col))))
    lines, cuts = F.col("_lines"), F.col("_cuts")
    found = F.filter(_stretches(F.col("_starts")), lambda s: _is_passage(F.slice(lines, s["begin"] + 1, s["end"] - s["begin"])))
    joined = joined.withColumn("_cuts", found)
    # What stays lies between the cuts, before the first and after the last.
    begins = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda c: c["end"]))
    ends = F.concat(F.transform(cuts, lambda c: c["begin"]), F.array(F.size(lines)))
    left = F.zip_with(begins, ends, lambda b, e: F.array_join(F.slice(lines, b + 1, e - b), ""))
    text = F.when(F.size(cuts) > 0, F.array_join(left, "")).otherwise(F.col(text_col))
    removed = F.aggregate(cuts, F.lit(0), lambda n, c: n + c["end"] - c["begin"])
    # A later filter on the text stays above a generated row; pushed below, it would split the text again for every stretch.
    cut = F.inline(F.array(F.struct(text.alias(text_col), F.coalesce(removed, F.lit(0)).alias("removed_lines"))))
    return joined.select(*(c for c in docs.columns if c != text_col), cut).select(*docs.columns, "removed_lines")
