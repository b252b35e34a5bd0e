"""Language identification by words first, then by shorter and shorter character n-grams.

Words seen in training add their log frequency in each language.  A word not seen
is scored by its longest n-grams that are known: four characters, then three, two
and one.  The language with the highest sum wins; the score is its share of the
posterior under equal priors.

Null texts and texts without letters get ``und`` and score 0.  Equal sums go to the
first language by name.  Repeated rows are predicted each on its own; an empty table
gives an empty result.  Without training rows every prediction is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.storage import small_batches

#: Training documents per language; a hash of the id picks them where there are more.
MAX_DOCUMENTS = 2000
#: Entries rarer than this in the training text are left out, so a table has at most 200,000.
LEAST_SHARE = 1 / 200_000
LONGEST_GRAM = 4
UNKNOWN = "und"
_WORD = regex.compile(r"\p{L}+")
_CACHE = 300_000


@dataclass
class LanguageModel:
    """Log frequencies by language: word -> row, n-gram -> row."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def _log_shares(counts: DataFrame, entry: str, languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log share of each frequent entry in every language."""
    if not languages:
        return {}
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    least = sum(totals.values()) * LEAST_SHARE
    wide = counts.groupBy(entry).agg(*(F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)))
    rows = wide.where(sum((F.col(f"n{i}") for i in range(len(languages))), F.lit(0)) >= least).toPandas()
    seen = rows[[f"n{i}" for i in range(len(languages))]].to_numpy(float) + 0.5
    logs = np.log(seen / np.array([totals.get(x, 0) + 1.0 for x in languages]))
    return dict(zip(rows[entry], logs))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn from rows with a language; at most about ``MAX_DOCUMENTS`` per language."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col(lang_col) == lang, MAX_DOCUMENTS / sizes[lang]).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64(id_col, F.lit("language")), F.lit(1 << 20)) < share * (1 << 20))
    words = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0)))
    counts = sample.select(F.col(lang_col).alias("lang"), words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")).cache()
    marked = counts.select("lang", "n", F.concat(F.lit("_"), "word", F.lit("_")).alias("w"))
    places = F.explode(F.sequence(F.lit(1), F.length("w")))
    sizes_ = F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)))
    grams = marked.withColumn("at", places).withColumn("size", sizes_).where(F.col("at") + F.col("size") - 1 <= F.length("w"))
    grams = grams.select("lang", F.substring("w", F.col("at"), F.col("size")).alias("gram"), "n").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    model = LanguageModel(languages, _log_shares(counts, "word", languages), _log_shares(grams, "gram", languages))
    counts.unpersist()
    return model


class _Scorer:
    """Rows of log frequencies for words, with unseen words scored once."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._start()

    def _start(self) -> None:
        self._row = {w: i for i, w in enumerate(self._model.words)}
        self._known = len(self._row)
        self._logs = np.zeros((self._known + _CACHE, len(self._model.languages)))
        if self._known:
            self._logs[: self._known] = np.stack(list(self._model.words.values()))

    def _by_grams(self, word: str) -> np.ndarray:
        grams, marked = self._model.grams, f"_{word}_"
        for size in range(LONGEST_GRAM, 0, -1):
            found = [grams[g] for i in range(len(marked) - size + 1) if (g := marked[i : i + size]) in grams and g != "_"]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self._model.languages))

    def sums(self, text: str) -> np.ndarray | None:
        """Summed log frequencies by language; none without letters."""
        words = _WORD.findall(text.lower())
        if not words:
            return None
        total = np.zeros(len(self._model.languages))
        for at in range(0, len(words), _CACHE):
            part = words[at : at + _CACHE]
            rows = list(map(self._row.get, part))
            if None in rows:
                new = {w for w, r in zip(part, rows) if r is None}
                if len(self._row) + len(new) > len(self._logs):
                    self._start()
                    new = {w for w in part if w not in self._row}
                for w in new:
                    self._logs[len(self._row)] = self._by_grams(w)
                    self._row[w] = len(self._row)
                rows = list(map(self._row.__getitem__, part))
            total += self._logs[rows].sum(axis=0)
        return total


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score."""
    small_batches(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                sums = scorer.sums(text) if text and model.languages else None
                if sums is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    best = int(sums.argmax())
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp(sums - sums[best]).sum()))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")
