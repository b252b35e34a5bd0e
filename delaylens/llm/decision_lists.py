"""Quality rules learned from labelled documents: an ordered list of threshold conditions.

``document_statistics`` measures whole texts.  ``learn_rules`` covers the rejected
examples step by step: it grows a conjunction of thresholds on one part of the
examples, prunes it on the other, keeps it if it stays precise there, and goes on
with what is not covered.  ``verdict`` turns the list into one conditional column.

Null texts count as empty (all counts 0).  Repeated rows are measured each on its
own; an empty table gives an empty result.  Examples without both labels give an
empty list, which keeps everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm import words as W
from delaylens.llm.storage import small_batches

WINDOW_WORDS = 5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?;:\"()[]{}/\\=~^_+")] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits", "n_distinct_words",
]

#: Learned conditions compare these ratios, which do not depend on a text's length.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
}


def _duplicate_lines(text: str | None) -> int:
    """Lines holding a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _repeated_words(w: W.Words) -> np.ndarray:
    """Per text, the words lying in a window of five that occurs twice or more in it."""
    at, runs = W.windows(w, WINDOW_WORDS)
    order = np.argsort(runs + w.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    same = np.zeros(len(at), bool)
    next_same = (runs[order][1:] == runs[order][:-1]) & (w.text[at[order]][1:] == w.text[at[order]][:-1])
    same[order[1:][next_same]] = True
    same[order[:-1][next_same]] = True
    edge = np.zeros(len(w.hashes) + 1, np.int64)
    np.add.at(edge, at[same], 1)
    np.add.at(edge, at[same] + WINDOW_WORDS, -1)
    return W.counted(np.cumsum(edge[:-1]) > 0, w.first)


def _distinct_words(w: W.Words) -> np.ndarray:
    return np.diff(W.shingle_sets(w, 1)[1])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and the counts in ``COUNTS``."""
    small_batches(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, places = W.text_bytes(batch.column(1))
            w = W.words(data, places, fold_case=False)
            characters = ((data & 0xC0) != 0x80) & ~W._SPACE[data]
            columns = [
                w.counts,
                W.counted(characters, places),
                W.counted(_SYMBOL[data], places),
                np.array([_duplicate_lines(t) for t in batch.column(1).to_pylist()], np.int64),
                _repeated_words(w),
                W.counted(_UPPER[data], places),
                W.counted(_MARK[data], places),
                W.counted(_DIGIT[data], places),
                _distinct_words(w),
            ]
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", *COUNTS])

    schema = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(measure, schema)


@dataclass(frozen=True)
class Condition:
    """``feature`` above or below a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values > self.threshold if self.above else values < self.threshold

    def column(self, ratios: dict[str, tuple[str, str]]) -> Column:
        top, bottom = ratios[self.feature]
        value = F.coalesce(F.col(top) / F.nullif(F.col(bottom), F.lit(0)), F.lit(0.0))
        return value > self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for condition in rule:
        hit &= condition.holds(rows)
    return hit


def _grown(rows: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the best information gain until only rejected examples are covered."""
    rule: list[Condition] = []
    hit = np.ones(len(bad), bool)
    while len(rule) < most and (hit & ~bad).any():
        p, n = int((hit & bad).sum()), int((hit & ~bad).sum())
        best = (0.0, None)
        for name, values in rows.items():
            order = np.argsort(values[hit])
            v, b = values[hit][order], bad[hit][order]
            below_p, below_n = np.cumsum(b), np.cumsum(~b)
            step = np.flatnonzero(v[1:] > v[:-1])
            for above in (False, True):
                tp = p - below_p[step] if above else below_p[step]
                tn = n - below_n[step] if above else below_n[step]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(tp > 0, tp * (np.log2(tp / (tp + tn)) - np.log2(p / (p + n))), 0)
                if len(gain) and gain.max() > best[0]:
                    i = step[int(gain.argmax())]
                    best = (float(gain.max()), Condition(name, above, float((v[i] + v[i + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        hit &= best[1].holds(rows)
    return tuple(rule)


def learn_rules(
    examples: dict[str, np.ndarray],
    bad: np.ndarray,
    precision: float = 0.97,
    max_conditions: int = 4,
    max_rules: int = 12,
    seed: int = 7,
) -> list[Rule]:
    """Ordered conjunctions that reject; each reached ``precision`` on examples it was not grown on."""
    bad = bad.astype(bool)
    held = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules and (left & bad & ~held).any() and (~bad).any():
        grow, prune = left & ~held, left & held
        rule = _grown({k: v[grow] for k, v in examples.items()}, bad[grow], max_conditions)
        part, part_bad = {k: v[prune] for k, v in examples.items()}, bad[prune]

        def worth(r: Rule) -> float:
            hit = _covered(r, part, len(part_bad))
            return float((hit & part_bad).sum() - (hit & ~part_bad).sum() / (1 - precision))

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        if not rule or worth(rule) <= 0:
            break
        rules.append(rule)
        left &= ~_covered(rule, examples, len(bad))
    return rules


def verdict(rules: list[Rule], ratios: dict[str, tuple[str, str]] = RATIOS) -> Column:
    """True where no rule rejects: the rules in order, as one conditional expression."""
    column: Column | None = None
    for rule in rules:
        condition = rule[0].column(ratios)
        for more in rule[1:]:
            condition = condition & more.column(ratios)
        column = F.when(condition, False) if column is None else column.when(condition, False)
    return F.lit(True) if column is None else column.otherwise(True)


def fit_decision_list(
    statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", quality_col: str = "quality", max_examples: int = 50_000
) -> list[Rule]:
    """Learn the rules from labelled rows; ``max_examples`` bounds the sample (chosen by hashed id) that is fitted."""
    marks = labels.where(F.col(quality_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(quality_col).alias("quality"))
    share = max_examples / max(max_examples, marks.count())
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = statistics.join(marks, "doc_id").select("quality", *COUNTS).toPandas()
    values = {k: (rows[a] / rows[b].where(rows[b] > 0)).fillna(0.0).to_numpy(float) for k, (a, b) in RATIOS.items()}
    return learn_rules(values, rows["quality"].to_numpy() == 0)
