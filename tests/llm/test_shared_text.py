"""Token alignment, passages of test items and spelling variants, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens.llm import alignment, contamination, spelling


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def odd_texts() -> list[str | None]:
    """Invented texts with odd white space, special tokens, several scripts and one long text."""
    rng = random.Random(1)
    parts = ["the", " house", "  two", "\n\n", "\t", "don't", " ", "　 x", "<|endoftext|>", "日本語", "é", "12345", "!?", " ▁", "\U0001f600", "\r\n ", "</s>", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    return [*texts, None, "", " ", texts[0], "plain words again " * 3000]


def plain_alignment(texts: list[str | None], vocabularies: tuple[str, str]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, other = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    one.encode_special_tokens = True
    signs = alignment.byte_signs()
    found, documents = [], Counter()
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        a_bytes = [bytes(signs[c] for c in one.id_to_token(i)) for i in a]
        names = [other.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:-1], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for p, i in zip(names, b)]
        if not text or b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != (" " + text).encode():
            found.append(([], [], []))
            continue
        a_ends, b_ends = np.cumsum(list(map(len, a_bytes))).tolist(), np.cumsum(list(map(len, b_bytes))).tolist()
        groups, last_a, last_b = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            i, j = a_ends.index(end, last_a) + 1, b_ends.index(end, last_b) + 1
            groups.append((a[last_a:i], b[last_b:j]))
            last_a, last_b = i, j
        documents.update({(x, y) for g, h in groups for x in g for y in h})
        found.append((a, b, groups))
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    rows = []
    for a, b, groups in found:
        links = [(x, documents[x, y]) for g, h in groups for x in g for y in h]
        listed = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        rows.append((len(a), len(b), len(groups), len(links), sum(n == highest[x] for x, n in links), sum(n for _, n in links), digest(listed) if a else ""))
    return rows


@pytest.mark.parametrize("most", [alignment.MOST_BROADCAST, 0])
def test_alignment_matches_plain_python(spark, vocabularies, monkeypatch, most):
    monkeypatch.setattr(alignment, "MOST_BROADCAST", most)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    got = alignment.align_tokenizers(docs, *vocabularies).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(texts, vocabularies)
    assert sum(r.n_a > 0 for r in got) > 50
    assert alignment.align_tokenizers(docs.limit(0), *vocabularies).count() == 0


def test_common_ends_do_not_depend_on_the_pieces():
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(1, 4000, 1500)) for _ in "ab")
    ends = np.intersect1d(a, b)
    for piece in (1, 2, 7, 100, 10_000):
        i, j = alignment.common_ends(a, b, piece)
        assert (a[i - 1] == ends).all() and (b[j - 1] == ends).all() and len(i) == len(j) == len(ends)
    assert len(alignment.common_ends(a[:0], b[:0])[0]) == 0


def plain_items(docs: list[tuple], items: list[tuple]) -> dict[int, tuple]:
    def words(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    result = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            size = min(10, len(w))
            wanted = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in wanted] if w else []
            hit |= {i + j for i in at for j in range(size)}
            found |= {str(item)} if at and item is not None else set()
        result[doc] = (len(own), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    return result


def test_items_match_all_windows(spark):
    """Made-up items of every length, parts of which stand in the documents."""
    rng = random.Random(2)
    vocabulary = ["Alpha", "beta", "GAMMA", "delta", "é1", "E9", "x", "日本"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([25, 18, 10, 11, 9, 7, 6, 5, 4, 30])]
    items += [(9, items[0][1]), (77, None), (78, " -- "), (None, items[1][1]), (79, "alpha, beta! gamma")]
    docs = [(100, None), (101, ""), (102, "..."), (103, items[0][1] + "."), (104, "-".join(items[3][1].split()))]
    for i in range(80):
        parts = []
        for _ in range(rng.randint(1, 6)):
            w = (items[rng.randrange(10)][1]).split()
            at = rng.randrange(len(w))
            parts += w[at : at + rng.randint(3, 20)] if rng.random() < 0.7 else rng.choices(["other", "words", "in", "between"], k=4)
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts)))
    table = spark.createDataFrame([(*d, "own") for d in [*docs, docs[9]]], "doc_id long, text string, place string").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_items(table, tests).collect()
    expected = plain_items(docs, items)
    assert len(got) == len(docs) + 1 and {r.place for r in got} == {"own"}
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == expected
    assert contamination.find_items(table.limit(0), tests).count() == 0
    assert contamination.find_items(table, tests.limit(0)).where("contaminated").count() == 0


def one_edit(x: str, y: str) -> bool:
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    x, y = sorted((x, y), key=len)
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1 :] == x for i in range(len(y)))


@pytest.mark.parametrize("tile", [spelling.TILE, 8])
def test_variants_match_all_pairs(spark, monkeypatch, tile):
    """Invented words with one or more edits, in small tiles too."""
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(3)
    letters = "abcdeéÿ"
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(7, 12))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa", "abababab"]
    counts = Counter({w: rng.choice([30, 400]) for w in base})
    for _ in range(500):
        w, n = rng.choice(sorted(counts)), rng.choice([1, 2, 3, 40])
        at = rng.randrange(len(w))
        counts[w[:at] + rng.choice(["", *letters]) + w[at + rng.randint(0, 1) :]] = n
    table = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(4)
    got = spelling.spelling_variants(table.select("word", F.explode(F.sequence(F.lit(1), "n"))).unionByName(table.limit(3).select(F.lit(None).cast("string").alias("word"), F.lit(1).alias("col")))).collect()
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    expected = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_edit(v, w))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        expected[w] = (form, n, len(near), words[form] if form else None)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in got} == expected
    for r in got:
        root = r.word
        while expected[root][0]:
            root = expected[root][0]
        assert r.root == root
    assert any(r.form and r.root != r.form for r in got)
    assert spelling.spelling_variants(table.limit(0)).count() == 0
