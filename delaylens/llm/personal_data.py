"""Personal data in texts, found from short anchors that local parsers expand.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, URL schemes and
words that announce an identifier.  A parser at each anchor reads outwards from it
and validates what it finds, so a text is never scanned once per kind of data.

Kinds: ``email``, ``ip``, ``card`` (14 to 19 digits passing the Luhn check),
``phone`` (international, 10 to 15 digits), and from the cues ``login`` (user and
password in a URL), ``iban`` (passing its check digits) and ``ssn``.  Matches of a
kind are leftmost and do not overlap; kinds may overlap each other.

Null and empty texts have no spans.  Repeated rows are searched each on its own; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.storage import small_batches

#: Kinds in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "login", "iban", "ssn"]
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"[\s:#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SSN = re.compile(r"[\s:#]{0,4}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")

#: Words that announce an identifier, and the kind they announce.
CUES = {"IBAN": "iban", "iban": "iban", "Iban": "iban", "SSN": "ssn", "ssn": "ssn", "Social Security Number": "ssn"}

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def anchors():
    """The automaton of all anchors."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for mark in "@+0123456789":
        automaton.add_word(mark, (mark if mark in "@+" else "digit", 1))
    automaton.add_word("://", ("login", 3))
    for cue, kind in CUES.items():
        automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton) -> list[Span]:
    """(start, kind number, end) of every match, in code points, sorted."""
    spans: list[Span] = []
    email_end = card_end = ip_end = login_end = cue_end = 0
    for last, (anchor, size) in automaton.iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= card_end and (m := _CARD.match(text, at)):
                card_end = m.end()
                if card_end - at >= 14:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _luhn(digits):
                        spans.append((at, 2, card_end))
            if at >= ip_end:
                m = _IP.match(text, at)
                # Where this run of digits begins no address, no later digit of it does.
                ip_end = m.end() if m else _DIGITS.match(text, at).end()
                if m and all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
                    spans.append((at, 1, ip_end))
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                email_end = m.end()
                spans.append((start, 0, email_end))
        elif anchor == "+":
            if (m := _PHONE.match(text, at)) and 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((at, 3, m.end()))
        elif anchor == "login":
            if at >= login_end and (m := _LOGIN.match(text, at)):
                login_end = m.end()
                spans.append((at + 3, 4, login_end))
        elif at >= cue_end and (m := (_IBAN if anchor == "iban" else _SSN).match(text, last + 1)):
            if anchor == "ssn" or _iban_valid(m[1]):
                cue_end = m.end(1)
                spans.append((m.start(1), KINDS.index(anchor), cue_end))
    return sorted(spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and ``found``, an array of (kind, start, end)."""
    small_batches(docs.sparkSession)
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(text, automaton)] if text else []
                for text in batch.column(1).to_pylist()
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(item))], names=["doc_id", "found"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(search, "doc_id long, found array<struct<kind: string, start: int, end: int>>")
