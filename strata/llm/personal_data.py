"""Personal data in texts: patterns propose, checks confirm, context scores.

A regular expression proposes spans of each kind.  Number checks (Luhn for
payment cards, mod 97 for bank accounts) confirm those that have one.  Words
close to a span that speak of its kind raise its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.batches import text_slices, texts_of

# Kinds found by pattern and check alone, then kinds that also need a score.
BASE_KINDS = ("email", "ip", "card", "phone")
SCORED_KINDS = ("iban", "ssn")
KINDS = BASE_KINDS + SCORED_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A number can only begin where no digit stands before it, so a long run of
# digits is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LEAST_ACCOUNT = 15
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Score without context, and words that raise it when they stand close by.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
_CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write|mailto", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|master|credit|debit|payment", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|contact", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "ssn": re.compile(r"ssn|social|security|tax", re.I),
}
_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.35


class Span(NamedTuple):
    """A find, in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs outwards."""
    free = 0  # where the previous find ends
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts; capitals that follow one after a space may not belong to it."""
    match = _IBAN.search(text)
    while match:
        end = match.end()
        while end > match.start() and not passes_mod97(text[match.start():end].replace(" ", "")):
            end = text.rfind(" ", match.start(), end)
        if end - match.start() >= _LEAST_ACCOUNT:
            yield match.start(), end
        else:
            end = match.start() + 1
        match = _IBAN.search(text, end)


def _digits(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of all kinds, by kind and then by start."""
    for start, end in _emails(text):
        yield "email", start, end
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        # The longest run with 16 to 19 digits has 18 separators.
        if 16 <= match.end() - match.start() <= 37:
            digits = _digits(match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for match in _SSN.finditer(text):
        yield "ssn", *match.span()


def find_spans(text: str, threshold: float = 0.5) -> list[Span]:
    """All personal data in a text, by kind and then by start.

    Spans of the base kinds always stay; those of the scored kinds need a
    score of at least ``threshold``.
    """
    spans = []
    for kind, start, end in _proposals(text):
        context = _CONTEXT[kind]
        near = (context.search(text, max(0, start - _CONTEXT_CHARS), start)
                or context.search(text, end, end + _CONTEXT_CHARS))
        score = min(1.0, _SCORES[kind] + _CONTEXT_BONUS * bool(near))
        if kind in BASE_KINDS or score >= threshold:
            spans.append(Span(kind, start, end, score))
    return spans


def redact(text: str, spans: Iterable[Span]) -> str:
    """The text with each span replaced by its kind in brackets.

    Spans that overlap are replaced together, under the first one's kind.
    """
    parts, free = [], 0
    for span in sorted(spans, key=lambda own: (own.start, -own.end)):
        if span.start >= free:
            parts += [text[free:span.start], f"[{span.kind.upper()}]"]
        free = max(free, span.end)
    return "".join([*parts, text[free:]])


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and an array of its ``spans``.

    Whole texts are searched.  Null and empty texts have no spans; repeated
    rows are searched each; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    span = "struct<kind: string, start: int, end: int, score: double>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                ("end", pa.int32()), ("score", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [[own._asdict() for own in find_spans(text)] for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, arrow)], ["doc_id", "spans"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(search, f"doc_id {kind}, spans array<{span}>"))


def redact_documents(docs: DataFrame, *, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The documents with personal data replaced, all other columns as they are.

    Null texts stay null.  ``length_col`` names a column that holds the
    text's length and follows it.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = [text and redact(text, find_spans(text)) for text in batch.column(text_col).to_pylist()]
            at = batch.schema.get_field_index(text_col)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch

    redacted = docs.mapInArrow(search, docs.schema)
    if length_col is None:
        return redacted
    return redacted.withColumn(length_col, F.char_length(text_col).cast(docs.schema[length_col].dataType))
