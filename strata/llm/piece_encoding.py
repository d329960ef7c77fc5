"""SentencePiece encoding and decoding for merge-type (BPE) models.

A merge-type model joins the adjacent pair with the best piece again and
again.  The same result is found here without simulating the merges of the
whole text: a sequence of pieces is the right one exactly when every adjacent
pair is compatible, that is, when encoding the two pieces' joined text gives
the same two pieces.  Encoding walks over the text taking the longest piece at
each position (matches come from an Aho-Corasick automaton), steps back to
shorter pieces where neighbours are not compatible, and marks positions from
which no continuation exists in a bit field, so none is tried twice.

Characters that stand side by side in no piece are never merged, so a text
falls apart there, usually at its spaces, and each distinct word is encoded once
per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from strata.llm.batches import text_slices, texts_of

SPACE = "▁"
# Words one worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 400_000
_NEVER = float("inf")


class PieceCodec:
    """Encoder and decoder for one merge-type SentencePiece model."""

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        self.pieces = self.model.id_to_piece(list(range(size)))
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if self.model.is_byte(i)}
        self.bytes = {i: value for value, i in self.byte_ids.items()}
        self.silent = {i for i in range(size) if self.model.is_control(i)}
        scores = self.model.get_score(list(range(size)))
        self.ids = {piece: i for i, piece in enumerate(self.pieces)
                    if i not in self.bytes and i not in self.silent and not self.model.is_unknown(i)}
        self.rank = {piece: -scores[i] for piece, i in self.ids.items()}
        self.score = self.rank.get
        self.automaton = ahocorasick.Automaton()
        for piece in self.rank:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # No merge joins two characters that stand side by side in no piece,
        # so a text may be cut there; usually every single space allows a cut.
        self.joined = {pair for piece in self.rank for pair in zip(piece, piece[1:])}
        self.by_word = not any(right == SPACE != left for left, right in self.joined)
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, tuple[int, ...]] = {}
        self.stable: dict[str, bool] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        raw = [b"" if i in self.silent else bytes([self.bytes[i]]) if i in self.bytes
               else " \u2047 ".encode() if self.model.is_unknown(i)
               else piece.replace(SPACE, " ").encode() for i, piece in enumerate(self.pieces)]
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.raw_size = np.array([len(part) for part in raw])
        self.raw_start = np.cumsum(self.raw_size) - self.raw_size

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best adjacent pair repeatedly."""
        parts = list(text)
        score = self.score
        ranks = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != _NEVER:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
            if i < len(ranks):
                ranks[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces may stand side by side in an encoded text."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) >= REMEMBERED_WORDS:
                self.pairs.clear()
            self.pairs[key] = self.merge(left + right) == [left, right]
        return self.pairs[key]

    def backtrack(self, text: str) -> list[str]:
        """Pieces of a text whose characters all are pieces."""
        size = len(text)
        matches: list[list[int]] = [[] for _ in range(size)]
        for end, length in self.automaton.iter(text):
            matches[end - length + 1].append(length)
        for lengths in matches:
            lengths.sort()
        failed = bytearray(size // 8 + 1)
        parts: list[str] = []
        rests: list[list[int]] = []  # lengths still to try at each taken position
        position = 0
        rest = matches[0][:] if size else []
        while position < size:
            while rest:
                length = rest.pop()
                end = position + length
                if failed[end >> 3] >> (end & 7) & 1:
                    continue
                piece = text[position:end]
                if self.merge_stable(piece) and (not parts or self.compatible(parts[-1], piece)):
                    parts.append(piece)
                    rests.append(rest)
                    position = end
                    rest = matches[position][:] if position < size else []
                    break
            else:
                if not parts:
                    raise ValueError("no sequence of pieces encodes the text")
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(parts.pop())
                rest = rests.pop()
        return parts

    def merge_stable(self, piece: str) -> bool:
        """Whether merging a piece's characters gives the piece itself."""
        if piece not in self.stable:
            self.stable[piece] = self.merge(piece) == [piece]
        return self.stable[piece]

    def _encode_run(self, text: str) -> list[int]:
        """Ids of a run; characters outside the vocabulary become bytes."""
        ids: list[int] = []
        known = ""
        for char in text:
            if char in self.rank:
                known += char
                continue
            ids.extend(self.ids[piece] for piece in self.backtrack(known))
            known = ""
            raw = char.encode("utf-8", "surrogatepass")
            ids.extend([self.byte_ids[value] for value in raw] if self.byte_ids else [self.model.unk_id()])
        ids.extend(self.ids[piece] for piece in self.backtrack(known))
        return ids

    def word_ids(self, word: str) -> bytes:
        """Ids of a part of a text, as 32-bit integers."""
        found = self.words.get(word)
        if found is None:
            ids: list[int] = []
            start = 0
            for end in range(1, len(word) + 1):
                if end < len(word) and (word[end - 1], word[end]) in self.joined:
                    continue
                run = word[start:end]
                if run not in self.runs:
                    if len(self.runs) >= REMEMBERED_WORDS:
                        self.runs.clear()
                    self.runs[run] = tuple(self._encode_run(run))
                ids.extend(self.runs[run])
                start = end
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            found = self.words[word] = np.array(ids, dtype=np.int32).tobytes()
        return found

    def split(self, text: str) -> list[str]:
        """Normalised text as parts that are encoded independently."""
        text = self.model.normalize(text)
        if not self.by_word:
            return [text]
        if SPACE * 2 in text or not text.startswith(SPACE):
            return re.split(f"(?<!{SPACE})(?={SPACE})", text)
        return [SPACE + word for word in text[1:].split(SPACE)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, the end id last."""
        ids = b"".join(map(self.word_ids, self.split(text))) if text else b""
        return np.append(np.frombuffer(ids, dtype=np.int32), np.int32(self.model.eos_id()))

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids.

        Control ids say nothing; the space that encoding puts before a text
        is taken off; bytes that form no valid UTF-8 become U+FFFD each.
        """
        sizes = self.raw_size[ids]
        shift = np.repeat(self.raw_start[ids] - np.cumsum(sizes) + sizes, sizes)
        return decode_bytes(self.raw[shift + np.arange(len(shift))].tobytes()).removeprefix(" ")


def decode_bytes(raw: bytes) -> str:
    """UTF-8 text with U+FFFD for every byte outside a valid character."""
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError as error:
        return (raw[:error.start].decode("utf-8") + "�" + decode_bytes(raw[error.start + 1:]))


@cache
def codec(model_file: str) -> PieceCodec:
    """The model, loaded once per worker."""
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` and the text ``decoded`` from them.

    Whole texts are encoded, with an end id.  A null text counts as empty and
    has the end id only.  Repeated rows are encoded each; other columns are
    ignored.  ``model_file`` must be readable on every executor.
    """
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in text_slices(batches):
            ids = [pieces.encode(text) for text in texts_of(batch)]
            ends = np.cumsum([0] + [len(own) for own in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                 pa.array([pieces.decode(own) for own in ids], pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)
