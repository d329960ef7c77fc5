"""Removal of sentences and passages that several documents share.

Every run of a few consecutive sentences is hashed, the runs of all documents
meet by hash, and a sentence goes if a run that occurs earlier covers it.  Long
sentences count clause by clause, so that a passage is found even where its
first and last sentence run into other text.

A long passage can hold few whole sentences, or none.  So runs of a fixed number
of words are hashed too.  They start where their own hash is the smallest among
``STARTS`` neighbours, which picks the same places in every copy, whatever
surrounds it; more of them start or end with a sentence, so that nothing of a
copied sentence is left over.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from strata.llm.batches import text_slices, texts_of
from strata.llm.words import ODD, mix, powers

# Places where a sentence or clause ends; the white space stays with it.
_ENDS = re.compile(r"(?<=[.!?,;:]\s)|(?<=\n)")
# Any PASSAGE words in a row hold a hashed run of RUN_WORDS words: one of STARTS
# neighbouring runs is always chosen.
PASSAGE, STARTS = 50, 12
RUN_WORDS = PASSAGE - STARTS + 1
# Places of runs of words count from here, those of sentences from 0.
WORD_PLACES = 1 << 30
# Scripts without spaces between words, where each character counts as a word:
# Thai to Tibetan, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = [(0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF),
             (0xFF00, 0xFFEF), (0x20000, 0x3FFFF)]
_LOWER = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x2000)], dtype=np.uint32)
# Runs one task gathers before it passes them on.
GATHERED = 2_000_000
_PACKED = "bucket int, hashes binary, ids binary, keys binary, places binary"
_KINDS = {"hashes": np.uint64, "ids": np.int64, "keys": np.int64, "places": np.int32}


def sentences_of(text: str) -> list[str]:
    """The text cut behind each sentence or clause; nothing is lost."""
    return _ENDS.split(text)


def run_hashes(texts: list[str], run: int, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of every run of sentences that is long enough."""
    parts = [sentences_of(text) for text in texts]
    clean = [one.strip().lower() for own in parts for one in own]
    hashes = np.array([xxhash.xxh3_64_intdigest(one) for one in clean], dtype=np.uint64)
    ends = np.cumsum([0] + [len(one) for one in clean])
    owner = np.repeat(np.arange(len(parts)), [len(own) for own in parts])
    first = np.repeat(np.cumsum([0] + [len(own) for own in parts])[:-1], [len(own) for own in parts])
    size = max(0, len(hashes) - run + 1)
    value = np.zeros(size, dtype=np.uint64)
    for i in range(run):
        value = mix(value ^ hashes[i:i + size])
    good = (owner[:size] == owner[run - 1:]) & (ends[run:] - ends[:size] >= min_chars)
    return value[good], owner[:size][good], (np.arange(size) - first[:size])[good]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _word_starts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and which characters are white space."""
    space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D)) | (codes == 0x3000)
    cut = space.copy()  # a word starts behind these
    single = np.zeros(len(codes), dtype=bool)
    if len(codes) and codes.max() >= _UNSPACED[0][0]:
        for low, high in _UNSPACED:
            single |= (codes >= low) & (codes <= high)
        cut |= single
    return np.flatnonzero(~space & (single | np.concatenate(([True], cut[:-1]))[:len(codes)])), space


def word_run_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of the chosen runs of ``RUN_WORDS`` words."""
    codes = _codes("".join(text + "\n" for text in texts))
    starts, space = _word_starts(codes)
    size = len(starts) - RUN_WORDS + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, "right")
    lengths = np.diff(np.append(starts, len(codes)))
    letters = np.where(codes < len(_LOWER), _LOWER[np.minimum(codes, len(_LOWER) - 1)], codes).astype(np.uint64)
    letters = np.where(space, np.uint64(0), letters + np.uint64(1))[starts[0]:]
    place = np.arange(len(letters)) - np.repeat(starts - starts[0], lengths)
    words = mix(np.add.reduceat(letters * powers(int(lengths.max()))[place], starts - starts[0]))

    # Differences of one running sum give every run's hash, whatever its place.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)), dtype=np.uint64)))
    value = mix((sums[RUN_WORDS:] - sums[:size]) * powers(size, pow(int(ODD), -1, 1 << 64)))
    chosen = np.zeros(size, dtype=bool)
    groups = max(0, size - STARTS + 1)
    least, at = value[:groups].copy(), np.arange(groups)
    for i in range(1, STARTS):
        less = value[i:i + groups] < least
        least[less] = value[i:i + groups][less]
        at[less] = np.flatnonzero(less) + i
    chosen[at[owner[:groups] == owner[len(owner) - groups:]]] = True

    after = np.append(codes[1:], np.uint32(0x0A))
    ends = (np.isin(codes, [ord(c) for c in ".!?"]) & np.isin(after, [0x20, 0x09, 0x0A, 0x0D])
            | np.isin(codes, [ord(c) for c in "\n。！？"]))
    closing = np.logical_or.reduceat(ends, starts)
    opening = np.concatenate(([True], closing[:-1]))
    chosen |= (opening[:size] | closing[RUN_WORDS - 1:]) & (owner[:size] == owner[RUN_WORDS - 1:])
    chosen = np.flatnonzero(chosen)
    first = np.searchsorted(owner, owner[chosen])
    return mix(value[chosen] + np.uint64(1)), owner[chosen], chosen - first + WORD_PLACES


def _without(text: str, places: list[int], run: int) -> tuple[int, int, str]:
    """Number of sentences, how many of them lose words, and what is left."""
    parts = sentences_of(text)
    if not places:
        return len(parts), 0, text
    ends = np.cumsum([0] + [len(one) for one in parts])
    gone = {place + i for place in places if place < WORD_PLACES for i in range(run)}
    spans = [(int(ends[i]), int(ends[i + 1])) for i in gone]
    if max(places) >= WORD_PLACES:
        starts = np.append(_word_starts(_codes(text))[0], len(text))
        for place in places:
            if place >= WORD_PLACES:
                start, end = (int(starts[place - WORD_PLACES + i]) for i in (0, RUN_WORDS))
                spans.append((start, end))
                gone.update(range(int(np.searchsorted(ends, start, "right")) - 1, int(np.searchsorted(ends, end))))
    left, at = [], 0
    for start, end in sorted(spans):
        left.append(text[at:start])
        at = max(at, end)
    return len(parts), len(gone), "".join([*left, text[at:]])


def _later(hashes: np.ndarray, ids: np.ndarray, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash and position, and which of these follow an equal run."""
    order = np.lexsort((places, keys, ids, hashes))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = hashes[order][1:] == hashes[order][:-1]
    # A repeated row holds the same run at the same place, which is no repeat.
    group = np.cumsum(~again) - 1
    first = order[~again][group]
    again &= (ids[order] != ids[first]) | (keys[order] != keys[first]) | (places[order] != places[first])
    return order, again


def _index_runs(buckets: int, run: int, min_chars: int) -> Callable:
    """Runs by hash bucket, packed.

    Of equal runs gathered together only the first has to meet the others; the
    rest are known to repeat and go to buckets below zero.  So a very common
    passage reaches its bucket once per task.
    """
    def flush(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = dict(zip(_KINDS, (np.concatenate(part) for part in zip(*parts))))
        order, again = _later(*columns.values())
        columns = {name: column[order] for name, column in columns.items()}
        bucket = (columns["hashes"] % np.uint64(buckets)).astype(np.int64)
        bucket[again] = -1 - bucket[again]
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        rows = [(int(bucket[own[0]]), *(columns[name][own].astype(kind).tobytes() for name, kind in _KINDS.items()))
                for own in groups]
        return pa.RecordBatch.from_arrays(
            [pa.array(part, kind) for part, kind in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
            ["bucket", *_KINDS])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for batch in text_slices(batches):
            texts = texts_of(batch)
            hashes, owner, places = (np.concatenate(both) for both in zip(
                run_hashes(texts, run, min_chars), word_run_hashes(texts)))
            ids, keys = (batch.column(name).to_numpy(zero_copy_only=False)[owner] for name in ("doc_id", "text_key"))
            parts.append((hashes, ids, keys, places))
            gathered += len(hashes)
            if gathered >= GATHERED:
                yield flush(parts)
                parts, gathered = [], 0
        if gathered:
            yield flush(parts)

    return index


def _repeated_runs(block: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket: the runs that occur earlier."""
    columns = {name: np.frombuffer(b"".join(block[name]), kind) for name, kind in _KINDS.items()}
    if block["bucket"].iloc[0] < 0:
        chosen = slice(None)
    else:
        order, again = _later(*columns.values())
        chosen = order[again]
    return pd.DataFrame({"doc_id": columns["ids"][chosen], "text_key": columns["keys"][chosen],
                         "place": columns["places"][chosen]})


def remove_shared_sentences(docs: DataFrame, *, run: int = 3, min_chars: int = 60, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per document with its text without passages that occurred before.

    These are runs of ``run`` whole sentences, and any 50 words in a row, of
    which at most 11 can stay at an end that is inside a sentence.  Columns:
    ``doc_id``, ``n_sentences``, ``n_removed`` (sentences removed, whole or in
    part) and ``text``.  Earlier
    means in a document with a smaller id, or further up in the same one; the
    first occurrence of a run stays.  Runs of ``run`` sentences shorter than
    ``min_chars`` are too common to tell anything.  A null text counts as
    empty.  Ids are whole numbers; rows without id come last; rows that repeat
    id and text get the same result.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_id = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last_id)).alias("doc_id"),
                        F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    repeated = (texts.mapInArrow(_index_runs(buckets, run, min_chars), _PACKED)
                .groupBy("bucket").applyInPandas(_repeated_runs, "doc_id long, text_key long, place int")
                .groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [_without(text, places or [], run)
                    for text, places in zip(texts_of(batch), batch.column("places").to_pylist())]
            kinds = [pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(part, kind) for part, kind in zip(zip(*rows), kinds))],
                ["doc_id", "n_sentences", "n_removed", "text"])

    return (texts.join(repeated, ["doc_id", "text_key"], "left").select("doc_id", "text", "places")
            .mapInArrow(cut, "doc_id long, n_sentences long, n_removed long, text string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(last_id))))
