"""Removal of byte strings that occur earlier in the corpus.

A byte goes if a string of a given length (100) covers it that also starts
earlier: in a document with a smaller id, or further up in the same one.  A
suffix array of the whole corpus would show this, but no task can hold one.
It is built in parts that never need each other:

1. Each string of that length has an anchor, the place inside it where a
   rolling hash of 32 bytes is smallest.  Equal strings have equal anchors at
   equal places, and neighbouring strings mostly share theirs.
2. Anchors go by hash to index lists.  Most occur once, and no string around
   them can repeat.  For the others the bytes around them are gathered by
   anchor.
3. There, the right contexts are put in suffix order, and the left contexts in
   the order of the reversed text, each with the common lengths of neighbours.
   A string has an earlier match if a smaller position comes before or after
   it in suffix order with enough bytes in common on the way.
4. The spans found are cut from the texts; of whole copies only the first text
   takes part, and the others go entirely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.batches import text_slices, texts_of
from strata.session import new_workspace

ANCHOR = 32
# Anchors one task gathers before it passes them on.
GATHERED = 3_000_000
_BYTE_HASH = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 31) - 1)  # a slice of text stays below 2 GB


def anchors_of(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes, text by text.

    Returns for each anchor: its hash, the text's position in ``texts``, the
    anchor's place there, and the first and last start of its strings.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, none
    hashes = _BYTE_HASH[data]
    step = 1
    while step < ANCHOR:
        hashes = hashes[:-step] * np.uint64(pow(_ODD, step, 1 << 64)) + hashes[step:]
        step *= 2
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    window, width = 1, length - ANCHOR + 1
    while window < width:
        step = min(window, width - window)
        least = np.minimum(least[:-step], least[step:])
        window += step
    sizes = np.diff(np.append(0, ends))
    starts = np.arange(len(least))
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    inside = starts + length <= ends[owner]
    starts, owner, place = starts[inside], owner[inside], (least[inside] & _PLACE).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    begin = (ends - sizes)[owner[first]]
    return (hashes[place[first]], owner[first], place[first] - begin, starts[first] - begin, starts[last] - begin)


def _index_anchors(buckets: int, length: int) -> Callable:
    """Anchors by hash bucket, packed; copies met in one task go out once."""
    def flush(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, keys, places = (np.concatenate(part) for part in zip(*parts))
        bucket = hashes % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for i in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[i]:cuts[i + 1]]
            rows.append((int(i), hashes[own].tobytes(), keys[own].tobytes(), places[own].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(part, kind) for part, kind in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 3)],
            ["bucket", "hashes", "keys", "places"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        parts, gathered = [], 0
        for batch in text_slices(batches):
            keys = batch.column("text_key").to_pylist()
            new = [i for i, key in enumerate(keys) if key not in seen and not seen.add(key)]
            if len(seen) > GATHERED:
                seen.clear()
            texts = texts_of(batch)
            hashes, owner, places, _, _ = anchors_of([texts[i].encode() for i in new], length)
            parts.append((hashes, np.array(keys, dtype=np.int64)[new][owner], places.astype(np.uint32)))
            gathered += len(hashes)
            if gathered >= GATHERED:
                yield flush(parts)
                parts, gathered = [], 0
        if gathered:
            yield flush(parts)

    return index


def _repeated_anchors(buckets: int) -> Callable:
    """Of one bucket: the anchors that occur more than once, packed by text."""
    def find(block: pd.DataFrame) -> pd.DataFrame:
        hashes, keys, places = (np.frombuffer(b"".join(block[name]), kind) for name, kind in
                                (("hashes", np.uint64), ("keys", np.int64), ("places", np.uint32)))
        order = np.lexsort((places, keys, hashes))
        hashes, keys, places = hashes[order], keys[order], places[order]
        # Copies from different tasks: each text counts once.
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]) | (places[1:] != places[:-1])
        hashes, keys, places = hashes[new], keys[new], places[new]
        same = hashes[1:] == hashes[:-1]
        again = np.append(same, False) | np.append(False, same)
        keys, places = keys[again], places[again]
        part = keys % buckets
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        rows = [(int(part[own[0]]), keys[own].tobytes(), places[own].tobytes())
                for own in np.split(order, cuts) if len(own)]
        return pd.DataFrame(rows, columns=["part", "keys", "places"])

    return find


def _by_text(block: pd.DataFrame) -> pd.DataFrame:
    keys = np.frombuffer(b"".join(block["keys"]), np.int64)
    places = np.frombuffer(b"".join(block["places"]), np.uint32).astype(np.int32)
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    first = np.append(0, cuts)[:len(keys)]
    return pd.DataFrame({"text_key": keys[first], "anchors": np.split(places, cuts)[:len(first)]})


_CONTEXT = "bucket int, doc_id long, text_key long, start int, left int, strings int, data binary, known boolean"


def _contexts(buckets: int, length: int) -> Callable:
    """The bytes of all strings around each repeated anchor.

    A context equal to an earlier one of the same task is known to repeat, so
    its bytes stay behind: very common passages move once per task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, int]] = {}
        for batch in text_slices(batches):
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
            texts = [text.encode() for text in texts_of(batch)]
            hashes, owner, places, first, last = anchors_of(texts, length)
            repeated = np.zeros(len(places), dtype=bool)
            wanted = batch.column("anchors")
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            for i in range(len(texts)):
                own = slice(bounds[i], bounds[i + 1])
                repeated[own] = np.isin(places[own], wanted[i].values.to_numpy())
            rows = []
            for i in np.flatnonzero(repeated).tolist():
                text, start, end = int(owner[i]), int(first[i]), int(last[i])
                data = texts[text][start:end + length]
                left = int(places[i]) - start
                content = hashlib.blake2b(data, digest_size=16, salt=left.to_bytes(4, "little")).digest()
                here = (ids[text], start)
                before = seen.get(content)
                known = before is not None and before < here
                if before is None or here < before:
                    if len(seen) >= GATHERED:
                        seen.clear()
                    seen[content] = here
                rows.append((int(hashes[i] % np.uint64(buckets)), ids[text], keys[text], start, left,
                             end - start + 1, b"" if known else data, known))
            if rows:
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
                names = ["bucket", "doc_id", "text_key", "start", "left", "strings", "data", "known"]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    return cut


def _common_lengths(rows: np.ndarray) -> np.ndarray:
    """Bytes each row has in common with the row before it."""
    different = rows[1:] != rows[:-1]
    length = np.where(different.any(axis=1), different.argmax(axis=1), rows.shape[1])
    return np.append(0, length)


def _ordered(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of texts cut to ``width``, and neighbours' common lengths."""
    padded = np.array(texts, dtype=f"S{width}")
    order = np.argsort(padded, kind="stable")
    return order, _common_lengths(padded[order].view(np.uint8).reshape(len(texts), width))


def _earlier_matches(length: int) -> Callable:
    """Starts of strings that have an earlier match, as ranges by text."""
    def search(block: pd.DataFrame) -> pd.DataFrame:
        # In order of position, so the first of equal strings is the earliest.
        block = block.assign(anchor=block["start"] + block["left"]).sort_values(["doc_id", "anchor"], kind="stable")
        left, strings = block["left"].to_numpy(), block["strings"].to_numpy()
        data = block["data"].tolist()
        size = len(block)
        right_order, right_common = _ordered([own[at:] for own, at in zip(data, left)], length)
        left_order, left_common = _ordered([own[:at][::-1] for own, at in zip(data, left)], length - ANCHOR + 1)
        found = np.zeros((size, length - ANCHOR + 3), dtype=bool)  # by bytes before the anchor, with an edge
        right_run, left_run = np.empty(size, np.int64), np.empty(size, np.int64)
        for before in range(length - ANCHOR + 1):
            valid = np.flatnonzero((before <= left) & (before > left - strings))
            if len(valid) < 2:
                continue
            # Strings are equal when no neighbour between them has fewer bytes
            # in common; the smallest position of such a run has no earlier match.
            right_run[right_order] = np.cumsum(right_common < length - before)
            left_run[left_order] = np.cumsum(left_common < before)
            _, earliest = np.unique(right_run[valid] * (size + 1) + left_run[valid], return_index=True)
            later = np.ones(len(valid), dtype=bool)
            later[earliest] = False
            found[valid[later], before + 1] = True
        change = np.diff(found.astype(np.int8), axis=1)
        row, low = np.nonzero(change == 1)
        _, high = np.nonzero(change == -1)
        anchor = block["anchor"].to_numpy()[row]
        return pd.DataFrame({"text_key": block["text_key"].to_numpy()[row],
                             "first": anchor - high + 1, "last": anchor - low})

    return search


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the given spans, and the number of gaps that leaves."""
    parts, free, gaps = [], 0, 0
    end = -1
    for start, stop in sorted(spans):
        if start > end:
            parts.append(text[free:start])
            gaps += 1
        end = max(end, stop)
        free = end
    return b"".join([*parts, text[free:]]), gaps


def remove_repeats(docs: DataFrame, *, length: int = 100, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document with what is left of its text's bytes.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``text_sha256`` and ``kept``, the other bytes put together; ``kept`` is null
    where nothing was removed.  A null text counts as empty.  Ids are whole
    numbers; rows without id come after all others.  Rows that repeat id and
    text are one document and get the same result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "repeated-bytes")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last_id = (1 << 63) - 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    order = F.coalesce("doc_id", F.lit(last_id))
    (texts.select(F.col("doc_id"), "text_key", F.sha2("text", 256).alias("text_sha256"),
                  F.octet_length("text").cast("long").alias("n_bytes")).write.parquet(f"{folder}/documents"))
    measured = spark.read.parquet(f"{folder}/documents")
    firsts = measured.groupBy("text_sha256", "text_key").agg(F.min(order).alias("first_id"))

    (texts.select("text_key", "text")
     .mapInArrow(_index_anchors(buckets, length), "bucket int, hashes binary, keys binary, places binary")
     .groupBy("bucket").applyInPandas(_repeated_anchors(buckets), "part int, keys binary, places binary")
     .groupBy("part").applyInPandas(_by_text, "text_key long, anchors array<int>")
     .write.parquet(f"{folder}/anchors"))
    wanted = spark.read.parquet(f"{folder}/anchors").join(firsts.select("text_key", "first_id"), "text_key")
    (texts.withColumn("doc_id", order)
     .join(wanted.withColumnRenamed("first_id", "doc_id"), ["text_key", "doc_id"])
     .dropDuplicates(["text_key", "doc_id"])
     .write.option("compression", "zstd").parquet(f"{folder}/texts"))
    affected = spark.read.parquet(f"{folder}/texts")

    affected.mapInArrow(_contexts(buckets, length), _CONTEXT).write.option("compression", "zstd").parquet(
        f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    found = (contexts.where("not known").groupBy("bucket")
             .applyInPandas(_earlier_matches(length), "text_key long, first long, last long"))
    known = contexts.where("known").select("text_key", F.col("start").cast("long").alias("first"),
                                           (F.col("start") + F.col("strings") - 1).cast("long").alias("last"))
    spans = (found.union(known).groupBy("text_key")
             .agg(F.collect_list(F.struct("first", (F.col("last") + length).alias("end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            left = [cut_spans(text.encode(), [(own["first"], own["end"]) for own in spans])
                    for text, spans in zip(texts_of(batch), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.array([text for text, _ in left], pa.binary()),
                 pa.array([gaps for _, gaps in left], pa.int64())], ["text_key", "left", "gaps"])

    shortened = (affected.select("text_key", "text").join(spans, "text_key")
                 .mapInArrow(cut, "text_key long, left binary, gaps long"))
    is_first = F.coalesce("doc_id", F.lit(last_id)) == F.col("first_id")
    cut_texts = firsts.join(shortened, "text_key", "left").select("text_sha256", "first_id", "left", "gaps")
    # A later copy repeats its first from start to end, if it is long enough.
    whole = ~is_first & (F.col("n_bytes") >= length)
    kept = F.when(is_first, F.col("left")).when(whole, F.lit(b""))
    return measured.join(cut_texts, "text_sha256").select(
        "doc_id", "n_bytes", F.coalesce(F.col("n_bytes") - F.octet_length(kept), F.lit(0)).alias("n_removed"),
        F.coalesce(F.when(is_first, F.col("gaps")), whole.cast("long")).alias("n_spans"), "text_sha256",
        kept.alias("kept"))
