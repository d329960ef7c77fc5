"""Packing of tokenised documents into sequences of a fixed length.

How many sequences are needed depends only on how many pieces there are of
each length, and there are at most as many lengths as a sequence has tokens.
So the packing is planned on that small table of counts, by bin completion: a
sequence is started with the longest piece left and completed with an
undominated filling of the rest, the fullest first; a branch is given up when
the tokens left cannot beat the best plan known, and best-fit plans serve as
such from the start.  Spark then numbers the pieces of each length and places
them by the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.batches import text_slices, texts_of
from strata.llm.word_tokenizer import word_tokenizer
from strata.session import new_workspace

Filling = tuple[int, ...]
# One step of a plan: the lengths in a sequence, and how many such sequences.
Step = tuple[Filling, int]


def _room_table(counts: np.ndarray) -> np.ndarray:
    """For each amount of room, the longest length available that fits (0: none)."""
    lengths = np.where(counts > 0, np.arange(len(counts)), 0)
    return np.maximum.accumulate(lengths)


def fillings(counts: np.ndarray, room: int, width: int) -> list[Filling]:
    """Up to ``width`` undominated fillings of ``room``, the fullest first.

    Each is maximal: nothing left would still fit.  Of equally full ones the
    one with the longer pieces goes first, as short pieces are easier to place.
    """
    counts = counts.copy()
    fits = _room_table(counts)
    found: dict[Filling, int] = {}

    def complete(taken: list[int]) -> None:
        own = list(taken)
        left = room - sum(own)
        while left > 0 and (length := int(fits[left])):
            while length and counts[length] <= own.count(length):
                length = int(fits[length - 1])
            if not length:
                break
            own.append(length)
            left -= length
        found[tuple(sorted(own, reverse=True))] = left

    complete([])
    firsts = np.flatnonzero(counts[:room + 1])[::-1]
    # A single piece that fills the room dominates all other fillings.
    alone = room in firsts
    if len(firsts) and not alone and (width > 1 or min(found.values())):
        rest = room - firsts
        second = fits[rest]
        for i in np.argsort(rest - second, kind="stable")[:width]:
            a, b = int(firsts[i]), int(second[i])
            if b and (a != b or counts[a] > 1):
                complete([a, b])
            elif not b or counts[a]:
                complete([a])
        if min(found.values()):
            for a in firsts[:width]:
                left = room - int(a)
                inner = firsts[firsts <= left]
                if len(inner):
                    third = fits[left - inner]
                    i = int(np.argmin(left - inner - third))
                    taken = [int(x) for x in (a, inner[i], third[i]) if x]
                    if all(counts[x] >= taken.count(x) for x in taken):
                        complete(taken)
    return sorted(found, key=lambda own: (found[own], [-x for x in own]))[:width]


def best_fit(counts: np.ndarray, capacity: int) -> list[Step]:
    """Each sequence takes the longest piece that still fits, again and again."""
    counts = counts.copy()
    steps: list[Step] = []
    while (longest := int(_room_table(counts)[-1])):
        counts[longest] -= 1
        own = (longest, *fillings(counts, capacity - longest, 1)[0])
        counts[longest] += 1
        steps.append(_take(counts, own))
    return steps


def _take(counts: np.ndarray, own: Filling, most: int | None = None) -> Step:
    """Use a filling for as many sequences as the counts allow, or ``most``."""
    lengths, uses = np.unique(own, return_counts=True)
    times = int((counts[lengths] // uses).min())
    times = min(times, most or times)
    counts[lengths] -= uses * times
    return own, times


def plan_sequences(counts: np.ndarray, capacity: int, *, width: int = 24,
                   max_nodes: int = 20_000) -> list[Step]:
    """Plan for ``counts[n]`` pieces of each length ``n``, in few sequences.

    Stops at a plan that meets the lower bound (all tokens over the capacity),
    or after ``max_nodes`` tried fillings with the best plan found.
    """
    counts = counts.astype(np.int64).copy()
    left = int(counts @ np.arange(len(counts)))
    least = -(-left // capacity)
    best = best_fit(counts, capacity)
    size = sum(times for _, times in best)
    taken: list[Step] = []
    choices: list[list[tuple[Filling, int | None]]] = []
    used = nodes = 0
    while size > least and nodes < max_nodes:
        longest = int(_room_table(counts)[-1])
        if len(choices) == len(taken):  # a new node
            if not longest:
                best, size = list(taken), used
                choices.append([])
            elif used + -(-left // capacity) >= size:
                choices.append([])
            else:
                counts[longest] -= 1
                own = fillings(counts, capacity - longest, width)
                counts[longest] += 1
                own = [(longest, *rest) for rest in reversed(own)]
                # Used once, a filling can follow again, so every number of uses is reached.
                once = [(one, 1) for one in own if all(counts[x] >= 2 * one.count(x) for x in one)]
                choices.append(once + [(one, None) for one in own])
        if choices[-1]:
            nodes += 1
            step = _take(counts, *choices[-1].pop())
            taken.append(step)
            used += step[1]
            left -= sum(step[0]) * step[1]
            continue
        choices.pop()
        if not taken:
            break
        own, times = taken.pop()
        np.add.at(counts, list(own), times)
        used -= times
        left += sum(own) * times
    return best


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, *, capacity: int = 4096, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids.

    Every document ends with ``end_id``; a null text counts as empty and is
    that id alone.  Only documents longer than ``capacity`` are cut.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    end = np.array([end_id], dtype="<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in text_slices(batches):
            rows, pieces, blocks = [], [], []
            for row, text in enumerate(texts_of(batch)):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    blocks.append(ids[at:at + 4 * capacity])
            columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()),
                       pa.array([piece * capacity for piece in pieces], pa.int64()),
                       pa.array([len(block) // 4 for block in blocks], pa.int64()),
                       pa.array([zlib.crc32(block) for block in blocks], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array([np.frombuffer(block, "<i4") for block in blocks], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(tokenize, schema + ", ids array<int>" * with_ids))


def pack_documents(docs: DataFrame, tokenizer_file: str, *, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Place all documents' tokens in few sequences of at most ``capacity`` ids.

    One row per piece, as from :func:`tokenize_pieces`, with its
    ``sequence_id`` and its ``offset`` there; pieces follow each other without
    gaps.  Repeated rows are packed each; an empty table gives no rows.  The
    texts are tokenised once, into a table in the shared scratch folder.
    ``with_ids`` adds each piece's token ids.
    """
    spark = docs.sparkSession
    staged = f"{new_workspace(spark, 'packing')}/pieces"
    tokenize_pieces(docs, tokenizer_file, capacity=capacity, end_id=end_id, id_col=id_col,
                    text_col=text_col, with_ids=with_ids).write.parquet(staged)
    # One length may hold most pieces, so pieces are numbered within shares of
    # a length, and each share starts where the one before it ends.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = spark.read.parquet(staged).withColumn(
        "_share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    sizes = pieces.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    by_length = Window.partitionBy("length").orderBy("_share")
    first = sizes.select("length", "_share", (F.sum("_n").over(by_length) - F.col("_n")).alias("_first"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # at most one per length
        counts[row.length] = row.n
    runs = spark.sparkContext.broadcast(_runs(plan_sequences(counts, capacity)))

    # Only lengths and ranks go to Python: long pieces lie together, so a batch of their ids would be large.
    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        key, start, per_sequence, sequence, offset = runs.value
        length, rank = (column.to_numpy(zero_copy_only=False) for column in (length, rank))
        run = np.searchsorted(key, (length << 44) + rank, "right") - 1
        within = rank - start[run]
        return pa.StructArray.from_arrays([pa.array(sequence[run] + within // per_sequence[run]),
                                           pa.array(offset[run] + within % per_sequence[run] * length)],
                                          ["sequence_id", "offset"])

    within_share = Window.partitionBy("length", "_share").orderBy("doc_id", "piece", "ids_crc32")
    rank = F.col("_first") + F.row_number().over(within_share) - 1
    return (pieces.join(first, ["length", "_share"]).withColumn("_place", place("length", rank))
            .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "_place.*"))


def _runs(steps: list[Step]) -> tuple[np.ndarray, ...]:
    """The plan by length: runs of equally placed pieces, sorted by length and rank."""
    ranks: dict[int, int] = {}
    rows = []
    sequence = 0
    for own, times in steps:
        offset = 0
        for length in sorted(set(own), reverse=True):
            uses = own.count(length)
            start = ranks.get(length, 0)
            rows.append(((length << 44) + start, start, uses, sequence, offset))
            ranks[length] = start + uses * times
            offset += uses * length
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T.copy())
