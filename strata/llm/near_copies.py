"""Exact Jaccard join of documents on their word shingles.

Two documents link when the overlap of their shingle sets reaches a share of
the union.  The join finds every link's component without comparing all
documents and without approximation:

1. Documents with the same set are one class; only classes are compared.
2. Shingles go by hash to blocks of index lists.  A shingle that one class has
   alone can be part of no overlap, so a class with too few shared shingles
   is skipped as a whole.
3. The shared shingles of the other classes are ordered from rare to common.
   Linked sets share a shingle among their first ones, up to a position set
   by their size, so only these positions of the lists are read.
4. In each of these lists one set leads: the one with the smallest share of
   shingles of its own, usually the original of a group of edited copies.
   Linked sets meet under at least one common leader.
5. Every set is compared with its leaders.  Sets linked to a leader are in one
   component already.  Only the others are compared further, and the overlaps
   with the leader bound their overlap with a member, which skips most pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.batches import text_slices, texts_of, unused_name
from strata.llm.components import connected_components
from strata.llm.words import mix, word_hashes
from strata.session import new_workspace

# Shingles one task gathers before it passes them on; bounds its memory.
GATHERED = 1_000_000
# Shingles of one hash bucket, at most about; a task works through its buckets in turn, and
# counts so many shingles of a bucket at once.
BUCKET_SHINGLES, COUNTED_AT_ONCE = 1 << 22, 1 << 18
# Sets compared at once with members of their group.
OTHERS_AT_ONCE, MEMBERS_AT_ONCE = 512, 2048


def shingle_sets(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and their numbers.

    Words are lower-cased (A-Z) runs between white space; a text with fewer
    words than ``width`` has its whole sequence as one shingle.
    """
    words, owner = word_hashes(texts, lower=True)
    per_text = np.bincount(owner, minlength=len(texts))
    shingles = np.full(max(0, len(words) - width + 1), width, dtype=np.uint64)
    for i in range(width):
        shingles = mix(shingles ^ words[i:i + len(shingles)])
    first = np.cumsum(per_text) - per_text
    sets = []
    for start, count in zip(first, per_text):
        if count >= width:
            sets.append(np.unique(shingles[start:start + count - width + 1]))
        else:
            whole = np.full(min(count, 1), count, dtype=np.uint64)
            for word in words[start:start + count]:
                whole = mix(whole ^ word)
            sets.append(whole)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(own) for own in sets], dtype=np.int64)


def _set_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; 0 for an empty set."""
    keys = np.zeros(len(sizes), dtype=np.uint64)
    full = sizes > 0
    if full.any():
        first = (np.cumsum(sizes) - sizes)[full]
        keys[full] = mix(np.add.reduceat(mix(tokens + np.uint64(1)), first)) | np.uint64(1)
    return keys


def _sets_of(docs: DataFrame, width: int) -> DataFrame:
    """Per document: id, hash of its text, number of shingles and set key."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, sizes = shingle_sets(texts_of(batch), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
                 pa.array(_set_keys(tokens, sizes).view(np.int64))],
                ["doc_id", "text_key", "n_shingles", "set_key"])

    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(measure, f"doc_id {kind}, text_key long, n_shingles long, set_key long"))


_BLOCK = "bucket int, sets binary, sizes binary, counts binary, high binary, low binary"


def _index_blocks(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Shingles by hash bucket, packed; copies met in one task go out once."""
    def flush(keys: list, sizes: list, tokens: list) -> Iterator[pa.RecordBatch]:
        if not keys:
            return
        keys, sizes, tokens = (np.concatenate(part) for part in (keys, sizes, tokens))
        owner = np.repeat(np.arange(len(keys)), sizes)
        bucket = (tokens % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        bucket, owner, tokens = bucket[order], owner[order], tokens[order]
        new = np.flatnonzero(np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1]))))
        counts = np.diff(np.append(new, len(owner))).astype(np.uint32)
        cuts = np.searchsorted(bucket[new], np.arange(buckets + 1))
        places = np.append(new, len(owner))[cuts]
        high, low = (tokens >> np.uint64(32)).astype(np.uint32), (tokens >> np.uint64(16)).astype(np.uint16)
        rows = []
        for i in np.flatnonzero(np.diff(cuts)):
            sets, inside = slice(cuts[i], cuts[i + 1]), slice(places[i], places[i + 1])
            own = owner[new[sets]]
            rows.append((int(i), keys[own].tobytes(), sizes[own].astype(np.uint32).tobytes(),
                         counts[sets].tobytes(), high[inside].tobytes(), low[inside].tobytes()))
        names = ["bucket", "sets", "sizes", "counts", "high", "low"]
        kinds = [pa.int32()] + [pa.binary()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(part, kind) for part, kind in zip(zip(*rows), kinds)], names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, sizes, tokens, gathered = [], [], [], 0
        for batch in text_slices(batches):
            own_tokens, own_sizes = shingle_sets(texts_of(batch), width)
            own_keys = _set_keys(own_tokens, own_sizes)
            new = np.array([bool(key) and key not in seen and not seen.add(key) for key in own_keys.tolist()])
            if len(seen) > GATHERED:
                seen.clear()
            keys.append(own_keys[new])
            sizes.append(own_sizes[new])
            tokens.append(own_tokens[np.repeat(new, own_sizes)])
            gathered += len(tokens[-1])
            if gathered >= GATHERED:
                yield from flush(keys, sizes, tokens)
                keys, sizes, tokens, gathered = [], [], [], 0
        if gathered:
            yield from flush(keys, sizes, tokens)

    return docs.select("text").mapInArrow(index, _BLOCK)


def _read(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind)


def _shared_shingles(buckets: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Of one bucket: the shingles that several sets have, packed by set."""
    def share(block: pd.DataFrame) -> pd.DataFrame:
        sets, sizes = _read(block["sets"], np.uint64), _read(block["sizes"], np.uint32)
        counts = _read(block["counts"], np.uint32)
        bucket = np.uint64(block["bucket"].iloc[0])
        tokens = _read(block["high"], np.uint32).astype(np.uint64) << np.uint64(16) | _read(block["low"], np.uint16)
        # Copies from different tasks: each set counts once.
        first = np.zeros(len(sets), dtype=bool)
        first[np.unique(sets, return_index=True)[1]] = True
        tokens = tokens[np.repeat(first, counts)]
        sets, sizes, counts = sets[first], sizes[first], counts[first]
        owner = np.repeat(np.arange(len(sets)), counts)
        uses = np.zeros(len(tokens), dtype=np.uint32)
        shares = np.uint64(len(tokens) // COUNTED_AT_ONCE + 1)
        share_of = (mix(tokens) % shares).astype(np.uint16)
        for number in range(int(shares)):
            own = np.flatnonzero(share_of == number)
            _, place, n = np.unique(tokens[own], return_inverse=True, return_counts=True)
            uses[own] = n[place]
        shared = uses > 1
        owner, tokens, uses = owner[shared], tokens[shared], uses[shared]
        # The bucket's number tells apart the same 48 bits of different buckets.
        tokens = mix(tokens ^ (bucket << np.uint64(48)))
        target = (sets[owner] >> np.uint64(8)) % np.uint64(buckets)
        order = np.argsort(target, kind="stable")
        target, owner, tokens, uses = target[order], owner[order], tokens[order], uses[order]
        cuts = np.flatnonzero(np.diff(target)) + 1
        parts = [np.split(x, cuts) for x in (target, sets[owner], sizes[owner], tokens, uses.astype(np.uint32))]
        rows = [(int(part[0]), *(x.tobytes() for x in rest)) for part, *rest in zip(*parts) if len(part)]
        return pd.DataFrame(rows, columns=["part", "sets", "sizes", "tokens", "uses"])

    return share


def _candidates(threshold: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sets of which enough shingles are shared, with these in index order."""
    def gather(block: pd.DataFrame) -> pd.DataFrame:
        sets, sizes = _read(block["sets"], np.uint64), _read(block["sizes"], np.uint32)
        tokens, uses = _read(block["tokens"], np.uint64), _read(block["uses"], np.uint32)
        order = np.lexsort((tokens, uses, sets))
        sets, sizes, tokens = sets[order], sizes[order].astype(np.int64), tokens[order]
        starts = np.flatnonzero(np.concatenate(([True], sets[1:] != sets[:-1])))
        rows = []
        for start, end in zip(starts, np.append(starts[1:], len(sets))):
            size, shared = int(sizes[start]), int(end - start)
            least = -(-threshold * size // 100)  # overlap with any linked set
            if shared >= least:
                own = tokens[start:end].view(np.int64)
                rows.append((sets[start].astype(np.int64), size, own, own[:shared - least + 1]))
        return pd.DataFrame(rows, columns=["set_key", "size", "tokens", "prefix"])

    return gather


def _links_beyond_leaders(threshold: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Edges of sets that their leader does not link, within one part of a group."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        leader = int(group["leader"].iloc[0])
        others = group[group["other"]].drop_duplicates("set_key")
        members = group[~group["other"]].drop_duplicates("set_key")
        sizes, member_sizes = (own["size"].to_numpy()[:, None] for own in (others, members))
        member_sizes = member_sizes.T
        near, member_near = others["overlap"].to_numpy()[:, None], members["overlap"].to_numpy()[None]
        # Overlap inside the leader's set and outside of it, at the most.
        most = np.minimum(near, member_near) + np.minimum(sizes - near, member_sizes - member_near)
        possible = (100 + threshold) * most >= threshold * (sizes + member_sizes)
        possible &= others["set_key"].to_numpy()[:, None] != members["set_key"].to_numpy()[None]
        rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        edges = [np.zeros((0, 2), np.int64)]
        if len(rows):
            overlap = _overlaps(others["tokens"].iloc[rows].tolist(), members["tokens"].iloc[columns].tolist())
            total = sizes[rows] + member_sizes[:, columns]
            linked = possible[np.ix_(rows, columns)] & ((100 + threshold) * overlap >= threshold * total)
            keys = others["set_key"].to_numpy()[rows]
            # Members linked to the leader are in its component already.
            known = members["linked"].to_numpy()[columns]
            with_leader = linked[:, known].any(axis=1)
            edges.append(np.stack([keys[with_leader], np.full(with_leader.sum(), leader)], axis=1))
            edges.append(_forest(keys, members["set_key"].to_numpy()[columns][~known], linked[:, ~known]))
        return pd.DataFrame(np.concatenate(edges), columns=["a", "b"])

    return compare


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], at_once: int = 4096) -> np.ndarray:
    """Sizes of all intersections, over ``at_once`` shingles at a time."""
    tokens = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(own) for own in [*left, *right]])
    _, place = np.unique(tokens, return_inverse=True)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(place[-1]) + 1, at_once):
        inside = slice(*np.searchsorted(place, [start, start + at_once]))
        has = np.zeros((len(left) + len(right), at_once), dtype=np.float32)
        has[owner[inside], place[inside] - start] = 1
        total += has[:len(left)] @ has[len(left):].T
    return total


def _forest(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Few edges that connect what the matrix ``linked`` connects."""
    labels, right_labels = left.copy(), right.copy()
    largest = np.iinfo(np.int64).max
    while linked.size:
        new = np.minimum(labels, np.where(linked, right_labels[None], largest).min(axis=1))
        new_right = np.minimum(right_labels, np.where(linked, new[:, None], largest).min(axis=0))
        if (new == labels).all() and (new_right == right_labels).all():
            break
        labels, right_labels = new, new_right
    edges = np.stack([np.concatenate([left, right]), np.concatenate([labels, right_labels])], axis=1)
    return edges[edges[:, 0] != edges[:, 1]]


def _set_links(docs: DataFrame, folder: str, width: int, threshold: int, buckets: int) -> DataFrame:
    """Edges between set keys that connect all sets which links connect."""
    spark = docs.sparkSession
    shared = (_index_blocks(docs, width, buckets).groupBy("bucket")
              .applyInPandas(_shared_shingles(buckets), "part int, sets binary, sizes binary, tokens binary, uses binary"))
    (shared.groupBy("part")
     .applyInPandas(_candidates(threshold), "set_key long, size long, tokens array<long>, prefix array<long>")
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    own_share = 1 - F.size("tokens") / F.col("size")
    lists = sets.select(F.explode("prefix").alias("token"), "set_key",
                        F.struct(own_share.alias("own"), (-F.col("size")).alias("order"), "set_key").alias("place"))
    leaders = (lists.groupBy("token").agg(F.min("place").alias("leader"), F.count("*").alias("n"))
               .where("n > 1").select("token", F.col("leader.set_key").alias("leader")))
    met = lists.join(leaders, "token").select("leader", "set_key").distinct()
    leading = sets.select(F.col("set_key").alias("leader"), F.col("tokens").alias("leader_tokens"),
                          F.col("size").alias("leader_size"))
    overlap = F.size(F.array_intersect("tokens", "leader_tokens"))
    compared = (met.join(sets.drop("prefix"), "set_key").join(leading, "leader")
                .withColumn("overlap", overlap)
                .withColumn("linked", (100 + threshold) * F.col("overlap")
                            >= threshold * (F.col("size") + F.col("leader_size")))
                .select("leader", "set_key", "size", "tokens", "overlap", "linked"))
    compared.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    # Large groups are dealt out: each part of the sets not linked to the
    # leader meets each part of the members.
    groups = (compared.groupBy("leader").agg(F.count_if(~F.col("linked")).alias("others"), F.count("*").alias("members"))
              .where("others > 0")
              .select("leader", F.ceil(F.col("others") / OTHERS_AT_ONCE).cast("int").alias("rows"),
                      F.ceil(F.col("members") / MEMBERS_AT_ONCE).cast("int").alias("columns")))
    dealt = compared.join(groups, "leader")

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("set_key"), F.col(of)).cast("int")

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    columns = ["leader", "row", "column", "other", "set_key", "size", "tokens", "overlap", "linked"]
    others = (dealt.where("not linked").withColumn("other", F.lit(True))
              .withColumn("row", part("rows")).withColumn("column", each("columns")).select(columns))
    members = (dealt.withColumn("other", F.lit(False))
               .withColumn("column", part("columns")).withColumn("row", each("rows")).select(columns))
    beyond = (others.union(members).groupBy("leader", "row", "column")
              .applyInPandas(_links_beyond_leaders(threshold), "a long, b long"))
    return compared.where("linked and set_key != leader").select(
        F.col("set_key").alias("a"), F.col("leader").alias("b")).union(beyond)


def _grouped(docs: DataFrame, width: int, threshold: int, id_col: str, text_col: str,
             bucket_shingles: int) -> DataFrame:
    """What :func:`near_copy_groups` returns, and ``group_key``.

    The key tells components apart even where their documents have no ids or
    share one.  It is null for texts without words.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    folder = new_workspace(docs.sparkSession, "near-copies")
    _sets_of(docs, width).write.parquet(f"{folder}/documents")
    measured = docs.sparkSession.read.parquet(f"{folder}/documents")
    shingles = measured.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, -(-shingles // bucket_shingles))
    roots = connected_components(_set_links(docs, folder, width, threshold, buckets))
    smallest = measured.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    rooted = smallest.join(roots, F.col("set_key") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.select("set_key", "root").join(least, "root")
    return (measured.join(components, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key",
                    F.col("root").alias("group_key")))


def near_copy_groups(docs: DataFrame, *, width: int = 5, threshold: int = 75, id_col: str = "doc_id",
                     text_col: str = "text", bucket_shingles: int = BUCKET_SHINGLES) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``.

    Documents link when ``100 * overlap >= threshold * union`` of their
    shingle sets; ``component_id`` is the smallest id that links lead to.  A
    text without words has no shingles and is alone; repeated rows are in one
    component.  ``text_key`` is a hash of the text.  Other columns are ignored.
    Smaller buckets take less memory and more shuffled bytes.
    """
    return _grouped(docs, width, threshold, id_col, text_col, bucket_shingles).drop("group_key")


def drop_near_copies(docs: DataFrame, *, width: int = 5, threshold: int = 75, id_col: str = "doc_id",
                     text_col: str = "text", bucket_shingles: int = BUCKET_SHINGLES) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    The one with the smallest id stays.  Texts without words all stay; fully
    repeated rows and rows that share id and text count once.  ``bucket_shingles`` is as above.
    """
    found = _grouped(docs, width, threshold, id_col, text_col, bucket_shingles)
    first = (found.where("n_shingles > 0").groupBy("group_key")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("keep"))
             .select("keep.doc_id", "keep.text_key"))
    keep = first.union(found.where("n_shingles = 0").select("doc_id", "text_key"))
    own, keep_id, keep_text = (unused_name(docs, name) for name in ("own_text_key", "keep_id", "keep_text_key"))
    keep = keep.select(F.col("doc_id").alias(keep_id), F.col("text_key").alias(keep_text))
    return (docs.withColumn(own, F.xxhash64(text_col))
            .join(keep, F.col(id_col).eqNullSafe(F.col(keep_id)) & (F.col(own) == F.col(keep_text)), "left_semi")
            .dropDuplicates([id_col, own]).select(*docs.columns))
