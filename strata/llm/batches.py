"""Helpers for Arrow-batched text work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

# Text handled at once by one task; bounds the arrays built from it.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of text.

    A slice always has at least one row, so a longer text is one slice of its
    own and is never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def hash_share(key: Column, share: float) -> Column:
    """True for about ``share`` of the keys, chosen by their hash."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows, or about ``max_rows`` of them chosen by a hash of ``key``.

    For fitting classifiers only: the choice is the same in every run, and
    the sample stops growing with the table.
    """
    total = rows.count()
    return rows if total <= max_rows else rows.where(hash_share(F.col(key), max_rows / total))
