"""Hashes of whitespace-separated words, computed for many texts at once."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (wrapping arithmetic)."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def powers(size: int, base: int = int(ODD)) -> np.ndarray:
    """The first powers of ``base``, from 1 on (wrapping arithmetic)."""
    factors = np.full(size, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: list[str], forms: np.ndarray | None = None, *,
                lower: bool = False) -> tuple[np.ndarray, ...]:
    """64-bit hash of every word and the position of its text in ``texts``.

    Words are runs of characters other than space and U+0009 to U+000D.
    ``lower`` folds A-Z.  With ``forms``, a table from byte to character class,
    a third array has hashes of each word's classes, repeats taken once.
    """
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    bounds = np.cumsum([1] + [len(text) + 1 for text in encoded])
    owner = np.searchsorted(bounds, starts, "right") - 1
    if not len(starts):
        empty = np.zeros(0, np.uint64)
        return (empty, owner, empty) if forms is not None else (empty, owner)
    lengths = ends - starts
    if lower:
        data = LOWER[data]
    inside = ~space
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    factors = powers(int(lengths.max()) + 1)
    words = mix(np.add.reduceat(letters * factors[place], first) + lengths.astype(np.uint64))
    if forms is None:
        return words, owner
    kinds = forms[data[inside]]
    new = np.ones(len(kinds), dtype=bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[first] = True
    count = np.cumsum(new)
    rank = count - np.repeat(count[first], lengths)
    shape = np.add.reduceat(np.where(new, kinds.astype(np.uint64) + np.uint64(1), np.uint64(0)) * factors[rank], first)
    return words, owner, mix(shape)
