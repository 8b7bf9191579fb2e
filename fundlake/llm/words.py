"""Vectorised words and word n-gram hashes over Arrow batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes have 64 bits and depend on the characters alone, so
that equal word sequences hash alike on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base & _MASK, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]``, equal for equal content."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    inverse = _power(_INVERSE, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: byte spans, hashes, and the range of words of each text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of each text; nulls have none. ``fold_case`` reads A-Z as a-z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] |= inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    table = _FOLDED if fold_case else _BYTES
    return Words(raw, bounds, starts, ends, span_hashes(table[raw], starts, ends), np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        at = 0
        total = np.cumsum(sizes.astype(np.int64))
        while at < len(total):
            upto = int(np.searchsorted(total, (total[at - 1] if at else 0) + max_bytes, "right"))
            upto = max(upto, at + 1)
            yield batch.slice(at, upto - at)
            at = upto
