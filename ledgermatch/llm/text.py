"""Vectorised helpers over Arrow text columns: bytes, words and window hashes.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return.  Hashes are 64-bit polynomials over the integers modulo
2**64, taken from running sums, so every window of a text costs one subtraction
whatever its width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
LAST_ID = 2**63 - 1

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def id_order(column: str = "doc_id") -> Column:
    """The place of a document among others: its id, with missing ids last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first row's number, the bytes, and the offsets of the texts in
    them.  A missing text counts as empty; a longer text comes alone.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class RangeHasher:
    """Hashes of any ranges of a sequence of 64-bit values; equal ranges hash alike wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.powers, self.inverse = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a run of texts: byte ranges, hashes, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
        """Words of the texts in ``data``; ``lower`` hashes A-Z as a-z."""
        inside = _IS_WORD[data]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[cuts] = False
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[cuts - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        hashes = RangeHasher((_LOWER_VALUES if lower else _BYTE_VALUES)[data])(starts, ends)
        return cls(starts, ends, hashes, np.searchsorted(starts, offsets))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, to hash ranges of bytes."""
    return _BYTE_VALUES[data]


def windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``width`` units that lie within one text, and the text's number for each."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(text)) - first[text] + bounds[:-1][text], text


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)
