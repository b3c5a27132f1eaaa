"""Vectorised 64-bit hashes of words, n-grams and sets, computed on the bytes of Arrow string columns.

All functions work on one Arrow batch at a time inside a Spark task. Hashes depend only on the
bytes, so every executor and every run gives the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

_ASCII = np.arange(256)
LOWER = np.where((_ASCII >= 65) & (_ASCII <= 90), _ASCII + 32, _ASCII).astype(np.uint8)
WHITESPACE = (_ASCII == 32) | ((_ASCII >= 9) & (_ASCII <= 13))
# Everything in ASCII but letters (and digits); bytes of multi-byte characters count as letters.
NOT_LETTERS = (_ASCII < 128) & ~(((_ASCII >= 65) & (_ASCII <= 90)) | ((_ASCII >= 97) & (_ASCII <= 122)))
NOT_WORDS = NOT_LETTERS & ~((_ASCII >= 48) & (_ASCII <= 57))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest piece seen."""

    up = _powers(_BASE, 1)
    down = _powers(_INVERSE, 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up[:n], cls.down[:n]


def row_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = total[start] - sizes[start]
        end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run without separators; runs end where a row ends."""
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return starts, ends


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes or of 64-bit values: equal spans, and practically only those, agree.

    Starts and ends must both rise. The spans are hashed in pieces of bounded size.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
        high = ends[upto - 1]
        up, down = _Powers.of(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        part = values[low:high]
        np.cumsum((_BYTE_VALUES[part] if part.dtype == np.uint8 else part) * up, out=sums[1:])
        begin = starts[done:upto] - low
        out[done:upto] = mix((sums[ends[done:upto] - low] - sums[begin]) * down[begin])
        done = upto
    return out


def row_words(column: pa.Array, separators: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, in order, and where each row's words begin among them."""
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets, separators)
    hashes = span_hashes(LOWER[data] if lower else data, starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def row_shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a row; a shorter row with words gives its whole sequence."""
    n = len(hashes)
    counts = np.diff(bounds)
    row_end = np.repeat(bounds[1:], counts)
    at = np.arange(n)
    out = mix(hashes)
    for step in range(1, width):
        there = at + step < row_end
        out[there] = chain(out[there], hashes[at[there] + step])
    keep = (at + width <= row_end) | ((at == np.repeat(bounds[:-1], counts)) & (np.repeat(counts, counts) < width))
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept[bounds]
