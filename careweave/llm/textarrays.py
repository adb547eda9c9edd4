"""NumPy views of text columns: hashing of substrings and words without a Python loop per row.

A substring's hash comes from prefix sums of ``byte * BASE**position`` modulo
2**64. Dividing by ``BASE**start`` (BASE is odd, so it has an inverse) makes it
independent of where the substring stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
MODULUS = 1 << 64
CHUNK_BYTES = 1 << 21
SMALL_CHUNK_BYTES = 1 << 19  # for work that needs many times the text in memory

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for k, base in enumerate((BASE, pow(BASE, -1, MODULUS))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and the last ends. Null texts are empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each; a longer text is a slice of its own."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        ends = np.cumsum(sizes)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, stop - first)
            first = stop


class Substrings:
    """Hashes of any substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        forward, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def grams(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on (fewer entries than bytes by ``width - 1``)."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


# Bytes of words: digits, letters and everything beyond ASCII. A-Z count as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash for each word of the texts, and the place of each text's first word (with the end after the last)."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    return Substrings(data).hashes(start, end), np.searchsorted(start, offsets)


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """For each element its row, given where the rows start."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words of each text as sorted hashes, and their offsets.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(offsets)
    rows = row_numbers(offsets)
    place = np.arange(len(words)) - offsets[:-1][rows]
    keep = (place == 0) | (place + width <= counts[rows])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(BASE) + np.where(place + k < counts[rows], padded[k : k + len(words)], np.uint64(0)))
    total, rows = total[keep], rows[keep]
    order = np.lexsort((total, rows))
    total, rows = total[order], rows[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (total[1:] != total[:-1]) | (rows[1:] != rows[:-1])
    total, rows = total[fresh], rows[fresh]
    return total, np.searchsorted(rows, np.arange(len(counts) + 1))


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow array of lists from flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with the same value of an integer ``key`` column without nulls."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(first, last - first))
            if last < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
