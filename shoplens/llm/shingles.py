"""Word shingles and MinHash signatures of Arrow string columns, a batch at a time.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.  A text's set
holds its distinct shingles of ``width`` successive words; a text with fewer words has its
whole sequence as its one element, and a text without words (or null) has the empty set.
Shingles are 64-bit hashes, computed with numpy over the bytes of many rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # bytes hashed at once; bounds the temporary arrays

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACED = np.ones(256, dtype=np.uint8)  # words end at white space alone
SPACED[[9, 10, 11, 12, 13, 32]] = 0
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, _FACTOR, np.uint64)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_block(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, fold: bool,
                prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and the number of words in each row."""
    kind = classes[data]
    inside = kind > 0
    begins = inside.copy()
    begins[1:] &= kind[1:] != kind[:-1]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    begins[row_starts] = inside[row_starts]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    position = np.arange(len(data))
    position[first[0]:] -= np.repeat(first, np.diff(np.append(first, len(data))))
    inside &= position < prefix if prefix else inside
    position[~inside] = 0
    values = _BYTE_VALUES[_LOWER[data] if fold else data] * _powers(int(position.max()) + 1)[position]
    values[~inside] = 0
    words = mix(np.add.reduceat(values, first))
    return words, np.diff(np.searchsorted(first, offsets))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, which bounds the memory that work on their words takes."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def word_hashes(column: pa.Array, classes: np.ndarray = SPACED, fold: bool = True,
                prefix: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words in each row.

    ``classes`` gives each byte a class; a word is a run of one class other than 0.  ``fold``
    reads A-Z as a-z, and ``prefix`` hashes only so many leading bytes of each word.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    words, counts = [np.empty(0, np.uint64)], np.zeros(len(column), np.int64)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        begin, end = offsets[row], offsets[stop]
        if stop > row + 1 or end - begin <= BLOCK_BYTES:
            found, per_row = _hash_block(data[begin:end], offsets[row:stop + 1] - begin, classes, fold, prefix)
            words.append(found)
            counts[row:stop] = per_row
        else:  # one long text, in pieces that end after white space
            while begin < end:
                cut = min(begin + BLOCK_BYTES, end)
                while cut < end:
                    gaps = np.flatnonzero(classes[data[cut:min(cut + BLOCK_BYTES, end)]] == 0)
                    if len(gaps):
                        cut += gaps[0]
                        break
                    cut = min(cut + BLOCK_BYTES, end)
                found, per_row = _hash_block(data[begin:cut], np.array([0, cut - begin]), classes, fold, prefix)
                words.append(found)
                counts[row] += per_row[0]
                begin = cut
        row = stop
    return np.concatenate(words), counts


def successive(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` successive words."""
    factors = _powers(width + 1)
    rolling = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        rolling += words[i:i + len(rolling)] * factors[i]
    return mix(rolling)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    words, counts = word_hashes(column)
    ends = np.cumsum(counts)
    factors = _powers(width + 1)
    rolling = successive(words, width)
    for count, end in zip(counts.tolist(), ends.tolist()):
        if count >= width:
            found = np.sort(rolling[end - count:end - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) > 1 else found
        elif count:
            yield mix((words[end - count:end] * factors[:count]).sum(keepdims=True, dtype=np.uint64) + np.uint64(count))
        else:
            yield np.empty(0, np.uint64)


def set_digest(shingles: np.ndarray) -> bytes:
    """16 bytes that name a set."""
    return shingles.sum(dtype=np.uint64).tobytes() + mix(shingles + _FACTOR).sum(dtype=np.uint64).tobytes()


class MinHash:
    """``size`` minwise hash functions, the same in every process."""

    def __init__(self, size: int, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shifts = draw.integers(0, 2**63, size, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of each function over a non-empty set, as signed 32-bit integers."""
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(shingles), 4096):
            part = shingles[i:i + 4096]
            np.minimum(least, (part[None, :] * self.factors[:, None] + self.shifts[:, None]).min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
