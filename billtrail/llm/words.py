"""Words of many texts at once, as numpy arrays.

Operators that compare passages need, for every word of every text, a hash
that is the same in every task.  ``word_table`` takes an Arrow string column,
lays its texts end to end as bytes and finds all words with array operations,
so no Python code runs per word.

Two word rules are offered.  ``SPACE_WORDS`` takes runs of anything but ASCII
white space, ``LETTER_WORDS`` runs of ASCII letters, ASCII digits and all
characters beyond ASCII.  Both rules decide on ASCII bytes alone, so they hold
byte by byte in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
SPACE_WORDS = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
LETTER_WORDS = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90))
                | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))

# Texts are taken in blocks of about so many bytes, which bounds the memory of
# the arrays below at some 30 times as much; a longer text is a block alone.
BLOCK_BYTES = 1 << 21

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


@dataclass
class WordTable:
    """Words of consecutive rows: row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray    # word number at which each row begins, with the total at the end
    start: np.ndarray    # byte at which each word starts, in ``data``
    end: np.ndarray      # byte after each word
    hashes: np.ndarray   # 64-bit hash of each word
    data: np.ndarray     # the texts' bytes, end to end
    at: np.ndarray       # byte at which each row begins, with the total at the end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and its inverse, kept between blocks."""

    up = _powers(_BASE, 1024)
    down = _powers(_BASE_INVERSE, 1024)

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(_BASE, count), _powers(_BASE_INVERSE, count)
        return cls.up[:count], cls.down[:count]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each begins; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes together."""
    _, at = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, "right")) - 1)
        yield low, high
        low = high


def word_table(texts: pa.Array, rule: np.ndarray = SPACE_WORDS, lower: bool = False) -> WordTable:
    """All words of ``texts``; ``lower`` hashes A-Z as a-z."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + len(at), bool)
    # A gap after each text keeps words of neighbouring texts apart.
    place = np.arange(len(data)) + np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside[place] = rule[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edge[0::2], edge[1::2]
    row_start = at[:-1] + np.arange(len(at) - 1)
    first = np.searchsorted(start, np.append(row_start, len(inside)))
    gap = np.repeat(np.arange(len(at) - 1), np.diff(first))
    start, end = start - gap, end - gap
    up, down = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up[:-1], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return WordTable(first, start, end, hashes, data, at)


def stretch_hashes(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of the words from ``low`` to before ``high``, for each pair of places."""
    up, down = _Powers.upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[high] - total[low]) * down[low] + (high - low).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in order; empty if there are fewer words."""
    low = np.arange(max(0, len(hashes) - size + 1))
    return stretch_hashes(hashes, low, low + size)
