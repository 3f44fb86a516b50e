"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are runs of bytes that belong to a given set. All words of a batch are
hashed at once: with prefix sums S[i] of byte * P**i, the hash of the span
[a, b) is (S[b] - S[a]) * P**-a, modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
HASH_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
STEP = 0xD6E8FEB86659FD93

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# ASCII letters and every byte of a character outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` fixed pseudorandom 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE) + np.uint64(salt))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``SLICE_BYTES``.

    Yields the first row, the UTF-8 bytes of the run and the byte offset of each
    row plus the end. A null reads as an empty text; a text is never cut.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of the words, and the first word of each row plus the end.

    ``inside`` marks the bytes that belong to a word.
    """
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(word[1:] & (cut | ~word[:-1]))
    ends = np.flatnonzero(word[:-1] & (cut | ~word[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BYTES, side="right")))
        block = data[base : ends[last - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(block) + 1, np.uint64)
        power = np.full(len(block), BASE, np.uint64)
        np.cumsum(block * np.cumprod(power), out=sums[1:])
        power = np.full(len(block), BASE_INVERSE, np.uint64)
        inverse = np.cumprod(power)
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = mix((sums[b] - sums[a]) * inverse[a])
        first = last
    return out


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on; the last ones are left out."""
    n = max(0, len(words) - width + 1)
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = h * np.uint64(STEP) + words[k : k + n]
    return mix(h)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct ``width``-word shingles.

    Words are runs without white space, with A-Z in lower case. A text with fewer
    words has its whole word sequence as one shingle; without words it has none.
    """
    for _, data, offsets in text_slices(column):
        data = LOWER_CASE[data]
        starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
        words = span_hashes(data, starts, ends)
        hashes = shingle_hashes(words, width)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(hashes[a : b - width + 1])
            elif b > a:
                yield shingle_hashes(words[a:b], int(b - a))
            else:
                yield np.zeros(0, np.uint64)
