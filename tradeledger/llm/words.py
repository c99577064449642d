"""Hashing the words of many texts at once, inside Arrow batches.

Texts are handled as UTF-8 bytes with A-Z in lower case.  A word is a run of bytes of a given
set, which the two sets below choose so that no character is split.  Memory stays bounded: a
batch is cut into slices of about ``SLICE`` bytes, and only a longer text is a slice by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
LOW = np.arange(256, dtype=np.uint8)
LOW[65:91] += 32
# Bytes of words parted by white space, and bytes of words of letters and digits (all
# characters beyond ASCII count as letters).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[97:123] = LETTERS[128:] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RING = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that each bit of the result depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_POWER = np.multiply.accumulate(np.full(_RING, _ODD))


def slices(texts: pa.Array, size: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string array into (first, end, bytes, bounds of each text within the bytes).

    A NULL text is an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, end, raw[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def word_hashes(raw: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and where the words of each text begin."""
    folded = LOW[raw]
    inside = of[folded]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False]))[:len(raw)] & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    values = _CODE[folded[inside]] * _POWER[place & (_RING - 1)]
    if lengths.max() > _RING:
        values *= mix(place.astype(np.uint64) >> np.uint64(16)) | np.uint64(1)
    return mix(np.add.reduceat(values, first)), np.searchsorted(starts, bounds)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; empty with fewer words."""
    if len(words) < k:
        return np.zeros(0, np.uint64)
    n, total = len(words) - k + 1, np.zeros(len(words) - k + 1, np.uint64)
    for j in range(k):
        total = total * _ODD + words[j:j + n]
    return mix(total)
