"""Words and word windows of many texts at once, as NumPy arrays over the texts' bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ROOT = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_ROOT), -1, 2**64))
_powers: dict[int, np.ndarray] = {}

#: Powers kept between calls; a longer text works its own out anew.
_KEPT_POWERS = 1 << 21


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _power(base: np.uint64, count: int) -> np.ndarray:
    """``base ** 0, 1, ... count - 1`` modulo 2**64; the first ones are kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if len(known) <= _KEPT_POWERS:
            _powers[int(base)] = known
    return known[:count]


def sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each stretch ``values[start:end]``, the same wherever the stretch lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_ROOT, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row and where each text begins and the last one ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.ChunkedArray | pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """``texts`` in order, in pieces of about ``max_bytes`` bytes; a longer text is a piece of its own."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(chunk):
            continue
        ends = text_bytes(chunk)[1][1:]
        start = 0
        while start < len(chunk):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield chunk.slice(start, stop - start)
            start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words of every text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts[filled] = inside[filled]
    last = np.append(filled[1:], len(data)) - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(starts, offsets))


def word_hashes(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all ``texts``, and the number of words of each text.

    Words are runs of bytes other than ASCII white space; ``lower`` ignores the
    case of A-Z.
    """
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for piece in slices(texts):
        data, offsets = text_bytes(piece)
        starts, ends, n_words = word_spans(data, offsets)
        hashes.append(sums_between(values[data], starts, ends))
        counts.append(n_words)
    return np.concatenate(hashes), np.concatenate(counts)


def window_starts(n_words: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the words at which a window of ``width`` words of one text begins."""
    ends = np.cumsum(n_words)
    left = np.repeat(ends, n_words) - np.arange(ends[-1] if len(ends) else 0)
    return np.flatnonzero(left >= width)


def window_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """One hash for each window of ``width`` words."""
    return sums_between(words, starts, starts + width)
