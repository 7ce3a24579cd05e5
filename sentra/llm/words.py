"""Word and shingle hashes of whole texts, as NumPy over Arrow string columns.

A text's words are runs of bytes outside a separator set. Every word becomes a
64-bit hash of its bytes (A-Z folded to a-z), so that later steps work on
arrays of integers. Buffers are cut at word ends into slices of about a
megabyte, so memory does not depend on how long a text is beyond its own hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), _STEP, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return bytes_, offsets


def _slices(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray):
    """Byte ranges of about ``SLICE_BYTES`` that end where a word or a text ends."""
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = start + SLICE_BYTES
        if stop >= end:
            yield start, end
            return
        next_text = int(offsets[np.searchsorted(offsets, stop)])
        while stop < next_text:
            gap = np.flatnonzero(separator[data[stop:min(stop + 4096, next_text)]])
            if len(gap):
                stop += int(gap[0])
                break
            stop = min(stop + 4096, next_text)
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin.

    Text ``i`` has the words ``hashes[splits[i]:splits[i + 1]]``.
    """
    data, offsets = text_bytes(texts)
    value = np.where(separator, np.uint64(0), _BYTE_VALUE)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, stop in _slices(data, offsets, separator):
        part = data[start:stop]
        in_word = ~separator[part]
        first = in_word.copy()
        first[1:] &= ~in_word[:-1]
        begins = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start
        first[begins] = in_word[begins]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        lengths = np.diff(np.append(starts, len(part)))
        within = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
        terms = value[part[starts[0]:]] * _powers_to(int(lengths.max()))[within]
        hashes.append(mix(np.add.reduceat(terms, starts - starts[0])))
        places.append(starts + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word shingles of one text, in order.

    A text of one to ``n - 1`` words gives its whole sequence as one shingle.
    """
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + words[k:len(words) - width + 1 + k]
    return mix(total)
