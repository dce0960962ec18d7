"""Vectorised word and shingle hashing over Arrow text columns.

Words are runs of bytes other than ASCII white space, A-Z lower-cased.  All
work is done on the UTF-8 buffers of an Arrow string array with numpy, so no
Python object is made per word.  Hashes have 64 bits and do not depend on the
process, the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20))
_BYTE_CODE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``most``
    bytes; one longer text makes a run of its own."""
    offsets, _ = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)`` of a string array, nulls as empty texts; the first
    offset is 0."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], body


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the words of text ``i`` are
    ``hashes[bounds[i]:bounds[i + 1]]`` in order."""
    offsets, body = text_buffers(texts)
    if not len(body):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[body]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][(offsets[:-1] < len(body))]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    spans = np.diff(np.append(starts, len(body)))
    place = np.arange(starts[0], len(body)) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(int(spans.max()), _STEP, np.uint64))
    codes = _BYTE_CODE[_LOWER[body[starts[0]:]]] * powers[place]
    codes[~inside[starts[0]:]] = 0
    return mix(np.add.reduceat(codes, starts - starts[0])), bounds


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.
    A text with fewer words has one: its whole sequence; one without words
    has none."""
    words, bounds = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * factors[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        elif b > a:
            places = np.arange(width + 1, width + 1 + b - a, dtype=np.uint64)
            out.append(mix(np.sum(words[a:b] * mix(places), keepdims=True, dtype=np.uint64)))
        else:
            out.append(rolled[:0])
    return out
