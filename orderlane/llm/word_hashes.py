"""Words of an Arrow text column as 64-bit hashes, computed with numpy over whole blocks of bytes.

A word's hash is a polynomial over its bytes, read off prefix sums: the sum up to the word's end
minus the sum up to its start, divided by the power at its start (the base is odd, so it has an
inverse modulo 2**64). Words of more than ``LONG_WORD`` bytes, where such polynomials can be made
to collide, take XXH64 instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 18
LONG_WORD = 256
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: White space and ASCII punctuation: what is left are runs of letters, digits and non-ASCII bytes.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words in text order: row of the column, start and end byte within ``data``, hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    prefix: np.ndarray


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) <= n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(max(n + 1, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the rows (null: empty) and the UTF-8 bytes of the whole column."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def _cut(data: np.ndarray, offsets: np.ndarray, stop: int, separators: np.ndarray) -> int:
    """The first place from ``stop`` on where no word goes on."""
    edge = int(offsets[np.searchsorted(offsets, stop)])
    at = stop
    while at < edge:
        found = np.flatnonzero(separators[data[at:min(edge, at + 4096)]])
        if len(found):
            return at + int(found[0])
        at += 4096
    return edge


def hashed_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, whole: bool = False) -> Iterator[Words]:
    """The column's words, A-Z in lower case, in blocks of about ``BLOCK_BYTES``.

    No word is split; with ``whole``, no row is split either, and a long one makes a long block.
    """
    offsets, data = text_bytes(column)
    at = 0
    while at < len(data):
        stop = min(at + BLOCK_BYTES, len(data))
        stop = int(offsets[np.searchsorted(offsets, stop)]) if whole else _cut(data, offsets, stop, separators)
        block = data[at:stop]
        up, down = _power(len(block))
        inside = ~separators[block]
        edges = np.zeros(len(block) + 1, bool)
        edges[[0, -1]] = True
        edges[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edges[1:-1]
        ends[:-1] &= ~inside[1:] | edges[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        prefix = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * up[:len(block)], out=prefix[1:])
        h = mixed((prefix[end] - prefix[start]) * down[start])
        for i in np.flatnonzero(end - start > LONG_WORD):
            h[i] = xxhash.xxh64_intdigest(LOWER[block[start[i]:end[i]]].tobytes())
        yield Words(np.searchsorted(offsets, start + at, "right") - 1, start, end, h, block, prefix)
        at = stop


def prefix_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words are longer than ``length`` bytes, and the hashes of their first ``length`` bytes."""
    longer = np.flatnonzero(words.end - words.start > length)
    start = words.start[longer]
    _, down = _power(len(words.data))
    return longer, mixed((words.prefix[start + length] - words.prefix[start]) * down[start]) ^ np.uint64(length)
