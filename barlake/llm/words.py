"""Words of whole texts as numpy arrays of hashes, straight from Arrow's UTF-8 buffers.

Tasks receive Arrow batches of any size. `slices` cuts them into pieces of a
bounded number of bytes (one row at least), and `words_of` hashes the words of
a piece block by block, so that memory beside the text itself stays at a few
numbers per word, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The bytes between words: U+0020 and U+0009 to U+000D.
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
#: As above, and every ASCII byte that is neither a letter nor a digit.
NON_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

BLOCK = 1 << 18
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    hashes: np.ndarray  # of each word, uint64
    chars: np.ndarray  # its code points
    begins: np.ndarray  # its first byte in the buffer
    ends: np.ndarray  # the byte after it
    rows: np.ndarray  # words of row i: rows[i] to rows[i + 1]
    prefixes: np.ndarray  # hashes of its first k bytes, one row for each k asked for; 0 where it is shorter


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins, with the end of the last row; a null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in record batches whose texts hold at most `size` bytes, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def words_of(column: pa.Array, separators: np.ndarray = WHITE, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of every row; equal words have equal hashes in any row, task or run."""
    data, offsets = utf8(column)
    low, high = int(offsets[0]), int(offsets[-1])
    parts = []
    while low < high:
        end = _cut(data, offsets, separators, low, high)
        parts.append(_block(data, offsets, separators, low, end, prefixes))
        low = end
    if not parts:
        parts = [_block(data, offsets, separators, low, low, prefixes)]
    hashes, chars, begins, ends, firsts = (np.concatenate(x, axis=-1) for x in zip(*parts, strict=True))
    return Words(hashes, chars, begins, ends, np.searchsorted(begins, offsets), firsts)


def _cut(data, offsets, separators, low: int, high: int) -> int:
    """An end of the block from `low` that splits no word."""
    end = low + BLOCK
    if end >= high:
        return high
    row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    if row > low:
        return row
    inside = np.flatnonzero(separators[data[low:end]])
    if len(inside):
        return low + int(inside[-1]) + 1
    stop = int(offsets[np.searchsorted(offsets, end, "left")])
    while end < stop:
        found = np.flatnonzero(separators[data[end : min(stop, end + BLOCK)]])
        if len(found):
            return end + int(found[0]) + 1
        end += BLOCK
    return stop


def _block(data, offsets, separators, low: int, high: int, prefixes: tuple[int, ...]):
    raw = data[low:high]
    inside = ~separators[raw]
    breaks = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
    before = np.empty(len(raw), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    before[breaks] = False
    begins = np.flatnonzero(inside & ~before)
    after = np.empty(len(raw) + 1, bool)
    after[:-1] = inside
    after[-1] = False
    after[breaks] = False
    ends = np.flatnonzero(np.append(inside, False) & ~np.append(after[1:], False)) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _powers(len(raw)), out=sums[1:])
    back = _powers(len(raw) + 1, True)[begins]
    points = np.zeros(len(raw) + 1, np.int32)
    np.cumsum((raw & 0xC0) != 0x80, out=points[1:])
    firsts = np.zeros((len(prefixes), len(begins)), np.uint64)
    for i, k in enumerate(prefixes):
        long = begins + k <= ends
        firsts[i, long] = mix((sums[begins[long] + k] - sums[begins[long]]) * back[long] + np.uint64(k))
    return mix((sums[ends] - sums[begins]) * back), (points[ends] - points[begins]).astype(np.int64), begins + low, ends + low, firsts


_known: dict[bool, np.ndarray] = {}


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    table = _known.get(inverse)
    if table is None or len(table) < n:
        table = powers(_INVERSE if inverse else _BASE, max(n, BLOCK + 1))
        if n <= 4 * BLOCK:
            _known[inverse] = table
    return table[:n]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n words; those that cross from a row into the next are included."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + len(out)]
    return mix(out)


def byte_kinds(column: pa.Array, kind: np.ndarray) -> np.ndarray:
    """How many bytes of each kind every text has; `kind` numbers the 256 bytes from 0."""
    data, offsets = utf8(column)
    n, kinds = len(column), int(kind.max()) + 1
    out = np.zeros(n * kinds, np.int64)
    for low in range(int(offsets[0]), int(offsets[-1]), BLOCK):
        high = min(low + BLOCK, int(offsets[-1]))
        rows = np.repeat(np.arange(n), np.diff(np.clip(offsets, low, high)))
        out += np.bincount(rows * kinds + kind[data[low:high]], minlength=n * kinds)
    return out.reshape(n, kinds)
