"""Vectorised hashing of whole batches of texts, for use inside Spark tasks.

Every function works on the UTF-8 bytes of an Arrow string column, so a task hashes millions of
words without a Python object per word. Words are runs of bytes other than space, tab, newline,
vertical tab, form feed and carriage return; A-Z count as a-z. Hashes are the same in every task and
session.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEGMENT = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def frugal(work: Callable) -> Callable:
    """Make a task's function return the memory that it has freed to the system when it ends.

    Python workers live on between tasks. Without this, each keeps as much as its largest task needed.
    """
    @wraps(work)
    def run(*given):
        try:
            yield from work(*given)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)
    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODES = _EXACT.copy()
_CODES[65:91] = _EXACT[97:123]
_BASE = 0x5851F42D4C957F2D
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if n > _SEGMENT or _SEGMENT not in _POWERS:
        size = max(n, _SEGMENT)
        pair = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        if size > _SEGMENT:
            return pair[0], pair[1]
        _POWERS[_SEGMENT] = (pair[0], pair[1])
    return _POWERS[_SEGMENT]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    n = len(column)
    at = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each, so memory doesn't follow the row count."""
    _, at = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words start in those arrays."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    filled = np.diff(at) > 0
    heads, tails = at[:-1][filled], at[1:][filled] - 1
    first[heads] = solid[heads]
    last[tails] = solid[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, at)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are white space between words."""
    return _SPACE[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word."""
    codes = _CODES if fold_case else _EXACT
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT, "right")))
        base = starts[i]
        part = data[base:ends[j - 1]]
        power, inverse = _powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * power[:len(part)], out=total[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (total[e] - total[s]) * inverse[s]
        i = j
    return mix(out)


def shingles(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs start.

    A text with fewer words has one shingle, the whole sequence; a text without words has none.
    """
    count = np.diff(at)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_at = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(at[:-1] - out_at[:-1], runs) + np.arange(out_at[-1])
    left = np.repeat(np.minimum(count, size), runs)
    total = left.astype(np.uint64)
    for k in range(size):
        there = left > k
        term = mix(hashes[np.where(there, first + k, 0)] + np.uint64(k + 1)) if len(hashes) else total
        total = np.where(there, (total ^ term) * np.uint64(_BASE), total)
    return mix(total), out_at


def _runs(code: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` signs within one text, and the text's number for each run."""
    if len(code) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(code) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + code[k:k + n]
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = text[:n] == text[size - 1:]
    return mix(total[inside]), text[:n][inside]


def byte_grams(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` bytes within one text, and the text's number for each run.

    Spaces of any kind count as one sign, so a run can tell where a word starts or ends.
    """
    codes = _CODES.copy()
    codes[_SPACE] = codes[0x20]
    return _runs(codes[data], at, size)


def character_codes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code per character (A-Z as a-z), and where each text's characters start."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    upper = (points >= 65) & (points <= 90)
    return mix((points + 32 * upper).astype(np.uint64) + np.uint64(1)), starts[at]


def character_grams(codes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` characters within one text, and the text's number for each."""
    return _runs(codes, at, size)
