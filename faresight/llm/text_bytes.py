"""Words and 64-bit hashes of whole Arrow string columns, without a Python loop per word.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than space,
tab, newline, vertical tab, form feed and carriage return.  Hashes are
polynomial (prefix sums of ``byte * BASE**position`` modulo 2**64), so the hash
of any byte range costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 1 << 18  # the arrays of a slice take many times its bytes

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; tables up to SLICE_BYTES are kept."""
    kept = _POWERS.get(int(base))
    if kept is None or len(kept) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        kept = np.cumprod(factors)
        if n <= 4 * SLICE_BYTES:
            _POWERS[int(base)] = kept
    return kept[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """Some consecutive texts of a column: their bytes and where each one starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.n = len(offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array for each text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray,
                     data: np.ndarray | None = None) -> np.ndarray:
        """Hash of each byte range; equal ranges have equal hashes wherever they stand."""
        data = self.data if data is None else data
        n = len(data)
        prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n), out=prefix[1:])
        return mix((prefix[ends] - prefix[starts]) * _powers(BASE_INVERSE, n + 1)[starts])

    def runs(self, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text index, start, end) of every run of bytes not flagged in the 256-entry table."""
        inside = ~outside[self.data]
        if not inside.any():
            none = np.zeros(0, np.int64)
            return none, none, none
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1]
        edges = self.offsets[:-1]
        edges = edges[edges < len(inside)]
        fresh[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        ends = self.offsets[1:]
        ends = ends[ends > 0] - 1
        last[ends] = inside[ends]
        starts = np.flatnonzero(fresh)
        return np.searchsorted(self.offsets, starts, "right") - 1, starts, np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text index, start, end) of every word."""
        return self.runs(_SPACE)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """A string or binary column as runs of whole texts of about ``limit`` bytes; nulls are empty.

    A text is never split: one longer than the limit makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    kind = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Texts(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], i)
        i = j
    pa.default_memory_pool().release_unused()  # the process lives on and serves other stages


#: Bytes that separate words when case and punctuation do not count: all ASCII
#: other than letters and digits.
PLAIN_OUTSIDE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def plain_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every word, ASCII letters lower-cased, punctuation left out."""
    doc, start, end = texts.runs(PLAIN_OUTSIDE)
    if not len(doc):
        return doc, np.zeros(0, np.uint64)
    return doc, texts.range_hashes(start, end, _LOWER[texts.data])


def windows(doc: np.ndarray, word: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of every run of ``k`` consecutive words that lies in one text."""
    n = len(word) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = word[:n].copy()
    for i in range(1, k):
        h = h * BASE + word[i:i + n]
    at = np.flatnonzero(doc[:n] == doc[k - 1:])
    return at, mix(h[at])


def repeated(doc: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once in their own text."""
    keys = h + doc.astype(np.uint64) * BASE
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(h), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
