"""Words and rolling hashes of whole Arrow batches of text, computed with numpy.

Operators that look at every word or byte of a corpus read texts through
``mapInArrow``. The helpers here work on the UTF-8 bytes of many texts at once,
so no Python object exists per word. Texts are taken whole; only the temporary
arrays are made in slices, which bounds memory whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(lower: bool = False, seed: int = 1) -> np.ndarray:
    """A 64-bit code for each byte value; with ``lower``, A-Z take the codes of a-z."""
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(256 * seed)) * _BASE)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = np.full(size, _BASE), np.full(size, inverse)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every span; equal content has equal hashes."""
    up, down = _powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; empty if there are fewer."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(values) - width + 1)
    return span_hashes(values, starts, starts + width)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string (UTF-8) or binary column and each row's offsets; NULL reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of a batch in order: byte spans, row numbers and hashes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, gaps: np.ndarray = _SPACE) -> Words:
    """Split texts at ASCII white space, or at the bytes that ``gaps`` marks, and hash each word by the given byte codes.

    ``gaps`` has a flag for each byte value and must mark white space too.
    """
    starts, ends, hashes = [], [], []
    for a, b in _slices(data, offsets):
        word = ~gaps[data[a:b]]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        cuts = offsets[np.searchsorted(offsets, a, "right") : np.searchsorted(offsets, b)] - a
        first[cuts] = word[cuts]
        last[cuts - 1] = word[cuts - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(span_hashes(codes[data[a:b]], s, e))
        starts.append(s + a)
        ends.append(e + a)
    if not starts:
        return Words(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    start = np.concatenate(starts)
    return Words(start, np.concatenate(ends), np.searchsorted(offsets, start, "right") - 1, np.concatenate(hashes))


SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PLAIN = byte_codes(lower=True)
_PLAIN[SIGN] = 0


def plain_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words without the signs around them, hashed in lower case; words of signs alone are left out."""
    found = words(data, offsets, _PLAIN)
    kept = ~SIGN[data]
    places, before = np.flatnonzero(kept), np.concatenate(([0], np.cumsum(kept)))
    some = before[found.start] < before[found.end]
    start, end = places[before[found.start[some]]], places[before[found.end[some]] - 1] + 1
    hashes = [np.zeros(0, np.uint64)]
    for a in range(0, len(start), 1 << 17):
        s, e = start[a : a + (1 << 17)], end[a : a + (1 << 17)]
        hashes.append(span_hashes(_PLAIN[data[s[0] : e[-1]]], s - s[0], e - s[0]))
    return Words(start, end, found.row[some], np.concatenate(hashes))


def portions(batch: pa.RecordBatch, column: int, most_rows: int = 1_000, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts in ``column`` fill about ``most_bytes``; one longer text comes alone."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    start = filled = 0
    for row, size in enumerate(sizes):
        if row > start and (filled + size > most_bytes or row - start == most_rows):
            yield batch.slice(start, row - start)
            start, filled = row, 0
        filled += size
    if len(batch) > start:
        yield batch.slice(start)


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into slices of about ``SLICE_BYTES`` that never split a word."""
    a, total = 0, len(data)
    while a < total:
        b = min(a + SLICE_BYTES, total)
        while b < total:
            space = np.flatnonzero(_SPACE[data[b : b + 4096]])
            edge = offsets[np.searchsorted(offsets, b)]
            if len(space) and b + space[0] < edge:
                b += int(space[0])
                break
            if edge <= b + 4096:
                b = int(edge)
                break
            b += 4096
        yield a, min(b, total)
        a = b
