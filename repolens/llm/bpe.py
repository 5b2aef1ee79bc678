"""Byte-level BPE: whole texts to token ids and back.

A text is split into words by the vocabulary's pattern. Each word's UTF-8
bytes start as single-byte tokens, and the adjacent pair whose joined piece
has the lowest rank is merged until no pair has one. Words repeat a lot, so
each portion of a batch merges its distinct words only, all of them side by
side as numpy arrays, and copies the ids to where the words stand. Decoding
concatenates the tokens' binary pieces, so any text comes back byte for byte.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.batches import mix, span_hashes

#: How the vocabulary's training split text; merges never cross these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that are encoded together; bounds a task's memory unless one text is longer.
PORTION = 1_000_000

#: Longer words are merged one at a time through a heap.
LONG_WORD = 256

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def default_ranks(folder: str | None = None) -> Ranks:
    """The 50k byte-level vocabulary of a tokenizer folder, ``$TOKENIZER_DIR`` unless given."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Token ids of one word of any length: merge the lowest-ranked pair, leftmost first."""
    parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, bytes]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(word):
            pair = parts[i] + parts[after[i]]
            if pair in ranks:
                heapq.heappush(heap, (ranks[pair], i, pair))

    for i in range(len(word)):
        offer(i)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if parts[i] is None or j >= len(word) or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j], after[i] = pair, None, after[j]
        if after[j] < len(word):
            before[after[j]] = i
        offer(i)
        offer(before[i])
    return [ranks[p] for p in parts if p is not None]


_EDGE, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)
_END = 0x110000


@cache
def _character_classes() -> np.ndarray:
    """The split pattern's class of every code point; one past the last marks a text's end."""
    classes = np.full(_END + 1, _OTHER, np.uint8)
    for point in range(_END):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            classes[point] = _LETTER if kind == "L" else _NUMBER
    classes[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    classes[_END] = _EDGE
    return classes


@cache
def _character_codes() -> np.ndarray:
    return mix(np.arange(1, _END + 2, dtype=np.uint64))


def split_words(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every match of ``SPLIT_PATTERN`` in texts that each end with ``_END``.

    A word is a run of letters, numbers or other signs with the space before
    it; of other white space, the last character before a word stands alone.
    """
    kind = _character_classes()[points]
    before = np.concatenate(([_EDGE], kind[:-1])).astype(np.uint8)
    after = np.concatenate((kind[1:], [_EDGE])).astype(np.uint8)
    spaced = np.concatenate(([False], points[:-1] == 0x20))
    start = np.where(kind == _SPACE, (before != _SPACE) | (after > _SPACE), (kind != before) & ~spaced)
    start |= kind == _EDGE
    quote = np.flatnonzero((points == 0x27) & start)
    if len(quote):
        first, second = points[quote + 1], points[np.minimum(quote + 2, len(points) - 1)]
        is_pair = lambda a, b: (first == ord(a)) & (second == ord(b))
        two = np.isin(first, [ord(c) for c in "stmd"])
        three = is_pair("r", "e") | is_pair("v", "e") | is_pair("l", "l")
        start[quote[two | three] + 1] = False
        start[quote[two] + 2] = True
        start[quote[three] + 3] = True
    bounds = np.flatnonzero(start)
    begins = kind[bounds] != _EDGE
    return bounds[begins], bounds[np.flatnonzero(begins) + 1]


class Merges:
    """The rank file as sorted token pairs, to merge many words at once."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks, self.size = ranks, np.int64(max(ranks.values()) + 1)
        halves = [
            (ranks[piece[:i]] * int(self.size) + ranks[piece[i:]], rank)
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
            if piece[:i] in ranks and piece[i:] in ranks
        ]
        pairs = np.array(sorted(halves), np.int64).reshape(-1, 2)
        self.keys, self.merged = pairs[:, 0].copy(), pairs[:, 1].copy()
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, which is its rank; ``size`` if it never merges."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], self.size)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words that lie back to back in ``data``, and their number by word."""
        token, word = self.bytes[data], np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(token), self.size)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.rank(token[inner], token[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(token):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat((rank << 32) | np.arange(len(token)), first)
            open_ = best >> 32 < self.size
            at = best[open_] & 0xFFFFFFFF
            token[at] = best[open_] >> 32
            keep = np.repeat(open_, np.diff(np.append(first, len(token))))
            done.append((word[~keep], token[~keep]))
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            token, word, rank = token[keep], word[keep], rank[keep]
            changed = np.concatenate((place[at], place[at][place[at] > 0] - 1))
            rank[changed] = self.size
            changed = changed[changed + 1 < len(token)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.rank(token[changed], token[changed + 1])
        words = np.concatenate([w for w, _ in done] or [word])
        order = np.argsort(words, kind="stable")
        return np.concatenate([t for _, t in done] or [token])[order], np.bincount(words, minlength=len(lengths))


def _copied(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, back to back."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def encode_texts(texts: list[str], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, back to back, and the number of ids of each."""
    parts = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in texts]
    sizes = np.array([len(p) + 1 for p in parts])
    edge = np.array([_END], np.uint32)
    points = np.concatenate([x for p in parts for x in (p, edge)])
    start, end = split_words(points)
    hashes = span_hashes(_character_codes()[points], start, end)
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = end[sample] - start[sample]
    distinct = _copied(points, start[sample], lengths)
    data = np.frombuffer(distinct.tobytes().decode("utf-32-le").encode(), np.uint8)
    widths = 1 + (distinct >= 0x80).astype(np.int64) + (distinct >= 0x800) + (distinct >= 0x10000)
    widths = np.add.reduceat(widths, np.cumsum(lengths) - lengths) if len(lengths) else lengths
    ids, counts = _merge_all(data, widths, merges)
    row = np.searchsorted(np.cumsum(sizes), start, "right")
    total = np.bincount(row, counts[which], len(texts)).astype(np.int64)
    return _copied(ids, (np.cumsum(counts) - counts)[which], counts[which]).astype(np.int32), total


def _merge_all(data: np.ndarray, widths: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Merge words side by side, but very long ones through the heap."""
    starts, long = np.cumsum(widths) - widths, widths > LONG_WORD
    if not long.any():
        return merges.merge(data, widths)
    ids, counts = merges.merge(_copied(data, starts[~long], widths[~long]), widths[~long])
    slow = [merge_word(data[a : a + n].tobytes(), merges.ranks) for a, n in zip(starts[long], widths[long])]
    total = np.zeros(len(widths), np.int64)
    total[~long], total[long] = counts, [len(s) for s in slow]
    out = np.zeros(total.sum(), np.int64)
    of_long = np.repeat(long, total)
    out[~of_long], out[of_long] = ids, np.concatenate(slow)
    return out, total


def encode(docs: DataFrame, ranks: Ranks, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row; a NULL or empty text has no ids.

    No special tokens are recognised: their strings are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(shared.value)
        for batch in batches:
            for rows in portions(batch, 1, PORTION):
                ids, counts = encode_texts([t or "" for t in rows.column(1).to_pylist()], merges)
                ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(ends, pa.array(ids))], ["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def portions(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts or lists have about ``size`` elements."""
    lengths = pc.binary_length(batch.column(column)) if pa.types.is_string(
        batch.schema.types[column]) else pc.list_value_length(batch.column(column))
    group = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield batch.slice(a, b - a)


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the output of :func:`encode`."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [piece for piece, _ in sorted(shared.value.items(), key=lambda x: x[1])]
        starts = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
        data, widths = np.frombuffer(b"".join(pieces), np.uint8), np.diff(starts)
        for batch in batches:
            for rows in portions(batch, 1, PORTION // 4):
                ids, lists = rows.column(1).flatten().to_numpy(), rows.column(1).offsets.to_numpy()
                ends = np.concatenate(([0], np.cumsum(widths[ids])))[lists - lists[0]]
                texts = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(_copied(data, starts[ids], widths[ids]))]
                )
                yield pa.RecordBatch.from_arrays([*rows.columns, texts.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def ids_text(ids: str | Column = "ids") -> Column:
    """Token ids as decimal numbers joined by one space."""
    column = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(column.cast("array<string>"), " ")
