"""Near-duplicate groups by SimHash fingerprints a few bits apart.

A fingerprint holds 64 majority votes over a text's word shingles. Two texts
are linked when their fingerprints differ in at most ``max_bits`` bits, and
linked texts form groups. All links between *different* fingerprints count;
equal fingerprints are grouped first, so copies never multiply the work.

Candidates: fingerprints within ``max_bits`` bits agree on at least three of
``max_bits + 3`` blocks of bits, so every such triple of blocks is a grouping
key. Keys that hold one fingerprint are dropped, and very full keys are dealt
over many tasks in tiles. Within a tile the fingerprints are compared in
bit-sliced form: one bit plane per fingerprint bit, with carry-save counters
that add up the distances of 64 candidates per machine word. Each fingerprint
is compared with later ones only, and a word of candidates is abandoned as soon
as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.components import connected_components, merge_labels
from repolens.llm.tables import stored

TILE = 2048
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of one text's lower-cased word shingles.

    A bit is set if it is set in over half of the shingles' XXH64 hashes
    (seed 42). A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    digest = xxhash.xxh64_digest
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in spans]), np.uint8).reshape(-1, 8)
    votes = [np.bincount(hashes[:, k], minlength=256) @ _BITS for k in range(8)]
    bits = np.concatenate(votes) * 2 > len(hashes)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, simhash)`` for every row; the fingerprint is stored as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash((t.as_py() or "").encode(), shingle_words) for t in batch.column(1)]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "simhash"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string"))
    return rows.mapInArrow(run, "doc_id long, simhash long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's fingerprint and group: ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. NULL and empty texts have the fingerprint zero
    and link like any other. Repeated rows each return a row; a NULL
    ``doc_id`` never names a group unless the whole group has none.
    """
    prints = stored(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    distinct = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(links_within(distinct.select("simhash"), max_bits))
    named = distinct.join(roots, distinct.simhash == roots.node, "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(firsts, "root").select("simhash", "component_id")
    return prints.join(groups, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def links_within(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``simhash`` values within ``max_bits`` bits.

    Two fingerprints end up connected exactly if a chain of pairs within the
    radius joins them; each tile returns a spanning set of its links, not all.
    """
    keys = [
        F.struct(F.lit(i).alias("part"), _bits_of("simhash", blocks).alias("bits"))
        for i, blocks in enumerate(combinations(_blocks(max_bits + 3), 3))
    ]
    rows = prints.select("simhash", F.explode(F.array(*keys)).alias("key")).select("simhash", "key.*")
    full = rows.groupBy("part", "bits").count().where("count > 1")
    rows = rows.join(full, ["part", "bits"])
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    rows = rows.select("part", "bits", "simhash", tiles.alias("tiles"), F.pmod(F.xxhash64("simhash"), tiles).alias("own"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    cell = F.xxhash64("part", "bits", F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.select(cell.alias("cell"), "simhash").repartition("cell").sortWithinPartitions("cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_cells(batches):
            a, b = spanning_links(np.unique(block).view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def _blocks(n: int) -> list[tuple[int, int]]:
    """Cut 64 bits into ``n`` blocks of nearly equal width: (lowest bit, width)."""
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _bits_of(column: str, blocks: tuple[tuple[int, int], ...]) -> Column:
    """The fingerprint with all bits outside the given blocks cleared."""
    mask = sum(((1 << width) - 1) << low for low, width in blocks)
    return F.col(column).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _whole_cells(batches: Iterator[pa.RecordBatch], least: int = 256) -> Iterator[np.ndarray]:
    """Fingerprints of sorted rows in blocks that never split a cell.

    Small cells share a block: comparing across cells costs little and can
    only find links that are real.
    """
    cells, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        cells = np.concatenate((cells, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy()))
        starts = np.flatnonzero(np.diff(cells)) + 1
        done = 0
        while (k := np.searchsorted(starts, done + least)) < len(starts):
            yield prints[done : starts[k]]
            done = starts[k]
        cells, prints = cells[done:], prints[done:]
    if len(prints):
        yield prints


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all distinct ``values`` within ``max_bits`` bits of each other."""
    labels = np.arange(len(values))
    planes = _planes(values)
    for at in range(0, len(values), 256):
        queries, later = values[at : at + 256], planes[:, at // 64 :]
        places = np.arange(later.shape[1] * 64)
        out = (places <= np.arange(len(queries))[:, None]) | (places >= len(values) - at)
        near = bits_within(queries, later, max_bits, np.packbits(out, axis=1, bitorder="little").view(np.uint64))
        rows, columns = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
        labels = merge_labels(labels, rows + at, columns + at)
    linked = np.flatnonzero(labels != np.arange(len(values)))
    return values[linked], values[labels[linked]]


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row i packs bit i of all values, 64 values per word."""
    bits = np.zeros((64, -(-len(values) // 64) * 64), np.uint8)
    bits[:, : len(values)] = (values[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def bits_within(queries: np.ndarray, planes: np.ndarray, max_bits: int, out: np.ndarray | None = None) -> np.ndarray:
    """For each query, a bit per candidate: whether at most ``max_bits`` bits differ.

    Differing bits of a plane are added to binary counters whose digits are
    themselves planes; a sum past the radius sets the candidate's ``over`` bit.
    Every eight planes, words of candidates that are over for all queries are
    abandoned. ``out`` has a bit for each candidate to leave out from the start.
    """
    near = np.zeros((len(queries), planes.shape[1]), np.uint64)
    over = near.copy() if out is None else out
    counters = [near.copy() for _ in range((max_bits + 1).bit_length())]
    words = np.arange(planes.shape[1])
    for i in range(64):
        if i % 8 == 0:
            open_ = (over != ~np.uint64(0)).any(axis=0)
            if not open_.all():
                words, planes, over = words[open_], planes[:, open_], over[:, open_]
                counters = [digit[:, open_] for digit in counters]
            if not len(words):
                return near
        wanted = (queries >> np.uint64(i)) & np.uint64(1)
        carry = planes[i][None, :] ^ (np.uint64(0) - wanted)[:, None]
        for k, digit in enumerate(counters):
            counters[k], carry = digit ^ carry, digit & carry
        past = ~np.uint64(0)
        for k, digit in enumerate(counters):
            past = past & (digit if (max_bits + 1) >> k & 1 else ~digit)
        over = over | past | carry
    near[:, words] = ~over
    return near
