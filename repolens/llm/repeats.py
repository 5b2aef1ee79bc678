"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document of smaller id, or further to the front of its own.
The search works like suffix-array construction by prefix doubling: positions
are ranked by growing prefixes, Spark sorts the ranks, positions whose rank is
unique drop out, and the rest go on until the prefix has full length.

Ranks are hashes, so equal prefixes have equal ranks without a renumbering. A
round need not rank every position: among the short prefixes inside a string
of full length, the one with the smallest hash is a fixed landmark, and
neighbouring strings mostly share it. So each round ranks landmarks together
with the passage of all strings that share them:

1. a landmark found once: none of its strings repeats;
2. the whole passage found before: all of its strings repeat;
3. else the passage's strings go on to the next round, with prefixes of twice
   the length. In the last round each string is its own landmark.

Every shuffle deals rows by hash and reads them as a sorted stream, so no group
is ever held in memory. Landmarks of passages that very many texts share, such as
a common footer, are known from a sample of the texts. Theirs is a rank for each
different passage, so that they spread over all tasks, and their passages always go
on to the next round. The sample decides where rows are compared, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.batches import SLICE_BYTES, byte_codes, mix, span_hashes, text_bytes
from repolens.llm.tables import stored

LENGTH = 100
#: Prefix lengths of the rounds.
PREFIXES = (25, 50, LENGTH)
#: One text in so many is looked at for frequent landmarks: those with more than this share of all.
SAMPLED, FREQUENT = 32, 1e-4
_CODES, _OTHER_CODES = byte_codes(), byte_codes(seed=2)
_COUNT_BITS, _START_BITS = 8, 40

#: A row: document, and packed in one number a tag of its text, a first string's start and how many follow.
_PLACES = "doc long, place long"
_NAMES = ["rank", "whole", "doc", "place"]


def _pack(tag: np.ndarray, start: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return (tag << (_START_BITS + _COUNT_BITS)) | (start << _COUNT_BITS) | count


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (place >> _COUNT_BITS) & ((1 << _START_BITS) - 1), place & ((1 << _COUNT_BITS) - 1)


def passages(data: np.ndarray, offsets: np.ndarray, prefix: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Landmark hash, passage hash, text number, start and number of strings of every passage."""
    strings = LENGTH - prefix + 1
    for a in range(0, max(len(data) - LENGTH + 1, 0), SLICE_BYTES):
        part = data[a : a + SLICE_BYTES + LENGTH - 1]
        codes = _CODES[part]
        starts = np.arange(len(part) - prefix + 1)
        ranks = span_hashes(codes, starts, starts + prefix)
        least = (ranks & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
        span = 1
        while span < strings:
            step = min(span, strings - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        landmark = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ends = offsets[1:][(offsets[1:] > a) & (offsets[1:] - LENGTH + 1 < a + len(least))] - a
        beyond = np.zeros(len(least) + 1, np.int64)
        np.add.at(beyond, np.clip(ends - LENGTH + 1, 0, len(least)), 1)
        np.add.at(beyond, np.minimum(ends, len(least)), -1)
        inside = np.flatnonzero(np.cumsum(beyond[:-1]) == 0)
        if not len(inside):
            continue
        new = np.concatenate(([True], (np.diff(inside) > 1) | (np.diff(landmark[inside]) != 0)))
        first = np.flatnonzero(new)
        start, last = inside[first], inside[np.append(first[1:], len(inside)) - 1]
        whole = span_hashes(_OTHER_CODES[part], start, last + LENGTH) + (landmark[start] - start).astype(np.uint64)
        row = np.searchsorted(offsets, start + a, "right") - 1
        yield ranks[landmark[start]], whole, row, start + a - offsets[row], last - start + 1


def frequent_landmarks(docs: DataFrame) -> dict[int, np.ndarray]:
    """The hashes of frequent landmarks for each prefix length, at most ``1 / FREQUENT`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix in PREFIXES[:-1]:
                for rank, *_ in passages(*text_bytes(batch.column(0)), prefix):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rank), prefix)), pa.array(rank.view(np.int64))], ["prefix", "rank"])

    sample = docs.where(F.pmod(F.xxhash64("doc", "tag"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(run, "prefix long, rank long").groupBy("prefix", "rank").count()
    counts = stored(counts, "landmark_counts")
    totals = counts.groupBy("prefix").agg((F.sum("count") * FREQUENT).alias("least"))
    found = counts.join(totals, "prefix").where("count >= 8 AND count > least").select("prefix", "rank").collect()
    return {p: np.array([r["rank"] for r in found if r["prefix"] == p], np.int64).view(np.uint64) for p in PREFIXES}


def _spread(rank: np.ndarray, whole: np.ndarray, doc: np.ndarray, place: np.ndarray, frequent: np.ndarray) -> list[np.ndarray]:
    """Keep rows that would crowd one rank apart before they are shuffled.

    Passages with a frequent landmark get a rank for each ``whole``, in which
    the second bit then says so. Of passages that repeat within a portion, all
    but the first are settled: they get ``whole`` zero, which no other passage
    has, and a rank of their own.
    """
    crowded = np.isin(rank, frequent)
    whole = (whole & ~np.uint64(3)) | np.uint64(1) | (crowded.astype(np.uint64) << np.uint64(1))
    rank = np.where(crowded, mix(rank + mix(whole)), rank)
    order = np.lexsort((place, doc, whole, rank))
    r, w = rank[order], whole[order]
    source = np.flatnonzero(np.concatenate(([True], (r[1:] != r[:-1]) | (w[1:] != w[:-1]))))
    source = order[np.repeat(source, np.diff(np.append(source, len(order))))]
    again = order[(doc[order] != doc[source]) | (place[order] != place[source])]
    rank[again] = mix(mix(doc[again].view(np.uint64)) + place[again].view(np.uint64))
    whole[again] = 0
    return [rank.view(np.int64), whole.view(np.int64), doc, place]


def _first_round(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rank the landmarks of whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tag = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for rank, whole, row, start, count in passages(*text_bytes(batch.column(2)), PREFIXES[0]):
                columns = _spread(rank, whole, doc[row], _pack(tag[row], start, count), frequent)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _NAMES)

    return run


def _next_round(prefix: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rank the strings of open passages, given with their bytes, by longer prefixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, place = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, offsets = text_bytes(batch.column(2))
            for rank, whole, row, start, count in passages(data, offsets, prefix):
                old = place[row] >> _COUNT_BITS << _COUNT_BITS
                first = offsets[row] + start
                text = [data[a:b].tobytes() for a, b in zip(first, first + count + LENGTH - 1)] if prefix < LENGTH else [None] * len(row)
                columns = _spread(rank, whole, doc[row], old + (start << _COUNT_BITS) + count, frequent)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(text, pa.binary())], [*_NAMES, "bytes"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by rank, whole, doc and place: what came before, and what is open.

    Settled rows and those whose ``whole`` came before are returned as repeated. The first row of
    each ``whole`` is returned as open if another one shares its rank or its landmark is frequent. Further
    columns go along with open rows.
    """
    held, shared = None, False

    def result(rows: pa.RecordBatch, chosen: np.ndarray, open_: bool) -> pa.RecordBatch:
        taken = rows.take(pa.array(chosen))
        more = taken.columns[4:] if open_ else [pa.nulls(len(chosen), c.type) for c in taken.columns[4:]]
        return pa.RecordBatch.from_arrays([*taken.columns[2:4], pa.array(np.full(len(chosen), open_)), *more], ["doc", "place", "open", *rows.schema.names[4:]])

    for batch in batches:
        settled = batch.column(1).to_numpy() == 0
        yield result(batch, np.flatnonzero(settled), False)
        if settled.all():
            continue
        batch = batch.filter(pa.array(~settled))
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        rank, whole, doc, place = (c.to_numpy() for c in rows.columns[:4])
        new = np.concatenate(([True], (np.diff(rank) != 0) | (np.diff(whole) != 0)))
        first = np.flatnonzero(new)
        source = first[np.cumsum(new) - 1]
        yield result(rows, np.flatnonzero((doc != doc[source]) | (place != place[source])), False)
        beside = rank[first[1:]] == rank[first[:-1]]
        before = np.concatenate(([shared], beside)) | (whole[first] & 2 > 0)
        yield result(rows, first[:-1][before[:-1] | beside], True)
        held, shared = rows.slice(first[-1], 1), bool(before[-1])
    if shared:
        yield result(held, np.array([0]), True)


def _sorted_by_rank(rows: DataFrame) -> DataFrame:
    return rows.repartition("rank").sortWithinPartitions("rank", "whole", "doc", "place")


def _beside_texts(docs: DataFrame, places: DataFrame, use: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Call ``use(doc_id, doc, tag, text bytes, places)`` for every text, in one shuffle.

    Places and texts are sorted together, so each text follows its own places.
    """
    rows = docs.selectExpr("doc", "tag", "1 kind", "cast(0 as long) place", "doc_id", "text").union(
        places.select("doc", F.shiftright("place", _START_BITS + _COUNT_BITS), F.lit(0), "place", F.lit(None), F.lit(None))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, waiting = None, []
        for batch in batches:
            doc, tag, kind, place = (batch.column(i).to_numpy() for i in range(4))
            cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(tag) != 0)) + 1
            out = []
            for a, b in zip([0, *cuts], [*cuts, len(doc)]) if len(doc) else ():
                if (key := (int(doc[a]), int(tag[a]))) != owner:
                    owner, waiting = key, [np.zeros(0, np.int64)]
                text = a + int(np.searchsorted(kind[a:b], 1))
                waiting.append(place[a:text])
                for i in range(text, b):
                    data = np.frombuffer(batch.column(5)[i].as_py().encode(), np.uint8)
                    out.append(use(batch.column(4)[i].as_py(), *key, data, np.concatenate(waiting)))
            if out:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()

    return rows.repartition("doc", "tag").sortWithinPartitions("doc", "tag", "kind").mapInArrow(run, schema)


def _cut_out(doc_id: int | None, doc: int, tag: int, data: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """The bytes of a text's open passages."""
    start, count = _unpack(places)
    parts = [data[a:b].tobytes() for a, b in zip(start, start + count + LENGTH - 1)]
    columns = [pa.array(np.full(len(places), doc)), pa.array(places), pa.array(parts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc", "place", "bytes"])


def _without(doc_id: int | None, doc: int, tag: int, data: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Take out all bytes that the repeated strings of a text cover."""
    start, count = _unpack(places)
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + count - 1 + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    columns = [[doc_id], [len(data)], [int(gone.sum())], [spans], [data[~gone].tobytes()]]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the strings of ``LENGTH`` bytes that also start earlier.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, n_bytes, n_removed,
    n_spans`` (maximal removed runs) and ``kept``, the remaining bytes. Strings
    are judged on the input, may overlap, and never cross texts. A NULL text is
    empty and a NULL id the smallest. Rows repeated verbatim are one document:
    each returns the same result. Different texts of one id follow each other
    by a hash of the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    doc = F.coalesce("doc_id", F.lit(-1 << 63))
    docs = docs.select("doc_id", doc.alias("doc"), F.xxhash64("text").bitwiseAND((1 << 15) - 1).alias("tag"), "text")
    ranked, judged = f"rank long, whole long, {_PLACES}", f"{_PLACES}, open boolean"
    frequent = frequent_landmarks(docs)
    landmarks = docs.select("doc", "tag", "text").mapInArrow(_first_round(frequent[PREFIXES[0]]), ranked)
    found = [stored(_sorted_by_rank(landmarks).mapInArrow(_repeated, judged), "round_1")]
    passages_ = _beside_texts(docs, found[0].where("open"), _cut_out, f"{_PLACES}, bytes binary")
    for number, prefix in enumerate(PREFIXES[1:], 2):
        longer = passages_.mapInArrow(_next_round(prefix, frequent[prefix]), f"{ranked}, bytes binary")
        found.append(stored(_sorted_by_rank(longer).mapInArrow(_repeated, f"{judged}, bytes binary"), f"round_{number}"))
        passages_ = found[-1].where("open").select("doc", "place", "bytes")
    places = reduce(DataFrame.union, [f.where("not open").select("doc", "place") for f in found])
    return _beside_texts(docs, places, _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
