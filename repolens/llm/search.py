"""Ranked search for words over a corpus, exact and with skipping.

The index has one row for each block of documents: the terms that occur there
as sorted hashes, and for each term the documents that hold it with the impact
they would get at weight one. The impact of a term in a document is that number
times the term's weight, so a term's highest impact in a block is known at once.

Bounds of single terms are loose, as no document need have the highest impact
of every common word. For the most common terms of the corpus the index
therefore intersects the lists of every two of them, block by block, and keeps
the highest joint impact of a document that has both. A search orders a query's
terms by their highest impact and joins the weakest in such pairs, which lowers
the bound of what they add together. While it stays under the score of the
query's last result so far, documents that hold only those terms are skipped,
and others are dropped as soon as the rest cannot lift them. Nothing is
estimated: the results are those of scoring every document.

All numbers are whole, so equal scores are equal everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.batches import SIGN, byte_codes, portions, text_bytes, words
from repolens.llm.tables import stored
from repolens.operators.models import rank_within_user

#: Text bytes and documents of one block at most; a longer document has a block of its own.
BLOCK_BYTES, BLOCK_ROWS = 8 << 20, 1 << 15
#: Terms whose lists are intersected with each other.
PAIRED_TERMS = 64
#: Terms of the queries that are searched at once.
QUERY_TERMS = 1 << 20
#: How fast repeats of a term stop to count, and the percentage by which long documents are held back.
SATURATION, LENGTH_SHARE = 20, 50

_CODES = byte_codes(lower=True)
_BLOCK = "ids binary, terms binary, ends binary, docs binary, counts binary, lengths binary"
_INDEXED = "ids binary, terms binary, ends binary, docs binary, parts binary, highest binary, joint binary"


def _arrays(row: dict[str, bytes], **types: type) -> list[np.ndarray]:
    return [np.frombuffer(row[name], kind) for name, kind in types.items()]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, bytes]]:
    for batch in batches:
        for at in range(len(batch)):
            yield {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def _batch(*arrays: np.ndarray, names: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term: letters and digits of any script in a run, A-Z as a-z."""
    found = words(*text_bytes(texts), _CODES, SIGN)
    return found.row, found.hash


def _postings(docs: DataFrame) -> DataFrame:
    """Blocks of documents as term lists with counts."""

    def block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        before = np.cumsum([0, *(len(ids) for ids, *_ in parts)])
        ids = np.concatenate([ids for ids, *_ in parts])
        doc = np.concatenate([row + n for (_, row, _, _), n in zip(parts, before)])
        term, count = (np.concatenate([p[i] for p in parts]) for i in (2, 3))
        order = np.lexsort((doc, term))
        doc, term, count = doc[order], term[order], count[order]
        last = np.flatnonzero(np.append(term[1:] != term[:-1], True)) if len(term) else np.zeros(0, np.int64)
        lengths = np.bincount(doc, count, len(ids)).astype(np.int64)
        return _batch(ids, term[last], (last + 1).astype(np.int32), doc.astype(np.uint16), count.astype(np.int32), lengths, names=_BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, rows = [], 0, 0
        for batch in batches:
            for part in portions(batch, 1):
                data = int(text_bytes(part.column(1))[1][-1])
                if parts and (size + data > BLOCK_BYTES or rows + len(part) > BLOCK_ROWS):
                    yield block(parts)
                    parts, size, rows = [], 0, 0
                row, term = _terms(part.column(1))
                order = np.lexsort((term, row))
                row, term = row[order], term[order]
                first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))) if len(row) else row
                counts = np.diff(np.append(first, len(row)))
                parts.append((part.column(0).to_numpy(), row[first], term[first], counts))
                size, rows = size + data, rows + len(part)
        if parts:
            yield block(parts)

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, _BLOCK)


def _common_terms(blocks: DataFrame) -> np.ndarray:
    """Terms that many documents hold, by the most common ones of every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            terms, ends = _arrays(row, terms=np.uint64, ends=np.int32)
            held = np.diff(ends, prepend=0)
            top = np.argsort(-held, kind="stable")[: 4 * PAIRED_TERMS]
            yield pa.RecordBatch.from_arrays([pa.array(terms[top].view(np.int64)), pa.array(held[top].astype(np.int64))], ["term", "n"])

    held = blocks.select("terms", "ends").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rows = held.orderBy(F.desc("n"), "term").limit(PAIRED_TERMS).collect()
    return np.sort(np.array([r.term for r in rows], np.int64).view(np.uint64))


def _documents_with(blocks: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the given sorted terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for row in _rows(batches):
            here, ends = _arrays(row, terms=np.uint64, ends=np.int32)
            place, found = _places(here, terms)
            total[found] += np.diff(ends, prepend=0)[place[found]]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    rows = blocks.select("terms", "ends").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(terms), np.int64)
    sums = rows.toPandas()
    counts[sums["at"]] = sums["n"]
    return counts


def _places(here: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term stands in the sorted terms of a block, and which of them do."""
    place = np.minimum(np.searchsorted(here, terms), max(len(here) - 1, 0))
    return place, here[place] == terms if len(here) else np.zeros(len(terms), bool)


@dataclass
class Index:
    """A stored index: its blocks, the documents with any term, and the terms that have joint impacts."""

    blocks: DataFrame
    n_docs: int
    paired: np.ndarray

    def weights(self, terms: np.ndarray) -> np.ndarray:
        """Weights of sorted terms, in thousandths: the rarer the higher."""
        holding = _documents_with(self.blocks, terms)
        return np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def build(docs: DataFrame) -> Index:
    """Index all documents of ``docs`` (``doc_id``, ``text``) that have an id.

    Texts are read once. The lengths of all documents are known only after
    that, so a second pass over the term lists turns counts into impacts.
    """
    plain = stored(_postings(docs), "postings")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            (lengths,) = _arrays(row, lengths=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])], ["n", "terms"])

    n_docs, n_terms = plain.select("lengths").mapInArrow(sizes, "n long, terms long").agg(F.sum("n"), F.sum("terms")).first()
    index = Index(plain, n_docs or 0, _common_terms(plain))
    paired, weight = index.paired, index.weights(index.paired)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, terms, ends, docs, counts, lengths = _arrays(
                row, ids=np.int64, terms=np.uint64, ends=np.int32, docs=np.uint16, counts=np.int32, lengths=np.int64
            )
            longer = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // max(n_terms or 0, 1)
            counts = counts.astype(np.int64)
            parts = 1_000_000_000 * counts // (1000 * counts + SATURATION * longer[docs]) if len(counts) else counts
            starts = np.append(0, ends[:-1])[: len(ends)]
            highest = np.maximum.reduceat(parts, starts) if len(parts) else parts
            joint = joint_impacts(paired, weight, terms, starts, ends, docs, parts, len(ids))
            yield _batch(ids, terms, ends, docs, parts.astype(np.int32), highest.astype(np.int32), joint, names=_INDEXED)

    return Index(stored(plain.mapInArrow(run, _INDEXED), "index"), index.n_docs, paired)


def joint_impacts(
    paired: np.ndarray, weight: np.ndarray, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray, parts: np.ndarray, n_docs: int
) -> np.ndarray:
    """The highest summed impact of every two paired terms in one document; 0 if no document of the block has both."""
    place, found = _places(terms, paired)
    impact = np.zeros((len(paired), n_docs), np.int64)
    for i in np.flatnonzero(found):
        span = slice(starts[place[i]], ends[place[i]])
        impact[i, docs[span]] = weight[i] * parts[span]
    joint = np.zeros((len(paired), len(paired)), np.int64)
    for i in np.flatnonzero(found):
        held = np.flatnonzero(impact[i])
        others = impact[:, held]
        joint[i] = np.where(others > 0, others + impact[i, held], 0).max(axis=1, initial=0)
    return joint


@dataclass
class Query:
    """One query's terms: places in the list of all queries' terms, weights, and places among the paired terms or -1."""

    item: int
    terms: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray


class _Block:
    """One row of the index, opened for a set of queries."""

    def __init__(self, row: dict[str, bytes], terms: np.ndarray, n_paired: int) -> None:
        here, ends, self.docs, self.parts, self.highest, joint, self.ids = _arrays(
            row, terms=np.uint64, ends=np.int32, docs=np.uint16, parts=np.int32, highest=np.int32, joint=np.int64, ids=np.int64
        )
        self.joint = joint.reshape(n_paired, n_paired)
        self.starts, self.ends = np.append(0, ends[:-1]), ends
        self.place, self.found = _places(here, terms)

    def ceilings(self, bounds: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """The most that the first 1, 2, 3... terms can add to a document together."""
        total, single, sums = 0, None, []
        for i, (bound, pair) in enumerate(zip(bounds.tolist(), pairs.tolist())):
            if pair < 0:
                total += bound
            elif single is None:
                total, single = total + bound, i
            else:
                other = int(bounds[single])
                total += max(int(self.joint[pair, pairs[single]]), bound, other) - other
                single = None
            sums.append(total)
        return np.array(sums, np.int64)

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of this block's documents that reach ``least``, perhaps of a few others too."""
        here = self.found[query.terms]
        place, weight, pairs = self.place[query.terms[here]], query.weights[here], query.pairs[here]
        bounds = weight * self.highest[place]
        order = np.argsort(bounds, kind="stable")
        place, weight, ceilings = place[order], weight[order], self.ceilings(bounds[order], pairs[order])
        weak = int(np.searchsorted(ceilings, least))
        spans = [slice(self.starts[p], self.ends[p]) for p in place]
        if weak == len(spans):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Sums stay far below 2**53, so adding them as doubles is exact.
        impacts = np.concatenate([w * self.parts[s] for s, w in zip(spans[weak:], weight[weak:])])
        score = np.bincount(np.concatenate([self.docs[s] for s in spans[weak:]]), impacts, len(self.ids)).astype(np.int64)
        docs = np.flatnonzero(score)
        score = score[docs]
        for i in range(weak - 1, -1, -1):
            kept = score + ceilings[i] >= least
            docs, score = docs[kept], score[kept]
            held = self.docs[spans[i]]
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            score = score + np.where(held[at] == docs, weight[i] * self.parts[spans[i]][at], 0)
        return score, self.ids[docs]


def search(index: Index, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each text of ``queries``: ``(item_id, rank, doc_id, score)``.

    ``queries`` has ``item_id`` and ``text``. A term counts once for an item,
    however often it or the item repeats; items without an id or a term that
    any document holds get no rows. Equal scores go to the smaller ``doc_id``.
    Queries are taken in groups of about ``QUERY_TERMS`` terms, which bounds
    what tasks are sent; the index is read once for each group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 1):
                row, term = _terms(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(term.view(np.int64))], ["item_id", "term"])

    asked = queries.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    asked = stored(asked.mapInArrow(run, "item_id long, term long").distinct(), "queries")
    groups = max(1, math.ceil(asked.count() / QUERY_TERMS))
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = [_search_group(index, asked.where(group == g), k) for g in range(groups)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return rank_within_user(best, "item_id", "doc_id", k=k).select("item_id", "rank", "doc_id", "score")


def _search_group(index: Index, asked: DataFrame, k: int) -> DataFrame:
    rows = asked.toPandas().sort_values(["item_id", "term"])
    terms, place = np.unique(rows["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    weights = index.weights(terms)
    at, common = _places(index.paired, terms)
    pairs, items = np.where(common, at, -1), rows["item_id"].to_numpy(np.int64)
    useful = weights[place] > 0
    place, items = place[useful], items[useful]
    cuts = np.flatnonzero(np.diff(items)) + 1
    queries = [Query(int(i[0]), p, weights[p], pairs[p]) for i, p in zip(np.split(items, cuts), np.split(place, cuts)) if len(i)]
    shared, n_paired = index.blocks.sparkSession.sparkContext.broadcast((terms, queries)), len(index.paired)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for row in _rows(batches):
            block = _Block(row, terms, n_paired)
            for n, query in enumerate(queries):
                scores, ids = best[n]
                more, new = block.search(query, int(scores[-1]) if len(scores) == k else 1)
                if len(more):
                    scores, ids = np.append(scores, more), np.append(ids, new)
                    first = np.lexsort((ids, -scores))[:k]
                    best[n] = scores[first], ids[first]
        for query, (scores, ids) in zip(queries, best):
            columns = [np.full(len(ids), query.item), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    return index.blocks.mapInArrow(run, "item_id long, doc_id long, score long")
