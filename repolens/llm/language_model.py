"""Scores of texts under a bigram model held in log-frequency Bloom filters.

Training counts every word and word pair of the chosen texts. Counts of pairs
are kept as frequency classes (1, 2-3, 4-7, ...): a pair is put into a Bloom
filter once for each level up to its class, so its class is found again by
probing levels until one is missing.

A pair counts as often as its class guarantees, and a word as often as it was
counted. What follows a word was then never seen more often than the word
itself, so the probabilities of all next tokens add up to at most 1; pairs that
the filter takes for present are the only exception.

N-grams are dealt into segments by their hash, and every segment has a filter
of its own, as large as its n-grams need. The model therefore grows with the
corpus, and no worker ever holds all of it. Texts are cut into portions. A
portion asks each segment once for its distinct n-grams there, together with
how often they occur in training texts; the classes that come back meet the
portion's texts in a join. The exact counts of single words come back the same
way and give each text its exact unigram score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.batches import byte_codes, mix, text_bytes, words
from repolens.llm.tables import stored

#: Filter bits per stored level and probes per level; about 1 in 500 absent levels is taken for present.
BITS_PER_LEVEL, PROBES = 14, 7
#: Weight of the unigram probability, in observations of the preceding word.
SMOOTHING = 50.0
#: Text that asks for its n-grams at once, and text whose n-grams are counted in one segment.
PORTION_BYTES = SEGMENT_BYTES = 4 << 20
MOST_SEGMENTS = 1 << 20
#: Portions and questions sent to a worker at a time; each row is large, and Spark's own bound would gather dozens.
BATCH_BYTES = 4 << 20
#: How often an n-gram with so many levels was seen at least: never, once, twice, 4 times and so on.
AT_LEAST = np.concatenate(([0.0], 2.0 ** np.arange(64)))

_CODES = byte_codes(lower=True)
_END = np.uint64(1)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every token in order; each text closes with an end token."""
    data, offsets = text_bytes(column)
    found, n = words(data, offsets, _CODES), len(column)
    row, token = np.concatenate((found.row, np.arange(n))), np.concatenate((found.hash, np.full(n, _END)))
    order = np.argsort(row, kind="stable")
    return row[order], token[order]


def _before(row: np.ndarray, token: np.ndarray) -> np.ndarray:
    """The token before each one; a text's first follows an end token."""
    before = np.concatenate(([_END], token[:-1]))
    before[np.flatnonzero(np.diff(row)) + 1] = _END
    return before


def _pairs(row: np.ndarray, token: np.ndarray) -> np.ndarray:
    """A hash of every token with the one before it."""
    return mix(_before(row, token) * np.uint64(3) + mix(token))


def _by_segment(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings sorted keys together by segment, and the segment of each key in that order."""
    segment = ((keys >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    return order, segment[order]


def _levels(counts: np.ndarray) -> np.ndarray:
    """How many levels of the filter hold an n-gram seen so often: 1 for once, 2 for 2-3 times, 3 for 4-7, and so on."""
    return np.log2(counts).astype(np.int64) + 1


@dataclass
class BloomCounts:
    """Frequency classes of n-grams in a Bloom filter."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, levels: np.ndarray) -> BloomCounts:
        """A filter just large enough for the given n-grams, each put in once per level."""
        made = cls(np.zeros(max(int(levels.sum()), 8) * BITS_PER_LEVEL // 8 + 1, np.uint8))
        for level in range(int(levels.max(initial=0))):
            for place in made._places(keys[levels > level], level):
                np.bitwise_or.at(made.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        return made

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """The bit to set or probe for each key, ``PROBES`` times."""
        first = mix(keys + np.uint64(level))
        step = mix(first) | np.uint64(1)
        return ((first + np.uint64(i) * step) % np.uint64(8 * len(self.bits)) for i in range(PROBES))

    def present(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Which keys have all bits of a level set."""
        left = np.arange(len(keys))
        for place in self._places(keys, level):
            place = place[left]
            left = left[(self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        return left

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many levels hold each n-gram."""
        found, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while level < len(AT_LEAST) - 1 and len(left := left[self.present(keys[left], level)]):
            level += 1
            found[left] = level
        return found


def _portions(docs: DataFrame) -> DataFrame:
    """Texts in rows of about ``PORTION_BYTES``, so that each portion is always read as a whole."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, offsets = text_bytes(batch.column(3))
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(offsets[:-1] // PORTION_BYTES)) + 1, [len(batch)]))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), c) for c in batch.columns[1:]]
                columns = [batch.column(0).take(pa.array(cuts[:-1])), pa.array(np.diff(offsets[cuts])), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["portion", "bytes", "doc_id", "held_out", "text"])

    schema = "portion long, bytes long, doc_id array<long>, held_out array<boolean>, text array<string>"
    rows = docs.select(F.monotonically_increasing_id().alias("portion"), F.col("doc_id").cast("long"), "held_out", "text")
    return stored(rows.mapInArrow(pack, schema), "portions")


def _answers(portions: DataFrame, segments: int) -> DataFrame:
    """What each segment knows of the n-grams of each portion.

    By rising hash, ``levels`` has a byte for each distinct word pair of the
    portion in the segment, ``counts`` the exact count of each distinct word. ``tokens`` and ``kinds`` add up to the number of training tokens and
    of distinct ones.
    """
    asked = pa.schema([("segment", pa.int64()), ("n", pa.int32()), ("portion", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    names = ["portion", "n", "segment", "levels", "counts", "tokens", "kinds"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, portion in enumerate(batch.column(0).to_pylist()):
                row, token = _tokens(batch.column(2)[i].values)
                trained = ~batch.column(1)[i].values.fill_null(True).to_numpy(zero_copy_only=False)[row]
                for n, keys in ((1, token), (2, _pairs(row, token))):
                    keys, which = np.unique(keys, return_inverse=True)
                    order, segment = _by_segment(keys, segments)
                    keys, counts = keys[order], np.bincount(which, trained)[order].astype(np.int32)
                    ends = np.flatnonzero(np.diff(segment, prepend=-1, append=-1))
                    rows = [(int(segment[a]), n, portion, keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), asked.types)], schema=asked)

    def answer(segment: int, n: int, parts: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        portion, keys, counts = zip(*parts)
        keys, which = np.unique(np.frombuffer(b"".join(keys), np.uint64), return_inverse=True)
        counts = np.bincount(which, np.frombuffer(b"".join(counts), np.int32)).astype(np.int64)
        seen = counts > 0
        ends = np.cumsum([0, *(len(k) // 8 for _, k, _ in parts)])
        cut = lambda values: [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        once = lambda value: [int(value) if n == 1 else 0] + [0] * (len(parts) - 1)
        exact = levels = [b""] * len(parts)
        if n == 1:
            exact = cut(counts[which])
        else:
            levels = cut(BloomCounts.of(keys[seen], _levels(counts[seen])).levels(keys)[which])
        columns = [portion, [n] * len(parts), [segment] * len(parts), levels, exact, once(counts.sum()), once(seen.sum())]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []
        for batch in batches:
            for segment, n, *part in zip(*(c.to_pylist() for c in batch.columns)):
                if (segment, n) != group:
                    if parts:
                        yield answer(*group, parts)
                    group, parts = (segment, n), []
                parts.append(part)
        if parts:
            yield answer(*group, parts)

    questions = portions.select("portion", "held_out", "text").mapInArrow(ask, "segment long, n int, portion long, keys binary, counts binary")
    sorted_by_segment = questions.repartition("segment").sortWithinPartitions("segment", "n")
    return stored(sorted_by_segment.mapInArrow(run, "portion long, n int, segment long, levels binary, counts binary, tokens long, kinds long"), "answers", BATCH_BYTES)


def score(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score all texts by a model of those where the boolean column ``held_out`` is false.

    ``docs`` has ``doc_id``, ``text`` and that column. Returns a row for each
    row: ``doc_id, held_out, n_tokens, n_known, train_tokens``, ``base_score``
    (exact add-half unigram log10 probability) and ``score`` (the model's).
    A text without words is its end token alone; without training texts every
    token is unknown.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col(held_out).alias("held_out"))
    portions = _portions(docs)
    size = portions.agg(F.sum("bytes")).first()[0] or 0
    segments = min(max(int(size) // SEGMENT_BYTES, 1), MOST_SEGMENTS)
    answers = _answers(portions, segments)
    total, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    mass = total + 0.5 * (distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_id, held_out, texts, known = (c[i].values for c in batch.columns)
                n, (row, token) = len(texts), _tokens(texts)
                kinds, which = np.unique(token, return_inverse=True)
                pairs, pair = np.unique(_pairs(row, token), return_inverse=True)
                levels = np.frombuffer(b"".join(known.field("levels").to_pylist()), np.uint8)
                exact, together = np.zeros(len(kinds), np.int64), np.zeros(len(pairs))
                exact[_by_segment(kinds, segments)[0]] = np.frombuffer(b"".join(known.field("counts").to_pylist()), np.int64)
                together[_by_segment(pairs, segments)[0]] = AT_LEAST[levels]
                first = exact[np.searchsorted(kinds, _before(row, token))]
                chance = (np.minimum(together[pair], first) + SMOOTHING * (exact[which] + 0.5) / mass) / (first + SMOOTHING)
                columns = [doc_id, held_out, pa.array(np.bincount(row, minlength=n)), pa.array(np.bincount(row[exact[which] > 0], minlength=n)),
                           pa.array(np.full(n, total, np.int64)), pa.array(np.bincount(row, np.log10((exact[which] + 0.5) / mass), n)),
                           pa.array(np.bincount(row, np.log10(chance), n))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = answers.groupBy("portion").agg(F.sort_array(F.collect_list(F.struct("n", "segment", "levels", "counts"))).alias("known"))
    texts = portions.join(known, "portion").select("doc_id", "held_out", "text", "known")
    scores = texts.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return stored(scores, "scores", BATCH_BYTES)
