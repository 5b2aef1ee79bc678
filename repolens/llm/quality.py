"""Text quality scores from a factorisation machine.

A text becomes a sparse vector: hashed words, and a few numbers about its
structure (share of capitals, signs, digits, repeated words, line and word
lengths). The model weighs each entry and, through a short factor vector per
entry, every pair of entries, so it can tell a word that is harmless alone
from one that is suspicious in a text full of signs. The model is fitted on a
bounded sample of labelled texts. Scoring uses the identity

    sum over pairs <v_i, v_j> x_i x_j  =  (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2

so a text costs time in proportion to its words, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.batches import byte_codes, mix, text_bytes, words

WORD_BUCKETS = 2048
#: Shares of upper-case letters, digits, signs and line ends; repeated words; word length; text length.
STRUCTURE = 7
#: Labelled texts the model learns from at most.
TRAINING_ROWS = 8_000

_CODES = byte_codes(lower=True)
_KINDS = np.zeros((4, 256), bool)
_KINDS[0, 65:91] = _KINDS[1, 48:58] = _KINDS[3, 10] = True
_KINDS[2, 33:127] = ~np.array([chr(c).isalnum() for c in range(33, 127)])


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse feature vectors of texts: row, entry and value of everything not zero."""
    data, offsets = text_bytes(column)
    n, sizes = len(column), np.maximum(np.diff(offsets), 1)
    found = words(data, offsets, _CODES)
    total = np.maximum(np.bincount(found.row, minlength=n), 1)
    key = found.row * WORD_BUCKETS + (found.hash % np.uint64(WORD_BUCKETS)).astype(np.int64)
    keys, counts = np.unique(key, return_counts=True)
    row, entry = np.divmod(keys, WORD_BUCKETS)
    weight = np.log1p(counts)
    weight /= np.sqrt(np.bincount(row, weight**2, n))[row]
    shares = [_sums(kind[data], offsets) / sizes for kind in _KINDS]
    _, first = np.unique(mix(found.hash + found.row.astype(np.uint64)), return_index=True)
    different = found.row[first]
    repeated = 1 - np.bincount(different, minlength=n) / total
    length = np.minimum(np.bincount(found.row, found.end - found.start, n) / total / 20, 1)
    numbers = np.stack((*shares, repeated, length, np.log10(sizes) / 6), axis=1)
    rows, columns = np.nonzero(numbers)
    return (
        np.concatenate((row, rows)),
        np.concatenate((entry, columns + WORD_BUCKETS)),
        np.concatenate((weight, numbers[rows, columns])),
    )


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    places = np.flatnonzero(flags)
    return np.diff(np.searchsorted(places, offsets))


@dataclass
class FactorisationMachine:
    """Weights of a fitted model: one number and one factor vector per entry."""

    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is good, from 0 to 1."""
        row, entry, value = features(column)
        n = len(column)
        raw = self.intercept + np.bincount(row, self.linear[entry] * value, n)
        for factor in self.factors.T:
            part = factor[entry] * value
            raw += (np.bincount(row, part, n) ** 2 - np.bincount(row, part**2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def fit(
    docs: DataFrame, labels: DataFrame, usable: Column, factor_size: int = 4, seed: int = 7, max_rows: int = TRAINING_ROWS
) -> FactorisationMachine:
    """Fit the model on texts of ``docs`` that ``labels`` marks 1 (good) or 0.

    ``labels`` has ``doc_id`` and ``quality``; ``usable`` says which of its rows
    may be learned from. At most ``max_rows`` of them are taken, chosen by a
    seeded hash, and only their feature vectors reach the driver. Without any
    label every text scores near one half.
    """
    known = labels.where(usable & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, entry, value = features(batch.column(1))
            order = np.argsort(row, kind="stable")
            ends = pa.array(np.searchsorted(row[order], np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[order].astype(t))) for x, t in ((entry, np.int32), (value, np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.int32()), *lists], ["doc_id", "label", "entries", "values"])

    schema = "doc_id long, label int, entries array<int>, values array<float>"
    sample = rows.mapInArrow(run, schema).toPandas().sort_values("doc_id", kind="stable")
    return _descend(sample["label"].to_numpy(float), list(sample["entries"]), list(sample["values"]), factor_size, seed)


def _descend(
    label: np.ndarray, entries: list[np.ndarray], values: list[np.ndarray], factor_size: int, seed: int, epochs: int = 30, rate: float = 0.02
) -> FactorisationMachine:
    """Minimise the logistic loss with Adam over small portions of the sample."""
    random = np.random.default_rng(seed)
    width = WORD_BUCKETS + STRUCTURE
    weights = np.zeros((width + 1, 1 + factor_size))
    weights[:width, 1:] = random.normal(0, 0.05, (width, factor_size))
    mean, spread, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(label)), -(-len(label) // 256)) if len(label) else []:
            entry = np.concatenate([entries[i] for i in rows])
            value = np.concatenate([values[i] for i in rows]).astype(float)
            row = np.repeat(np.arange(len(rows)), [len(entries[i]) for i in rows])
            part = weights[entry] * value[:, None]
            sums = np.stack([np.bincount(row, p, len(rows)) for p in part.T], axis=1)
            pairs = ((sums[:, 1:] ** 2).sum(1) - np.bincount(row, (part[:, 1:] ** 2).sum(1), len(rows))) / 2
            error = 1 / (1 + np.exp(-np.clip(weights[width, 0] + sums[:, 0] + pairs, -500, 500))) - label[rows]
            slope = (error / len(rows))[row] * value
            gradient = 1e-5 * weights
            gradient[:width, 0] += np.bincount(entry, slope, width)
            for k in range(1, 1 + factor_size):
                gradient[:width, k] += np.bincount(entry, slope * (sums[row, k] - part[:, k]), width)
            gradient[width, 0] = error.mean()
            step += 1
            mean += 0.1 * (gradient - mean)
            spread += 0.001 * (gradient**2 - spread)
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(weights[width, 0], weights[:width, 0].copy(), weights[:width, 1:].copy())


def score(docs: DataFrame, model: FactorisationMachine, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``score``; the columns named in ``keep`` (all) come in ``row``.

    NULL and empty texts are scored too, by the intercept and the structure
    numbers of an empty text.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1) if keep else batch.column(0).field(place)
            parts = [shared.value.score(texts.slice(at, 500)) for at in range(0, len(batch), 500)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *parts]))], ["row", "score"])

    # With all columns kept, the text is in the row already and need not travel twice.
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("row"), *([F.col(text).alias("text")] if keep else []))
    return rows.mapInArrow(run, rows.select("row").schema.add("score", "double"))
