"""Draw the documents that resemble a target collection, by importance resampling.

Texts are described by hashed features: every run of up to ``longest_run``
words falls into one of ``BUCKETS`` buckets. A bucket's gain is the logarithm
of how much more frequent it is in the target than in the corpus, and a
document's weight is the mean gain of its features. Weights with Gumbel noise,
fixed by a seed and the document's id, rank the documents: taking the highest
draws without replacement, in proportion to the importance of each document.

The mean is computed on bit planes. One plane holds one binary digit of a
document's count in every bucket, a bit for each bucket; another holds one
digit of every bucket's gain, whose highest digit counts negative. The digits
two planes share are counted by an AND and a popcount, and stand for a power of
two, so a few planes add up to the exact integer sum of counts times gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.batches import SIGN, byte_codes, portions, text_bytes, words
from repolens.llm.tables import stored

BUCKETS = 10_000
_WORDS = -(-BUCKETS // 64)
# Words longer than this are hashed one by one, shorter ones side by side.
_LONG = 64

_CODES = byte_codes(lower=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of every ``data[start:end]``, each continued from the CRC ``before`` it, if given."""
    crc = np.zeros(len(start), np.uint32) if before is None else before.astype(np.uint32)
    size = end - start
    for i in np.flatnonzero(size > _LONG):
        crc[i] = zlib.crc32(data[start[i] : end[i]].tobytes(), int(crc[i]))
    left = np.flatnonzero((size > 0) & (size <= _LONG))
    left = left[np.argsort(-size[left], kind="stable")]
    state, place, size = ~crc[left], start[left], size[left]
    for step in range(size[0] if len(left) else 0):
        n = np.searchsorted(-size, -step, "left")
        state[:n] = _CRC[(state[:n] ^ data[place[:n] + step]) & 0xFF] ^ (state[:n] >> np.uint32(8))
    crc[left] = ~state
    return crc


def features(texts: pa.Array, longest_run: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``longest_run`` words, repeats included, and each row's number of words."""
    data, offsets = text_bytes(texts)
    found, data = words(data, offsets, _CODES, SIGN), _LOWER[data]
    crc, rows, buckets = None, [], []
    for run in range(longest_run):
        n = max(len(found.row) - run, 0)
        same = np.flatnonzero(found.row[:n] == found.row[run:])
        if run:
            space = np.full(1, 32, np.uint8)
            crc = crc32(space, np.zeros(len(same), int), np.ones(len(same), int), crc[same])
        here = crc32(data, found.start[same + run], found.end[same + run], crc)
        rows.append(found.row[same])
        buckets.append((here % np.uint32(BUCKETS)).astype(np.int64))
        crc = np.zeros(len(found.row), np.uint32)
        crc[same] = here
    return np.concatenate(rows), np.concatenate(buckets), np.bincount(found.row, minlength=len(texts))


def bucket_totals(texts: DataFrame, longest_run: int = 1, text: str = "text") -> np.ndarray:
    """How many features all texts have in each bucket; at most ``BUCKETS`` numbers reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in portions(batch, 0):
                total += np.bincount(features(part.column(0), longest_run)[1], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = texts.select(F.col(text).cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more frequent in the target, rounded down."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * in_corpus / ((s + 1.0) * in_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def gain_planes(gains: np.ndarray) -> np.ndarray:
    """The two's complement digits of all gains, a plane for each, the lowest first."""
    digits = int(np.abs(gains).max()).bit_length() + 1
    flags = np.zeros((digits, _WORDS * 64), np.uint8)
    flags[:, :BUCKETS] = gains >> np.arange(digits)[:, None] & 1
    return np.packbits(flags, axis=1, bitorder="little").view(np.uint64)


def summed_gains(row: np.ndarray, bucket: np.ndarray, n_rows: int, planes: np.ndarray) -> np.ndarray:
    """Each row's sum of the gains of its features."""
    keys, counts = np.unique(row * BUCKETS + bucket, return_counts=True)
    row, bucket = np.divmod(keys, BUCKETS)
    total, top = np.zeros(n_rows, np.int64), len(planes) - 1
    for digit in range(int(counts.max()).bit_length() if len(counts) else 0):
        on = counts >> digit & 1 == 1
        rows, place = np.unique(row[on], return_inverse=True)
        flags = np.zeros((len(rows), _WORDS * 64), bool)
        flags[place, bucket[on]] = True
        held = np.packbits(flags, axis=1, bitorder="little").view(np.uint64)
        for power, plane in enumerate(planes):
            shared = np.bitwise_count(held & plane).sum(axis=1, dtype=np.int64) << (digit + power)
            total[rows] += -shared if power == top else shared
    return total


def weights(docs: DataFrame, gains: np.ndarray, longest_run: int = 1) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every document; without features the weight is 0."""
    planes = gain_planes(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 1):
                row, bucket, n_words = features(part.column(1), longest_run)
                n = np.bincount(row, minlength=len(part))
                mean = summed_gains(row, bucket, len(part), planes) // np.maximum(n, 1)
                columns = [part.column(0), *map(pa.array, (n_words, n, mean))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1, seed: int = 2024
) -> DataFrame:
    """Rank the ``percent`` of documents drawn for their resemblance to the texts of ``target``.

    Returns every row of ``docs`` as ``doc_id, n_words, n_features, weight,
    score, rank``; ``rank`` is NULL where a document was not drawn. Only
    documents of ``least_words`` words can be. NULL texts have no words, and
    repeated rows are weighed and drawn one by one. Equal scores go to the
    smaller id; a NULL id comes last among them and draws as the text ''.

    Scores are thousandths, so their number is bounded and small. Counting the
    documents of each gives the rank at which it starts, which spares a sort of
    all documents; the noise spreads even equal weights over many scores.
    """
    gains = bucket_gains(bucket_totals(docs, longest_run), bucket_totals(target, longest_run))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.ln(-F.ln(draw)))
    rows = stored(weights(docs, gains, longest_run).withColumn("score", score.cast("long")), "weighed")
    able = F.col("n_words") >= least_words
    sizes = rows.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"))
    quota = rows.where(able).count() * percent // 100
    within = F.row_number().over(Window.partitionBy("score", "able").orderBy(F.asc_nulls_last("doc_id")))
    rank = F.col("higher") + within
    ranked = rows.withColumn("able", able).join(sizes, "score", "left")
    return ranked.select(*rows.columns, F.when(F.col("able") & (rank <= quota), rank).alias("rank"))
