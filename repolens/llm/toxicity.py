"""Toxicity scores from a classifier that many weak voters teach.

No single sign of abuse is reliable: an insult can be quoted, a marked text can
be marked by mistake, and each language has words of its own. So many voters
look at every text of a sample: word lists by theme, patterns such as an insult
aimed at the reader, lists of words and word beginnings that marked texts use
far more often than others, and the given mark itself. The learned lists judge
only texts that they were not learned from.

A generative model explains the votes by an unseen true label. Given the label,
each voter errs at its own rate, which also depends on the voter it agrees with
most beyond the label, so two lists that share words do not count as two
witnesses. Expectation-maximisation estimates all rates, and from them how
likely each text is toxic. A linear classifier over words, word beginnings and
patterns learns those probabilities and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.batches import SIGN, byte_codes, mix, portions, span_hashes, text_bytes, words

#: Marked texts that are learned from at most.
TRAINING_ROWS = 8_000
#: Buckets of hashed words, and as many of hashed word beginnings.
BUCKETS = 1 << 17
#: Letters (bytes) that make a word's beginning.
BEGINNING = 6
#: Learned word lists of each kind; every list votes for itself.
LEARNED_LISTS = 4

# Abusive words by theme, in English, German, French and Spanish.
LISTS = {
    "stupidity": "idiot idiots idiotic moron morons stupid dumb imbecile fool dunce clown clowns dumm dumme trottel depp schwachkopf idiote stupide imbécile crétin débile idiota estúpido estúpida imbécil tonto",
    "worth": "worthless pathetic loser losers useless failure nobody wertlos erbärmlich versager nutzlos minable nul raté inútil patético fracasado perdedor",
    "disgust": "disgusting trash scum garbage filth filthy vermin vile ekelhaft abschaum müll dreck widerlich dégoûtant ordure déchet racaille asqueroso basura escoria repugnante",
    "swearing": "damn crap bastard bitch asshole shit fuck fucking scheiße arschloch mistkerl merde connard salaud putain mierda cabrón puta joder",
    "threat": "kill die hurt beat punch destroy töten sterben verrecke tuer crève frapper matar muere golpear",
}
_YOU = "you your youre u du dein deine ihr tu toi ton vous votre tú tu eres usted"

_CODES = byte_codes(lower=True)


def _hashes(listed: str) -> np.ndarray:
    data, offsets = text_bytes(pa.array([listed]))
    return np.unique(words(data, offsets, _CODES, SIGN).hash)


_LISTS = [_hashes(listed) for listed in LISTS.values()]
_INSULTS = np.unique(np.concatenate(_LISTS[:4]))
_SECOND_PERSON = _hashes(_YOU)
#: Votes of word lists and patterns: the lists, aimed insult, shouting, repeated exclamation, masked letters.
PLAIN_VOTERS = len(LISTS) + 4
_ENTRIES = 2 * BUCKETS + PLAIN_VOTERS


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, entry and value of the words, word beginnings and plain votes of texts."""
    data, offsets = text_bytes(texts)
    found, n = words(data, offsets, _CODES, SIGN), len(texts)
    longer = np.flatnonzero(found.end - found.start > BEGINNING)
    begins = [np.zeros(0, np.uint64)]
    for at in range(0, len(longer), 1 << 17):
        start = found.start[longer[at : at + (1 << 17)]]
        begins.append(span_hashes(_CODES[data[start[0] : start[-1] + BEGINNING]], start - start[0], start - start[0] + BEGINNING))
    votes = [np.bincount(found.row[np.isin(found.hash, listed)], minlength=n) > 0 for listed in _LISTS]
    insult, reader = np.isin(found.hash, _INSULTS), np.isin(found.hash, _SECOND_PERSON)
    aimed = np.zeros(len(insult), bool)
    for gap in (1, 2, 3):
        aimed[gap:] |= insult[gap:] & reader[:-gap] & (found.row[gap:] == found.row[:-gap])
    capital, letter = (data >= 65) & (data <= 90), (data | 32 >= 97) & (data | 32 <= 122)
    mark, star = data == 33, data == 42
    marks, masked = np.zeros(len(data), bool), np.zeros(len(data), bool)
    marks[1:] = mark[1:] & mark[:-1]
    masked[1:-1] = star[1:-1] & letter[:-2] & letter[2:]
    held = lambda flags: np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
    votes += [np.bincount(found.row[aimed], minlength=n) > 0, held(capital) > np.maximum(20, held(letter) // 2), held(marks) > 0, held(masked) > 0]
    voter, row = np.nonzero(np.array(votes))
    entry = np.concatenate((
        (mix(found.hash) % np.uint64(BUCKETS)).astype(np.int64), (np.concatenate(begins) % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS, voter + 2 * BUCKETS,
    ))
    keys, counts = np.unique(np.concatenate((found.row, found.row[longer], row)) * _ENTRIES + entry, return_counts=True)
    row, entry = np.divmod(keys, _ENTRIES)
    # Long texts hold any beginning by chance, so there its share of the words tells more than its count.
    share = 200 * counts / np.maximum(np.bincount(found.row, minlength=n), 20)[row]
    value = np.log1p(np.where((entry >= BUCKETS) & (entry < 2 * BUCKETS), share, counts))
    some = value > 0.5
    return row[some], entry[some], value[some]


@dataclass
class Classifier:
    """A linear model over a few thousand entries; all others weigh nothing."""

    intercept: float
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic, from 0 to 1."""
        row, entry, value = features(texts)
        raw = self.intercept + np.bincount(row, self.weights[entry] * value, len(texts))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def excess(row: np.ndarray, entry: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry, by how many standard errors it is more frequent in toxic texts, and the logarithm of that ratio.

    ``toxic`` holds each text's probability, so a text can count for both sides.
    """
    with_toxic, with_any = (np.bincount(entry, w, _ENTRIES) for w in (toxic[row], np.ones(len(row))))
    all_toxic, n = toxic.sum(), len(toxic)
    share = (all_toxic + 1) / (n + 2)
    error = np.sqrt(with_any * share * (1 - share)) + 0.5
    ratio = np.log((with_toxic + 0.5) / (all_toxic + 1)) - np.log((with_any - with_toxic + 0.5) / (n - all_toxic + 1))
    return (with_toxic - with_any * share) / error, ratio


def learned_votes(row: np.ndarray, entry: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Votes of word lists learned from the marks; each half of the texts is judged by lists of the other half."""
    votes = np.zeros((len(marked), 2 * LEARNED_LISTS), bool)
    for half in (0, 1):
        taught = row % 2 == half
        texts = np.arange(half, len(marked), 2)
        errors, ratio = excess(row[taught] // 2, entry[taught], marked[texts])
        cue = (errors > 4) & (ratio > 2)
        cue[2 * BUCKETS :] = False
        hit = ~taught & cue[entry]
        votes[row[hit], entry[hit] // BUCKETS * LEARNED_LISTS + entry[hit] % LEARNED_LISTS] = True
    return votes


def posterior(votes: np.ndarray, marked: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How likely each text is toxic by all voters and its mark.

    Also returns the voter that each one depends on (-1: none), and the rate at
    which each votes for "toxic" by true label and by the vote of that other.
    """
    n, m = votes.shape
    toxic = 0.05 + 0.9 * marked
    votes = votes.astype(float)
    for _ in range(rounds):
        leader = _leaders(votes, toxic)
        led = np.where(leader < 0, 0, votes[:, leader])
        sides = np.stack((1 - toxic, toxic))
        share = (sides.sum(1) + 1) / (n + 2)
        rates = np.empty((m, 2, 2))
        logs = np.tile(np.log(share)[:, None], n)
        for label in (0, 1):
            for value in (0, 1):
                weight = sides[label][:, None] * (led == value)
                rates[:, label, value] = ((weight * votes).sum(0) + 0.5) / (weight.sum(0) + 1)
            rate = np.where(led == 1, rates[:, label, 1], rates[:, label, 0])
            logs[label] += np.where(votes == 1, np.log(rate), np.log(1 - rate)).sum(1)
            right = ((sides[label] * marked).sum() + 1) / (sides[label].sum() + 2)
            logs[label] += np.where(marked == 1, np.log(right), np.log(1 - right))
        after = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(after - toxic).max(initial=0) < 1e-6:
            break
        toxic = after
    return toxic, leader, rates


def _leaders(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each voter an earlier one that it agrees with most, beyond what the label explains; -1 for none."""
    shared = np.zeros((votes.shape[1],) * 2)
    for weight in (1 - toxic, toxic):
        total = weight.sum() + 1e-9
        mean = weight @ votes / total
        spread = np.sqrt(mean * (1 - mean)) + 1e-6
        together = (votes * weight[:, None]).T @ votes / total - np.outer(mean, mean)
        shared += total * (together / np.outer(spread, spread)) ** 2
    shared[np.triu_indices(len(shared))] = 0
    # About the 1 % point of a chi-squared test with two degrees of freedom.
    return np.where(shared.max(1, initial=0) > 9.2, shared.argmax(1) if len(shared) else 0, -1)


def _linear(row: np.ndarray, entry: np.ndarray, value: np.ndarray, toxic: np.ndarray, most: int = 1_000, decay: float = 0.3) -> Classifier:
    """Fit the probabilities by Newton's method on the entries that differ most between toxic and other texts."""
    errors, _ = excess(row, entry, toxic)
    chosen = np.argsort(-np.abs(errors), kind="stable")[:most]
    chosen = chosen[np.abs(errors[chosen]) > 4]
    place = np.full(_ENTRIES, -1)
    place[chosen] = np.arange(len(chosen))
    used = place[entry] >= 0
    values = np.zeros((len(toxic), len(chosen) + 1), np.float32)
    values[row[used], place[entry[used]]] = value[used]
    values[:, -1] = 1
    penalty = np.full(len(chosen) + 1, decay)
    penalty[-1] = 1e-3
    weights = np.zeros(len(chosen) + 1)
    for _ in range(12):
        slope, bend = -penalty * weights, np.diag(penalty)
        for at in range(0, len(toxic), 1_000):
            some = values[at : at + 1_000].astype(float)
            chance = 1 / (1 + np.exp(-np.clip(some @ weights, -30, 30)))
            slope += (toxic[at : at + 1_000] - chance) @ some
            bend += (some * (chance * (1 - chance) + 1e-6)[:, None]).T @ some
        weights += np.linalg.solve(bend, slope)
    full = np.zeros(_ENTRIES)
    full[chosen] = weights[:-1]
    return Classifier(float(weights[-1]), full)


def fit(docs: DataFrame, labels: DataFrame, usable: Column, seed: int = 11, max_rows: int = TRAINING_ROWS) -> Classifier:
    """Teach a classifier from texts of ``docs`` that ``labels`` marks 1 (toxic) or 0.

    ``labels`` has ``doc_id`` and ``toxic``; ``usable`` says which of its rows
    may be learned from. At most ``max_rows`` of them are taken, chosen by a
    seeded hash, and only values of their hashed words reach the driver. An id
    that is marked twice counts as toxic if any of its marks does. Without any
    marks every text scores one half.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 1):
                row, entry, value = features(part.column(1))
                ends = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (entry.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2).cast(pa.int32()), *lists], ["doc_id", "toxic", "entries", "values"])

    sample = rows.mapInArrow(run, "doc_id long, toxic int, entries array<int>, values array<float>").toPandas()
    sample = sample.sort_values("doc_id", kind="stable")
    marked = sample["toxic"].to_numpy(float)
    row = np.repeat(np.arange(len(sample), dtype=np.int32), [len(e) for e in sample["entries"]])
    entry = np.concatenate([np.zeros(0, np.int32), *sample.pop("entries")])
    value = np.concatenate([np.zeros(0, np.float32), *sample.pop("values")])
    plain = np.zeros((len(sample), PLAIN_VOTERS), bool)
    plain[row[entry >= 2 * BUCKETS], entry[entry >= 2 * BUCKETS] - 2 * BUCKETS] = True
    toxic, _, _ = posterior(np.hstack((plain, learned_votes(row, entry, marked))), marked)
    return _linear(row, entry, value, toxic)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``; NULL and empty texts score by the intercept alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.score(part.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
