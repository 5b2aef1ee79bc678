"""Licence notices in texts, by Dice similarity over word bigrams.

Texts and templates are reduced to lower-case words without punctuation. A
passage is compared with a template by the Dice coefficient of their word
bigrams. Since a passage can only reach the threshold if enough of the
template's bigrams stand within the template's length, counting hits over the
whole batch rules out nearly every template before any passage is compared.
Where passages overlap, the licence that explains most of the words is taken.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repolens.llm.batches import plain_words, text_bytes, window_hashes
from repolens.llm.license_texts import TEMPLATES

THRESHOLD = 0.8


class Template:
    """A licence text as a multiset of bigram hashes."""

    def __init__(self, text: str) -> None:
        words = plain_words(*text_bytes(pa.array([text])))
        self.counts = Counter(window_hashes(words.hash, 2).tolist())
        self.size = sum(self.counts.values())
        self.known = np.sort(np.fromiter(self.counts, np.uint64, len(self.counts)))

    def passages(self, row: np.ndarray, bigrams: np.ndarray, places: np.ndarray, threshold: float) -> Iterator[tuple[int, float, int, int]]:
        """The most similar passage from each place where one starts: row, Dice, first and last bigram."""
        at = np.minimum(np.searchsorted(self.known, bigrams[places]), len(self.known) - 1)
        hits = places[self.known[at] == bigrams[places]]
        # With m bigrams in the passage, Dice >= t needs (m + size) * t / 2 shared ones, and m is at least their number.
        least = threshold * self.size / (2 - threshold)
        longest = int(self.size * (2 - threshold) / threshold)
        last = np.minimum(np.searchsorted(hits, hits + longest), np.searchsorted(row[hits], row[hits], "right"))
        for i in np.flatnonzero(last - np.arange(len(hits)) >= least):
            left, shared, start, best = Counter(self.counts), 0, int(hits[i]), (0.0, 0, 0)
            for j in range(i, last[i]):
                gram = int(bigrams[hits[j]])
                if left[gram]:
                    left[gram] -= 1
                    shared += 1
                    dice = 2 * shared / (int(hits[j]) - start + 1 + self.size)
                    if dice >= threshold and dice > best[0]:
                        best = (dice, start, int(hits[j]))
            if best[0]:
                yield int(row[start]), *best


def _best_fits(templates: list[tuple[str, Template]], row: np.ndarray, bigrams: np.ndarray, threshold: float) -> list[tuple[int, str, float, int, int]]:
    """Row, licence, Dice, first and last bigram of passages that no better fit overlaps; the most similar for each row and licence."""
    places = np.flatnonzero(np.isin(bigrams, np.concatenate([t.known for _, t in templates])))
    # Shared bigrams, less half of those that only one side has.
    fits = [((d - 0.5) * (b - a + 1 + t.size), d, r, a, b, name) for name, t in templates for r, d, a, b in t.passages(row, bigrams, places, threshold)]
    taken: dict[int, list[tuple[int, int]]] = {}
    best: dict[tuple[int, str], tuple[float, int, int]] = {}
    for _, d, r, a, b, name in sorted(fits, key=lambda f: (-f[0], -f[1], f[3], f[5])):
        if all(b < start or a > end for start, end in taken.setdefault(r, [])):
            taken[r].append((a, b))
            best[r, name] = min(best.get((r, name), (0.0, 0, 0)), (-d, a, b))
    return [(r, name, -d, a, b) for (r, name), (d, a, b) in best.items()]


def license_notices(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licences that texts carry or mention: a row per document and licence found.

    Returns ``doc_id, license, similarity`` and the passage's ``first_word`` and
    ``n_words``, counted over words that hold a letter or digit. Of several
    passages like one template, the most similar is reported, the earliest on
    a tie. NULL and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(name, Template(t)) for name, texts in templates.items() for t in ([texts] if isinstance(texts, str) else texts)]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                words = plain_words(*text_bytes(part.column(1)))
                grams = window_hashes(words.hash, 2)
                same = words.row[1:] == words.row[:-1]
                row, grams, place = words.row[1:][same], grams[same], np.flatnonzero(same)
                found = [(r, name, d, place[a] - np.searchsorted(words.row, r), b - a + 2) for r, name, d, a, b in _best_fits(known, row, grams, threshold)]
                if found:
                    rows, names, dice, first, n = zip(*found)
                    columns = [part.column(0).take(pa.array(rows)), pa.array(names), pa.array(dice), pa.array(first, pa.int64()), pa.array(n, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "similarity", "first_word", "n_words"])

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(run, "doc_id long, license string, similarity double, first_word long, n_words long")
