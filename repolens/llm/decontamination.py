"""Benchmark items that documents contain, also with other numbers or names.

Texts become templates: numbers, names and units turn into typed
placeholders, other words into their lower-case letters. Every window of
``WINDOW`` template words of a document is looked up among the benchmark's
windows by a hash join. Windows at the same distance from an item's start
belong to one occurrence of the item. If some of the item's windows are missing
there, every placeholder value of the item must always meet the same value in
the document, which tells a part of a question with new numbers from windows
that merely look alike.

A capitalised word that opens a sentence may be a name or not, so texts are
compared in two forms: one takes such words as they are, the other as names.
Items shorter than a window are one window of their full length, and are also
compared word for word, since few of their words may be left in a template.

A bitmap of fixed size, made of the benchmark's window hashes, is sent to all
tasks first, so that few document windows leave Python. It only saves work:
the join decides, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.batches import mix, plain_words, text_bytes, window_hashes

WINDOW = 8
#: Windows of one occurrence that must match in one form; items with fewer windows need all but one.
LEAST_WINDOWS = 5
FILTER_BITS = 1 << 26
_BUCKET = 1 << 15

#: Units of measure, as they follow numbers in questions.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg lb lbs oz pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years c f k degrees percent dollars euros cents usd eur mph kmh hz khz mhz ghz "
    "w kw kwh v kv a ma j kj n pa kpa mol"
).split()

_UPPER, _DIGIT, _STOP = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = _DIGIT[48:58] = _STOP[[10, 33, 46, 58, 63]] = True
_UNIT_HASHES = plain_words(*text_bytes(pa.array([" ".join(UNITS)]))).hash
_NUMBER, _UNIT, _NAME = mix(np.arange(1, 4, dtype=np.uint64))


#: How windows are compared: names inside sentences are placeholders, or all capitalised words, or nothing is.
INNER_NAMES, ALL_NAMES, VERBATIM = range(3)


def template_windows(column: pa.Array, widths: list[int] | None = None, wanted: np.ndarray | None = None) -> tuple[np.ndarray | list[list[int]], ...]:
    """Row, word position, form, width, hash and placeholder values of each template window.

    Windows have the given widths. Without ``widths`` they have ``WINDOW``
    words, and a shorter text is one window. With ``wanted``, a bitmap by hash,
    only windows whose bit is set are returned. Windows with more placeholders
    than words say nothing and are left out.
    """
    data, offsets = text_bytes(column)
    found = plain_words(data, offsets)
    first, last, row, value = found.start, found.end, found.row, found.hash
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    number = digits[last] > digits[first]
    same = np.concatenate(([False], row[1:] == row[:-1]))[: len(row)]
    after_number = same & np.concatenate(([False], number[:-1]))[: len(row)]
    stopped = np.concatenate(([True], _STOP[data[last[:-1]]]))[: len(row)]
    unit = after_number & np.isin(value, _UNIT_HASHES)
    capital = _UPPER[data[first]] & ~number & ~unit
    names = {INNER_NAMES: capital & same & ~stopped, ALL_NAMES: capital}
    values, length, windows, chosen = value.view(np.int64), np.bincount(row, minlength=len(column)), [], []
    for form in (INNER_NAMES, ALL_NAMES, VERBATIM):
        slot, template = np.zeros(len(row), bool), value
        if form != VERBATIM:
            slot = number | unit | names[form]
            template = np.select([number, unit, names[form]], [_NUMBER, _UNIT, _NAME], value)
        slots = np.concatenate(([0], np.cumsum(slot)))
        for width in widths or range(1, WINDOW + 1):
            if form == VERBATIM and width == WINDOW:
                continue
            hashes = window_hashes(template, width) + np.uint64(form)
            at = np.arange(len(hashes))
            good = (row[at] == row[at + width - 1]) & (2 * (slots[at + width] - slots[at]) <= width)
            if widths is None and width < WINDOW:
                good &= length[row[at]] == width
            if wanted is not None:
                bit = hashes % np.uint64(FILTER_BITS)
                good &= (wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            at = at[good]
            chosen += [values[i : i + width][slot[i : i + width]].tolist() for i in at]
            windows.append((row[at], at - np.searchsorted(row, row[at]), np.full(len(at), form), np.full(len(at), width), hashes[at].view(np.int64)))
    return *map(np.concatenate, zip(*windows)), chosen


def _windows(texts: DataFrame, widths: list[int] | None = None, wanted=None) -> DataFrame:
    """``(id, at, form, width, hash, slots)`` of the template windows of ``(id, text)`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                row, *numbers, slots = template_windows(part.column(1), widths, wanted and np.frombuffer(wanted.value, np.uint8))
                columns = [part.column(0).take(pa.array(row)), *map(pa.array, numbers), pa.array(slots, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "at", "form", "width", "hash", "slots"])

    return texts.mapInArrow(run, "id long, at long, form long, width long, hash long, slots array<long>")


def _bitmap(windows: DataFrame) -> bytes:
    """``FILTER_BITS`` bits, those of all window hashes set; always the same size."""
    bit = windows.select(F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("bit"))
    rows = bit.groupBy(F.floor(F.col("bit") / _BUCKET).alias("bucket")).agg(F.expr(f"bitmap_construct_agg(bit % {_BUCKET})").alias("bits"))
    filled = np.zeros((FILTER_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, bits in rows.collect():
        filled[bucket] = np.frombuffer(bits, np.uint8)
    return filled.tobytes()


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents, a row for each pair.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id, item_id``, the number of the item's windows
    matched by its best occurrence, the number it has, and where in the
    document (in words) that occurrence starts. Rows with a NULL id or text
    match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = _windows(items.where("id is not null").distinct())
    wanted = docs.sparkSession.sparkContext.broadcast(_bitmap(items))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    widths = [WINDOW, *sorted(r.width for r in items.where(F.col("width") < WINDOW).select("width").distinct().collect())]
    found = _windows(texts.where("id is not null"), widths, wanted)
    sizes = items.groupBy(F.col("id").alias("item_id"), "form").agg(F.countDistinct("at").alias("item_windows"))
    left = found.select(F.col("id").alias("doc_id"), F.col("at").alias("doc_at"), "form", "hash", F.col("slots").alias("doc_slots"))
    right = items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "form", "hash", F.col("slots").alias("item_slots"))
    pairs = left.join(right, ["hash", "form"]).withColumn("shift", F.col("doc_at") - F.col("item_at"))
    pairs = pairs.where(F.size("doc_slots") == F.size("item_slots"))
    occurrence = pairs.groupBy("doc_id", "item_id", "form", "shift").agg(
        F.countDistinct("item_at").alias("matched"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "doc_slots")))).alias("slots"),
    )
    values = F.transform("slots", lambda s: s["item_slots"])
    consistent = F.size(F.array_distinct(values)) == F.size("slots")
    enough = F.col("matched") >= F.least(F.lit(LEAST_WINDOWS), F.greatest(F.col("item_windows") - 1, F.lit(1)))
    best = F.max(F.struct("matched", (-F.col("shift")).alias("back"), "item_windows")).alias("best")
    # A text with all windows of an item is that question, even if numbers that were equal in it no longer are.
    whole = F.col("matched") == F.col("item_windows")
    found = occurrence.join(sizes, ["item_id", "form"]).where(enough & (consistent | whole))
    found = found.groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", F.col("best.matched").alias("matched_windows"), "best.item_windows", (-F.col("best.back")).alias("starts_at_word"))
