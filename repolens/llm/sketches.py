"""Document fingerprints that keep a fixed fraction of a text's shingle hashes.

A sketch holds every hash of a text's word shingles below a fixed fraction of
the hash range. Sketches of parts merge by union, and the share of one
sketch found in another estimates containment even between a note and a book.
A short text would keep too little, so its smallest ``LEAST`` hashes stay in
any case; two sketches are compared up to the limit to which both are complete.

Everything here is SQL expressions over arrays.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 16
LEAST = 24
#: Documents that are sorted together to find each one's successor.
BUCKET_ROWS = 4000
MOST_BUCKETS = 100_000

_LARGEST = (1 << 63) - 1
_LIMIT = int(_LARGEST * FRACTION)


def sketch(text: Column | str) -> Column:
    """The sorted hashes kept of a text; none if it has no words.

    Shingles are ``SHINGLE_WORDS`` words in a row, or the whole text if it is
    shorter. Words end at ASCII white space.
    """
    column = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(column, r"[\x20\t-\r]+"), lambda w: w != "")
    shingles = lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)).bitwiseAND(_LARGEST),
    )
    hashes = _bind(words, lambda w: F.when(F.size(w) > 0, F.array_sort(F.array_distinct(shingles(w)))).otherwise(F.array()))
    return _bind(hashes, lambda h: F.filter(h, lambda x, i: (x < _LIMIT) | (i < LEAST)))


def _bind(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it several times in an expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _complete_to(kept: Column) -> Column:
    """The hash up to which a sketch holds all of its text's hashes."""
    return F.when(F.size(kept) < LEAST, _LARGEST).otherwise(F.greatest(F.lit(_LIMIT - 1), F.element_at(kept, -1)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the smaller text's shingles that the other has too, from 0 to 1."""
    both = F.struct((F.col(a) if isinstance(a, str) else a).alias("a"), (F.col(b) if isinstance(b, str) else b).alias("b"))

    def compare(pair: Column) -> Column:
        limit = F.least(_complete_to(pair["a"]), _complete_to(pair["b"]))
        within = lambda kept: F.size(F.filter(kept, lambda x: x <= limit))
        least = F.least(within(pair["a"]), within(pair["b"]))
        shared = F.size(F.filter(F.array_intersect(pair["a"], pair["b"]), lambda x: x <= limit))
        return F.when(pair["a"] == pair["b"], 1.0).when(least == 0, 0.0).otherwise(shared / least)

    return _bind(both, compare)


def merged(a: Column | str, b: Column | str) -> Column:
    """The sketch of two texts' shingles together."""
    hashes = F.array_sort(F.array_union(a, b))
    limit = F.least(*[_complete_to(F.col(x) if isinstance(x, str) else x) for x in (a, b)])
    return F.filter(hashes, lambda x: x <= limit)


def as_text(kept: Column | str) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(kept, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def with_successor(docs: DataFrame, *values: str) -> DataFrame:
    """Add ``next_<value>``: each value of the document that follows by descending ``doc_id``.

    After the last document comes the first. Equal ids follow each other by
    their values, and a NULL id is the smallest. Ids are cut into buckets of
    similar size; the head of each bucket is copied to the one before it, so
    rows are shuffled once and no task sees all of them.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63))
    docs = docs.withColumn("key", key).withColumn("place", F.col("key").cast("double"))
    n = docs.count()
    cuts = min(n // BUCKET_ROWS, MOST_BUCKETS)
    inner = sorted(set(docs.approxQuantile("place", [i / (cuts + 1) for i in range(1, cuts + 1)], 0.2 / (cuts + 1)))) if cuts else []
    splits = [float("-inf"), *(inner or [0.0]), float("inf")]
    docs = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(docs)
    heads = sorted(docs.groupBy("bucket").agg(F.max("key").alias("key")).collect(), reverse=True)
    follows = [(head.key, before.bucket) for before, head in zip(heads, heads[1:] + heads[:1])]
    copies = docs.sparkSession.createDataFrame(follows, "key long, before double")
    rows = docs.join(F.broadcast(copies), "key", "left")
    own = F.struct(F.col("bucket").alias("in"), F.lit(False).alias("copy"))
    copy = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("in"), F.lit(True).alias("copy")))
    rows = rows.select("doc_id", "key", *values, F.explode(F.array_compact(F.array(own, copy))).alias("at")).select("*", "at.*")
    following = Window.partitionBy("in").orderBy("copy", F.desc("key"), *values)
    rows = rows.select("doc_id", "copy", *values, *[F.lead(v).over(following).alias(f"next_{v}") for v in values])
    return rows.where("not copy").drop("copy")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Each text's sketch beside those of an edited copy and of the next document.

    In the edited copy, the last third of the characters gives way to as many
    from the start of the next document. Returns ``doc_id, n_chars, edited``,
    the sketches ``kept`` and ``edited_kept``, and both likenesses.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_successor(texts.withColumn("kept", sketch("text")), "text", "kept")
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left("next_text", third))
    rows = rows.select("doc_id", "n_chars", "kept", "next_kept", edited.alias("edited"))
    rows = rows.withColumn("edited_kept", sketch("edited"))
    return rows.select(
        "doc_id", "n_chars", "edited", "kept", "edited_kept",
        likeness("kept", "edited_kept").alias("near_edited"), likeness("kept", "next_kept").alias("near_next"),
    )
