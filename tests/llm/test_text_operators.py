"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts, personal data and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from repolens.llm import bpe, decontamination, jobs, language_model, licenses, pii, preferences, quality, repeats, simhash, sketches
from repolens.llm.components import connected_components

WORDS = "red blue green over under river stone light paper seven quiet north table wind glass".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.choice(["", "s", "ed"])) for _ in range(n))


def table(spark, texts: dict[int, str | None]):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)


def removed(texts: dict[int, str]) -> dict[int, bytes]:
    """Each text without the 100-byte strings seen before, byte by byte."""
    seen, out = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_repeats_are_removed_exactly(spark):
    rng = random.Random(1)
    base = "".join(rng.choice("abcdefgh éß") for _ in range(2000))
    texts = {i: "".join(base[(a := rng.randrange(1800)) : a + rng.randint(20, 400)] + "x" for _ in range(rng.randint(0, 5))) for i in range(40)}
    texts |= {40: base * 2, 41: "a" * 99, 42: "a" * 100, 43: "ab" * 300, 44: ""}
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(table(spark, texts)).collect()}
    assert got == removed(texts)


def test_a_footer_of_all_texts_spreads_over_ranks(spark):
    rng = random.Random(11)
    footer = "".join(rng.choice("abcdefgh ") for _ in range(160))
    texts = {i: "".join(rng.choice("stuvwxyz ") for _ in range(120)) + footer for i in range(1500)}
    docs = table(spark, texts)
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()}
    assert got == removed(texts)
    rows = docs.repartition(6).selectExpr("doc_id doc", "cast(0 as long) tag", "text")
    frequent = repeats.frequent_landmarks(rows)[repeats.PREFIXES[0]]

    def fullest(landmarks):
        ranked = rows.mapInArrow(repeats._first_round(landmarks), "rank long, whole long, doc long, place long")
        return ranked.groupBy("rank").count().agg(F.max("count")).first()[0]

    # Landmarks seen fewer than eight times in the sample keep their rank.
    assert fullest(frequent[:0]) >= 1000 and fullest(frequent) <= 8 * repeats.SAMPLED


def test_language_model_base_score_and_counts(spark):
    rng = random.Random(2)
    texts = {i: prose(rng, rng.randint(0, 60)) for i in range(60)} | {60: None, 61: "unseen words only"}
    docs = table(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1)
    rows = {r.doc_id: r for r in language_model.score(docs).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert abs(rows[i].base_score - base) < 1e-6 and rows[i].n_known == sum(counts[w] > 0 for w in ws)
        assert rows[i].train_tokens == total and rows[i].score < 0


def test_language_model_scores_follow_all_counts_however_the_corpus_is_cut(spark, monkeypatch):
    rng = random.Random(13)
    texts = {i: prose(rng, rng.randint(0, 60)) for i in range(60)} | {60: None, 61: "unseen words only"}
    docs = table(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1)
    tokens = {i: [None, *(t or "").lower().split(), None] for i, t in texts.items()}
    ones = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws[1:])
    twos = Counter(p for i, ws in tokens.items() if i % 5 != 1 for p in zip(ws, ws[1:]))
    mass = sum(ones.values()) + 0.5 * (len(ones) + 1)
    at_least = lambda n: 2 ** int(np.log2(n)) if n else 0

    def chance(a, b):
        return (at_least(twos[a, b]) + 50 * (ones[b] + 0.5) / mass) / (ones[a] + 50)

    # After every known word, all next tokens and one unknown to the model share a chance of at most 1.
    assert max(sum(chance(a, b) for b in [*ones, "unknown"]) for a in ones) <= 1

    for size in (300, 1 << 22):
        monkeypatch.setattr(language_model, "SEGMENT_BYTES", size)
        monkeypatch.setattr(language_model, "PORTION_BYTES", size)
        off = {r.doc_id: r.score - sum(np.log10(chance(*p)) for p in zip(tokens[r.doc_id], tokens[r.doc_id][1:])) for r in language_model.score(docs).collect()}
        # The filter takes 1 in 500 absent levels for present, which touches a few texts.
        assert set(off) == set(texts) and np.mean(np.abs(list(off.values())) < 1e-6) > 0.8


def test_language_model_workers_get_few_large_rows_at_a_time(spark, monkeypatch):
    sizes = []
    keep = language_model.stored

    def spy(df, name, batch_bytes=None):
        sizes.append((name, batch_bytes))
        return keep(df, name, batch_bytes)

    monkeypatch.setattr(language_model, "stored", spy)
    language_model.score(table(spark, {1: "red blue", 2: "red"}).withColumn("held_out", F.lit(False)))
    assert {name for name, size in sizes if size == language_model.BATCH_BYTES} == {"answers", "scores"}

    count = lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches)
    rows = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    counts = keep(rows.mapInArrow(count, "n long"), "counts", 1 << 20).collect()
    assert sum(r.n for r in counts) == 40 and max(r.n for r in counts) <= 12


def test_a_word_pair_seen_once_scores_above_one_never_seen(spark):
    texts = {1: "red blue", 2: "green over", 3: "red blue", 4: "red over"}
    docs = table(spark, texts).withColumn("held_out", F.col("doc_id") > 2)
    rows = {r.doc_id: r for r in language_model.score(docs).collect()}
    assert rows[3].base_score == pytest.approx(rows[4].base_score) and rows[3].score > rows[4].score + 0.01


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {i: prose(rng, 150) for i in range(30)}
    for i in range(30, 60):
        words = texts[i - 30].split()
        words[rng.randrange(150)] = "changed"
        texts[i] = " ".join(words)
    texts |= {60: "", 61: None, 62: texts[0]}
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    prints = {i: simhash.simhash((t or "").encode(), 3) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] > group[a]:
                    group[b], changed = group[a], True
    assert {i: r.component_id for i, r in rows.items()} == group
    assert all(int(r.fingerprint, 16) == prints[i] for i, r in rows.items())


def test_bit_sliced_distances():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    values = np.concatenate((values, values ^ np.uint64(7), values ^ np.uint64(1 << 40 | 15)))
    near = np.unpackbits(simhash.bits_within(values, simhash._planes(values), 3).view(np.uint8), axis=1, bitorder="little")
    assert (near[:, : len(values)] == (np.bitwise_count(values[:, None] ^ values[None]) <= 3)).all()


def test_simhash_is_a_majority_vote_of_shingle_hashes():
    rng = random.Random(12)
    for n in (0, 1, 2, 3, 4, 50, 301):
        words = prose(rng, n).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        votes = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
        assert simhash.simhash(" ".join(words).upper().encode(), 3) == sum(1 << bit for bit, v in enumerate(votes) if 2 * v > len(hashes))


def test_distant_candidates_are_abandoned(monkeypatch):
    values = np.random.default_rng(5).integers(0, 1 << 63, 1000, dtype=np.uint64)
    planes = simhash._planes
    # With only 48 of the 64 planes there, reading on would fail.
    monkeypatch.setattr(simhash, "_planes", lambda v: planes(v)[:48])
    assert len(simhash.spanning_links(values, 3)[0]) == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101)], "a long, b long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_sketches_estimate_containment(spark):
    rng = random.Random(5)
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(6000))
    part, other = text[: len(text) // 10], " ".join(f"v{i}" for i in range(3000))
    row = spark.createDataFrame([(text, part, other)], "a string, b string, c string")
    row = row.select(*[sketches.sketch(c).alias(c) for c in "abc"])
    near, far, same, merged = row.select(
        sketches.likeness("a", "b"), sketches.likeness("a", "c"), sketches.likeness("a", "a"), sketches.likeness(sketches.merged("a", "c"), "c")
    ).first()
    assert near > 0.9 and far == 0 and same == 1 and merged > 0.9


def test_successors_by_descending_id(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BUCKET_ROWS", 7)
    ids = random.Random(6).sample(range(10_000), 50)
    rows = sketches.with_successor(table(spark, {i: str(i) for i in ids}), "text").collect()
    order = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next_text) for r in rows} == dict(zip(order, order[1:] + order[:1]))


def test_leaks_with_new_numbers_but_no_parts_with_inconsistent_ones(spark):
    item = "A train leaves at 40 km per hour and meets another train that also drives 40 km per hour after some time"
    texts = {1: f"Before it. {item} and more", 2: item.replace("40", "75"), 3: item.replace("40", "75", 1), 4: prose(random.Random(7), 200), 5: None}
    # A part of the item, once with one new number and once with two different ones.
    part = " ".join(item.split()[:18])
    texts |= {6: part.replace("40", "75"), 7: part.replace("40", "75", 1)}
    bench = spark.createDataFrame([(9, item), (8, "too short"), (None, item), (7, None)], "item_id long, text string")
    rows = decontamination.contaminated(table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 9), (2, 9), (3, 9), (6, 9)}


def test_leaks_with_new_names_at_sentence_starts_and_short_items(spark):
    asked = "{} has {} apples. {} has {} apples. {} has {} apples. How many apples do they have?"
    texts = {1: "Read this. " + asked.format("Eva", 4, "Jim", 6, "Lea", 7), 2: "So what is the capital of Peru then", 3: "He said Bob has 3 today", 4: "Amy has 3 today", 5: "What is it"}
    items = [(1, asked.format("Tom", 3, "Ann", 5, "Bob", 9)), (2, "What is the capital of Peru?"), (3, "Bob has 3")]
    rows = decontamination.contaminated(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 1), (2, 2), (3, 3)}


def test_licences_are_found_and_prose_is_not(spark):
    rng = random.Random(8)
    mit = licenses.TEMPLATES["MIT text"].replace("Software", "Program", 1)
    texts = {1: f"{prose(rng, 50)}\n{mit}\n{prose(rng, 50)}", 2: prose(rng, 300), 3: "Code.\nReleased under the MIT license", 4: None}
    assert {(r.doc_id, r.license) for r in licenses.license_notices(table(spark, texts)).collect()} == {(1, "MIT text"), (3, "MIT notice")}


def test_common_licences_are_told_apart(spark):
    header = licenses.TEMPLATES["GPL-3.0 header"]
    wanted = {
        "// SPDX-License-Identifier: Apache-2.0": {"Apache-2.0 SPDX"}, "Licensed under CC BY-SA 4.0.": {"CC-BY-SA-4.0 notice"},
        "Released under the BSD 3-Clause License.": {"BSD-3-Clause notice"}, "Under the Mozilla Public License, v. 2.0.": {"MPL-2.0 notice"},
        header.replace("version 3", "version 2"): {"GPL-2.0 header"}, header: {"GPL-3.0 header"},
        header.replace("version 3", "version 2") + "and also\n" + header.replace("useful", "good"): {"GPL-2.0 header", "GPL-3.0 header"},
        "Available under the GNU General Public License.": {"GPL notice"}, "Licensed under the GNU General Public License, version 2": {"GPL-2.0 notice"},
        licenses.TEMPLATES["BSD-3-Clause text"]: {"BSD-3-Clause text"}, licenses.TEMPLATES["Apache-2.0 header"]: {"Apache-2.0 header"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"CC-BY-4.0 notice"},
        "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0 notice"}, "Licensed under the Apache License, Version 2.0.": {"Apache-2.0 notice"},
    }
    found = {i: set() for i in range(len(wanted))}
    for r in licenses.license_notices(table(spark, dict(enumerate(wanted)))).collect():
        found[r.doc_id].add(r.license)
    assert list(found.values()) == list(wanted.values())


def test_tokens_equal_those_of_another_encoder_and_decode_exactly(spark):
    ranks = bpe.default_ranks()
    other = tiktoken.Encoding("same", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    signs = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "é", "12", "²", "!", "　", "\xa0", "漢", "😀", "\x1c", "\x00"]
    texts = {i: "".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for i in range(300)} | {300: "ab" * 3000, 301: None}
    for r in bpe.decode(bpe.encode(table(spark, texts), ranks), ranks).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == other.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_strict_spans_match_plain_patterns_and_others_are_learned(spark):
    rng = random.Random(10)
    made = ["ann.b@mail.example.org", "10.0.0.300", "10.0.0.30", "4111 1111 1111 1111", "+1 (234) 555-0100", "+12", "a@b", "1.2.3.4.5.6.7.8"]
    texts = {i: " ".join(rng.choice([*made, *WORDS, "é"]) for _ in range(40)) for i in range(60)}
    texts |= {60: 'token = "0123456789abcdef0123456789abcdef01234567" stop', 61: None}
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rows = {r.doc_id: r for r in pii.personal_data(table(spark, texts)).collect()}
    for i, text in texts.items():
        for kind, pattern in plain.items():
            want = [m.span() for m in re.finditer(pattern, text or "") if kind == "email" or all(int(x) < 256 for x in m[0].split("."))]
            assert [(s.start, s.end) for s in rows[i].strict if s.kind == kind] == want
    assert [s.kind for s in rows[60].spans] == ["secret"]
    assert '"<secret>" stop' in {r.doc_id: r.text for r in pii.masked(table(spark, texts)).collect()}[60]


def test_personal_data_in_many_forms_and_harmless_numbers(spark):
    rng = random.Random(15)
    private = {
        "call (415) 555-2671 now": "(415) 555-2671", "reach us at (020) 7946 0958": "(020) 7946 0958", "tel 030/1234567": "030/1234567",
        "password: hunter2": "hunter2", "SSN 123-45-6789": "123-45-6789", "sent to John Smith, 12 Baker Street": "John Smith, 12 Baker Street",
        "wohnt Hauptstraße 5": "Hauptstraße 5", "mail jo (at) host (dot) org": "jo (at) host (dot) org", "habite 3 rue Monge": "3 rue Monge",
    }
    harmless = ["ISBN 978-3-16-148410-0", "version 10/2021", "in 2020/21", "12/10/2020", "1,234,567 people", "page 12 of 300", "the password is secret", "a street in town"]
    texts = {i: f"{prose(rng, 8)} {t} {prose(rng, 8)}" for i, t in enumerate([*private, *harmless])}
    # The classifier learns what numbers after such words are from the texts themselves.
    texts |= {i: f"{prose(rng, 8)} {rng.choice(['ISBN', 'isbn', 'commit', 'build'])} 978-{i}-16-148{i}-0" for i in range(100, 140)}
    rows = {r.doc_id: [s.value for s in r.spans] for r in pii.personal_data(table(spark, texts)).collect()}
    missed = {t: rows[i] for i, t in enumerate(private) if private[t] not in rows[i]}
    assert not missed
    assert not {texts[i]: found for i, found in rows.items() if i >= len(private) and found}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(11)
    texts = {i: prose(rng, 40) if i % 3 else " ".join(w + rng.choice("&$%") * 3 for w in prose(rng, 40).split()) for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in texts], "doc_id long, quality int")
    model = quality.fit(table(spark, texts), labels, F.col("doc_id") % 5 > 0)
    rows = quality.score(table(spark, texts), model, keep=["doc_id"]).select("row.doc_id", "score").where("doc_id % 5 = 0").collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in rows]) > 0.95


def test_preferences_share_the_longest_prefix(spark):
    good = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why"), (1, 3, "assistant", "because"), (2, 0, "user", None), (3, 0, "user", "x")]
    bad = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why"), (1, 3, "assistant", "no"), (2, 0, "user", ""), (2, 1, "assistant", "y")]
    schema = "conv_id long, turn long, role string, text string"
    rows = {r.conv_id: r for r in preferences.preference_pairs(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()}
    assert set(rows) == {1, 2} and rows[1].shared_turns == 3 and rows[2].shared_turns == 1 and rows[2].chosen == []
    assert rows[1].prompt.endswith("why<|im_end|>\n")
    assert [tuple(s) for s in rows[1].chosen] == [("<|im_start|>assistant\n", False), ("because<|im_end|>\n", True)]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    """Tables with NULLs, repeated rows and ids, a long text and clashing column names; and empty ones."""
    rng = random.Random(12)
    rows = [(i % 20 or None, prose(rng, 30), "x", 1) for i in range(40)] + [(50, None, None, None)] * 2 + [(51, "", "y", 2), (52, "no" * 50_000, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, score int")
    path = tmp_path_factory.mktemp(request.param)
    some = F.lit(request.param == "odd")
    docs.where(some).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (3, None)], "doc_id long, quality int").where(some).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, rows[3][1]), (None, None)], "item_id long, text string").where(some).write.parquet(f"{path}/benchmark.parquet")
    return str(path), len(rows) if request.param == "odd" else 0


@pytest.mark.parametrize("job", [
    jobs.repeated_passages_removed, jobs.language_model_scores, jobs.near_duplicate_documents, jobs.document_fingerprints,
    jobs.token_round_trip, jobs.personal_data_spans, jobs.quality_scores,
])
def test_every_row_returns_once_whatever_it_holds(spark, folder, job):
    assert job(spark, folder[0]).count() == folder[1]


def test_pipeline_on_odd_and_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs = stage(spark, docs, folder[0])
        assert number == len(corpus_pipeline.STAGES) or docs.columns == ["doc_id", "text", "row", "score"]
    assert docs.count() <= folder[1]
    for r in corpus_pipeline.run(spark, folder[0]).select("text", F.size("ids").alias("n")).collect():
        assert (r.n > 0) == bool(r.text)


def test_pipeline_decides_by_row_where_ids_repeat_or_miss(spark, tmp_path):
    rng = random.Random(14)
    first, second, third, leaked = (prose(rng, 80) for _ in range(4))
    rows = [(1, first), (5, first), (5, second), (9, third), (9, third), (None, third), (None, prose(rng, 80)), (7, prose(rng, 80)), (7, leaked), (None, leaked + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, " ".join(leaked.split()[10:50]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    ids = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    assert ids(kept.where(F.col("text").isin(first, second, third))) == Counter({(1, first): 1, (5, second): 1, (9, third): 1})
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == Counter(rows[:8])
