"""Personal data in texts, found by strict patterns and a weakly supervised classifier.

Strict patterns settle e-mail addresses, IP addresses, card and phone numbers.
Further candidates (long numbers, access tokens, addresses written out as
``name (at) host``, telephone numbers without a country code, passwords, street
addresses) are judged without hand-made labels: a regex labeler, a
gazetteer of trigger words and two context labelers vote on every candidate,
expectation-maximisation estimates how reliable each labeler is, and a
logistic classifier learned from the resulting probabilities decides.

All work on texts is SQL expressions. Only counts of vote and feature patterns,
whose number is fixed by the labelers, reach the driver for the two small fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.tables import stored

#: Kinds in the order in which spans of equal start are listed; the first four are strict.
KINDS = ("email", "ip", "card", "phone", "number", "secret", "address", "telephone", "password", "street")
STRICT = KINDS[:4]

#: Words for streets in addresses: "12 Baker Street", "Hauptstraße 5", "3 rue Monge", "calle Mayor 7".
STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Square"
JOINED_STREETS = "straße|strasse|weg|platz|gasse|allee"
STREETS_FIRST = "rue|avenue|boulevard|place|calle|avenida|plaza"
_SECRET_WORDS = "password|passwd|passcode|passwort|pwd"
_NAME, _PLACE = r"(?:[A-Z]\p{Ll}+\x20[A-Z]\p{Ll}+,?\x20)?", r"[A-Z]\p{Ll}+"

#: A match may only begin where an earlier one ended or outside a run of its own
#: characters. This finds the same matches and keeps long runs from being tried at each place.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z.,-])[0-9](?:[\x20.-]?[0-9]){8,}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]{0,40}[0-9])(?=[0-9_/+=-]{0,40}[A-Za-z])[A-Za-z0-9_/+=-]{20,}+",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "telephone": r"(?<![0-9A-Za-z+(/.-])(?:\([0-9]{2,5}\)|[0-9]{2,5}/)[\x20-]?[0-9](?:[\x20-]?[0-9]){4,}+(?![0-9A-Za-z/])",
    "password": rf"(?<=\b(?i:{_SECRET_WORDS})\x20?[:=]\x20?[\"']?)[^\s\"',;<>]{{4,}}+",
    "street": (
        rf"(?<!\p{{L}}){_NAME}(?:[0-9]{{1,5}}\x20(?:{_PLACE}\x20){{1,3}}(?:{STREETS})\b"
        rf"|{_PLACE}(?:{JOINED_STREETS})\x20[0-9]{{1,4}}\b|[0-9]{{1,4}},?\x20(?:{STREETS_FIRST})\x20(?:\p{{Ll}}+\x20){{0,2}}{_PLACE}"
        rf"|(?:{STREETS_FIRST})\x20(?:\p{{Ll}}+\x20){{0,2}}{_PLACE},?\x20[0-9]{{1,4}}\b)"
    ),
}

#: Words that announce personal data just before it.
TRIGGERS = "token|key|secret|password|passwd|pwd|card|visa|mastercard|account|iban|phone|tel|mobile|fax|call|ssn|passport|mail|email|contact|user"
#: Words that announce a number or code that identifies no person.
HARMLESS = "version|isbn|issn|doi|page|chapter|figure|table|commit|sha|hash|md5|build|http|https|www"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern, left to right: kind, start, end, value and text around."""
    pattern = F.lit(PATTERNS[kind])
    values, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    parts = F.transform(values, lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).alias("next")))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"),
            F.right(part["gap"], F.lit(24)).alias("before"), F.left(part["next"], F.lit(8)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    figures = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, double(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(figures, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


_CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(12, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(row, strict, loose)``: each row, its settled spans, and candidates that overlap none of them."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    hints = {"email": whole.contains("@"), "phone": whole.contains("+"), "address": whole.rlike(r"[(\[]at[)\]]")}
    digit = whole.rlike("[0-9]")
    hints["telephone"] = whole.rlike("[0-9][)/][\\x20-]?[0-9]")
    hints["password"] = whole.rlike(f"(?i:{_SECRET_WORDS})\\x20?[:=]")
    hints["street"] = digit & whole.rlike(rf"\b(?:{STREETS}|{STREETS_FIRST})\b|(?:{JOINED_STREETS})\x20[0-9]")
    found = {k: F.when(hints.get(k, digit), _matches(whole, k)).otherwise(F.array()) for k in KINDS}
    rows = docs.select(F.struct(*docs.columns).alias("row"), *[found[k].alias(k) for k in KINDS])
    valid = lambda check: lambda span: check(span["value"])
    strict = F.concat(*[F.filter(k, valid(_CHECKS[k])) for k in STRICT])
    rows = rows.select("row", strict.alias("strict"), F.concat(*KINDS[4:]).alias("loose"))
    apart = lambda s: ~F.exists("strict", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
    return rows.select("row", "strict", F.filter("loose", apart).alias("loose"))


def votes(span: Column) -> list[Column]:
    """The labelers' opinions of a span: 1 personal, 0 not, -1 none."""
    value, before, after = span["value"], span["before"], span["after"]
    size = F.length(_digits(value))
    shaped = value.rlike(r"@|^\+|[(\[]at[)\]]|^[0-9a-f]{32,}$|^[0-9]{12,19}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$")
    plain = before.rlike(r"(?:^|[\s\"'(:=])$") & after.rlike(r"^(?:$|[\s\"').,;:!?])")
    written = span["kind"].isin("password", "street") | ((span["kind"] == "telephone") & size.between(8, 13))
    return [
        F.when(shaped | written, 1).when(size < 9, 0).otherwise(-1),
        F.when(before.rlike(rf"(?i)\b(?:{TRIGGERS})\b[^A-Za-z]*$"), 1).otherwise(-1),
        F.when(before.rlike(rf"(?i)\b(?:{HARMLESS})\b[^A-Za-z]*$"), 0).when(plain, 1).otherwise(-1),
        F.when(value.rlike(r"^[0-9.,\x20-]*$") & value.rlike(r"(?:^|[^0-9])[0-9]{1,3}(?:[.,\x20][0-9]{3})+$"), 0).otherwise(-1),
    ]


def traits(span: Column) -> list[Column]:
    """The classifier's yes-or-no inputs, which only describe the span and its surroundings."""
    value, size = span["value"], F.length(span["value"])
    return [
        *[span["kind"] == k for k in KINDS[4:]],
        size >= 16,
        size >= 32,
        value.rlike("^[0-9]+$"),
        span["before"].rlike(r"[=:]\s*[\"']?$"),
        span["before"].rlike(r"[A-Za-z0-9/_]$") | span["after"].rlike(r"^[A-Za-z0-9/_]"),
        span["before"].rlike(rf"(?i)\b(?:{HARMLESS})\b[^A-Za-z]*$"),
        span["before"].rlike(rf"(?i)\b(?:{TRIGGERS})\b[^A-Za-z]*$"),
        value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    ]


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal, for each pattern of votes.

    Expectation-maximisation over labelers taken as independent: from the
    current probabilities, how often each labeler gives each vote in either
    class, and back. It starts from the share of positive votes.
    """
    def share(p: tuple[int, ...]) -> float:
        said = [v for v in p if v >= 0]
        return (sum(said) + 0.5) / (len(said) + 1)

    belief = {p: share(p) for p in patterns}
    for _ in range(rounds):
        total = [sum(n * (b if c else 1 - b) for (p, n), b in zip(patterns.items(), belief.values())) for c in (0, 1)]
        rate = {}
        for p, n in patterns.items():
            for i, v in enumerate(p):
                for c in (0, 1):
                    rate[i, v, c] = rate.get((i, v, c), 0.0) + n * (belief[p] if c else 1 - belief[p])
        for p in patterns:
            odds = [math.log(total[c] + 1) + sum(math.log((rate[i, v, c] + 1) / (total[c] + 3)) for i, v in enumerate(p)) for c in (0, 1)]
            belief[p] = 1 / (1 + math.exp(min(odds[0] - odds[1], 500)))
    return belief


def logistic_weights(rows: list[tuple[tuple[bool, ...], float, float]], rounds: int = 300) -> list[float]:
    """Intercept and weights of a classifier fitted to (traits, probability, count) rows."""
    width = len(rows[0][0]) + 1 if rows else 1
    weights, total = [0.0] * width, sum(n for _, _, n in rows) or 1
    for _ in range(rounds):
        slope = [0.01 * w for w in weights]
        for x, target, n in rows:
            inputs = (1.0, *map(float, x))
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, inputs)))) - target
            slope = [s + n / total * error * v for s, v in zip(slope, inputs)]
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def learned_weights(found: DataFrame) -> list[float]:
    """Fit the span classifier on all candidates, without labels."""
    spans = found.select(F.explode(F.concat("strict", "loose")).alias("s"))
    grouped = spans.select(F.array(*votes(F.col("s"))).alias("v"), F.array(*traits(F.col("s"))).alias("t")).groupBy("v", "t").count()
    counts = [(tuple(v), tuple(t), n) for v, t, n in grouped.orderBy("v", "t").collect()]
    patterns: dict[tuple[int, ...], int] = {}
    for v, _, n in counts:
        patterns[v] = patterns.get(v, 0) + n
    belief = reliabilities(patterns)
    return logistic_weights([(t, belief[v], n) for v, t, n in counts])


def _all_spans(weights: list[float]) -> Column:
    """Settled spans and the candidates that the classifier takes for personal data."""

    def likely(span: Column) -> Column:
        parts = [F.when(t, w).otherwise(0.0) for t, w in zip(traits(span), weights[1:])]
        return reduce(lambda a, b: a + b, parts, F.lit(weights[0])) > 0

    return _ordered(F.concat("strict", F.filter("loose", likely)))


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, strict, spans)`` for every row: settled spans, and all spans found.

    Spans have ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``value``, ordered by start, then kind. A NULL or empty text has none.
    """
    found = candidates(docs.select("doc_id", "text")).select("row.doc_id", "strict", "loose")
    found = stored(found, "candidates")
    return found.select("doc_id", _ordered("strict").alias("strict"), _all_spans(learned_weights(found)).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``text`` replaced by ``<kind>``.

    Where spans overlap, the first gives the kind. A NULL text stays NULL.
    """
    found = candidates(docs)
    weights = learned_weights(stored(found.select("strict", "loose"), "candidates"))
    text = F.col("row")["text"]
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        parts = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.concat(F.lit("<"), span["kind"], F.lit(">")))
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], parts)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    rest = lambda done: F.array_join(F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, F.length(text)))), "")
    found = found.select("row", _all_spans(weights).alias("spans"))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, rest)).otherwise(text)
    return found.select([(clean if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def _ordered(spans: Column | str) -> Column:
    return F.array_sort(F.transform(spans, _sortable))


def _sortable(span: Column) -> Column:
    rank = F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]).cast("int")
    return F.struct(span["start"].alias("start"), rank.alias("rank"), span["end"].alias("end"), span["kind"].alias("kind"), span["value"].alias("value"))


def listed(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
