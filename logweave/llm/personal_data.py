"""Personal data in texts: email and IP addresses, payment cards and phone numbers.

Patterns find spans of four base kinds, which always stay: ``email``, ``ip``
(parts up to 255), ``card`` (13 to 19 digits with a right check digit) and
``phone`` (``+`` and 9 to 15 digits). Three looser patterns add candidates: a
phone number that runs into other digits, one written without a country code,
and an email address spelled with ``at`` and ``dot``.

Three labelers vote on every span: its shape (a stricter pattern), gazetteers
of domains, calling and area codes, card issuers and address ranges, and the
words before it. Nobody labels spans by hand, so expectation-maximisation
estimates how often each labeler is right and, from that, how likely each
pattern of votes is personal data. A logistic regression is trained on these
chances and decides about the added candidates.

All steps are column expressions over whole texts; only counts of vote
patterns, of which there are a few hundred at most, come to the driver. Null
and empty texts have no spans. Every row counts for itself.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers and the look-behind keep long runs of letters or digits linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "phone_in_digits": r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "phone_national": r"(?=[(0-9])(?<![A-Za-z0-9+.,/_-])(?<![0-9)]\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{3,5}[\x20/-])[0-9]{3,4}[\x20-][0-9]{3,4}(?![\x20.,/_-]?[A-Za-z0-9]*[0-9])",
    "spelled_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}\x20?[\[(]dot[\])]\x20?[A-Za-z]{2,24}",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# What a text must hold for a pattern to be worth trying.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+", "phone_in_digits": "+", "phone_national": "", "spelled_email": "at"}

STRICT_SHAPES = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@.*\.[A-Za-z]{2,24}$",
    "ip": r"^[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}$",
    "card": r"^([0-9]{13,19}|[0-9]{4}([\x20-][0-9]{2,6})+)$",
    "phone": r"^\+[0-9]{1,3}[\x20(.-]",
    "phone_in_digits": r"^\+[0-9]{1,3}[\x20.-]?\([0-9]{3}\)",
    "phone_national": r"^\(",
    "spelled_email": r"\[at\].*\[dot\]|\(at\).*\(dot\)",
}
# Shapes that other numbers share, on which the shape labeler has no opinion.
OPEN_SHAPES = {"phone_national": r"^(0|[2-9][0-9]{2}-[0-9]{3}-[0-9]{4}$)"}
# Common top-level domains, address ranges in public use, card issuers' first digits, calling codes and area codes of large cities.
GAZETTEERS = {
    "email": r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at|us|ca|mx)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.|2(2[4-9]|[3-5][0-9])\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[4-8]|6011|65)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "phone_in_digits": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "phone_national": r"^\(?(0(20|30|40|69|89|161|221)|2(02|12|13)|3(05|12)|415|617|718)(?![0-9])",
    "spelled_email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at|us|ca|mx)$",
}
PERSONAL_WORDS = r"(?i)\b(e-?mail|mail|contact|write|phone|call|tel|mobile|fax|card|visa|from|address|kontakt|telefon|anruf|karte|appel|carte|llama|tarjeta)\b[^A-Za-z]*$"
TECHNICAL_WORDS = r"(?i)\b(version|build|release|isbn|issn|order|invoice|part|serial|sku|ref|id)\b[^A-Za-z]*$"
CONTEXT_CHARACTERS = 24
FEATURES = ("kind", "shape", "listed", "context", "glued")
FIRST_RELIABILITY = 0.8
LEAST_CHANCE = 0.6
PENALTY = 1e-3
BLOCK = 256
CHUNK_CHARACTERS = 2048


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row: ``kind, start, end`` (code points, end exclusive) and ``base``, by kind, then start."""
    texts = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_spans(texts).select("row.doc_id", "spans")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind, as in ``[email]``; overlapping spans leave the first one's kind."""
    fields = ("start", "end", "kind")
    found = _with_spans(docs).select("row", "text", F.array_sort(F.transform("spans", lambda s: F.struct(*[s[f].alias(f) for f in fields]))).alias("spans"))
    found = found.select("*", F.transform("spans", lambda s: s["end"]).alias("ends"))
    found = found.select("*", _block_maxima(F.col("ends")).alias("maxima"))
    placed = F.transform("spans", lambda s, i: F.struct(_maximum_before(F.col("ends"), F.col("maxima"), i).alias("at"), *[s[f].alias(f) for f in fields]))
    found = found.select("row", "text", F.array_max("ends").alias("last"), placed.alias("spans"))
    # Cutting a piece out of a long text costs as much as all that lies before it, so pieces come from chunks.
    chunks = F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK_CHARACTERS}}}"), F.lit(0)))
    found = found.select("*", chunks.alias("chunks"), F.length("text").alias("length"))

    def between(start: Column, end: Column) -> Column:
        first = F.floor(start / CHUNK_CHARACTERS).cast("int")
        near = F.slice("chunks", first + 1, F.floor(end / CHUNK_CHARACTERS).cast("int") - first + 1)
        return F.when(F.size("chunks") > 0, F.substring(F.array_join(near, ""), start % CHUNK_CHARACTERS + 1, end - start))

    def masked(s: Column) -> Column:
        return F.concat(between(s["at"], s["start"]), F.lit("["), F.regexp_replace(s["kind"], "^(phone|spelled_email).*", "$1"), F.lit("]"))

    pieces = F.transform(F.filter("spans", lambda s: s["start"] >= s["at"]), masked)
    text = F.when(F.size("spans") > 0, F.concat(F.array_join(pieces, ""), between(F.col("last"), F.col("length")))).otherwise(F.col("row.text"))
    return found.select("row", text.alias("masked")).select(
        *[F.col("masked").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def _with_spans(docs: DataFrame) -> DataFrame:
    """``row`` (the given columns), ``text`` and ``spans``: base spans and the added ones that the classifier accepts."""
    candidates = _candidates(docs)
    # A plain explode would make Spark filter empty lists first, with the patterns tried again for every match.
    every = candidates.select(F.explode_outer("candidates").alias("c")).where("c is not null")
    seen = every.groupBy(*[F.col(f"c.{f}").alias(f) for f in FEATURES]).count()
    accepted = _accepted([tuple(r) for r in seen.collect()])
    listed = F.array(*[F.lit("|".join(map(str, a))) for a in accepted]).cast("array<string>")

    def stays(c: Column) -> Column:
        return c["base"] | F.array_contains(listed, F.concat_ws("|", *[c[f].cast("string") for f in FEATURES]))

    spans = F.transform(F.filter("candidates", stays), lambda c: F.struct(*[c[f].alias(f) for f in ("kind", "start", "end", "base")]))
    return candidates.select("row", "text", spans.alias("spans"))


def _candidates(docs: DataFrame) -> DataFrame:
    """Every match of every pattern with its votes, by kind, then start."""
    kinds = list(PATTERNS)
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                     F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    df = df.select("*", F.col("text").rlike("[0-9]").alias("digits"))
    columns = []
    for kind in kinds:
        pattern = F.lit(PATTERNS[kind])
        likely = (F.lit(True) if kind == "spelled_email" else F.col("digits") | F.lit(kind == "email")) & F.col("text").contains(SIGNS[kind])
        gaps = F.transform(F.split("text", PATTERNS[kind], -1), lambda g: F.struct(
            F.length(g).alias("size"), F.right(g, F.lit(CONTEXT_CHARACTERS)).alias("end")))
        columns += [F.when(likely, gaps).alias(f"gaps_{kind}"),
                    F.when(likely, F.regexp_extract_all("text", pattern, F.lit(0))).alias(f"found_{kind}")]
    df = df.select("row", "text", *columns)
    df = df.select("*", *[_sizes(k).alias(f"sizes_{k}") for k in kinds])
    df = df.select("*", *[_block_sums(F.col(f"sizes_{k}")).alias(f"sums_{k}") for k in kinds])
    df = df.select("*", *[_running_sums(F.col(f"sizes_{k}"), F.col(f"sums_{k}")).alias(f"ends_{k}") for k in kinds])
    df = df.select("row", "text", *[_spans(k).alias(f"spans_{k}") for k in kinds])
    # A phone number that the base pattern has found is not added again.
    added = F.array_except(F.transform("spans_phone_in_digits", lambda c: c["start"]), F.transform("spans_phone", lambda c: c["start"]))
    df = df.select("*", added.alias("added"))
    new = F.when(F.size("added") > 0, F.filter("spans_phone_in_digits", lambda c: F.array_contains("added", c["start"]))).otherwise(F.array())
    return df.select("row", "text", F.concat(*[new if k == "phone_in_digits" else F.col(f"spans_{k}") for k in kinds]).alias("candidates"))


def _sizes(kind: str) -> Column:
    """The characters from the end of each match before to the end of this one."""
    return F.transform(f"found_{kind}", lambda value, i: F.get(f"gaps_{kind}", i)["size"] + F.length(value))


def _spans(kind: str) -> Column:
    voted = F.transform(f"found_{kind}", lambda value, i: _voted(kind, value, F.get(f"ends_{kind}", i), F.get(f"gaps_{kind}", i)["end"]))
    return F.coalesce(F.filter(voted, lambda c: c["valid"]), F.array())


def _block_sums(sizes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / BLOCK).cast("int")),
                       lambda b: F.aggregate(F.slice(sizes, b * BLOCK + 1, BLOCK), F.lit(0), lambda a, x: a + x))


def _running_sums(sizes: Column, sums: Column) -> Column:
    """The sum of the sizes up to each one; sums over blocks keep this quick for thousands of them."""

    def up_to(i: Column) -> Column:
        inner = F.aggregate(F.slice(sizes, i - i % BLOCK + 1, i % BLOCK + 1), F.lit(0), lambda a, x: a + x)
        earlier = F.aggregate(F.slice(sums, 1, F.floor(i / BLOCK).cast("int")), F.lit(0), lambda a, x: a + x)
        return inner + F.when(F.size(sums) > 1, earlier).otherwise(0)

    return F.transform(sizes, lambda _, i: up_to(i))


def _block_maxima(values: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda b: F.array_max(F.slice(values, b * BLOCK + 1, BLOCK)))


def _maximum_before(values: Column, maxima: Column, i: Column) -> Column:
    """The largest of the first ``i`` values, 0 if there is none; maxima of blocks keep this quick for thousands of them."""
    near = F.array_max(F.slice(values, i - i % BLOCK + 1, i % BLOCK))
    earlier = F.when(F.size(maxima) > 1, F.array_max(F.slice(maxima, 1, F.floor(i / BLOCK).cast("int"))))
    return F.when(F.size(values) > 1, F.coalesce(F.greatest(near, earlier), F.lit(0))).otherwise(0)


def _voted(kind: str, value: Column, end: Column, before: Column) -> Column:
    """One span with each labeler's vote: 1 for personal data, -1 against, 0 for no opinion."""
    context = F.when(before.rlike(PERSONAL_WORDS), 1).when(before.rlike(TECHNICAL_WORDS), -1).otherwise(0)
    shape = F.when(value.rlike(STRICT_SHAPES[kind]), 1)
    if kind in OPEN_SHAPES:
        shape = shape.when(value.rlike(OPEN_SHAPES[kind]), 0)
    shape = shape.otherwise(-1)
    return F.struct(
        F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), F.lit(kind in BASE_KINDS).alias("base"),
        _valid(kind, value).alias("valid"), shape.alias("shape"),
        F.when(value.rlike(GAZETTEERS[kind]), 1).otherwise(-1 if kind in ("ip", "card") else 0).alias("listed"),
        context.alias("context"), before.rlike(r"[A-Za-z0-9]$").cast("int").alias("glued"))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~value.rlike(r"(^|\.)0*([1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(\.|$)")
    digits = F.translate(value, " ().+-", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _check_digit_holds(digits)).otherwise(False)
    return F.lit(True)


def _check_digit_holds(digits: Column) -> Column:
    """The Luhn rule: from the right, every second digit counts double, less nine if that is over nine."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _accepted(seen: list[tuple]) -> list[tuple]:
    """The combinations of features that the classifier takes for personal data; ``seen`` ends in their counts.

    The classifier is a logistic regression on the votes and on whether a span
    is glued to the word before it, fitted to the estimated chances. All kinds
    weigh the same, so frequent ones don't decide about rare ones.
    """
    rows = [(row[:-1], row[-1]) for row in seen]
    if not rows:
        return []
    chance = _estimated(rows)
    of_kind = Counter()
    for features, n in rows:
        of_kind[features[0]] += n
    x = np.array([[1, *features[1:]] for features, _ in rows], float)
    y = np.array([chance[features] for features, _ in rows])
    share = np.array([n / of_kind[features[0]] for features, n in rows])
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method; the small penalty keeps it stable where a feature never varies
        found = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (y - found)) - PENALTY * weights
        weights += np.linalg.solve((x * (share * found * (1 - found))[:, None]).T @ x + PENALTY * np.eye(len(weights)), slope)
    return [features for (features, _), p in zip(rows, 1 / (1 + np.exp(-x @ weights))) if p >= LEAST_CHANCE]


def _estimated(rows: list[tuple[tuple, int]]) -> dict[tuple, float]:
    """The chance that each combination is personal data, by expectation-maximisation over the labelers' reliabilities.

    A labeler is right equally often about personal data and other text, and
    at least slightly more often than not, so the two can't change places.
    Votes of no opinion say nothing.
    """
    labelers = range(1, 4)
    reliable = dict.fromkeys(labelers, FIRST_RELIABILITY)
    chance: dict[tuple, float] = {}
    for _ in range(50):
        for features, _ in rows:
            odds = sum(features[k] * math.log(reliable[k] / (1 - reliable[k])) for k in labelers)
            chance[features] = 1 / (1 + math.exp(-odds))
        for k in labelers:
            voted = [(n, chance[f] if f[k] > 0 else 1 - chance[f]) for f, n in rows if f[k]]
            right = (sum(n * c for n, c in voted) + FIRST_RELIABILITY) / (sum(n for n, _ in voted) + 1)
            reliable[k] = min(max(right, 0.55), 0.95)
    return chance
