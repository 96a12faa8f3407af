"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of insults (a built-in list and words learned from
the labelled texts), how many of them stand near a second-person word, and
the rates of capitals, punctuation and disguised spellings such as ``1d10t``.
An isotonic regression on other labelled texts turns the trees' output into
a calibrated chance.

The labelled texts of each class are divided in the order of a hash of their
``doc_id``: one part teaches the words, one the trees and one the calibration.
If a class has too few texts for that, trees and calibration share theirs. Null texts count as empty, which
get the score of a text without any of the signs. Where the labels name only
one class, or no labelled text exists, every score is the share of toxic
labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.sources.workspace import materialize

# Common insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots moron morons stupid dumb dumbass fool imbecile loser losers pathetic worthless scum trash garbage "
    "clown disgusting bastard bitch asshole shit crap fuck fucking jerk creep coward liar freak pig vermin "
    "dummkopf trottel arschloch abschaum versager blöd dumm widerlich scheiße "
    "imbécile crétin abruti connard salaud ordure débile merde stupide "
    "idiota imbécil estúpido estúpida basura asqueroso payaso mierda cabrón patético"
).split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre usted ustedes tú ti tus".split()
NEAR_WORDS = 5
# Labelled texts beyond this number are left out of the fit, chosen by a hash of their id.
MOST_TRAINING_ROWS = 20_000
# So many texts of the rarer class are kept if there are as many, even if that is more than its share.
LEAST_OF_A_CLASS = 1_000
LEAST_OF_A_LEAF = 3
MOST_LEARNED_WORDS = 200
LEAST_TEXTS_OF_A_WORD = 5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IN_WORD = _LETTER.copy()
_IN_WORD[[ord(c) for c in "0123456789@$"]] = True
_NOT_IN_WORD = r"[\x00-\x7F&&[^A-Za-z0-9@$]]+"
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_PLAIN[65:91] += np.uint64(32)
# Digits and signs that stand for letters in disguised spellings.
_DISGUISED = _PLAIN.copy()
for _sign, _letter in zip("013457@$", "oieastas"):
    _DISGUISED[ord(_sign)] = _PLAIN[ord(_letter)]


def toxicity(docs: DataFrame, labels: DataFrame, most_training_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """``doc_id, score, predicted`` of each row of ``docs``, learned from the rows of ``labels`` (``doc_id, toxic``)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("double").alias("label"))
    chosen = _chosen(known, most_training_rows)
    labelled = materialize(texts.join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    # Ranks start at 1, so the trees get the first text of each class, the calibration the second and the words the third.
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    parts = materialize(labelled.select("doc_id", "label", "weight").distinct().withColumn("part", rank % 3), "labelled-parts")

    learned = _learned_words(labelled.join(F.broadcast(parts.where("part = 0").select("doc_id")), "doc_id"))
    count_signs = _features(learned)
    seen = materialize(labelled.select("doc_id", "text").mapInArrow(count_signs, "doc_id long, signs array<double>").join(
        F.broadcast(parts.where("part > 0")), "doc_id"), "labelled-signs")
    seen = seen.select("label", "weight", "part", array_to_vector("signs").alias("features"))
    classes = {(r["part"], r["label"]): r["count"] for r in seen.groupBy("part", "label").count().collect()}
    if len({label for _, label in classes}) < 2:
        toxic = sum(n for (_, label), n in classes.items() if label)
        score = F.lit(toxic / max(1, sum(classes.values())))
        return texts.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
    training, calibrating = (seen.where("part = 1"), seen.where("part = 2")) if len(classes) == 4 else (seen, seen)

    # A class with fewer texts than a leaf must hold would never get a leaf of its own, so its texts are repeated.
    counted = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    few = [label for label, n in counted.items() if n < LEAST_OF_A_LEAF]
    times = F.when(F.col("label").isin(few), LEAST_OF_A_LEAF).otherwise(1)
    training = training.withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, minInstancesPerNode=LEAST_OF_A_LEAF).fit(training)
    chance = vector_to_array("probability")[1]
    calibration = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score", weightCol="weight").fit(
        trees.transform(calibrating).select("label", "weight", chance.alias("chance")))
    signs = texts.mapInArrow(count_signs, "doc_id long, signs array<double>")
    rated = trees.transform(signs.select("doc_id", array_to_vector("signs").alias("features"))).select("doc_id", chance.alias("chance"))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return calibration.transform(rated).select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def _chosen(known: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled ids, with the number of labels of its class that each stands for as ``weight``."""
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if sum(sizes.values()) <= most or len(sizes) < 2:
        return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("weight", F.lit(1.0))
    rare, common = sorted(sizes, key=sizes.get)
    kept = min(sizes[rare], max(most * sizes[rare] // sum(sizes.values()), min(LEAST_OF_A_CLASS, most // 2)))
    rows = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).withColumn(
        "weight", F.lit(sizes[label] / n)) for label, n in ((rare, kept), (common, min(sizes[common], most - kept)))]
    return rows[0].union(rows[1])


def _learned_words(labelled: DataFrame) -> list[str]:
    """The words that tell toxic texts best from others: far more frequent in them, and in several texts."""
    sizes = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("toxic")).first()
    found = labelled.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), _NOT_IN_WORD))).alias("word"))
    counted = found.where("word <> ''").groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    odds = F.log((F.col("toxic") + 0.5) / (sizes["toxic"] + 1)) - F.log((F.col("other") + 0.5) / (sizes["n"] - sizes["toxic"] + 1))
    best = counted.where(F.col("toxic") >= LEAST_TEXTS_OF_A_WORD).withColumn("odds", odds).where("odds > 2")
    return [r["word"] for r in best.orderBy(F.desc(F.col("odds") * F.col("toxic")), "word").limit(MOST_LEARNED_WORDS).collect()]


def _features(learned: list[str]):
    """A function for ``mapInArrow`` that counts the signs of toxicity in each text."""

    def hashes(listed: list[str]) -> np.ndarray:
        return np.unique(words.word_hashes(*words.flat(pa.array(listed, pa.string())), ~_IN_WORD, _PLAIN)[0])

    insults, taught, persons = hashes(INSULTS), hashes(learned), hashes(SECOND_PERSON)

    @words.memory_returned
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.text_batches(batch["text"]):
                part = batch.slice(first, last - first)
                signs = _signs(*words.flat(part["text"]), insults, taught, persons)
                offsets = pa.array(np.arange(len(part) + 1) * signs.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(signs.ravel()))], ["doc_id", "signs"])

    return count


def _signs(data: np.ndarray, bounds: np.ndarray, insults: np.ndarray, learned: np.ndarray, persons: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    texts = len(bounds) - 1
    word, text = words.word_hashes(data, bounds, ~_IN_WORD, _PLAIN)
    disguised, _ = words.word_hashes(data, bounds, ~_IN_WORD, _DISGUISED)
    insult, taught = np.isin(word, insults), np.isin(word, learned)
    hidden = np.isin(disguised, insults) & ~insult
    addressed = np.concatenate([[0], np.cumsum(np.isin(word, persons))])
    n_words = np.bincount(text, minlength=texts)
    ends = np.cumsum(n_words)
    hit = np.flatnonzero(insult | taught | hidden)
    low = np.maximum(hit - NEAR_WORDS, (ends - n_words)[text[hit]])
    high = np.minimum(hit + NEAR_WORDS + 1, ends[text[hit]])
    near = np.bincount(text[hit], addressed[high] > addressed[low], minlength=texts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    letters, size = np.maximum(per_text(_LETTER[data]), 1), np.maximum(np.diff(bounds), 1)
    capitals = per_text((data >= 65) & (data <= 90))
    loud = per_text((data == ord("!")) | (data == ord("?")))
    marks = per_text(~_IN_WORD[data] & (data > 32))
    columns = [capitals / letters, loud / size, marks / size]
    for counts in (np.bincount(text, insult, minlength=texts), np.bincount(text, taught, minlength=texts),
                   np.bincount(text, hidden, minlength=texts), near):
        columns += [np.log1p(counts), counts / np.maximum(n_words, 1)]
    return np.stack(columns, axis=1).astype(float)
