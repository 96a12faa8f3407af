"""Corpus queries over a folder of tables: each applies one operator to a whole table.

The operators return texts, spans, files and ids; the queries report on them
with counts and checksums per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    contamination, importance, main_text, near_duplicates, packing, periodic_runs, personal_data, secret_scan, section_tokens, sharding,
    token_files, toxicity, vector_duplicates,
)
from logweave.sources.workspace import run_folder

SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance to be toxic; a fifth of the labels is held out to judge the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out)
    scores = toxicity.toxicity(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the base kinds, a checksum of their spans and all spans."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc_id", *[_count(base, kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found in them."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every section of every document, as the whole document's encoding has them."""
    return section_tokens.section_tokens(table(spark, folder, "documents"), tokenizer_file())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind and a checksum of those in plain text, and all spans, decoded layers included."""
    found = secret_scan.secrets(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["layer"] == "")
    return found.select(
        "doc_id", *[_count(base, kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from the token files written for the corpus."""
    files = token_files.write_token_files(table(spark, folder, "documents"), run_folder(spark, "tokens"), tokenizer_file())
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings have a cosine of 0.9 or more, and the one of each group to keep."""
    return vector_duplicates.similar_vectors(table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, each with documents of similar length, language and source."""
    dealt = sharding.shard(table(spark, folder, "documents"), shards=SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for reading like the benchmark's texts, with the weights of all."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs per document: their number, the one with most periods, and checksums of all and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    # Runs come by start, then period, so the first of equals stays; lengths and periods are compared as exact fractions.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
