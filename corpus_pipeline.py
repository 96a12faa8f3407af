"""A training corpus from raw documents: five stages, each written as a table that the next one reads.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark items go, personal data is masked, and what is left is
packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import contamination, near_duplicates, packing, personal_data, toxicity
from logweave.llm.queries import table, tokenizer_file
from logweave.sources.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not predicted to be toxic."""
    scores = toxicity.toxicity(docs, table(spark, sf_dir, "labels"))
    return _without(docs, scores.where("predicted = 1"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all that have none."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return _without(docs, contamination.contaminated(docs, table(spark, sf_dir, "benchmark")))


def with_masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("personal_data", with_masked_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is listed; rows without an id stay."""
    ids = materialize(dropped.where("doc_id is not null").select(F.col("doc_id").alias("_dropped_id")).distinct(), "dropped-ids")
    return docs.join(ids, F.col("doc_id") == F.col("_dropped_id"), "left_anti")
