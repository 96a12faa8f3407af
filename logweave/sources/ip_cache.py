"""The IP-to-organization cache: one JSON object mapping IPv4 strings to names.

The cache is a dimension ``(ip, org)``. Documents from elsewhere are decoded
as a whole with ``from_json``. Documents written here hold one entry on each
line, in order of IP, so they are written row by row and read by many tasks,
and no value holds a whole cache, however many addresses it names.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CACHE_SCHEMA = StructType([StructField("ip", StringType()), StructField("org", StringType())])


def empty_cache(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CACHE_SCHEMA)


def cache_from_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Explode JSON object documents (one per row) into ``(ip, org)`` rows.

    Escapes are resolved; non-ASCII text, commas and quotes are kept. With
    several documents the members of all are returned.
    """
    members = F.from_json(F.col(body), "map<string,string>")
    return docs.select(F.explode(members).alias("ip", "org"))


def read_ip_cache(spark: SparkSession, path: str) -> DataFrame:
    """Load a cache document written as a JSON object file; a missing path is an empty cache."""
    try:
        docs = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return empty_cache(spark)
    return cache_from_documents(docs, "value")


def write_ip_cache(cache: DataFrame, path: str) -> str:
    """Write the cache as one JSON object file into the new folder ``path``; returns the path.

    The entries are sorted by IP, with spill, and written line by line.
    Non-ASCII names are written as UTF-8 text. ``path`` must not be the
    folder being read, and each IP must occur once.
    """
    last = cache.agg(F.max("ip")).first()[0]
    entry = F.to_json(F.create_map("ip", "org"))
    inner = F.substring(entry, F.lit(2), F.length(entry) - 2)
    lines = cache.select(F.lit(1).alias("part"), "ip", F.concat(
        F.lit("    "), inner, F.when(F.col("ip") == F.lit(last), "").otherwise(",")).alias("value"))
    ends = cache.sparkSession.createDataFrame([(0, None, "{"), (2, None, "}")], "part INT, ip STRING, value STRING")
    (ends.unionByName(lines).repartition(1).sortWithinPartitions("part", "ip").select("value")
     .write.mode("errorifexists").text(path, lineSep="\n"))
    return path


def read_written_cache(spark: SparkSession, path: str) -> DataFrame:
    """Load a document written by :func:`write_ip_cache`, line by line."""
    lines = spark.read.text(path, lineSep="\n").where("value not in ('{', '}')")
    return cache_from_documents(lines.select(F.concat(F.lit("{"), F.regexp_replace("value", ",$", ""), F.lit("}")).alias("body")))
