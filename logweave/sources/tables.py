"""Reading the stored tables a run works on.

A run reads a folder of Parquet tables: ``proxy_log`` (raw log lines with
their collector id, node and arrival time), ``ip_cache_doc`` (the stored
IP-to-organization cache as one JSON document), ``ip_lookup`` (answers of
the organization lookup service), ``noise_lines`` (the blocklist file),
``suffix_lines`` (the public suffix rule file) and ``session_store`` (the
warehouse table that session loads append to).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a folder by name."""
    return spark.read.parquet(table_path(folder, name))


def proxy_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "proxy_log")


def session_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_store")
