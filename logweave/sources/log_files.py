"""Raw proxy log files: plain UTF-8 text, one connection per line.

Logs land as text files per proxy node, in folders named ``node=<name>``
below a common root, so the node of every line comes from the folder it was
read from (Spark's partition discovery) and the scan can be limited to some
nodes by a filter on ``node``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log(spark: SparkSession, paths: str | list[str], any_line_end: bool = False) -> DataFrame:
    """Read log text files line by line as ``node, value``.

    Lines end at LF; a single CR before it (a line written with CRLF) is
    removed, and a CR anywhere else stays in the value. With
    ``any_line_end`` a CR by itself ends a line, too. Empty lines are rows
    with an empty value. Globs and folders are accepted.
    """
    lines = (spark.read if any_line_end else spark.read.option("lineSep", "\n")).text(paths)
    value = F.regexp_replace("value", "\r\\z", "")
    node = F.col("node").cast("string") if "node" in lines.columns else F.lit(None).cast("string")
    return lines.select(node.alias("node"), value.alias("value"))


def numbered(lines: DataFrame) -> DataFrame:
    """Lines of text files with a ``line_id``, as the session job takes them.

    Text files hold no ids, so every line gets one of its own and counts, as
    do identical lines.
    """
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def write_log(lines: DataFrame, path: str) -> None:
    """Write ``node, value`` rows as text files below ``path``, one ``node=<name>`` folder per node.

    Rows are written in ``line_id`` order within each file when that column
    is present.
    """
    ordered = lines.repartitionByRange("node", "line_id").sortWithinPartitions("node", "line_id") \
        if "line_id" in lines.columns else lines
    ordered.select("node", "value").write.mode("errorifexists").partitionBy("node").text(path)
