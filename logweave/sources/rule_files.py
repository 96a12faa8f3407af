"""Line-oriented rule files: the blocklist and the public suffix list.

Both arrive as ``(line_no, text)`` tables, one row per line of the file.
"""

from __future__ import annotations

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from logweave.functions.text import strip_space, words

# The comment line that opens the private section of the suffix list; rules
# from this line on are not used.
PRIVATE_SECTION_MARKER = "// ===BEGIN PRIVATE DOMAINS==="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a rule file as ``line_no`` (from 1) and ``text``, in the order of the file; they end at LF, CR or CR LF."""
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\r\n|\r|\n")).alias("at", "text"))
    return lines.select((F.col("at") + 1).cast("long").alias("line_no"), "text")


def read_blocklist(lines: DataFrame, text: str = "text") -> DataFrame:
    """Names of a blocklist file: stripped, non-blank, distinct, case kept.

    The file has no comment syntax, so a line such as '# telemetry' is a name.
    """
    names = lines.select(strip_space(text).alias("name"))
    return names.where(F.col("name") != "").distinct()


@F.pandas_udf(ArrayType(StringType()))
def _punycode(suffix: pd.Series) -> pd.Series:
    """A dotted name with non-ASCII labels encoded as 'xn--' punycode: every mix of both forms, all encoded last."""

    def forms(label: str) -> tuple[str, ...]:
        return (label,) if label.isascii() else (label, "xn--" + label.encode("punycode").decode("ascii"))

    return suffix.map(lambda name: [".".join(mix) for mix in product(*map(forms, name.split(".")))][1:])


def suffix_rules(lines: DataFrame, line_no: str = "line_no", text: str = "text", mixed: bool = True) -> DataFrame:
    """Public suffix rules of the ICANN section, one row per lower-cased suffix.

    A rule is the first word of a line that is neither blank nor a '//'
    comment; lines from the private-section marker on are ignored. 'a.b'
    sets ``is_rule`` on 'a.b', '*.b' sets ``is_wildcard`` on 'b' and '!a.b'
    sets ``is_exception`` on 'a.b'. Flags are combined over all lines of a
    suffix. Suffixes with non-ASCII labels are also listed under their
    punycode form, so punycode host names match too; with ``mixed`` also with
    only some labels encoded, as host names may be written.
    """
    marked = lines.select(
        F.col(line_no).alias("line_no"),
        F.get(words(text), 0).alias("word"),
        (strip_space(text) == F.lit(PRIVATE_SECTION_MARKER)).alias("is_marker"),
    )
    first_private = (
        marked.where("is_marker")
        .agg(F.min("line_no").alias("first_private"))
        .withColumn("_one", F.lit(1))
    )
    # The marker position is one number; an equi-join on a constant key to its
    # one-row result keeps the whole filter on the cluster.
    icann = (
        marked.withColumn("_one", F.lit(1))
        .join(F.broadcast(first_private), on="_one", how="left")
        .where(F.col("first_private").isNull() | (F.col("line_no") < F.col("first_private")))
        .where(F.col("word").isNotNull() & ~F.col("word").startswith("//"))
        .select(F.lower("word").alias("word"))
    )
    flagged = icann.select(
        F.when(F.col("word").startswith("!"), F.substring("word", 2, 1 << 20))
        .when(F.col("word").startswith("*."), F.substring("word", 3, 1 << 20))
        .otherwise(F.col("word"))
        .alias("suffix"),
        (~F.col("word").startswith("!") & ~F.col("word").startswith("*.")).alias("is_rule"),
        F.col("word").startswith("*.").alias("is_wildcard"),
        F.col("word").startswith("!").alias("is_exception"),
    )
    combined = flagged.groupBy("suffix").agg(
        F.bool_or("is_rule").alias("is_rule"),
        F.bool_or("is_wildcard").alias("is_wildcard"),
        F.bool_or("is_exception").alias("is_exception"),
    )
    non_ascii = combined.where(~F.col("suffix").rlike("^[\\x00-\\x7F]*$"))
    forms = _punycode("suffix") if mixed else F.slice(_punycode("suffix"), -1, 1)
    encoded = non_ascii.select(F.explode(forms).alias("suffix"), "is_rule", "is_wildcard", "is_exception")
    return (
        combined.unionByName(encoded)
        .groupBy("suffix")
        .agg(
            F.bool_or("is_rule").alias("is_rule"),
            F.bool_or("is_wildcard").alias("is_wildcard"),
            F.bool_or("is_exception").alias("is_exception"),
        )
    )
