"""Gapless numbers and running totals over tables too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 200_000


def numbered(df: DataFrame, group: list[str], keys: list[str], value: str | None = None) -> DataFrame:
    """``df`` with ``position``, the rows before each row in its group, and ``before``, their sum of ``value``.

    The order within a group is by hashed block, then by ``keys``. Each block
    is numbered by itself and then moved up by what the blocks before it
    hold, so a group with most of the rows is spread over many tasks. The
    keys must tell rows apart; ``group`` columns must not be null.
    """
    blocks = max(1, -(-df.count() // ROWS_PER_BLOCK), 2 * df.sparkSession.sparkContext.defaultParallelism)
    amount = F.col(value) if value else F.lit(0)
    rows = df.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks))).withColumn("_value", amount.cast("long"))
    inner = Window.partitionBy(*group, "_block").orderBy(*keys)
    sizes = rows.groupBy(*group, "_block").agg(F.count("*").alias("_rows"), F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *group, "_block",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_first_sum"),
    )
    return (
        rows.withColumn("_row", F.row_number().over(inner) - 1)
        .withColumn("_before", F.sum("_value").over(inner) - F.col("_value"))
        .join(starts, [*group, "_block"])
        .select(*df.columns, (F.col("_first") + F.col("_row")).alias("position"),
                (F.col("_first_sum") + F.col("_before")).alias("before"))
    )
