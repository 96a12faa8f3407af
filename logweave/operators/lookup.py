"""Size-checked broadcasting of lookup tables.

A lookup side is broadcast only after counting that it holds at most
``max_rows`` rows; a larger side is joined with a shuffle instead, where
adaptive execution can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting just past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df
