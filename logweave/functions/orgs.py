"""Cleaning organization names returned by the IP lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import as_column, words


def clean_org_name(col: Column | str) -> Column:
    """Drop the first word of a lookup answer (its AS number) and rejoin the rest.

    Words are separated by any run of Unicode white space and rejoined with
    single spaces. NULL, empty, blank and one-word answers give NULL.
    """
    w = words(as_column(col))
    rest = F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0)))
    return F.nullif(F.array_join(rest, " "), F.lit(""))
