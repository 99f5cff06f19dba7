from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accepts a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def with_evaluated(df, columns: dict):
    """Adds columns computed once per row, even when later expressions use them many times.

    Catalyst may inline a projected expression into every place that references it (and into
    pushed-down filters); for a parser such as ``from_csv`` or ``from_xml`` that repeats the
    parse per reference. Producing the values through a generator keeps them materialised.
    """
    packed = F.struct(*[(v if not isinstance(v, str) else F.col(v)).alias(k) for k, v in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
