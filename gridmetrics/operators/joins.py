"""Joins of large fact rows with small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def broadcasts(*known_rows: int | None) -> bool:
    """Whether dimensions of these sizes all go to every task, so that the fact's rows stay where they are."""
    return all(n is not None and n <= BROADCAST_MAX_ROWS for n in known_rows)


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_broadcast_rows: int = BROADCAST_MAX_ROWS,
                   known_rows: int | None = None) -> DataFrame:
    """Join a dimension to the fact, broadcasting it only when its size is known to be small.

    `known_rows` is a proven bound (the length of a date spine, or the count
    observed while the dimension was written).  Without one, the join is left
    to Spark: adaptive execution measures the dimension's actual size at run
    time and switches to a broadcast only below its threshold, otherwise both
    sides are shuffled on the key.
    """
    if known_rows is not None and known_rows <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
