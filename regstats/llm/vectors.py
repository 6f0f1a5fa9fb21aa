"""Vectors that take part in vector jobs, with whole-number components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def whole_numbers(vector: Column, scale: int, limit: int) -> Column:
    """Components times ``scale``, rounded down; null if one reaches ``limit``, beyond which sums could overflow."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < limit - 1), scaled)


def of_common_length(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """Rows whose vector has the most frequent length, and that length (ties: the shorter; no rows: 0)."""
    size = F.size(vector_col)
    common = rows.groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 0
    return rows.where(size == width), width
