"""Exact positions inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slices(df: DataFrame) -> int:
    """Into how many slices a group is cut: the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, group: list[str], order: list[str], weight: Column | None = None,
                  name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``weight`` (1 by default) over the rows that precede each
    row in its group.

    Every group is cut into hash slices of its ``order`` columns; slices follow each other
    and rows are ordered inside a slice, so a group holding a third of all rows still
    spreads over all tasks. ``df`` is read twice and must give the same rows each time.
    Rows equal in ``order`` may swap places. Group columns may not be null; an empty table
    stays empty.
    """
    weight = F.lit(1) if weight is None else weight
    keys = [*group, "_slice"]
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices(df)))).withColumn("_weight", weight.cast("long"))
    sums = cut.groupBy(*keys).agg(F.sum("_weight").alias("_sum"))
    along = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, F.coalesce(F.sum("_sum").over(along), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn(name, F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
            .join(offsets, keys)
            .withColumn(name, F.col(name) + F.col("_offset"))
            .drop("_slice", "_weight", "_offset"))
