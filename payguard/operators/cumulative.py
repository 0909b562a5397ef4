"""Running totals and ranks over an ordered column without a single-task global window.

A window ordered over a whole table (or over one hot group) runs in one task. Here Spark
deals the rows to range partitions first, whose number follows from its own partition
sizing. Totals run inside each range in parallel, and each range then adds the total of all
earlier ranges from a small table with one row per range. The result is exact; the ranges
only balance the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _in_ranges(df: DataFrame, order_cols: Sequence[str], ranges: int | None) -> DataFrame:
    """``df`` with ``_range``, which rises with ``order_cols``; equal keys share a range.

    Range bounds come from a sample, so what is derived from them has to be written before
    it is read twice.
    """
    count = [] if ranges is None else [ranges]
    return df.repartitionByRange(*count, *order_cols).withColumn("_range", F.spark_partition_id())


def _with_offsets(local: DataFrame, part_cols: Sequence[str], totals: dict, few_parts: bool = False) -> DataFrame:
    """Add to each row, per name of ``totals``, the sum of its aggregate over the earlier ranges of the part."""
    before = Window.partitionBy(*part_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = local.groupBy(*part_cols, "_range").agg(*[total.alias(name) for name, total in totals.items()])
    offsets = per_range.select(*part_cols, "_range",
                               *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in totals])
    if few_parts:
        # one row per range and part, however many rows they hold
        offsets = F.broadcast(materialize(offsets, "range_offsets"))
    return local.join(offsets, [*part_cols, "_range"])


def running_totals(df: DataFrame, part_cols: Sequence[str], order_col: str, sum_cols: Sequence[str],
                   ranges: int | None = None, descending: bool = False, keep: Column | None = None,
                   few_parts: bool = False) -> DataFrame:
    """Add ``<c>_cum``: the sum of ``c`` over rows of the same part whose ``order_col`` is at
    or before this row's (ties share one value, as in a RANGE frame).

    ``part_cols`` must be non-null, ``order_col`` numeric and non-null. Rows of one
    ``order_col`` value stay in one task, so callers count equal values first. ``ranges``
    fixes the number of ranges. Rows outside ``keep`` count in the totals but are neither
    written nor returned. The result reads a written table and may be used many times; with
    ``few_parts``, for parts whose number does not grow with the data, no use shuffles its rows.
    """
    part_cols = list(part_cols)
    key = -F.col(order_col) if descending else F.col(order_col)
    src = _in_ranges(df.withColumn("_okey", key), [*part_cols, "_okey"], ranges)
    inner = (Window.partitionBy(*part_cols, "_range").orderBy("_okey")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = src.select(*df.columns, "_range", "_okey", *[F.sum(c).over(inner).alias(f"_{c}_local") for c in sum_cols],
                       F.lit(True if keep is None else keep).alias("_keep"))
    if keep is not None:
        # the last row of a range holds its totals
        last = F.lead("_range").over(Window.partitionBy(*part_cols, "_range").orderBy("_okey")).isNull()
        local = local.withColumn("_last", last).where(F.col("_keep") | F.col("_last")).drop("_last")
    totals = {f"_{c}_off": F.max_by(f"_{c}_local", "_okey") for c in sum_cols}
    return _with_offsets(materialize(local, "running_totals"), part_cols, totals, few_parts).where("_keep").select(
        *df.columns, *[(F.col(f"_{c}_local") + F.col(f"_{c}_off")).alias(f"{c}_cum") for c in sum_cols])


def exact_ranks(df: DataFrame, part_cols: Sequence[str], order_cols: Sequence[str], rank_col: str = "_rank",
                ranges: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... within each part in the lexicographic order of
    ``order_cols`` (which must make rows unique within a part). ``part_cols`` must be non-null."""
    part_cols, order_cols = list(part_cols), list(order_cols)
    inner = Window.partitionBy(*part_cols, "_range").orderBy(*order_cols)
    local = _in_ranges(df, [*part_cols, *order_cols], ranges).withColumn("_local", F.row_number().over(inner))
    return _with_offsets(materialize(local, "ranks"), part_cols, {"_off": F.count(F.lit(1))}).select(
        *df.columns, (F.col("_local") + F.col("_off")).alias(rank_col))
