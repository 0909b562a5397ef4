"""CSV files read by many tasks each, though quoted text may hold line breaks.

A line starts a record if the quotation marks before it in its file pair up. Marks are counted for
each byte range that a task reads, and running totals over the ranges tell every line whether it
stands inside quotes. Ranges without a line that opens or closes quoted text stay where they are;
only in the others are lines put in order, and the lines of longer records brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize


def csv_records(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The records of CSV files with a header, as text ``columns`` taken by position.

    A delivery is a ``.csv`` file or a folder of that name with part files. Besides its columns each
    record has the delivery's name as ``source_file`` and its ``place``, which grows along the
    delivery's files and their lines. A quotation mark may stand in quoted text only, written
    twice. A header or record with another number of fields is an error; blank lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"))
    quotes = F.contains("text", F.lit('"'))  # most lines have none, which saves them the longer ways below
    odd = F.when(quotes, (F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))) % 2).otherwise(0)
    # written once, so that every pass finds the same ranges and reads only the columns it needs
    lines = materialize(lines.withColumn("odd", odd), "csv_lines")

    ranges = lines.groupBy("path", "start").agg(F.sum("odd").alias("odd_lines"), F.count("*").alias("n"), F.min("line").alias("first"))
    ranges = ranges.withColumn("source_file", F.regexp_extract("path", r"([^/]+\.csv)(?:/[^/]*)?$", 1))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = ranges.select("source_file", "path", "start", "first", "odd_lines", F.coalesce(F.sum("odd_lines").over(before("path").orderBy("start")), F.lit(0)).alias("marks_before"),
                            F.coalesce(F.sum("n").over(before("source_file").orderBy("path", "start")), F.lit(0)).alias("lines_before"))
    # line numbers have no gaps within a range
    placed = lines.join(F.broadcast(offsets), ["path", "start"]).withColumns({
        "header": (F.col("start") == 0) & (F.col("line") == F.col("first")), "place": F.col("lines_before") + F.col("line") - F.col("first") + 1})
    plain = (F.col("odd_lines") == 0) & (F.col("marks_before") % 2 == 0)
    records = placed.where(plain).select("source_file", "path", "header", "place", "text", plain.alias("complete"))
    if not lines.where("odd = 1").isEmpty():
        records = records.union(_quoted_records(placed.where(~plain)))
    ended = F.when(F.endswith("text", F.lit("\r")), F.regexp_replace("text", r"\r$", "")).otherwise(F.col("text"))
    records = records.withColumn("text", ended).where("text <> ''")

    bare = F.when(quotes, F.regexp_replace("text", '"[^"]*"', "")).otherwise(F.col("text"))
    commas = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit("")))
    wrong = F.raise_error(F.concat(F.lit(f"not {len(columns)} fields in a line of "), "path")).cast("boolean")
    # "complete" keeps the check from moving to where lines are not known to be records yet
    checked = records.where(F.when(F.col("complete") & (commas != len(columns) - 1), wrong).otherwise(~F.col("header")))
    fields = F.from_csv("text", ", ".join(f"`{c}` string" for c in columns), {"escape": '"'})
    return checked.withColumn("fields", fields).select("source_file", "place", *[F.col(f"fields.{c}").alias(c) for c in columns])


def _quoted_records(placed: DataFrame) -> DataFrame:
    """The records of ranges where quoted text may hold line breaks."""
    marks = F.col("marks_before") + F.sum("odd").over(Window.partitionBy("path", "start").orderBy("line")) - F.col("odd")
    placed = placed.select("source_file", "path", "header", "place", marks.alias("marks"), "odd", "text")
    whole = (F.col("marks") % 2 == 0) & (F.col("odd") == 0)
    pieces = F.array_sort(F.collect_list(F.struct("place", "text")))
    joined = (placed.where(~whole).groupBy("source_file", "path", F.expr("marks div 2"))
              .agg(F.max("header").alias("header"), F.min("place").alias("place"), F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
              .select("source_file", "path", "header", "place", "text", F.lit(True).alias("complete")))
    return placed.where(whole).select("source_file", "path", "header", "place", "text", whole.alias("complete")).union(joined)
