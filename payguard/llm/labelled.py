"""A bounded, repeatable sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def sampled_texts(docs: DataFrame, labels: DataFrame, size: int, key: str = "doc_id", text: str = "text",
                  even: bool = False) -> DataFrame:
    """(text, label) of at most ``size`` labelled documents, those whose keys hash lowest.

    ``labels`` has columns key and label without nulls. Only the chosen keys, at most ``size``,
    are sent to the tasks that read texts. Of documents that repeat a key one counts. With
    ``even``, labels take turns, so that a rare one is not left out.
    """
    rows, order = labels.select(F.col(key).alias("_key"), "label", F.xxhash64(key).alias("code")), ["code", "_key", "label"]
    if even:
        # twice the sample's size of each label is more than its turns can take
        few = (F.col("code") / 2.0 ** 64 + 0.5) * F.col("n") < 2 * size
        turn = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        rows, order = rows.join(rows.groupBy("label").agg(F.count("*").alias("n")), "label").where(few).withColumn("turn", turn), ["turn", *order]
    chosen = rows.orderBy(*order).limit(size).select("_key", "label")
    found = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), F.col("key") == F.col("_key"))
    return found.groupBy("key", "label").agg(F.min("text").alias("text")).select("text", "label")
