"""The payments store: every delivered line once, divided by day, kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..schema import PAYMENT_COLUMNS
from ..session import path_exists
from ..sources.feed import PAYMENTS_SQL, normalize_payments
from .runner import read_stream, run_available, stream_folder


def add_to_store(batch: DataFrame, store: str) -> None:
    """Add the payments of ``batch`` whose tx_id the store does not hold yet.

    Copies of a line share its time, so only the days of the batch are looked up, and adding
    a batch again, whole or after a partial write, adds only what is missing.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("day", utc_day(F.col("ts"))).dropDuplicates(["tx_id"])
    if path_exists(spark, store):
        days = [r["day"] for r in rows.select("day").distinct().collect()]  # one value per calendar day
        held = spark.read.schema(rows.schema).parquet(store).where(F.col("day").isin(days) | F.col("day").isNull())
        rows = rows.join(held.select("tx_id"), "tx_id", "left_anti")
    rows.repartition("day", F.pmod("tx_id", F.lit(16))).write.mode("append").partitionBy("day").parquet(store)


def payment_store_load(spark: SparkSession, base: str, max_files: int | None = 64) -> DataFrame:
    """Load what has arrived of the feed into the payments store and return the store.

    The stream's checkpoint remembers which files are loaded, so a later run takes up where
    the last one stopped.
    """
    folder = stream_folder(spark, "payment_store", f"{base}/transfers")
    store = f"{folder}/store"
    arriving = normalize_payments(read_stream(spark, base, "transfers", max_files))
    run_available(arriving, folder, foreach_batch=lambda batch, _: add_to_store(batch, store))
    schema = arriving.withColumn("day", F.lit(None).cast("date")).schema
    return spark.read.schema(schema).parquet(store).select("tx_id", "day", *[c for c in PAYMENT_COLUMNS if c != "tx_id"])


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------

PAYMENT_STORE_SQL = f"""
WITH n AS ({PAYMENTS_SQL})
SELECT DISTINCT tx_id, CAST(ts AS DATE) AS day, n.* EXCLUDE (tx_id) FROM n"""
