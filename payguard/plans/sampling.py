"""Sampling jobs: training sets, splits, folds, reference samples and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling
from ..schema import PAYMENT_COLUMNS
from ..session import new_location
from ..sources.feed import check_feed_columns, normalize_payments, payments, read_transfers
from ..sources.snapshots import latest, replace, snapshot_folder, snapshot_key, write_once
from ..sources.tables import read_table

REFERENCE_ROWS = 50_000


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return payments(spark, base).where(F.col("is_laundering").isNotNull())


def imbalanced_sample(spark: SparkSession, base: str, max_rows: int = 300_000, min_positives: int = 500,
                      seed: int = 42) -> DataFrame:
    """Every laundering payment plus a seeded sample of normal ones within the row budget."""
    return sampling.imbalanced_sample(payments(spark, base), max_rows, min_positives, seed).select(*PAYMENT_COLUMNS)


def stratified_split(spark: SparkSession, base: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled payments split 80/20 into train and test with equal laundering shares."""
    items = _labelled(spark, base).select("tx_id", "is_laundering")
    return sampling.stratified_split(items, test_fraction, seed).select("tx_id", "is_laundering", "split")


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled payments dealt into five folds with equal laundering shares."""
    items = _labelled(spark, base).select("tx_id", "is_laundering")
    return sampling.stratified_folds(items, k, seed).select("tx_id", "is_laundering", "fold")


def stratified_sample_cap(spark: SparkSession, base: str, n: int = 200_000, seed: int = 42) -> DataFrame:
    """A label-stratified sample of a given size (plain sample when a class is too small)."""
    return sampling.stratified_sample(payments(spark, base), n, seed).select("tx_id", "is_laundering")


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Class weights of the rare laundering class."""
    return sampling.class_weights(payments(spark, base))


def random_reference_refresh(spark: SparkSession, base: str, n: int = REFERENCE_ROWS, seed: int = 42) -> DataFrame:
    """Replace the drift reference with rows drawn from the retraining sample."""
    return refresh_reference(spark, base, imbalanced_sample(spark, base, seed=seed), n, seed)


def refresh_reference(spark: SparkSession, base: str, sample: DataFrame, n: int = REFERENCE_ROWS, seed: int = 42) -> DataFrame:
    """Draw ``n`` rows of ``sample`` as the reference that drift checks of the feed use from now on."""
    drawn = sampling.smallest_by_hash(sample, n, seed + 1).select(*PAYMENT_COLUMNS)
    return replace(spark, snapshot_folder(spark, "drift_reference", snapshot_key(base.rstrip("/"))), drawn)


def drift_reference(spark: SparkSession, base: str) -> DataFrame:
    """What drift checks compare with: the reference refreshed last, else the first feed lines."""
    refreshed = latest(spark, snapshot_folder(spark, "drift_reference", snapshot_key(base.rstrip("/"))))
    return reference_snapshot(spark, base) if refreshed is None else refreshed


def build_training_dataset(spark: SparkSession, base: str, cap: int = 1_000_000, size: int = 200_000,
                           seed: int = 42) -> DataFrame:
    """First ``cap`` feed lines, a label-stratified sample of ``size`` rows, written as the
    processed training set (amounts kept as delivered)."""
    check_feed_columns(read_table(spark, base, "transfers", declared=False))
    head = sampling.first_lines(normalize_payments(read_transfers(spark, base), clean_amounts=False), cap)
    sample = sampling.stratified_sample(head, size, seed).select(*PAYMENT_COLUMNS)
    path = new_location(spark, "training_dataset")
    sample.write.parquet(path)
    return spark.read.parquet(path)


def reference_snapshot(spark: SparkSession, base: str, rows: int = REFERENCE_ROWS) -> DataFrame:
    """The first ``rows`` feed lines, normalised, written once per feed and reused afterwards."""
    folder = snapshot_folder(spark, "reference", snapshot_key(base.rstrip("/"), str(rows)))
    return write_once(spark, folder, lambda: sampling.first_lines(payments(spark, base), rows).select(*PAYMENT_COLUMNS))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE is_laundering = 1) AS n_pos, count(*) FILTER (WHERE is_laundering = 0) AS n_neg
           FROM transfers)
SELECT n_pos, n_neg, CASE WHEN n_pos > 0 THEN n_neg / n_pos END AS scale_pos_weight,
       CASE WHEN n_pos > 0 THEN (n_pos + n_neg) / (2 * n_pos) END AS weight_pos,
       CASE WHEN n_neg > 0 THEN (n_pos + n_neg) / (2 * n_neg) END AS weight_neg
FROM c"""
