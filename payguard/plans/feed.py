"""Jobs over the payment feed: ingest, exploration summaries and per-row features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import parse_feed_time
from ..operators import profile
from ..operators.features import with_amount_features, with_match_flags, with_time_features
from ..session import new_location
from ..schema import TRANSFERS_SCHEMA
from ..sources.feed import (INGEST_TRANSFERS_SQL, PAYMENTS_SQL, normalize_payments, payments, read_deliveries,
                            read_transfers, write_payments)


def ingest_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Read the feed with its declared schema, normalise it and write the typed payments table."""
    return write_payments(payments(spark, base), new_location(spark, "payments"))


def ingest_csv_feed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load delivered CSV files and write them as typed payments (delivered lines carry no id)."""
    path = new_location(spark, "payments")
    normalize_payments(read_deliveries(spark, paths)).drop("tx_id").write.parquet(path)
    return spark.read.parquet(path)


def _feed_with_time(spark: SparkSession, base: str) -> DataFrame:
    raw = read_transfers(spark, base)
    return raw.withColumn("ts", parse_feed_time(F.col("ts_text")))


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    """One-row overview of the feed: rows, columns, laundering rate, first and last payment time."""
    raw = read_transfers(spark, base)
    return profile.dataset_overview(raw.withColumn("ts", parse_feed_time(F.col("ts_text"))), len(raw.columns))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the raw feed: type, missing count and exact distinct count."""
    return profile.column_profile(read_transfers(spark, base))


def column_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the raw feed: type, missing count and sketched distinct count."""
    return profile.column_profile(read_transfers(spark, base), approx=True)


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Normal and laundering payment counts of the feed."""
    return profile.class_balance(read_transfers(spark, base))


def daily_label_rate(spark: SparkSession, base: str) -> DataFrame:
    """Payments and laundering rate per UTC calendar day."""
    return profile.daily_label_rate(_feed_with_time(spark, base))


def hourly_label_rate(spark: SparkSession, base: str) -> DataFrame:
    """Payments and laundering rate per hour of day."""
    return profile.hourly_label_rate(_feed_with_time(spark, base))


def log_amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Density of log paid amount per label over 60 equal bins."""
    return profile.log_amount_histogram(read_transfers(spark, base))


def payment_format_stats(spark: SparkSession, base: str) -> DataFrame:
    """Payment formats ranked by laundering rate, then volume."""
    return profile.category_rate_ranking(read_transfers(spark, base), "payment_format")


def payment_currency_stats(spark: SparkSession, base: str) -> DataFrame:
    """Payment currencies ranked by laundering rate, then volume."""
    return profile.category_rate_ranking(read_transfers(spark, base), "payment_currency")


def top_formats_currencies(spark: SparkSession, base: str) -> DataFrame:
    """The 15 riskiest payment formats and currencies."""
    raw = read_transfers(spark, base)
    return profile.top_categories(profile.category_rate_ranking(raw, "payment_format"),
                                  profile.category_rate_ranking(raw, "payment_currency"))


def time_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar features of every payment (UTC), with fixed values for unparsed times."""
    return with_time_features(payments(spark, base)).select(
        "tx_id", "hour", "day_of_week", "day_of_month", "is_weekend", "is_night")


def amount_features(spark: SparkSession, base: str) -> DataFrame:
    """Amount ratio, differences, clipped and unclipped logs and round-amount flag of every payment."""
    return with_amount_features(payments(spark, base)).select(
        "tx_id", "amount_ratio", "amount_diff", "amount_abs_diff", "log_amount_paid", "log_amount_recv",
        "log_amount_paid_raw", "is_round_amount")


def match_flags(spark: SparkSession, base: str) -> DataFrame:
    """Currency, bank and account match flags of every payment with their null rules."""
    return with_match_flags(payments(spark, base)).select(
        "tx_id", "currency_mismatch", "same_bank", "self_transfer", "same_currency", "same_currency_text")




# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------


_N = f"WITH n AS ({PAYMENTS_SQL})"

DATASET_OVERVIEW_SQL = f"""{_N}
SELECT count(*) AS n_rows, 13 AS n_columns, avg(CAST(is_laundering AS DOUBLE)) AS laundering_rate,
       min(ts) AS start_ts, max(ts) AS end_ts FROM n"""


def _profile_sql() -> str:
    parts = []
    for f in TRANSFERS_SCHEMA.fields:
        c = f.name
        is_double = f.dataType.simpleString() == "double"
        miss = f"({c} IS NULL OR isnan({c}))" if is_double else f"{c} IS NULL"
        kept = f"CASE WHEN NOT {miss} THEN {c} END"
        parts.append(f"SELECT '{c}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                     f"count(*) FILTER (WHERE {miss}) AS n_missing, "
                     f"count(DISTINCT {kept}) + CASE WHEN count(*) FILTER (WHERE {miss}) > 0 THEN 1 ELSE 0 END "
                     f"AS n_distinct FROM transfers")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

CLASS_BALANCE_SQL = """
SELECT 'Normal' AS class, count(*) FILTER (WHERE is_laundering = 0) AS n_rows FROM transfers
UNION ALL SELECT 'Laundering', count(*) FILTER (WHERE is_laundering = 1) FROM transfers"""

DAILY_LABEL_RATE_SQL = f"""{_N}
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows, avg(CAST(is_laundering AS DOUBLE)) AS laundering_rate
FROM n WHERE ts IS NOT NULL GROUP BY 1"""

HOURLY_LABEL_RATE_SQL = f"""{_N}
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_rows, avg(CAST(is_laundering AS DOUBLE)) AS laundering_rate
FROM n WHERE ts IS NOT NULL GROUP BY 1"""

LOG_AMOUNT_HISTOGRAM_SQL = """
WITH r AS (SELECT is_laundering AS label, ln(1 + greatest(amount_paid, 0.0)) AS x FROM transfers
           WHERE amount_paid IS NOT NULL AND NOT isnan(amount_paid) AND is_laundering IN (0, 1)),
g AS (SELECT min(x) AS lo, max(x) AS hi FROM r),
w AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 60 END AS width FROM g),
b AS (SELECT label, least(CAST(floor((x - lo) / width) AS INTEGER), 59) AS bin FROM r, w),
c AS (SELECT label, bin, count(*) AS n FROM b GROUP BY 1, 2),
l AS (SELECT label, count(*) AS label_rows FROM r GROUP BY 1),
grid AS (SELECT label, label_rows, CAST(i AS INTEGER) AS bin FROM l, range(60) t(i))
SELECT grid.label, grid.bin, lo + grid.bin * width AS bin_start, lo + (grid.bin + 1) * width AS bin_end,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (label_rows * width) AS density
FROM grid CROSS JOIN w LEFT JOIN c ON grid.label = c.label AND grid.bin = c.bin"""


def _rate_rank_sql(column: str) -> str:
    return f"""
SELECT {column}, count(*) AS n_rows, avg(CAST(is_laundering AS DOUBLE)) AS laundering_rate,
       CAST(row_number() OVER (ORDER BY avg(CAST(is_laundering AS DOUBLE)) DESC NULLS LAST, count(*) DESC,
                                        {column} ASC) AS INTEGER) AS position
FROM transfers WHERE {column} IS NOT NULL GROUP BY {column}"""


PAYMENT_FORMAT_STATS_SQL = _rate_rank_sql("payment_format")
PAYMENT_CURRENCY_STATS_SQL = _rate_rank_sql("payment_currency")
TOP_FORMATS_CURRENCIES_SQL = f"""
SELECT 'format' AS kind, payment_format AS value, n_rows, laundering_rate, position
FROM ({PAYMENT_FORMAT_STATS_SQL}) WHERE position <= 15
UNION ALL
SELECT 'currency', payment_currency, n_rows, laundering_rate, position
FROM ({PAYMENT_CURRENCY_STATS_SQL}) WHERE position <= 15"""

TIME_FEATURES_SQL = f"""{_N}
SELECT tx_id, CAST(coalesce(hour(ts), 0) AS INTEGER) AS hour,
       CAST(coalesce(isodow(ts) - 1, 0) AS INTEGER) AS day_of_week,
       CAST(coalesce(day(ts), 1) AS INTEGER) AS day_of_month,
       CAST(coalesce(isodow(ts) - 1, 0) >= 5 AS INTEGER) AS is_weekend,
       CAST(coalesce(hour(ts), 0) < 6 OR coalesce(hour(ts), 0) >= 22 AS INTEGER) AS is_night
FROM n"""

AMOUNT_FEATURES_SQL = f"""{_N}
SELECT tx_id,
  CASE WHEN amount_paid > 0 THEN amount_received / (amount_paid + 1e-9) ELSE 1.0 END AS amount_ratio,
  amount_received - amount_paid AS amount_diff, abs(amount_received - amount_paid) AS amount_abs_diff,
  ln(1 + greatest(amount_paid, 0.0)) AS log_amount_paid, ln(1 + greatest(amount_received, 0.0)) AS log_amount_recv,
  CASE WHEN amount_paid > -1 THEN ln(1 + amount_paid) END AS log_amount_paid_raw,
  CAST(amount_paid % 1000 = 0 AS INTEGER) AS is_round_amount
FROM n"""

MATCH_FLAGS_SQL = f"""{_N}
SELECT tx_id,
  coalesce(CAST(receiving_currency != payment_currency AS INTEGER), 1) AS currency_mismatch,
  coalesce(CAST(from_bank = to_bank AS INTEGER), 0) AS same_bank,
  coalesce(CAST(from_account = to_account AS INTEGER), 0) AS self_transfer,
  coalesce(CAST(receiving_currency = payment_currency AS INTEGER), 0) AS same_currency,
  CAST(receiving_currency IS NOT DISTINCT FROM payment_currency AS INTEGER) AS same_currency_text
FROM n"""
