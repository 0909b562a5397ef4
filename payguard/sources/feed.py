"""The raw payment feed: typed read, CSV delivery files, normalisation into payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.amounts import clean_amount
from ..operators.sampling import first_lines
from ..functions.time import parse_feed_time
from ..schema import FEED_CSV_COLUMNS, PAYMENT_COLUMNS, TRANSFERS_SCHEMA
from ..session import path_exists
from .csv_records import csv_records
from .tables import read_table

TEXT_COLUMNS = ["from_bank", "from_account", "to_bank", "to_account",
                "receiving_currency", "payment_currency", "payment_format"]


def read_transfers(spark: SparkSession, base: str) -> DataFrame:
    """The raw feed table with its declared schema."""
    return read_table(spark, base, "transfers")


def normalize_payments(raw: DataFrame, clean_amounts: bool = True, time_parser=parse_feed_time) -> DataFrame:
    """Raw feed rows to typed payments.

    Time text is parsed as ``yyyy/M/d H:m`` (one- or two-digit parts) in UTC; anything
    else gives a null time. With ``clean_amounts`` a null or NaN amount becomes 0.0
    (the live model's rule); without it amounts stay as given (the offline rule). Text
    passes unchanged and the label stays nullable. Columns absent from the input are
    added as nulls, except the label, which must be present.
    """
    cols = set(raw.columns)

    def text(name: str):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    def amount(name: str):
        c = F.col(name).cast("double") if name in cols else F.lit(None).cast("double")
        return clean_amount(c) if clean_amounts else F.when(~F.isnan(c), c)

    ts_text = F.col("ts_text") if "ts_text" in cols else F.lit(None).cast("string")
    return raw.select(
        F.col("tx_id").cast("long").alias("tx_id") if "tx_id" in cols else F.lit(None).cast("long").alias("tx_id"),
        text("source_file").alias("source_file"),
        time_parser(ts_text).alias("ts"),
        *[text(c).alias(c) for c in TEXT_COLUMNS[:4]],
        amount("amount_received").alias("amount_received"),
        text("receiving_currency").alias("receiving_currency"),
        amount("amount_paid").alias("amount_paid"),
        text("payment_currency").alias("payment_currency"),
        text("payment_format").alias("payment_format"),
        F.col("is_laundering").cast("int").alias("is_laundering"),
    )


def payments(spark: SparkSession, base: str, clean_amounts: bool = True) -> DataFrame:
    """Normalised payments straight from the feed table in ``base``."""
    return normalize_payments(read_transfers(spark, base), clean_amounts)


def write_payments(df: DataFrame, path: str) -> DataFrame:
    """Write the typed payments table and return it read back from storage."""
    df.select(*PAYMENT_COLUMNS).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Raw feed rows of delivered CSV files, taken by position under whatever header they have.

    ``source_file`` is the delivery's name and ``place`` grows along its lines. Missing deliveries are
    skipped; none at all is an error, and so is a header or record that does not have eleven
    fields. Quoted text may hold line breaks; empty text reads as null.
    """
    found = [p for p in paths if path_exists(spark, p)]
    if not found:
        raise FileNotFoundError(f"no transaction files found among {list(paths)}")
    casts = {"amount_received": "double", "amount_paid": "double", "is_laundering": "int"}
    return csv_records(spark, found, FEED_CSV_COLUMNS).select(
        "source_file", "place", *[F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.nullif(F.col(c), F.lit("")).alias(c)
                                  for c in FEED_CSV_COLUMNS])


def read_feed_csv(spark: SparkSession, paths: Sequence[str], line_offset_step: int = 10**12) -> DataFrame:
    """Delivered CSV files (see ``read_deliveries``) with a ``tx_id`` that follows the order of
    ``paths``, then of a delivery's part files, then of their lines."""
    names = F.array(*[F.lit(p.rstrip("/").rsplit("/", 1)[-1]) for p in paths])
    first = (F.array_position(names, F.col("source_file")) - 1) * F.lit(line_offset_step)
    return read_deliveries(spark, paths).select((first + F.col("place")).alias("tx_id"), "source_file", *FEED_CSV_COLUMNS)


def check_feed_columns(df: DataFrame, expected: int = len(TRANSFERS_SCHEMA.fields)) -> DataFrame:
    """Fail when the feed does not have the expected number of columns."""
    if len(df.columns) != expected:
        raise ValueError(f"expected {expected} feed columns, found {len(df.columns)}")
    return df


# Reference SQL (DuckDB) for the normalised payments: the body of a ``WITH n AS (...)`` CTE
# over the ``transfers`` table, used by the SQL checks of the queries built on payments.
_TS = r"'^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$'"
PAYMENTS_SQL = f"""
SELECT tx_id, source_file,
  CASE WHEN regexp_matches(ts_text, {_TS}) THEN try(make_timestamp(
    CAST(regexp_extract(ts_text, {_TS}, 1) AS BIGINT), CAST(regexp_extract(ts_text, {_TS}, 2) AS BIGINT),
    CAST(regexp_extract(ts_text, {_TS}, 3) AS BIGINT), CAST(regexp_extract(ts_text, {_TS}, 4) AS BIGINT),
    CAST(regexp_extract(ts_text, {_TS}, 5) AS BIGINT), 0)) END AS ts,
  from_bank, from_account, to_bank, to_account,
  CASE WHEN amount_received IS NULL OR isnan(amount_received) THEN 0.0 ELSE amount_received END AS amount_received,
  receiving_currency,
  CASE WHEN amount_paid IS NULL OR isnan(amount_paid) THEN 0.0 ELSE amount_paid END AS amount_paid,
  payment_currency, payment_format, is_laundering
FROM transfers
"""

INGEST_TRANSFERS_SQL = f"WITH n AS ({PAYMENTS_SQL}) SELECT * FROM n"


def load_feed(spark: SparkSession, paths: Sequence[str], nrows: int | None = None,
              clean_amounts: bool = True) -> DataFrame:
    """Delivered CSV files as payments; with ``nrows`` only the first lines over the files
    in file order (each file's lines in order), however many files that spans."""
    rows = normalize_payments(read_feed_csv(spark, paths), clean_amounts)
    return first_lines(rows, nrows) if nrows is not None else rows
