"""Jobs over raw scoring requests: validation with quarantine, strict check, normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_location
from ..sources.inbound import normalize_records, strict_check, validate_records
from ..sources.tables import read_table


def validate_inbound_records(spark: SparkSession, base: str, quarantine: bool = True) -> DataFrame:
    """Accept or reject each request (JSON object or not); rejects are written to a
    quarantine table with their reason and original body."""
    checked = validate_records(read_table(spark, base, "inbound_records"))
    if quarantine:
        rejected = checked.where(~F.col("valid")).select("record_id", "received_at", "body", "reason")
        rejected.write.parquet(new_location(spark, "quarantine/inbound_records"))
    return checked.select("record_id", "valid", "reason")


def strict_record_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each request meets the batch API's strict record rules."""
    return strict_check(read_table(spark, base, "inbound_records")).select("record_id", "valid")


def normalize_inbound_records(spark: SparkSession, base: str) -> DataFrame:
    """Accepted requests as payment rows, display or snake_case keys, missing fields filled."""
    checked = validate_records(read_table(spark, base, "inbound_records"))
    return normalize_records(checked.where(F.col("valid")))


def rejected_inbound_records(spark: SparkSession, base: str) -> DataFrame:
    """Requests that fail validation, with the reason and the original body (the quarantine)."""
    checked = validate_records(read_table(spark, base, "inbound_records"))
    return checked.where(~F.col("valid")).select("record_id", "received_at", "body", "reason")
