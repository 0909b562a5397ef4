"""Per-payment features: calendar, amounts and match flags as native columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import amount_feature_columns
from ..functions.flags import match_flag_columns
from ..functions.time import time_feature_columns


def with_time_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns(time_feature_columns(F.col(ts)))


def with_amount_features(df: DataFrame) -> DataFrame:
    return df.withColumns(amount_feature_columns(F.col("amount_received"), F.col("amount_paid")))


def with_match_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(match_flag_columns())


def with_row_features(df: DataFrame) -> DataFrame:
    """All per-row features of a payments frame (calendar, amounts, match flags)."""
    cols = {}
    cols.update(time_feature_columns(F.col("ts")))
    cols.update(amount_feature_columns(F.col("amount_received"), F.col("amount_paid")))
    cols.update(match_flag_columns())
    return df.withColumns(cols)
