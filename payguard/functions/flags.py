"""Equality flags between the two sides of a payment, with the model's null rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_flag(a: Column, b: Column) -> Column:
    """1 only when both sides are non-null and equal, else 0."""
    return F.coalesce((a == b).cast("int"), F.lit(0))


def match_flag_columns(df_cols: dict[str, Column] | None = None) -> dict[str, Column]:
    c = df_cols or {n: F.col(n) for n in (
        "receiving_currency", "payment_currency", "from_bank", "to_bank", "from_account", "to_account")}
    rc, pc = c["receiving_currency"], c["payment_currency"]
    return {
        # a null on either side counts as a mismatch
        "currency_mismatch": F.coalesce((rc != pc).cast("int"), F.lit(1)),
        "same_bank": equal_flag(c["from_bank"], c["to_bank"]),
        "self_transfer": equal_flag(c["from_account"], c["to_account"]),
        "same_currency": equal_flag(rc, pc),
        # text comparison where two nulls read as the same text
        "same_currency_text": rc.eqNullSafe(pc).cast("int"),
    }
