"""Per-payment amount features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_amount(c: Column) -> Column:
    """Null or NaN amount becomes 0.0."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def amount_feature_columns(received: Column, paid: Column) -> dict[str, Column]:
    """Ratio, signed/absolute difference, clipped and unclipped log amounts, round flag.

    ``log_amount_paid_raw`` is ln(1 + p) without clipping: null when p <= -1.
    ``is_round_amount`` counts 0 and negative multiples of 1000 as round.
    """
    return {
        "amount_ratio": F.when(paid > 0, received / (paid + F.lit(1e-9))).otherwise(F.lit(1.0)),
        "amount_diff": received - paid,
        "amount_abs_diff": F.abs(received - paid),
        "log_amount_paid": F.log1p(F.greatest(paid, F.lit(0.0))),
        "log_amount_recv": F.log1p(F.greatest(received, F.lit(0.0))),
        "log_amount_paid_raw": F.when(paid > -1, F.log1p(paid)),
        "is_round_amount": F.coalesce((paid % F.lit(1000.0) == 0).cast("int"), F.lit(0)),
    }
