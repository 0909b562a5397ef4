"""Small frame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row frame to every row of ``df`` (broadcast, one row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")

