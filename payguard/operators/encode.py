"""Category dictionaries and their application to new payments.

Dictionaries hold one row per distinct category value, a set bounded by the categories
themselves (currencies, formats, bank codes), not by the payment volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CATEGORICAL_COLUMNS, UNKNOWN


def _long_values(df: DataFrame, columns: Sequence[str], null_as_unknown: bool) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column_name"),
                      (F.coalesce(F.col(c), F.lit(UNKNOWN)) if null_as_unknown else F.col(c)).alias("value"))
             for c in columns]
    return df.select(F.explode(F.array(*items)).alias("kv")).select("kv.*")


def category_dictionary(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Per column: ('UNK', 0), then every other non-null value numbered from 1 in code-point order."""
    spark = df.sparkSession
    seen = (_long_values(df, columns, False).where(F.col("value").isNotNull() & (F.col("value") != UNKNOWN))
            .distinct())
    w = Window.partitionBy("column_name").orderBy("value")
    coded = seen.withColumn("code", F.row_number().over(w).cast("int"))
    unk = spark.createDataFrame([(c, UNKNOWN, 0) for c in columns], "column_name string, value string, code int")
    return unk.unionByName(coded)


def label_codes(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Per column: null read as 'UNK', distinct values numbered from 0 in code-point order."""
    seen = _long_values(df, columns, True).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return seen.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_codes(df: DataFrame, dictionary: DataFrame, columns: Sequence[str], suffix: str, missing: int,
                null_as_unknown: bool) -> DataFrame:
    """Add ``<column><suffix>`` codes from ``dictionary``; unmatched values get ``missing``.

    Spark sees the dictionary's size and picks the join."""
    out = df
    for c in columns:
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        key = F.coalesce(F.col(c), F.lit(UNKNOWN)) if null_as_unknown else F.col(c)
        out = out.join(d, key == F.col(f"_v_{c}"), "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_c_{c}"), F.lit(missing)).cast("int"))
        out = out.drop(f"_v_{c}", f"_c_{c}")
    return out


def encode_with_dictionary(df: DataFrame, dictionary: DataFrame,
                           columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``<column>_enc``: the fitted code, 0 for null or unseen values."""
    return apply_codes(df, dictionary, columns, "_enc", 0, False)


def encode_with_label_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``<column>_code``: null read as 'UNK', the fitted code, -1 for unseen values."""
    return apply_codes(df, codes, columns, "_code", -1, True)
