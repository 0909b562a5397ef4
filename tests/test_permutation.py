"""Features permuted by rank: every row gets its donor's values, wherever blocks are cut."""

import pytest
from pyspark.sql import functions as F

from payguard.operators.cumulative import running_totals


def test_running_totals_write_only_the_rows_asked_for(spark):
    df = spark.range(60).select((F.col("id") % 2).alias("part"), F.col("id").alias("v"), F.lit(1).alias("n"))
    all_rows = running_totals(df, ["part"], "v", ["n"], ranges=5, descending=True)
    some = running_totals(df, ["part"], "v", ["n"], ranges=5, descending=True, keep=F.col("v") % 7 == 0)
    assert sorted(some.collect()) == sorted(all_rows.where(F.col("v") % 7 == 0).collect())
    assert {r.v: r.n_cum for r in some.collect()}[7] == 27
