"""Exploration summaries of a payments table: overview, column profile, label rates, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import utc_day, utc_hour
from .frames import one_row_join

#: Rows whose values one task tells apart.
TASK_ROWS = 200_000


def label_rate(label: str = "is_laundering"):
    """Mean of the non-null labels as a double (null when there are none)."""
    return F.avg(F.col(label).cast("double"))


def dataset_overview(df: DataFrame, n_columns: int, ts: str = "ts", label: str = "is_laundering") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(n_columns).alias("n_columns"),
                  label_rate(label).alias("laundering_rate"), F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"))


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per column: Spark type name, missing count (null, or NaN for doubles) and
    distinct count with all missing values together counted as one value.

    Both modes unpivot to (column, value text). The exact mode counts distinct pairs,
    deduplicated map-side before one shuffle; the approximate mode keeps one HyperLogLog++
    sketch per column, relative error ``rsd``, so its memory per column is fixed whatever
    the table size.
    """
    if approx:
        return _column_profile_sketch(df, rsd)
    return _column_profile_exact(df)


def _value_text(df: DataFrame, name: str):
    """A column's value as text for distinct counting; -0.0 reads as 0.0, as Spark groups doubles."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _profile_items(df: DataFrame) -> DataFrame:
    """(pos, column_name, data_type, missing, v): one row per cell, the value as text."""
    items = [F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      _is_missing(df, f.name).alias("missing"), _value_text(df, f.name).alias("v"))
             for i, f in enumerate(df.schema.fields)]
    return df.select(F.explode(F.array(*items)).alias("kv")).select("kv.*")


def _column_profile_exact(df: DataFrame) -> DataFrame:
    """Distinct (column, value) pairs, deduplicated map-side, then counted per column.

    Rows are dealt out first, so many to a task, because a task holds all distinct values of its rows."""
    few = df.repartition(df.count() // TASK_ROWS + 1, F.xxhash64(*df.columns))
    per_value = _profile_items(few).groupBy("pos", F.when(~F.col("missing"), F.col("v")).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("pos").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.count("v").alias("d"))
    columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type")) for f in df.schema.fields])
    return out.withColumn("column", F.get(columns, F.col("pos"))).select(
        "column.*", F.col("n_missing").cast("long"),
        (F.col("d") + F.when(F.col("n_missing") > 0, 1).otherwise(0)).cast("long").alias("n_distinct"))


def _column_profile_sketch(df: DataFrame, rsd: float) -> DataFrame:
    items = [F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      _is_missing(df, f.name).alias("missing"), _value_text(df, f.name).alias("v"))
             for i, f in enumerate(df.schema.fields)]
    long_df = df.select(F.explode(F.array(*items)).alias("kv")).select("kv.*")
    agg = long_df.groupBy("pos", "column_name", "data_type").agg(
        F.sum(F.col("missing").cast("long")).alias("n_missing"),
        F.approx_count_distinct(F.when(~F.col("missing"), F.col("v")), rsd).alias("d"))
    return agg.select("column_name", "data_type", "n_missing",
                      (F.col("d") + F.when(F.col("n_missing") > 0, 1).otherwise(0)).cast("long").alias("n_distinct_est"))


def class_balance(df: DataFrame, label: str = "is_laundering") -> DataFrame:
    y = F.col(label)
    agg = df.agg(F.count(F.when(y == 0, 1)).alias("n0"), F.count(F.when(y == 1, 1)).alias("n1"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("Normal").alias("class"), F.col("n0").cast("long").alias("n_rows")),
        F.struct(F.lit("Laundering").alias("class"), F.col("n1").cast("long").alias("n_rows")))).alias("r")).select("r.*")


def daily_label_rate(df: DataFrame, ts: str = "ts", label: str = "is_laundering") -> DataFrame:
    return (df.where(F.col(ts).isNotNull()).groupBy(utc_day(F.col(ts)).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), label_rate(label).alias("laundering_rate")))


def hourly_label_rate(df: DataFrame, ts: str = "ts", label: str = "is_laundering") -> DataFrame:
    return (df.where(F.col(ts).isNotNull()).groupBy(utc_hour(F.col(ts)).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"), label_rate(label).alias("laundering_rate")))


def log_amount_histogram(df: DataFrame, amount: str = "amount_paid", label: str = "is_laundering",
                         bins: int = 60) -> DataFrame:
    """Density of ln(1 + max(amount, 0)) per label over ``bins`` equal bins spanning both labels."""
    a, y = F.col(amount), F.col(label)
    rows = (df.where(a.isNotNull() & ~F.isnan(a) & y.isin(0, 1))
            .select(y.alias("label"), F.log1p(F.greatest(a, F.lit(0.0))).alias("x")))
    rng = rows.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise((F.col("hi") - F.col("lo")) / bins)
    rng = rng.select("lo", "hi", width.alias("width"))
    # the range is one row
    b = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")).cast("int"), F.lit(bins - 1))
    counts = one_row_join(rows, rng).groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    per_label = rows.groupBy("label").agg(F.count(F.lit(1)).alias("label_rows"))
    grid = (one_row_join(per_label, rng)
            .select("label", "label_rows", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    out = grid.join(counts, ["label", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select("label", "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"), "n",
                      (F.col("n") / (F.col("label_rows") * F.col("width"))).alias("density"))


def category_rate_ranking(df: DataFrame, column: str, label: str = "is_laundering") -> DataFrame:
    """Per value of ``column``: rows, label rate, and rank by rate desc (nulls last), rows desc, value."""
    stats = (df.where(F.col(column).isNotNull()).groupBy(column)
             .agg(F.count(F.lit(1)).alias("n_rows"), label_rate(label).alias("laundering_rate")))
    # one row per distinct category: a small table ranked in one task
    w = Window.orderBy(F.col("laundering_rate").desc_nulls_last(), F.col("n_rows").desc(), F.col(column).asc())
    return stats.withColumn("position", F.row_number().over(w))


def top_categories(formats: DataFrame, currencies: DataFrame, k: int = 15) -> DataFrame:
    f = formats.where(F.col("position") <= k).select(
        F.lit("format").alias("kind"), F.col("payment_format").alias("value"), "n_rows", "laundering_rate", "position")
    c = currencies.where(F.col("position") <= k).select(
        F.lit("currency").alias("kind"), F.col("payment_currency").alias("value"), "n_rows", "laundering_rate",
        "position")
    return f.unionByName(c)

