"""Windowed monitors over served requests and scored predictions.

Each monitor is one aggregation written as a function of a DataFrame, so the same code
runs on a stream (with a watermark, emitting each window once it closes) and on a batch
table (the twin used for windows still open when the available input ends).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_files
from .runner import read_stream, run_available, stream_folder

LATENESS = "1 hour"
WINDOW = "5 minutes"
SLIDE = "1 minute"
WINDOW_SECONDS = 300.0

# Upper bounds (seconds) of the request-latency histogram buckets, the last one open-ended.
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]


def request_rate(requests: DataFrame) -> DataFrame:
    """Requests per (sliding 5-minute window, path, status) and their rate per second."""
    return (requests.groupBy(F.window("ts", WINDOW, SLIDE).alias("w"), "path", "status")
            .agg(F.count(F.lit(1)).alias("n_requests")))


def finish_request_rate(df: DataFrame) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "path", "status",
                     "n_requests", (F.col("n_requests") / F.lit(WINDOW_SECONDS)).alias("rate"))


def bucket_index(latency: Column) -> Column:
    """0-based index of the first bucket whose upper bound is >= the latency."""
    finite = LATENCY_BUCKETS[:-1]
    return F.size(F.filter(F.array(*[F.lit(b) for b in finite]), lambda b: b < latency))


def latency_buckets(requests: DataFrame) -> DataFrame:
    """Per (sliding window, path): request count and per-bucket latency counts."""
    idx = bucket_index(F.col("latency_seconds"))
    aggs = [F.count(F.when(idx == i, 1)).alias(f"b{i}") for i in range(len(LATENCY_BUCKETS))]
    return (requests.groupBy(F.window("ts", WINDOW, SLIDE).alias("w"), "path")
            .agg(F.count(F.lit(1)).alias("n_requests"), *aggs))


def bucket_quantile(counts: list[Column], total: Column, q: float) -> Column:
    """Histogram quantile: linear interpolation inside the first bucket whose cumulative count
    reaches q * total; the open last bucket gives the largest finite bound."""
    cum = []
    running = F.lit(0).cast("long")
    for c in counts:
        running = running + c
        cum.append(running)
    rank = F.lit(q) * total
    bounds = LATENCY_BUCKETS
    result = F.lit(None).cast("double")
    for i in reversed(range(len(bounds))):
        below = cum[i - 1] if i > 0 else F.lit(0)
        lower = bounds[i - 1] if i > 0 else 0.0
        if bounds[i] == float("inf"):
            value = F.lit(bounds[-2])
        else:
            value = F.lit(lower) + F.lit(bounds[i] - lower) * (rank - below) / counts[i]
        result = F.when(cum[i] >= rank, value).otherwise(result)
    return result


def finish_latency(df: DataFrame) -> DataFrame:
    counts = [F.col(f"b{i}") for i in range(len(LATENCY_BUCKETS))]
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "path",
                     "n_requests", bucket_quantile(counts, F.col("n_requests"), 0.95).alias("p95_seconds"))


def prediction_window_stats(predictions: DataFrame) -> DataFrame:
    """Per tumbling 5-minute window of created_at: totals by class, anomaly rate, mean probability."""
    return (predictions.groupBy(F.window("created_at", WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_predictions"),
                 F.count(F.when(F.col("predicted_class") == 0, 1)).alias("n_class_0"),
                 F.count(F.when(F.col("predicted_class") == 1, 1)).alias("n_class_1"),
                 F.count(F.when(F.col("anomaly_flag") == 1, 1)).alias("n_anomalies"),
                 F.avg("probability").alias("mean_probability")))


def finish_predictions(df: DataFrame) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_predictions",
                     "n_class_0", "n_class_1", (F.col("n_anomalies") / F.col("n_predictions")).alias("anomaly_rate"),
                     "mean_probability")


def windowed_monitor(spark: SparkSession, base: str, table: str, time_col: str, job: str, aggregate,
                     max_files: int | None = None) -> DataFrame:
    """Run ``aggregate`` over ``table`` as a stream with a 1-hour watermark and return every
    window: those the stream emitted on closing, plus the later ones, which are still open,
    computed by the same aggregation over the stored rows."""
    folder = stream_folder(spark, job, f"{base}/{table}")
    stream = read_stream(spark, base, table, max_files).withWatermark(time_col, LATENESS)
    run_available(aggregate(stream), folder)
    closed = spark.read.parquet(f"{folder}/out")
    last_closed = closed.agg(F.max("w.end").alias("end")).first()["end"]  # windows close in order
    path, files = table_files(spark, base, table)
    rows = spark.read.schema(stream.schema).option("pathGlobFilter", files).parquet(path)
    if last_closed is None:
        return aggregate(rows)
    # a window ends at most one window length after its rows
    rows = rows.where(F.col(time_col) > F.lit(last_closed) - F.expr(f"interval {WINDOW}"))
    return closed.unionByName(aggregate(rows).where(F.col("w.end") > F.lit(last_closed)))


def request_rate_windows(spark: SparkSession, base: str) -> DataFrame:
    """Requests per path and status in sliding five-minute windows, from the request stream."""
    return finish_request_rate(windowed_monitor(spark, base, "api_requests", "ts", "request_rate", request_rate))


def latency_p95_windows(spark: SparkSession, base: str) -> DataFrame:
    """Bucketed p95 latency per path in sliding five-minute windows, from the request stream."""
    return finish_latency(windowed_monitor(spark, base, "api_requests", "ts", "latency_p95", latency_buckets))


def prediction_windows(spark: SparkSession, base: str) -> DataFrame:
    """Prediction totals, anomaly rate and mean probability per five-minute window."""
    return finish_predictions(windowed_monitor(spark, base, "prediction_log", "created_at", "prediction_windows",
                                               prediction_window_stats))
