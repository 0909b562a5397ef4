"""Schemas and fixed column lists of the payment data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw payment feed as delivered (one row per delivered line).
TRANSFERS_SCHEMA = T.StructType([
    T.StructField("tx_id", T.LongType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("ts_text", T.StringType()),
    T.StructField("from_bank", T.StringType()),
    T.StructField("from_account", T.StringType()),
    T.StructField("to_bank", T.StringType()),
    T.StructField("to_account", T.StringType()),
    T.StructField("amount_received", T.DoubleType()),
    T.StructField("receiving_currency", T.StringType()),
    T.StructField("amount_paid", T.DoubleType()),
    T.StructField("payment_currency", T.StringType()),
    T.StructField("payment_format", T.StringType()),
    T.StructField("is_laundering", T.IntegerType()),
])

# Normalised payments table: typed time, amounts without nulls.
PAYMENTS_SCHEMA = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("from_bank", T.StringType()),
    T.StructField("from_account", T.StringType()),
    T.StructField("to_bank", T.StringType()),
    T.StructField("to_account", T.StringType()),
    T.StructField("amount_received", T.DoubleType()),
    T.StructField("receiving_currency", T.StringType()),
    T.StructField("amount_paid", T.DoubleType()),
    T.StructField("payment_currency", T.StringType()),
    T.StructField("payment_format", T.StringType()),
    T.StructField("is_laundering", T.IntegerType()),
])
PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

INBOUND_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("payload_json", T.StringType(), False),
    T.StructField("probability", T.DoubleType(), False),
    T.StructField("predicted_class", T.IntegerType(), False),
    T.StructField("anomaly_flag", T.IntegerType(), False),
    T.StructField("drift_flag", T.IntegerType(), False),
    T.StructField("actual_label", T.IntegerType()),
])

LABEL_FEEDBACK_SCHEMA = T.StructType([
    T.StructField("feedback_id", T.LongType(), False),
    T.StructField("prediction_id", T.LongType(), False),
    T.StructField("label", T.IntegerType()),
    T.StructField("received_at", T.TimestampType(), False),
])

DRIFT_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("drift_type", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("score", T.DoubleType()),
    T.StructField("threshold", T.DoubleType(), False),
    T.StructField("report_json", T.StringType(), False),
    T.StructField("report_html", T.StringType(), False),
    T.StructField("details_json", T.StringType()),
])

JOB_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("job_id", T.LongType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("run_ref", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("metrics_json", T.StringType()),
])

TRACKING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("experiment_id", T.StringType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

API_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("method", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("latency_seconds", T.DoubleType(), False),
])

TABLE_SCHEMAS = {
    "transfers": TRANSFERS_SCHEMA,
    "inbound_records": INBOUND_RECORDS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "label_feedback": LABEL_FEEDBACK_SCHEMA,
    "drift_log": DRIFT_LOG_SCHEMA,
    "job_events": JOB_EVENTS_SCHEMA,
    "tracking_lines": TRACKING_LINES_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
}

# Display names of the delivered CSV files, in file column order.
FEED_DISPLAY_COLUMNS = [
    "Timestamp", "From Bank", "Account", "To Bank", "Account.1", "Amount Received",
    "Receiving Currency", "Amount Paid", "Payment Currency", "Payment Format", "Is Laundering",
]
# Canonical names of the same CSV columns, by position.
FEED_CSV_COLUMNS = [
    "ts_text", "from_bank", "from_account", "to_bank", "to_account", "amount_received",
    "receiving_currency", "amount_paid", "payment_currency", "payment_format", "is_laundering",
]

# The five categorical columns encoded for the models, in model order.
CATEGORICAL_COLUMNS = ["payment_format", "receiving_currency", "payment_currency", "from_bank", "to_bank"]

# Drift feature sets: raw numeric, raw categorical and stable engineered features, in report order.
DRIFT_NUMERIC = ["amount_received", "amount_paid"]
DRIFT_CATEGORICAL = ["receiving_currency", "payment_currency", "payment_format", "from_bank", "to_bank"]
DRIFT_ENGINEERED = [
    "hour", "day_of_week", "day_of_month", "is_weekend", "is_night", "amount_ratio", "amount_diff",
    "log_amount_paid", "log_amount_recv", "is_round_amount", "currency_mismatch", "same_bank",
    "self_transfer",
]

HI_RATE_FILE = "trans_hi.csv"
LO_RATE_FILE = "trans_li.csv"
UNKNOWN = "UNK"
