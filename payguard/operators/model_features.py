"""Model input tables built from payments.

- live (29 columns): calendar, amount and match features, account statistics fitted on
  training rows with table-level defaults, and dictionary codes (unknown = 0);
- history (27 columns): raw fields, calendar and amount features and each payment's
  sender/receiver history, with absent or infinite inputs set to zero;
- offline (17 columns): ten numeric features and seven categorical columns kept as text;
- fold (29 columns): as live, with unclipped logs, statistics over named accounts only
  (zero-filled spread) and sorted label codes, for out-of-fold training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import amount_feature_columns
from ..functions.flags import match_flag_columns
from ..functions.time import time_feature_columns
from ..schema import CATEGORICAL_COLUMNS, UNKNOWN
from . import accounts, encode, history
from ..session import materialize

TIME_FEATURES = ["hour", "day_of_week", "day_of_month", "is_weekend", "is_night"]
AMOUNT_FEATURES = ["amount_ratio", "amount_diff", "log_amount_paid", "log_amount_recv", "is_round_amount"]
FLAG_FEATURES = ["currency_mismatch", "same_bank", "self_transfer"]
SENDER_FEATURES = accounts.SENDER_STATS + ["fanout_ratio"]
RECEIVER_FEATURES = accounts.RECEIVER_STATS + ["fanin_ratio"]
LIVE_FEATURES = (TIME_FEATURES + AMOUNT_FEATURES + FLAG_FEATURES + SENDER_FEATURES + RECEIVER_FEATURES
                 + [f"{c}_enc" for c in CATEGORICAL_COLUMNS])
FOLD_FEATURES = LIVE_FEATURES[:-5] + [f"{c}_code" for c in CATEGORICAL_COLUMNS]
HISTORY_NUMERIC = [
    "amount_received", "amount_paid", "in_known_pattern", "hour", "dayofweek", "day", "is_weekend",
    "log_amt_received", "log_amt_paid", "amount_abs_diff", "same_currency", "sender_tx_count_prev",
    "receiver_tx_count_prev", "sender_mean_paid_prev", "sender_std_paid_prev", "receiver_mean_received_prev",
    "time_since_prev_sender_tx", "time_since_prev_receiver_tx", "sender_unique_receivers_prev",
    "receiver_unique_senders_prev",
]
HISTORY_COLUMNS = [
    "from_bank", "from_account", "to_bank", "to_account", "amount_received", "receiving_currency", "amount_paid",
    "payment_currency", "payment_format", "in_known_pattern", "hour", "dayofweek", "day", "is_weekend",
    "log_amt_received", "log_amt_paid", "amount_abs_diff", "same_currency", "sender_tx_count_prev",
    "receiver_tx_count_prev", "sender_mean_paid_prev", "sender_std_paid_prev", "receiver_mean_received_prev",
    "time_since_prev_sender_tx", "time_since_prev_receiver_tx", "sender_unique_receivers_prev",
    "receiver_unique_senders_prev",
]
OFFLINE_NUMERIC = ["hour", "dayofweek", "day", "is_weekend", "amount_received", "amount_paid",
                   "log_amt_received", "log_amt_paid", "amount_abs_diff", "same_currency"]
OFFLINE_CATEGORICAL = ["from_bank", "to_bank", "from_account", "to_account", "receiving_currency",
                       "payment_currency", "payment_format"]


@dataclass
class Preprocessor:
    """Fitted state of the live features: account statistics, their defaults, dictionary."""
    senders: DataFrame
    receivers: DataFrame
    defaults: DataFrame
    dictionary: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame, store: bool = True) -> "Preprocessor":
        """Fit on payments; with ``store`` the fitted tables are written once under the storage
        root (as a fitted model is saved), so every later join reads them instead of
        recomputing the statistics from the payments."""
        stored = (lambda df: materialize(df, "preprocessor")) if store else (lambda df: df)
        s, r = stored(accounts.sender_stats(payments)), stored(accounts.receiver_stats(payments))
        return cls(s, r, stored(accounts.account_stat_defaults(s, r)), stored(encode.category_dictionary(payments)))

    def save(self, path: str) -> None:
        for name in ("senders", "receivers", "defaults", "dictionary"):
            getattr(self, name).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark, path: str) -> "Preprocessor":
        return cls(*[spark.read.parquet(f"{path}/{n}") for n in ("senders", "receivers", "defaults", "dictionary")])


def row_features(df: DataFrame) -> DataFrame:
    """Features of times and amounts. They are wider than what they come from, so they are added after any shuffle."""
    return df.withColumns(time_feature_columns(F.col("ts")) | amount_feature_columns(F.col("amount_received"), F.col("amount_paid")))


def live_features(payments: DataFrame, pre: Preprocessor) -> DataFrame:
    """Payments plus the 29 live model features (and the original columns).

    Codes and flags come first, so that the joins by account need not shuffle banks and currencies as text."""
    out = encode.encode_with_dictionary(payments, pre.dictionary).withColumns(match_flag_columns())
    out = row_features(accounts.join_account_stats(out, pre.senders, pre.receivers, pre.defaults))
    return out.withColumns({c: F.col(c).cast("double") for c in LIVE_FEATURES})


def history_features(payments: DataFrame, segment_rows: int = history.DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """The 27-column history model input (plus tx_id and the label), in fixed column order."""
    out = history.with_account_history(payments.drop("source_file"), segment_rows)
    ts = time_feature_columns(F.col("ts"))
    text_or = {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in ("from_bank", "to_bank")}
    out = out.withColumns(text_or).withColumns({
        "in_known_pattern": F.lit(0), "hour": ts["hour"], "dayofweek": ts["day_of_week"], "day": ts["day_of_month"],
        "is_weekend": ts["is_weekend"],
        "log_amt_received": F.log1p(F.greatest(F.col("amount_received"), F.lit(0.0))),
        "log_amt_paid": F.log1p(F.greatest(F.col("amount_paid"), F.lit(0.0))),
        "amount_abs_diff": F.abs(F.col("amount_received") - F.col("amount_paid")),
        "same_currency": match_flag_columns()["same_currency"]})
    inf = float("inf")
    fixed = {c: F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
                       | F.col(c).cast("double").isin(inf, -inf), F.lit(0)).otherwise(F.col(c))
             for c in HISTORY_NUMERIC}
    fixed.update({c: F.coalesce(F.col(c), F.lit("0")) for c in
                  ("receiving_currency", "payment_currency", "payment_format")})
    out = out.withColumns(fixed)
    return out.select("tx_id", *HISTORY_COLUMNS, "is_laundering")


def offline_features(raw_payments: DataFrame) -> DataFrame:
    """The 17-column offline table: ten numeric features, seven text columns; label as ``label``."""
    ts = time_feature_columns(F.col("ts"))
    ar = F.coalesce(F.col("amount_received"), F.lit(0.0))
    ap = F.coalesce(F.col("amount_paid"), F.lit(0.0))
    out = raw_payments.withColumns({
        "hour": ts["hour"], "dayofweek": ts["day_of_week"], "day": ts["day_of_month"],
        "is_weekend": ts["is_weekend"],
        "amount_received": ar, "amount_paid": ap,
        "log_amt_received": F.log1p(F.greatest(ar, F.lit(0.0))), "log_amt_paid": F.log1p(F.greatest(ap, F.lit(0.0))),
        "amount_abs_diff": F.abs(ap - ar), "same_currency": match_flag_columns()["same_currency_text"]})
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in OFFLINE_CATEGORICAL})
    return out.select("tx_id", *OFFLINE_NUMERIC, *OFFLINE_CATEGORICAL, F.col("is_laundering").alias("label"))


def fold_features(payments: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The 29-column out-of-fold table of ``rows`` (all payments by default), statistics and codes
    over all payments (named accounts only)."""
    codes = materialize(encode.label_codes(payments), "label_codes")  # read by five joins
    out = encode.encode_with_label_codes(payments if rows is None else rows, codes).withColumns(match_flag_columns())
    s = accounts.sender_stats(payments.where(F.col("from_account").isNotNull()))
    r = accounts.receiver_stats(payments.where(F.col("to_account").isNotNull()))
    out = row_features(out.join(r, "to_account", "left").join(s, "from_account", "left"))
    out = out.withColumns({
        "log_amount_paid": F.when(F.col("amount_paid") > -1, F.log1p("amount_paid")),
        "log_amount_recv": F.when(F.col("amount_received") > -1, F.log1p("amount_received")),
        "sender_std_paid": F.coalesce(F.col("sender_std_paid"), F.lit(0.0)),
        "fanout_ratio": F.col("sender_unique_recv") / (F.col("sender_tx_count") + 1),
        "fanin_ratio": F.col("recv_unique_sender") / (F.col("recv_tx_count") + 1)})
    return out.withColumns({c: F.col(c).cast("double") for c in FOLD_FEATURES})
