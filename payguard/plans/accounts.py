"""Jobs for account statistics, category encodings and account history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts, encode, history
from ..operators.frames import one_row_join
from ..schema import CATEGORICAL_COLUMNS, HI_RATE_FILE, LO_RATE_FILE
from ..session import materialize
from ..sources.feed import PAYMENTS_SQL, payments


def _fit_apply(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Fit on the high-rate delivery file, apply to the low-rate one."""
    p = payments(spark, base)
    return p.where(F.col("source_file") == HI_RATE_FILE), p.where(F.col("source_file") == LO_RATE_FILE)


def sender_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per sending account (null as one group): count, total, mean, spread, distinct receivers."""
    return accounts.sender_stats(payments(spark, base))


def receiver_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per receiving account (null as one group): count, total, mean, distinct senders."""
    return accounts.receiver_stats(payments(spark, base))


def account_stats_named(spark: SparkSession, base: str) -> DataFrame:
    """Per named account and role: count, total, mean, spread, distinct counterparties."""
    return accounts.account_stats_named(payments(spark, base, clean_amounts=False))


def account_stat_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Fill-in defaults for unseen accounts: means over account groups of every statistic."""
    p = payments(spark, base)
    return accounts.account_stat_defaults(accounts.sender_stats(p), accounts.receiver_stats(p))


def account_features_joined(spark: SparkSession, base: str) -> DataFrame:
    """Statistics fitted on the high-rate file attached to the low-rate file's payments."""
    fit, apply = _fit_apply(spark, base)
    s, r = accounts.sender_stats(fit), accounts.receiver_stats(fit)
    out = accounts.join_account_stats(apply, s, r, accounts.account_stat_defaults(s, r))
    return out.select("tx_id", *accounts.SENDER_STATS[:5], "fanout_ratio", *accounts.RECEIVER_STATS, "fanin_ratio")


def approx_unique_counterparties(spark: SparkSession, base: str) -> DataFrame:
    """Per sender: row count and distinct receivers estimated in bounded memory."""
    return accounts.approx_unique_counterparties(payments(spark, base))


def category_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Frozen dictionary of five categorical columns: 'UNK' is 0, other values from 1."""
    return encode.category_dictionary(payments(spark, base))


def category_codes_unk(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary codes of the low-rate file's categories, fitted on the high-rate file (unknown 0)."""
    fit, apply = _fit_apply(spark, base)
    out = encode.encode_with_dictionary(apply, materialize(encode.category_dictionary(fit), "dictionary"))
    return out.select("tx_id", *[f"{c}_enc" for c in CATEGORICAL_COLUMNS])


def label_codes(spark: SparkSession, base: str) -> DataFrame:
    """Sorted codes from 0 for five categorical columns (null read as 'UNK')."""
    return encode.label_codes(payments(spark, base))


def apply_label_codes(spark: SparkSession, base: str) -> DataFrame:
    """Sorted codes of the low-rate file's categories, fitted on the high-rate file (unseen -1)."""
    fit, apply = _fit_apply(spark, base)
    out = encode.encode_with_label_codes(apply, materialize(encode.label_codes(fit), "label_codes"))
    return out.select("tx_id", *[f"{c}_code" for c in CATEGORICAL_COLUMNS])


def sender_history(spark: SparkSession, base: str) -> DataFrame:
    """Each payment's sender history over earlier lines: count, mean, spread, receivers, minutes."""
    return history.sender_history(payments(spark, base)).drop("copy_idx")


def receiver_history(spark: SparkSession, base: str) -> DataFrame:
    """Each payment's receiver history over earlier lines: count, mean, senders, minutes."""
    return history.receiver_history(payments(spark, base)).drop("copy_idx")


def account_turnover_usd(spark: SparkSession, base: str) -> DataFrame:
    """What each account sent and received in US dollars, at rates taken from the payments themselves."""
    return accounts.account_turnover(payments(spark, base))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------

_N = f"WITH n AS ({PAYMENTS_SQL})"
_FIT = "n.source_file = 'trans_hi.csv'"
_APPLY = "n.source_file = 'trans_li.csv'"

_SENDER_AGG = """count(*) AS sender_tx_count, sum(amount_paid) AS sender_total_paid,
  avg(amount_paid) AS sender_mean_paid, stddev_samp(amount_paid) AS sender_std_paid,
  count(DISTINCT to_account) AS sender_unique_recv"""
_RECEIVER_AGG = """count(*) AS recv_tx_count, sum(amount_received) AS recv_total_received,
  avg(amount_received) AS recv_mean_received, count(DISTINCT from_account) AS recv_unique_sender"""

SENDER_STATS_SQL = f"{_N} SELECT from_account, {_SENDER_AGG} FROM n GROUP BY from_account"
RECEIVER_STATS_SQL = f"{_N} SELECT to_account, {_RECEIVER_AGG} FROM n GROUP BY to_account"

ACCOUNT_STATS_NAMED_SQL = """
WITH r AS (
  SELECT from_account AS account, 'sender' AS role, CASE WHEN NOT isnan(amount_paid) THEN amount_paid END AS amount,
         to_account AS cp FROM transfers
  UNION ALL
  SELECT to_account, 'receiver', CASE WHEN NOT isnan(amount_received) THEN amount_received END, from_account
  FROM transfers)
SELECT account, role, count(*) AS tx_count, sum(amount) AS total_amount, avg(amount) AS mean_amount,
       stddev_samp(amount) AS std_amount, count(DISTINCT cp) AS unique_counterparties
FROM r WHERE account IS NOT NULL GROUP BY account, role"""

ACCOUNT_STAT_DEFAULTS_SQL = f"""{_N},
s AS (SELECT from_account, {_SENDER_AGG} FROM n GROUP BY from_account),
r AS (SELECT to_account, {_RECEIVER_AGG} FROM n GROUP BY to_account)
SELECT * FROM
 (SELECT coalesce(avg(sender_tx_count), 0) AS sender_tx_count, coalesce(avg(sender_total_paid), 0) AS sender_total_paid,
         coalesce(avg(sender_mean_paid), 0) AS sender_mean_paid, coalesce(avg(sender_std_paid), 0) AS sender_std_paid,
         coalesce(avg(sender_unique_recv), 0) AS sender_unique_recv FROM s),
 (SELECT coalesce(avg(recv_tx_count), 0) AS recv_tx_count, coalesce(avg(recv_total_received), 0) AS recv_total_received,
         coalesce(avg(recv_mean_received), 0) AS recv_mean_received,
         coalesce(avg(recv_unique_sender), 0) AS recv_unique_sender FROM r)"""

ACCOUNT_FEATURES_JOINED_SQL = f"""{_N},
s AS (SELECT from_account, {_SENDER_AGG} FROM n WHERE {_FIT} GROUP BY from_account),
r AS (SELECT to_account, {_RECEIVER_AGG} FROM n WHERE {_FIT} GROUP BY to_account),
d AS (SELECT * FROM
 (SELECT avg(sender_tx_count) AS d_stc, avg(sender_total_paid) AS d_stp, avg(sender_mean_paid) AS d_smp,
         avg(sender_std_paid) AS d_ssp, avg(sender_unique_recv) AS d_sur FROM s),
 (SELECT avg(recv_tx_count) AS d_rtc, avg(recv_total_received) AS d_rtr, avg(recv_mean_received) AS d_rmr,
         avg(recv_unique_sender) AS d_rus FROM r)),
j AS (
 SELECT n.tx_id, s.sender_tx_count IS NOT NULL AS s_hit, r.recv_tx_count IS NOT NULL AS r_hit,
        s.sender_tx_count, s.sender_total_paid, s.sender_mean_paid, s.sender_std_paid, s.sender_unique_recv,
        r.recv_tx_count, r.recv_total_received, r.recv_mean_received, r.recv_unique_sender, d.*
 FROM n LEFT JOIN s ON n.from_account IS NOT DISTINCT FROM s.from_account
        LEFT JOIN r ON n.to_account IS NOT DISTINCT FROM r.to_account
        CROSS JOIN d
 WHERE {_APPLY}),
f AS (
 SELECT tx_id,
   CAST(CASE WHEN s_hit THEN sender_tx_count ELSE coalesce(d_stc, 0) END AS DOUBLE) AS sender_tx_count,
   CASE WHEN s_hit THEN sender_total_paid ELSE coalesce(d_stp, 0) END AS sender_total_paid,
   CASE WHEN s_hit THEN sender_mean_paid ELSE coalesce(d_smp, 0) END AS sender_mean_paid,
   coalesce(CASE WHEN s_hit THEN sender_std_paid ELSE coalesce(d_ssp, 0) END, coalesce(d_ssp, 0)) AS sender_std_paid,
   CAST(CASE WHEN s_hit THEN sender_unique_recv ELSE coalesce(d_sur, 0) END AS DOUBLE) AS sender_unique_recv,
   CAST(CASE WHEN r_hit THEN recv_tx_count ELSE coalesce(d_rtc, 0) END AS DOUBLE) AS recv_tx_count,
   CASE WHEN r_hit THEN recv_total_received ELSE coalesce(d_rtr, 0) END AS recv_total_received,
   CASE WHEN r_hit THEN recv_mean_received ELSE coalesce(d_rmr, 0) END AS recv_mean_received,
   CAST(CASE WHEN r_hit THEN recv_unique_sender ELSE coalesce(d_rus, 0) END AS DOUBLE) AS recv_unique_sender
 FROM j)
SELECT tx_id, sender_tx_count, sender_total_paid, sender_mean_paid, sender_std_paid, sender_unique_recv,
       sender_unique_recv / (sender_tx_count + 1) AS fanout_ratio,
       recv_tx_count, recv_total_received, recv_mean_received, recv_unique_sender,
       recv_unique_sender / (recv_tx_count + 1) AS fanin_ratio
FROM f"""

_COLUMNS5 = ["payment_format", "receiving_currency", "payment_currency", "from_bank", "to_bank"]


def _dictionary_sql(where: str = "TRUE") -> str:
    parts = []
    for c in _COLUMNS5:
        parts.append(f"SELECT '{c}' AS column_name, 'UNK' AS value, 0 AS code")
        parts.append(f"""SELECT '{c}', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER)
  FROM (SELECT DISTINCT {c} AS value FROM n WHERE {where} AND {c} IS NOT NULL AND {c} != 'UNK')""")
    return "\n UNION ALL ".join(parts)


def _label_codes_sql(where: str = "TRUE") -> str:
    return "\n UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT coalesce({c}, 'UNK') AS value FROM n WHERE {where})""" for c in _COLUMNS5)


CATEGORY_DICTIONARY_SQL = f"{_N} {_dictionary_sql()}"
LABEL_CODES_SQL = f"{_N} {_label_codes_sql()}"

CATEGORY_CODES_UNK_SQL = f"""{_N}, d AS ({_dictionary_sql(_FIT)})
SELECT n.tx_id, """ + ", ".join(
    f"coalesce((SELECT code FROM d WHERE d.column_name = '{c}' AND d.value = n.{c}), 0) AS {c}_enc"
    for c in _COLUMNS5) + f" FROM n WHERE {_APPLY}"

APPLY_LABEL_CODES_SQL = f"""{_N}, d AS ({_label_codes_sql(_FIT)})
SELECT n.tx_id, """ + ", ".join(
    f"coalesce((SELECT code FROM d WHERE d.column_name = '{c}' AND d.value = coalesce(n.{c}, 'UNK')), -1) AS {c}_code"
    for c in _COLUMNS5) + f" FROM n WHERE {_APPLY}"


def _history_sql(key: str, other: str, amount: str, prefix: str, with_std: bool) -> str:
    std = (f"coalesce(stddev_pop({amount}) OVER w, 0.0) AS {prefix}_std_paid_prev," if with_std else "")
    names = {"sender": ("sender_tx_count_prev", "sender_mean_paid_prev", "sender_unique_receivers_prev",
                        "time_since_prev_sender_tx"),
             "receiver": ("receiver_tx_count_prev", "receiver_mean_received_prev", "receiver_unique_senders_prev",
                          "time_since_prev_receiver_tx")}[prefix]
    return f"""{_N},
o AS (SELECT *, row_number() OVER (ORDER BY tx_id) AS rid, coalesce({key}, 'UNK') AS k, coalesce({other}, 'UNK') AS c
      FROM n),
f AS (SELECT *, CAST(row_number() OVER (PARTITION BY k, c ORDER BY tx_id, rid) = 1 AS INTEGER) AS first_pair,
             lag(ts) OVER (PARTITION BY k ORDER BY tx_id, rid) AS prev_ts,
             count(*) OVER (PARTITION BY k ORDER BY tx_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS cnt
      FROM o)
SELECT tx_id, cnt AS {names[0]}, coalesce(avg({amount}) OVER w, 0.0) AS {names[1]}, {std}
       coalesce(sum(first_pair) OVER w, 0) AS {names[2]},
       CASE WHEN cnt = 0 OR prev_ts IS NULL OR ts IS NULL THEN 0.0
            ELSE greatest((epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0, 0.0) END AS {names[3]}
FROM f
WINDOW w AS (PARTITION BY k ORDER BY tx_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


SENDER_HISTORY_SQL = _history_sql("from_account", "to_account", "amount_paid", "sender", True)
RECEIVER_HISTORY_SQL = _history_sql("to_account", "from_account", "amount_received", "receiver", False)


def hot_accounts(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of the sender rows or of the receiver rows:
    the hub accounts whose history is split into segments and whose joins adaptive
    execution splits. One row per (role, account), null accounts as 'UNK'."""
    p = payments(spark, base)
    roles = F.array(F.struct(F.lit("sender").alias("role"), F.coalesce("from_account", F.lit("UNK")).alias("account")),
                    F.struct(F.lit("receiver").alias("role"), F.coalesce("to_account", F.lit("UNK")).alias("account")))
    counts = p.select(F.explode(roles).alias("r")).groupBy("r.role", "r.account").agg(F.count(F.lit(1)).alias("n_rows"))
    total = p.agg(F.count(F.lit(1)).alias("_all"))
    out = one_row_join(counts, total).withColumn("share", F.col("n_rows") / F.col("_all"))
    return out.where(F.col("share") >= min_share).select("role", "account", "n_rows", "share")


HOT_ACCOUNTS_SQL = f"""{_N},
r AS (SELECT 'sender' AS role, coalesce(from_account, 'UNK') AS account FROM n
      UNION ALL SELECT 'receiver', coalesce(to_account, 'UNK') FROM n)
SELECT role, account, count(*) AS n_rows, count(*) / (SELECT count(*) FROM n) AS share
FROM r GROUP BY role, account HAVING count(*) / (SELECT count(*) FROM n) >= 0.01"""

ACCOUNT_TURNOVER_USD_SQL = f"""{_N},
p AS (SELECT DISTINCT ON (tx_id) * FROM n),
rates AS (
  SELECT payment_currency AS currency, median(amount_received / amount_paid) AS rate FROM p
  WHERE receiving_currency = 'US Dollar' AND payment_currency <> 'US Dollar' AND amount_paid > 0 AND amount_received > 0
  GROUP BY payment_currency
  UNION ALL SELECT 'US Dollar', 1),
r AS (SELECT from_account AS account, amount_paid AS sent, 0 AS received, payment_currency AS currency FROM p
      UNION ALL SELECT to_account, 0, amount_received, receiving_currency FROM p)
SELECT account, coalesce(sum(sent * rate), 0) AS sent_usd, coalesce(sum(received * rate), 0) AS received_usd,
       count(*) FILTER (WHERE rate IS NULL) AS n_unconverted
FROM r LEFT JOIN rates USING (currency) WHERE account IS NOT NULL GROUP BY account"""
