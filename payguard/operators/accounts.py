"""Per-account statistics, their fill-in defaults, and joining them onto payments.

Most accounts have few payments, which go straight to the task that sums them up. Hub
accounts are told apart: theirs are summed by counterparty in many tasks first, so a hub never
reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .cumulative import running_totals
from .frames import one_row_join

SENDER_STATS = ["sender_tx_count", "sender_total_paid", "sender_mean_paid", "sender_std_paid", "sender_unique_recv"]
RECEIVER_STATS = ["recv_tx_count", "recv_total_received", "recv_mean_received", "recv_unique_sender"]


#: An account with at least one in so many payments is a hub.
HUB_PART = 1000
#: Payments summed up by one task, on average: what a task holds does not grow with the feed.
TASK_ROWS = 200_000


def _by_account(payments: DataFrame, key: str, other: str, amount: str, **totals: Column) -> DataFrame:
    """``totals`` for each value of ``key``. Payments of all accounts but hubs are shuffled once, by account.

    A sketch of frequent values finds the hubs; null counts as one."""
    found = payments.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({key}, {HUB_PART})").alias("top")).first()
    hubs = [r["item"] for r in found["top"] or [] if r["item"] is not None and r["count"] * HUB_PART >= found["n"]]
    hub = F.col(key).isNull() | F.col(key).isin(hubs)
    rows = payments.select(key, other, amount)
    columns = [total.alias(name) for name, total in totals.items()]
    few = rows.where(~hub).repartition(found["n"] // TASK_ROWS + 1, key)
    return few.groupBy(key).agg(*columns).unionByName(rows.where(hub).groupBy(key).agg(*columns))


def sender_stats(payments: DataFrame) -> DataFrame:
    """One row per from_account (null is a group): count, total, mean, sample std, distinct receivers."""
    return _by_account(
        payments, "from_account", "to_account", "amount_paid",
        sender_tx_count=F.count(F.lit(1)), sender_total_paid=F.sum("amount_paid"), sender_mean_paid=F.avg("amount_paid"),
        sender_std_paid=F.stddev_samp("amount_paid"), sender_unique_recv=F.countDistinct("to_account"))


def receiver_stats(payments: DataFrame) -> DataFrame:
    """One row per to_account (null is a group): count, total, mean, distinct senders."""
    return _by_account(
        payments, "to_account", "from_account", "amount_received",
        recv_tx_count=F.count(F.lit(1)), recv_total_received=F.sum("amount_received"), recv_mean_received=F.avg("amount_received"),
        recv_unique_sender=F.countDistinct("from_account"))


def account_stats_named(payments: DataFrame) -> DataFrame:
    """Offline statistics per (account, role), null accounts left out, NaN amounts as null."""
    def of(role: str, key: str, other: str, amount: str) -> DataFrame:
        known = F.when(~F.isnan(amount), F.col(amount))
        stats = _by_account(
            payments.where(F.col(key).isNotNull()), key, other, amount,
            tx_count=F.count(F.lit(1)), total_amount=F.sum(known), mean_amount=F.avg(known), std_amount=F.stddev_samp(known),
            unique_counterparties=F.countDistinct(other))
        return stats.select(F.col(key).alias("account"), F.lit(role).alias("role"), *stats.columns[1:])

    return of("sender", "from_account", "to_account", "amount_paid").unionByName(
        of("receiver", "to_account", "from_account", "amount_received"))


def account_stat_defaults(senders: DataFrame, receivers: DataFrame) -> DataFrame:
    """Mean over account groups (null group included) of every statistic; no values gives 0."""
    s = senders.agg(*[F.coalesce(F.avg(c).cast("double"), F.lit(0.0)).alias(c) for c in SENDER_STATS])
    r = receivers.agg(*[F.coalesce(F.avg(c).cast("double"), F.lit(0.0)).alias(c) for c in RECEIVER_STATS])
    return one_row_join(s, r)


def join_account_stats(payments: DataFrame, senders: DataFrame, receivers: DataFrame,
                       defaults: DataFrame, std_fill: str = "default") -> DataFrame:
    """Attach fitted sender/receiver statistics to payments; a null account matches the null
    group. Unmatched accounts take every default; then a null sender std takes the default
    std (``std_fill='default'``) or 0 (``'zero'``). Adds fanout_ratio and fanin_ratio.

    The statistics tables grow with the number of accounts, so they are joined with a
    shuffle; adaptive execution splits the partition of a hub account on the payment side.
    """
    s = senders.select(F.col("from_account").alias("_s_acct"), F.lit(True).alias("_s_hit"),
                       *[F.col(c).cast("double").alias(f"_s_{c}") for c in SENDER_STATS])
    r = receivers.select(F.col("to_account").alias("_r_acct"), F.lit(True).alias("_r_hit"),
                         *[F.col(c).cast("double").alias(f"_r_{c}") for c in RECEIVER_STATS])
    d = defaults.select(*[F.col(c).alias(f"_d_{c}") for c in SENDER_STATS + RECEIVER_STATS])
    # receivers have fewer statistics, which the second shuffle carries
    out = payments.join(r, payments["to_account"].eqNullSafe(r["_r_acct"]), "left")
    out = out.join(s, out["from_account"].eqNullSafe(s["_s_acct"]), "left")
    out = one_row_join(out, d)
    cols = {}
    for c in SENDER_STATS:
        cols[c] = F.when(F.col("_s_hit").isNull(), F.col(f"_d_{c}")).otherwise(F.col(f"_s_{c}"))
    for c in RECEIVER_STATS:
        cols[c] = F.when(F.col("_r_hit").isNull(), F.col(f"_d_{c}")).otherwise(F.col(f"_r_{c}"))
    fill = F.col("_d_sender_std_paid") if std_fill == "default" else F.lit(0.0)
    cols["sender_std_paid"] = F.coalesce(cols["sender_std_paid"], fill)
    out = out.withColumns(cols)
    out = out.withColumns({
        "fanout_ratio": F.col("sender_unique_recv") / (F.col("sender_tx_count") + 1),
        "fanin_ratio": F.col("recv_unique_sender") / (F.col("recv_tx_count") + 1)})
    return out.drop(*[c for c in out.columns if c.startswith(("_s_", "_r_", "_d_"))])


def approx_unique_counterparties(payments: DataFrame, lg_entries: int = 12) -> DataFrame:
    """Per sender: exact row count and an estimate of distinct receivers in bounded memory.

    A theta sketch keeps up to 2^``lg_entries`` hashes per account: it is exact until they
    are full and has a relative error of about 2^(-``lg_entries`` / 2) beyond.
    """
    return payments.groupBy("from_account").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.theta_sketch_estimate(F.theta_sketch_agg("to_account", lg_entries)).cast("long").alias("unique_receivers_est"))


def exchange_rates(payments: DataFrame, currency: str = "US Dollar") -> DataFrame:
    """(currency, rate) into ``currency``: the median of received over paid amounts of payments that changed it.

    Equal ratios are counted before they are ordered, and running totals find the middle, so
    one currency may hold most payments.
    """
    changed = payments.where((F.col("receiving_currency") == currency) & (F.col("payment_currency") != currency)
                             & (F.col("amount_paid") > 0) & (F.col("amount_received") > 0))
    counts = changed.groupBy(F.col("payment_currency").alias("currency"), (F.col("amount_received") / F.col("amount_paid")).alias("ratio")).agg(
        F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, ["currency"], "ratio", ["n"])
    middle = ranked.groupBy("currency").agg(F.max("n_cum").alias("all"))
    rates = ranked.join(middle, "currency").groupBy("currency").agg(
        ((F.min(F.when(F.col("n_cum") * 2 >= F.col("all"), F.col("ratio"))) + F.min(F.when(F.col("n_cum") * 2 > F.col("all"), F.col("ratio")))) / 2).alias("rate"))
    return rates.union(payments.sparkSession.createDataFrame([(currency, 1.0)], "currency string, rate double"))


def account_turnover(payments: DataFrame, currency: str = "US Dollar") -> DataFrame:
    """What each account sent and received in one currency, and how many of its amounts have no rate.

    Copies of a line (equal tx_id) count once. Amounts are summed by account and currency
    before they meet the rates, so a hub account is a few rows by then.
    """
    once = materialize(payments.select("tx_id", "from_account", "to_account", "amount_paid", "payment_currency", "amount_received",
                                       "receiving_currency").dropDuplicates(["tx_id"]), "turnover")
    sides = F.array(
        F.struct(F.col("from_account").alias("account"), F.lit(True).alias("sent"), F.col("amount_paid").alias("amount"), F.col("payment_currency").alias("currency")),
        F.struct(F.col("to_account").alias("account"), F.lit(False).alias("sent"), F.col("amount_received").alias("amount"), F.col("receiving_currency").alias("currency")))
    sums = once.select(F.explode(sides).alias("side")).select("side.*").where("account IS NOT NULL").groupBy("account", "sent", "currency").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    changed = F.coalesce(F.col("amount") * F.col("rate"), F.lit(0.0))
    return sums.join(exchange_rates(once, currency), "currency", "left").groupBy("account").agg(
        F.sum(F.when(F.col("sent"), changed).otherwise(0.0)).alias("sent_usd"), F.sum(F.when(F.col("sent"), 0.0).otherwise(changed)).alias("received_usd"),
        F.sum(F.when(F.col("rate").isNull(), F.col("n")).otherwise(0)).alias("n_unconverted"))
