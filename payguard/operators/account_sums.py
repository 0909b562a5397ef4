"""Partial sums of account statistics that can be added up, so that old payments need not be read again.

A partial row holds what one batch of payments says about a paying and a receiving account:
payments, and for the amounts paid and received their number, total and squared deviations
from their own mean. It serves the statistics of both accounts. Rows of any batches together
give the same counts, means, spreads and distinct counterparties as the payments themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["from_account", "to_account"]
_AMOUNTS = "struct<amounts: long, total: double, deviations: double>"
SUMS_SCHEMA = f"from_account string, to_account string, n long, paid {_AMOUNTS}, received {_AMOUNTS}"


def account_sums(payments: DataFrame) -> DataFrame:
    """Partial rows of a batch; a null account is a value of its own."""
    def sums(amount: str) -> Column:
        return F.struct(F.count(amount).alias("amounts"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"),
                        F.coalesce(F.var_pop(amount) * F.count(amount), F.lit(0.0)).alias("deviations"))

    return payments.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), sums("amount_paid").alias("paid"), sums("amount_received").alias("received"))


def _add(a: Column, b: Column) -> Column:
    """Two partial sums as one: deviations grow by the distance of the two means."""
    apart = a["total"] / a["amounts"] - b["total"] / b["amounts"]
    between = F.when((a["amounts"] > 0) & (b["amounts"] > 0), apart * apart * a["amounts"] * b["amounts"] / (a["amounts"] + b["amounts"]))
    return F.struct((a["amounts"] + b["amounts"]).alias("amounts"), (a["total"] + b["total"]).alias("total"),
                    (a["deviations"] + b["deviations"] + F.coalesce(between, F.lit(0.0))).alias("deviations"))


def merge_sums(sums: DataFrame) -> DataFrame:
    """One partial row for each pair of accounts. Each batch brings at most one such
    row, so the lists that are added up are no longer than the number of batches since the last merge."""
    nothing = F.struct(F.lit(0).cast("long").alias("amounts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("deviations"))
    return sums.groupBy(*PAIR).agg(F.sum("n").alias("n"), *[F.aggregate(F.collect_list(c), nothing, _add).alias(c) for c in ("paid", "received")])


def _by_role(sums: DataFrame) -> DataFrame:
    """(role, account, other, n, and the sums of its amounts): every pair as its payer and as its receiver see it."""
    sides = [F.struct(F.lit(role).alias("role"), F.col(account).alias("account"), F.col(other).alias("other"), "n", F.col(amounts).alias("sums"))
             for role, account, other, amounts in (("sender", *PAIR, "paid"), ("receiver", *PAIR[::-1], "received"))]
    return sums.select(F.explode(F.array(*sides)).alias("side")).select("side.role", "side.account", "side.other", "side.n", "side.sums.*")


def statistics_of_sums(sums: DataFrame) -> DataFrame:
    """One row per role and account: payments, total, mean and sample standard deviation of the
    amounts, distinct counterparties. Null accounts are one group; a null counterparty is not counted."""
    total = lambda c: F.struct(F.sum(f"{c}.amounts").alias("amounts"), F.sum(f"{c}.total").alias("total")).alias(c)
    pairs = sums.groupBy(*PAIR).agg(F.sum("n").alias("n"), total("paid"), total("received"))  # a counterparty is one row from here on
    totals = _by_role(pairs).groupBy("role", "account").agg(
        F.sum("n").alias("tx_count"), F.sum("amounts").alias("k"), F.sum("total").alias("all"),
        F.count("other").alias("unique_counterparties"))
    own = totals.select(F.col("role").alias("r"), F.col("account").alias("a"), F.col("tx_count"), "k", "all", "unique_counterparties")
    both = _by_role(sums).select("role", "account", "amounts", "total", "deviations").join(own, (F.col("role") == F.col("r")) & F.col("account").eqNullSafe(F.col("a")))
    apart = F.when(F.col("amounts") > 0, F.col("total") / F.col("amounts") - F.col("all") / F.col("k"))
    spread = F.sum(F.col("deviations") + F.coalesce(F.col("amounts") * apart * apart, F.lit(0.0)))
    known = F.col("k") > 0
    return both.groupBy("role", "account", "tx_count", "k", "all", "unique_counterparties").agg(spread.alias("spread")).select(
        "role", "account", "tx_count", F.when(known, F.col("all")).alias("total_amount"), F.when(known, F.col("all") / F.col("k")).alias("mean_amount"),
        F.when(F.col("k") > 1, F.sqrt(F.col("spread") / (F.col("k") - 1))).alias("std_amount"), "unique_counterparties")
