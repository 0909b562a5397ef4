"""Account statistics from stored sums, turnover in one currency, and scores of accounts near known laundering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.operators.account_sums import account_sums, merge_sums, statistics_of_sums
from payguard.plans import accounts
from payguard.sources.feed import payments
from payguard.streaming.account_stats import RUNNING_ACCOUNT_STATS_SQL, running_account_stats

from .conftest import check_against_sql, data_dir, duck, rows_equal, shuffled_columns
from .test_streams import split_table


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_statistics_after_each_delivery_equal_a_full_recomputation(spark):
    want = duck(data_dir("odd")).execute(RUNNING_ACCOUNT_STATS_SQL).fetchall()
    folder = split_table("transfers", 4, "tx_id")
    rows_equal(rows(running_account_stats(spark, folder, max_files=1)), want, abs_tol=1e-5)
    rows_equal(rows(running_account_stats(spark, folder, max_files=1)), want, abs_tol=1e-5)


def test_merged_sums_give_the_same_statistics(spark):
    p = payments(spark, data_dir("sf0.001"))
    parts = [account_sums(p.where(F.col("tx_id") % 3 == i)) for i in range(3)]
    merged = merge_sums(parts[0].union(parts[1]).union(parts[2]))
    assert merged.count() == account_sums(p).count()
    rows_equal(rows(statistics_of_sums(merged)), duck(data_dir("sf0.001")).execute(RUNNING_ACCOUNT_STATS_SQL).fetchall(), abs_tol=1e-5)
    assert statistics_of_sums(merge_sums(parts[0].limit(0))).count() == 0


def test_payments_are_shuffled_once_for_both_roles(spark):
    assert "role" not in shuffled_columns(account_sums(payments(spark, data_dir("sf0.001"))))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_turnover(spark, scale):
    assert check_against_sql(spark, accounts.account_turnover_usd, accounts.ACCOUNT_TURNOVER_USD_SQL, scale, abs_tol=1e-6)


def solved(links):
    """The walker's shares from the linear equations that they fulfil."""
    names = sorted({x for _, a, b, _ in links for x in (a, b)})
    at, moves = {name: i for i, name in enumerate(names)}, np.zeros((len(names), len(names)))
    for _, a, b, _ in links:
        moves[at[a], at[b]] += 1
        moves[at[b], at[a]] += 1
    starts = np.array([any(bad == 1 and name in (a, b) for _, a, b, bad in links) for name in names])
    moves /= moves.sum(0)
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * moves, 0.15 * starts / max(starts.sum(), 1)))), dict(zip(names, starts))
