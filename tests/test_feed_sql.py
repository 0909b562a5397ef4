"""Feed ingest, exploration and per-row features against their reference SQL."""

import pytest

from payguard.plans import accounts, feed

from .conftest import check_against_sql

CASES = [
    (feed.ingest_transfers, feed.INGEST_TRANSFERS_SQL),
    (feed.dataset_overview, feed.DATASET_OVERVIEW_SQL),
    (feed.column_profile, feed.COLUMN_PROFILE_SQL),
    (feed.class_balance, feed.CLASS_BALANCE_SQL),
    (feed.daily_label_rate, feed.DAILY_LABEL_RATE_SQL),
    (feed.hourly_label_rate, feed.HOURLY_LABEL_RATE_SQL),
    (feed.log_amount_histogram, feed.LOG_AMOUNT_HISTOGRAM_SQL),
    (feed.payment_format_stats, feed.PAYMENT_FORMAT_STATS_SQL),
    (feed.payment_currency_stats, feed.PAYMENT_CURRENCY_STATS_SQL),
    (feed.top_formats_currencies, feed.TOP_FORMATS_CURRENCIES_SQL),
    (feed.time_features, feed.TIME_FEATURES_SQL),
    (feed.amount_features, feed.AMOUNT_FEATURES_SQL),
    (feed.match_flags, feed.MATCH_FLAGS_SQL),
    (accounts.sender_stats, accounts.SENDER_STATS_SQL),
    (accounts.receiver_stats, accounts.RECEIVER_STATS_SQL),
    (accounts.account_stats_named, accounts.ACCOUNT_STATS_NAMED_SQL),
    (accounts.account_stat_defaults, accounts.ACCOUNT_STAT_DEFAULTS_SQL),
    (accounts.account_features_joined, accounts.ACCOUNT_FEATURES_JOINED_SQL),
    (accounts.category_dictionary, accounts.CATEGORY_DICTIONARY_SQL),
    (accounts.category_codes_unk, accounts.CATEGORY_CODES_UNK_SQL),
    (accounts.label_codes, accounts.LABEL_CODES_SQL),
    (accounts.apply_label_codes, accounts.APPLY_LABEL_CODES_SQL),
    (accounts.sender_history, accounts.SENDER_HISTORY_SQL),
    (accounts.receiver_history, accounts.RECEIVER_HISTORY_SQL),
    (accounts.hot_accounts, accounts.HOT_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    check_against_sql(spark, query, sql, scale, rel=1e-9, abs_tol=1e-7)
