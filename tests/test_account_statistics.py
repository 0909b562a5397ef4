"""Account statistics of hubs and of all other accounts."""

from statistics import stdev

import pytest

from payguard.operators import accounts


def test_statistics_of_hubs_and_other_accounts(spark, monkeypatch):
    monkeypatch.setattr(accounts, "TASK_ROWS", 100)
    monkeypatch.setattr(accounts, "HUB_PART", 10)
    # payments made up for the test: H is a hub, null a group, the others have three payments each
    rows = [("H", f"r{i % 70}", float(i)) for i in range(300)] + [(None, "r1", 5.0)] * 4 + [(f"a{i % 200}", f"r{i}", i / 3) for i in range(600)]
    df = spark.createDataFrame(rows, "from_account string, to_account string, amount_paid double")
    found = accounts.sender_stats(df)
    assert found.rdd.getNumPartitions() >= 10
    got = {r[0]: r[1:] for r in found.collect()}
    assert len(got) == 202
    for account in ("H", None, "a0", "a199"):
        own = [r for r in rows if r[0] == account]
        amounts = [r[2] for r in own]
        assert got[account] == pytest.approx((len(own), sum(amounts), sum(amounts) / len(own), stdev(amounts), len({r[1] for r in own})))
