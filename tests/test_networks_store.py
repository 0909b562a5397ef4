"""Rings, pass-through accounts, the payments store and the promotion history against SQL."""

import pytest

from payguard.plans import monitoring
from payguard.sources.feed import payments
from payguard.streaming import store

from .conftest import check_against_sql, data_dir, rows_equal

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_model_promotions(spark, scale):
    assert check_against_sql(spark, monitoring.model_promotions, monitoring.MODEL_PROMOTIONS_SQL, scale)


def test_store_holds_each_line_once_however_often_it_is_loaded(spark, tmp_path):
    first = check_against_sql(spark, store.payment_store_load, store.PAYMENT_STORE_SQL, "sf0.001")
    again = store.payment_store_load(spark, data_dir("sf0.001")).collect()
    rows_equal([tuple(r) for r in again], first)
    rows = payments(spark, data_dir("sf0.001"))
    path = str(tmp_path / "store")
    for part in (rows.where("tx_id % 3 = 0"), rows.where("tx_id % 2 = 0"), rows, rows):
        store.add_to_store(part, path)
    assert spark.read.parquet(path).count() == len(first)
