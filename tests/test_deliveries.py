"""A CSV delivery scored with a model of the delivery before it."""

import csv

from payguard.operators import models
from payguard.plans.deliveries import score_delivery
from payguard.schema import HI_RATE_FILE, LO_RATE_FILE
from payguard.sources.feed import read_transfers

from .conftest import data_dir, rows_equal


def test_delivery_is_scored_without_its_labels(spark, tmp_path):
    rows = read_transfers(spark, data_dir("sf0.001")).drop("tx_id").collect()

    def written(folder, name, labels=True):
        path = tmp_path / folder / name
        path.parent.mkdir(exist_ok=True)
        with open(path, "w", newline="") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow(["Timestamp", "From Bank", "Account", "To Bank", "Account", "Amount Received", "Receiving Currency", "Amount Paid",
                          "Payment Currency", "Payment Format", "Is Laundering"])
            out.writerows([*r[1:-1], r[-1] if labels else None] for r in rows if r.source_file == name)
        return str(path)

    previous = [written("a", HI_RATE_FILE)]
    scored, folder = score_delivery(spark, previous, [written("a", LO_RATE_FILE)])
    blind, _ = score_delivery(spark, previous, [written("b", LO_RATE_FILE, labels=False)])
    plain = ["from_account", "to_account", "amount_paid", "payment_format", "predicted_class"]
    found = scored.collect()
    assert len(found) == sum(r.source_file == LO_RATE_FILE for r in rows)
    assert all(r.predicted_class == int(r.probability >= r.threshold) and 0 <= r.probability <= 1 for r in found)
    assert models.load_artifact(spark, f"{folder}/model")[1] == found[0].threshold
    assert spark.read.parquet(f"{folder}/drift").count() == 20
    rows_equal([tuple(r) for r in scored.select(plain).collect()], [tuple(r) for r in blind.select(plain).collect()])
