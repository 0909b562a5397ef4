"""Per-row parsing and feature rules on hand-built rows, including odd and missing values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from payguard.operators.features import with_row_features
from payguard.sources.feed import normalize_payments
from payguard.sources.inbound import normalize_records, strict_check, validate_records

RAW = ("tx_id long, source_file string, ts_text string, from_bank string, from_account string, to_bank string, "
       "to_account string, amount_received double, receiving_currency string, amount_paid double, "
       "payment_currency string, payment_format string, is_laundering int")

# made-up feed lines covering the time formats and null rules
LINES = [
    (1, "f.csv", "2026/03/12 16:40", "0042", "K7", "0042", "M3", 815.5, "Ruble", 815.5, "Ruble", "Cheque", 1),
    (2, "f.csv", "2026/3/9 4:07", "77", "Z9", "8", "Z9", 36.0, "Shekel", 9.6, "Swiss Franc", "Bitcoin", 0),
    (3, "f.csv", "2026-03-04T09:05:00", None, None, None, None, None, None, float("nan"), None, None, None),
    (4, "f.csv", "2026/02/30 10:00", "1", "B", "1", "B", -5.0, "Euro", -2000.0, "Euro", "Cash", 0),
    (5, "f.csv", "2026/03/04 25:00", "1", "B", "2", "C", 0.0, "euro", 0.0, "Euro", "Cash", 0),
    (6, "f.csv", "", "1", "B", "2", "C", 1.0, None, 1.5, None, "Cash", 0),
    (7, "f.csv", None, "1", "B", "2", "C", 1.0, "Yen", -1.0, "Yen", "Cash", 0),
    (8, "f.csv", "junk", "1", "B", "2", "C", 1.0, "Yen", 3000.0, "Yen", "Cash", 0),
    (9, "f.csv", "2026/03/08 23:59", "1", "B", "2", "C", 1.0, "Yen", 3000.0, "Yen", "Cash", 0),
]


def test_time_parsing_and_calendar(spark):
    p = normalize_payments(spark.createDataFrame(LINES, RAW))
    rows = {r.tx_id: r for r in with_row_features(p).collect()}
    assert rows[1].ts == dt.datetime(2026, 3, 12, 16, 40)
    assert rows[2].ts == dt.datetime(2026, 3, 9, 4, 7)
    for i in (3, 4, 5, 6, 7, 8):
        assert rows[i].ts is None
        assert (rows[i].hour, rows[i].day_of_week, rows[i].day_of_month, rows[i].is_weekend, rows[i].is_night) == \
            (0, 0, 1, 0, 1)
    assert (rows[1].hour, rows[1].day_of_week, rows[1].day_of_month, rows[1].is_night) == (16, 3, 12, 0)
    assert (rows[2].hour, rows[2].day_of_week, rows[2].is_night) == (4, 0, 1)
    assert (rows[9].day_of_week, rows[9].is_weekend, rows[9].is_night) == (6, 1, 1)


def test_amount_and_flag_rules(spark):
    p = normalize_payments(spark.createDataFrame(LINES, RAW))
    rows = {r.tx_id: r for r in with_row_features(p).collect()}
    assert rows[3].amount_paid == 0.0 and rows[3].amount_received == 0.0
    assert rows[3].amount_ratio == 1.0 and rows[3].is_round_amount == 1
    assert rows[4].is_round_amount == 1 and rows[4].log_amount_paid == 0.0
    assert rows[4].log_amount_paid_raw is None and rows[7].log_amount_paid_raw is None
    assert math.isclose(rows[2].amount_ratio, 36.0 / (9.6 + 1e-9))
    assert rows[1].currency_mismatch == 0 and rows[2].currency_mismatch == 1
    assert rows[3].currency_mismatch == 1 and rows[3].same_currency == 0 and rows[3].same_currency_text == 1
    assert rows[5].currency_mismatch == 1
    assert rows[1].same_bank == 1 and rows[3].same_bank == 0
    assert rows[2].self_transfer == 1 and rows[3].self_transfer == 0
    assert rows[6].same_currency_text == 1 and rows[6].same_currency == 0


def test_record_validation_and_normalisation(spark):
    # made-up scoring requests: display keys, snake_case keys, quoted amounts, bad labels, broken JSON
    bodies = [
        (1, '{"Timestamp": "2026/03/22 17:19", "From Bank": "070", "From Account": "A", "Amount Paid": "12.5", '
            '"Is Laundering": 1, "memo": "x"}'),
        (2, '{"timestamp": "2026-03-22T21:36:06", "from_bank": "327", "amount_paid": 5, "is_laundering": "1"}'),
        (3, '{"Timestamp": "2026/03/22 17:19", "Amount Paid": "abc", "Is Laundering": 2}'),
        (4, '{"Timestamp": "2026/03/22'),
        (5, '[]'),
        (6, '{"Timestamp": "t", "From Bank": "1", "To_Bank": "2", "from_account": "a", "to_account": "b", '
            '"Receiving Currency": "Euro", "Payment Currency": "Euro", "Payment Format": "ACH", '
            '"Amount Received": 1, "Amount Paid": "2.5"}'),
        (7, '{"Timestamp": "t", "From Bank": 1, "To Bank": "2", "from_account": "a", "to_account": "b", '
            '"Receiving Currency": "Euro", "Payment Currency": "Euro", "Payment Format": "ACH", '
            '"Amount Received": 1, "Amount Paid": 2}'),
    ]
    df = spark.createDataFrame(bodies, "record_id long, body string")
    checked = {r.record_id: r for r in validate_records(df).collect()}
    assert [checked[i].valid for i in range(1, 8)] == [True, True, True, False, False, True, True]
    assert checked[4].reason == "not_json" and checked[5].reason == "not_object" and checked[1].reason is None
    strict = {r.record_id: r.valid for r in strict_check(df).collect()}
    assert strict == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False}
    norm = {r.record_id: r for r in normalize_records(validate_records(df).where(F.col("valid"))).collect()}
    assert norm[1].amount_paid == 12.5 and norm[1].is_laundering == 1 and norm[1].from_bank == "070"
    assert norm[1].amount_received == 0.0 and norm[1].to_bank is None
    assert norm[2].ts_text == "2026-03-22T21:36:06" and norm[2].amount_paid == 5.0 and norm[2].is_laundering is None
    assert norm[3].amount_paid == 0.0 and norm[3].is_laundering is None
