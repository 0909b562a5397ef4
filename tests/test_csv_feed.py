"""Reading delivered CSV files by position, skipping missing files, and normalising them."""

import csv

import pytest
from pyspark.sql import functions as F

from payguard.sources.feed import check_feed_columns, load_feed, normalize_payments, read_feed_csv

from .conftest import shuffled_columns

# made-up delivery files in the feed's CSV layout (two "Account" headers)
HEADER = "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid," \
         "Payment Currency,Payment Format,Is Laundering\n"
FILE_A = HEADER + ("2026/03/05 07:41,044,K7,091,M2,18.25,Yen,18.25,Yen,Cheque,0\n"
                   "2026/03/05 15:02,044,K7,002,M9,730.5,Ruble,9.9,Euro,Cash,1\n")
FILE_B = HEADER + "2026/3/6 4:09,070,B1,070,B1,abc,Euro,,Euro,Cash,\n"


def test_reads_files_by_position_and_skips_missing(spark, tmp_path):
    a, b = tmp_path / "trans_a.csv", tmp_path / "trans_b.csv"
    a.write_text(FILE_A)
    b.write_text(FILE_B)
    raw = read_feed_csv(spark, [str(a), str(tmp_path / "missing.csv"), str(b)])
    assert check_feed_columns(raw) is raw
    rows = sorted(raw.collect(), key=lambda r: r.tx_id)
    assert [r.from_account for r in rows] == ["K7", "K7", "B1"]
    assert [r.to_account for r in rows] == ["M2", "M9", "B1"]
    assert [r.source_file for r in rows] == ["trans_a.csv", "trans_a.csv", "trans_b.csv"]
    assert rows[2].amount_received is None and rows[2].amount_paid is None and rows[2].is_laundering is None
    assert rows[0].from_bank == "044"
    norm = {r.from_account + str(r.is_laundering): r for r in normalize_payments(raw).collect()}
    assert norm["B1None"].amount_paid == 0.0 and norm["B1None"].ts is not None
    assert normalize_payments(raw).where(F.col("ts").isNull()).count() == 0


def test_line_breaks_in_quotes_and_many_ranges(spark, tmp_path):
    # made-up records whose quoted text holds line breaks, marks, commas and what looks like a record
    notes = ["plain", 'said "no"', "two\nlines", "\n\n", 'a "b\nc" d,', "x\r\ny", FILE_A.splitlines()[1], ' "', " padded "]
    rows = [[f"2026/03/0{1 + i % 9} 10:00", str(i), notes[i % len(notes)], "7", notes[i * 5 % len(notes)], "1.5", "Yen", "2.5", "Yen", "Cash", "0"]
            for i in range(700)]
    path = tmp_path / "trans_n.csv"
    with open(path, "w", newline="") as f:
        f.write(HEADER)
        csv.writer(f, lineterminator="\r\n").writerows(rows[:350])
        f.write("\n")
        csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(rows[350:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_feed_csv(spark, [str(path)])
        ranges = spark.read.text(str(path)).select("_metadata.file_block_start").distinct().count()
        found = [(r.from_bank, r.from_account, r.to_account) for r in got.orderBy("tx_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ranges > 5
    assert [(a, b.replace("\r", ""), c.replace("\r", "")) for a, b, c in found] == [(r[1], r[2].replace("\r", ""), r[4].replace("\r", "")) for r in rows]


def test_lines_are_not_shuffled_where_no_text_breaks_off(spark, tmp_path):
    path = tmp_path / "trans_a.csv"
    path.write_text(FILE_A.replace("Cheque", '"Cheque"'))
    got = read_feed_csv(spark, [str(path)])
    assert got.count() == 2 and "text" not in shuffled_columns(got)


@pytest.mark.parametrize("text", [HEADER.replace(",Is Laundering", ""), HEADER + "2026/03/05 07:41,044,K7\n", FILE_A + FILE_A.splitlines()[1] + ",more\n"])
def test_refuses_other_than_eleven_columns(spark, tmp_path, text):
    path = tmp_path / "trans_w.csv"
    path.write_text(text)
    with pytest.raises(Exception, match="not 11 fields in a line of .*trans_w.csv"):
        read_feed_csv(spark, [str(path)]).collect()


def test_fails_without_any_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed_csv(spark, [str(tmp_path / "none.csv")])


def test_row_cap_spans_files_in_order(spark, tmp_path):
    a, b = tmp_path / "trans_a.csv", tmp_path / "trans_b.csv"
    a.write_text(FILE_A)
    b.write_text(FILE_B)
    assert sorted(r.from_account for r in load_feed(spark, [str(a), str(b)], nrows=2).collect()) == ["K7", "K7"]
    assert sorted(r.from_account for r in load_feed(spark, [str(b), str(a)], nrows=2).collect()) == ["B1", "K7"]
    assert load_feed(spark, [str(a), str(b)]).count() == 3
