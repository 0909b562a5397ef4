"""Physical plans read only the columns a query uses and push filters into the scan."""

import re

from payguard.plans import drift, feed, monitoring

from .conftest import data_dir


def formatted_plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_target_drift_reads_two_columns_with_pushed_file_filter(spark):
    plan = formatted_plan(drift.target_drift(spark, data_dir("sf0.01")))
    assert read_schemas(plan) == ["source_file:string,is_laundering:int"]
    assert "PushedFilters: [In(source_file, [trans_hi.csv,trans_li.csv])]" in plan


def test_class_balance_reads_only_the_label(spark):
    assert read_schemas(formatted_plan(feed.class_balance(spark, data_dir("sf0.01")))) == ["is_laundering:int"]


def test_prediction_summary_skips_payloads(spark):
    schemas = read_schemas(formatted_plan(monitoring.prediction_summary(spark, data_dir("sf0.01"))))
    assert schemas and all("payload_json" not in s for s in schemas)


def test_daily_rate_reads_time_text_and_label(spark):
    schemas = read_schemas(formatted_plan(feed.daily_label_rate(spark, data_dir("sf0.01"))))
    assert schemas == ["ts_text:string,is_laundering:int"]
