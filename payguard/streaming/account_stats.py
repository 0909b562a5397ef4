"""Account statistics kept up to date with each delivery of payments.

A batch is reduced to partial sums, which are appended to a log of such sums. Statistics come
from the sums alone, so a new delivery costs what it holds, not what was delivered before. A
batch that runs again after a failure overwrites its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.account_sums import SUMS_SCHEMA, account_sums, merge_sums, statistics_of_sums
from ..sources.feed import PAYMENTS_SQL, normalize_payments
from ..sources.log_store import append, compact, open_deltas, read_log
from .runner import read_stream, run_available, stream_folder

SUMS = "account_sums"
#: So many deliveries are read as they are before their sums are merged.
OPEN_DELTAS = 32


def running_account_stats(spark: SparkSession, base: str, max_files: int | None = 64) -> DataFrame:
    """Add the payments delivered since the last run, and return the statistics of every account in both roles."""
    folder, schema = stream_folder(spark, "account_stats", f"{base}/transfers"), T.StructType.fromDDL(SUMS_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        append(account_sums(batch), folder, SUMS, "feed", batch_id, schema)
        if len(open_deltas(spark, folder, SUMS)) > OPEN_DELTAS:
            compact(spark, folder, SUMS, merge_sums, schema, "from_account")

    run_available(normalize_payments(read_stream(spark, base, "transfers", max_files)), folder, foreach_batch=add)
    return statistics_of_sums(read_log(spark, folder, SUMS, schema))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------

RUNNING_ACCOUNT_STATS_SQL = f"""
WITH n AS ({PAYMENTS_SQL}),
r AS (SELECT 'sender' AS role, from_account AS account, to_account AS other, amount_paid AS amount FROM n
      UNION ALL SELECT 'receiver', to_account, from_account, amount_received FROM n)
SELECT role, account, count(*) AS tx_count, sum(amount) AS total_amount, avg(amount) AS mean_amount,
       stddev_samp(amount) AS std_amount, count(DISTINCT other) AS unique_counterparties
FROM r GROUP BY role, account"""
