"""The monitoring service's cycle on one shared set of logs.

Requests are scored and logged, late labels are applied, the logged predictions are checked for
drift, and the monitoring views show what the logs then hold. All steps read and write the logs
in one folder, which the views of ``plans.monitoring`` take like any folder of tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.logs import merge_labels
from ..plans import monitoring
from ..plans.drift import drift_check
from ..plans.models import retrain_job
from ..sources.log_store import has_log
from ..sources.tables import read_table
from .labels import apply_feedback, start_log
from .scoring import log_requests, request_prediction

VIEWS = {view.__name__: view for view in (monitoring.latest_predictions, monitoring.labelling_status, monitoring.latest_drift_runs,
                                          monitoring.job_status_fold, monitoring.experiment_runs)}


def run_cycle(spark: SparkSession, base: str, log: str, feedback: Sequence[str], max_files: int | None = None) -> DataFrame:
    """Run the cycle on what has arrived in ``base`` and return the merged prediction log.

    ``log`` is the folder of the shared logs, which start with the predictions logged in ``base``;
    ``feedback`` names folders with label tables, applied in turn. The first run trains the model.
    Labels that requests carry are not logged: they are known later, and arrive as feedback. A
    run after a stop takes up where the last one ended, and labels sent again change nothing.
    """
    start_log(spark, base, log)
    if not has_log(spark, log, "tracking_lines"):  # written at the end of a training
        retrain_job(spark, base, log=log)
    log_requests(spark, base, log, labels=False, max_files=max_files)
    for source in feedback:
        apply_feedback(spark, source, log, max_files)
    drift_check(spark, base, log=log)
    for name, view in VIEWS.items():
        view(spark, log).write.mode("overwrite").parquet(f"{log}/views/{name}")
    merged = merge_labels(read_table(spark, log, "prediction_log"), read_table(spark, log, "label_feedback"))
    request = F.col("prediction_id") < 0
    return merged.select(
        F.when(request, "request").otherwise("log").alias("origin"),
        F.when(request, request_prediction(F.col("prediction_id"))).otherwise(F.col("prediction_id")).alias("source_id"),
        "created_at", "probability", "predicted_class", "actual_label")
