"""Tables may be one file, several files or a folder of part files; jobs read them alike."""

import os

import pyarrow.parquet as pq
import pytest

from payguard.plans import monitoring
from payguard.streaming import labels, windows

from .conftest import data_dir, rows_equal


def laid_out(tmp_path, layout: str, names: list[str]) -> str:
    """The named sample tables as single files, several files, or folders of part files."""
    base = tmp_path / layout
    base.mkdir()
    for name in names:
        table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
        half = table.num_rows // 2
        if layout == "file":
            pq.write_table(table, base / f"{name}.parquet")
        elif layout == "files":
            pq.write_table(table.slice(0, half), base / f"{name}-0.parquet")
            pq.write_table(table.slice(half), base / f"{name}-1.parquet")
        else:
            (base / f"{name}.parquet").mkdir()
            pq.write_table(table.slice(0, half), base / f"{name}.parquet" / "part-0.parquet")
            pq.write_table(table.slice(half), base / f"{name}.parquet" / "part-1.parquet")
    return str(base)


@pytest.mark.parametrize("layout", ["file", "files", "folder"])
def test_streams_read_every_layout(spark, tmp_path, layout):
    base = laid_out(tmp_path, layout, ["prediction_log", "label_feedback"])
    want = monitoring.log_labels_merged(spark, data_dir("odd")).collect()
    assert any(r.labelled_at for r in want)
    rows_equal([tuple(r) for r in labels.label_feedback_stream(spark, base).collect()], [tuple(r) for r in want])
    log = spark.read.parquet(os.path.join(data_dir("odd"), "prediction_log.parquet"))
    twin = windows.finish_predictions(windows.prediction_window_stats(log))
    rows_equal([tuple(r) for r in windows.prediction_windows(spark, base).collect()], [tuple(r) for r in twin.collect()])
