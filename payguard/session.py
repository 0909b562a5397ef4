"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # a JSON object repeating a key reads as its last value, as common JSON readers do
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "payguard", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables, snapshots and stream checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir``. A local session
    without one (a test or a laptop run) gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running payguard jobs")
    root = tempfile.mkdtemp(prefix="payguard-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the storage root for one run's output."""
    return f"{storage_root(spark)}/{kind}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs, stateful streams).

    The package is zipped once per application, copied under the shared storage root and
    added with ``addPyFile``, as a cluster deployment ships its code to executors.
    """
    import hashlib
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_payguard_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    files = []
    for folder, _, names in os.walk(pkg_dir):
        for name in sorted(names):
            if name.endswith((".py", ".sql")):
                files.append(os.path.join(folder, name))
    digest = hashlib.sha1()
    for f in sorted(files):
        with open(f, "rb") as fh:
            digest.update(f.encode() + fh.read())
    fd, local = tempfile.mkstemp(prefix="payguard-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in files:
            zf.write(f, os.path.relpath(f, os.path.dirname(pkg_dir)))
    target = f"{storage_root(spark)}/pyfiles/payguard-{digest.hexdigest()[:16]}.zip"
    if not path_exists(spark, target):
        jvm = sc._jvm
        dst = jvm.org.apache.hadoop.fs.Path(target)
        fs = dst.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(True, True, jvm.org.apache.hadoop.fs.Path(local), dst)
    sc.addPyFile(target)
    sc._payguard_shipped = True


def materialize(df, kind: str):
    """Write ``df`` to a fresh folder under the storage root and read it back: cuts the
    lineage of multi-stage jobs so later stages neither recompute nor re-plan it.

    The folder lasts as long as the application, which removes it when it ends."""
    path = new_location(df.sparkSession, kind)
    df.write.parquet(path)
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)
