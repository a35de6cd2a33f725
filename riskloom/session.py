"""Session helpers: a sensible local session and the shared work folder.

Jobs that persist state (model store, snapshots, upserted histories, stream
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a
test) is a private temporary folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_UNION_KEY = "spark.sql.unionOutputPartitioning"


def local_session(app_name: str = "riskloom", cores: int | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the operators assume (UTC, AQE, ANSI)."""
    cores = cores or os.cpu_count() or 4
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Small shuffles still spread over every core: window stages are CPU-bound.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config(_UNION_KEY, "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def plan_unions_safely(spark: SparkSession) -> None:
    """Make Spark deal the rows of a union anew before they are grouped.

    Spark 4.1 takes a union for partitioned by the keys that both sides were partitioned by,
    even where adaptive execution has changed one of them, and then splits groups in two.
    All that reads tables or stores results here calls this first.
    """
    spark.conf.set(_UNION_KEY, "false")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for persisted state, created on first use when unset."""
    plan_unions_safely(spark)
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, run-unique path below the work folder (nothing is created yet)."""
    return f"{work_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def stable_location(spark: SparkSession, kind: str, key: str) -> str:
    """A path below the work folder that is the same for the same ``key``.

    Used for stores meant to be reused across calls, such as the model store of
    one input folder.
    """
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/{kind}-{digest}"


def newest_version(spark: SparkSession, pattern: str) -> str | None:
    """The last folder, by name, that matches ``pattern`` and whose write was completed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((str(f.getPath().getParent()) for f in found or []), default=None)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself earlier in the same run (any
    Hadoop-compatible file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``).

    Operators that run Python on executors (attributions, stream state,
    supplied text models) call this first. The package is zipped once per
    application on the driver and added with ``addPyFile``, which Spark copies
    to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="riskloom-pyfiles-")
    archive = os.path.join(out_dir, "riskloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
