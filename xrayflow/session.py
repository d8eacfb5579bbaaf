"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, small Arrow batches so that batches of
# encoded images handed to Python stay well inside a worker's memory, and streaming state
# in RocksDB rather than on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "xrayflow",
                  shuffle_partitions: int | None = None, conf: dict | None = None,
                  register_sources: bool = True) -> SparkSession:
    """Create or get a session with the package defaults.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not given. With
    ``register_sources`` the package is shipped to the Python workers and the record file
    source (``format("tfrecord")``) is registered once, at start-up, instead of by the
    first job that reads or writes records.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if register_sources:
        from xrayflow.sources.record_source import register
        register(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set. Only a local-mode session without one gets a fresh
    folder of its own, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="xrayflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run Python inside tasks call this before building their plan. The package
    folder is zipped on the driver and distributed with ``addPyFile``; a cluster that
    installs the package on every executor does not need it, and it does no harm there.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="xrayflow-package-")
    archive = shutil.make_archive(os.path.join(folder, "xrayflow"), "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
