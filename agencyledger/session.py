"""Session settings and the shared working folder.

Jobs never pick a machine-local folder on a cluster.  Lineage cuts and
written table versions go under the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting
gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.agencyledger.warehouse"

# Settings the jobs are written for.  AQE re-plans joins at runtime: it turns
# a sort-merge join into a broadcast join only when the measured shuffle
# output is below the threshold, and splits skewed partitions of a join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "agencyledger", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


LOCAL_CHECKPOINT_CONF = "spark.agencyledger.localCheckpointDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, taken from ``spark.checkpoint.dir``.

    When the setting is missing on a local-mode session a new temporary
    folder is created once per session (remembered under
    ``spark.agencyledger.localCheckpointDir``); on a cluster the setting is
    required.  The folder is registered as the checkpoint directory once.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None) \
        or spark.conf.get(LOCAL_CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="agencyledger-ckpt-")
        spark.conf.set(LOCAL_CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write table versions.

    ``spark.agencyledger.warehouse`` when set, else a ``warehouse`` folder
    inside the shared checkpoint folder.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = os.path.join(checkpoint_root(spark), "warehouse")
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a writing job."""
    return os.path.join(warehouse_root(spark), job, uuid.uuid4().hex)


def lasting_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder where ``job`` keeps its tables about the tables in ``source``,
    the same in every call."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(warehouse_root(spark), job, name)


_SHIPPED_CONF = "spark.agencyledger.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Jobs that run Python on executors (the streaming state machine) need the
    package there; it is zipped into the shared folder and added with
    ``addPyFile``, the same as ``--py-files`` on submission.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        # A cluster folder: the package is deployed with the job (--py-files).
        spark.conf.set(_SHIPPED_CONF, "deployed")
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(root.removeprefix("file:"), "pyfiles", uuid.uuid4().hex)
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "agencyledger"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="agencyledger")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, archive)
