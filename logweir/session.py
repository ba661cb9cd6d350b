"""Session settings and the shared folder jobs write to.

Jobs keep streaming checkpoints, landed tables and lineage checkpoints under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_own_roots: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir``, which only the session's builder can set.
    When it is unset, the folder given to ``setCheckpointDir`` counts; failing
    that, a local session gets a new temporary folder, once per application. A
    cluster session raises, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or _own_roots.get(sc.applicationId) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="logweir-")
        _own_roots[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and cuts its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app_name: str = "logweir", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


_shipped_to: set[str] = set()


def _local_path(root: str) -> str | None:
    """``root`` as a local path, or None when it names another filesystem."""
    for prefix in ("file://", "file:"):
        if root.startswith(prefix):
            return root[len(prefix):]
    return None if "://" in root else root


def ship_package(spark: SparkSession | None = None) -> None:
    """Makes this package importable by the Python workers of ``spark``'s application.

    Arrow UDFs and row handlers defined here run in Python workers on the
    executors. The package is zipped once per application and added with
    ``addPyFile``, which copies it to every executor. The zip is kept under a
    local checkpoint folder, or on the driver's disk when checkpoints live on
    a distributed filesystem; executors never read that folder themselves.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    local_root = _local_path(checkpoint_root(spark))
    folder = os.path.join(local_root, "pyfiles") if local_root else tempfile.mkdtemp(prefix="logweir-pyfiles-")
    target = os.path.join(folder, f"logweir-{uuid.uuid4().hex[:12]}.zip")
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for parent, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(parent, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _shipped_to.add(sc.applicationId)
