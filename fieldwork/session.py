"""Session helpers shared by every job.

All times in the tables are zone-less wall-clock values, so every job runs
with the session time zone pinned to UTC; that keeps timestamp arithmetic
(day differences, hour offsets) free of daylight-saving jumps.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fieldwork", driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster the master, memory and shuffle partitions come from the
    submit configuration; these defaults suit a single machine, where the
    driver JVM also runs every task and so needs more than the 1 GiB default.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def pin_time_zone(spark: SparkSession) -> None:
    """Zone-less times are interpreted in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's workers.

    Pandas UDFs and ``mapInPandas`` functions defined here are pickled by
    reference, so executors must be able to import ``fieldwork``.  When it is
    not already on the workers' path (installed, or passed with
    ``--py-files``) a zip of the package is added with ``addPyFile``, once per
    application; Spark copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    on_path = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if any(os.path.abspath(p) == root for p in on_path):
        return
    if any(os.path.basename(f).startswith("fieldwork") for f in sc.getConf().get("spark.submit.pyFiles", "").split(",")):
        return
    staging = tempfile.mkdtemp(prefix="fieldwork-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "fieldwork"), "zip", root_dir=root, base_dir="fieldwork")
    sc.addPyFile(archive)


#: Folders of local applications that name none, by application.
_LOCAL_FOLDERS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job state.

    The cluster names it in ``spark.checkpoint.dir``.  Where that is unset, a
    local application gets a fresh folder below the system's temp folder, the
    same for all its jobs.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return _LOCAL_FOLDERS.setdefault(context.applicationId, os.path.join(tempfile.gettempdir(), f"fieldwork-ckpt-{uuid.uuid4().hex[:12]}"))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df):
    """Materialise ``df`` reliably (survives executor loss) and return it.

    Uses ``DataFrame.checkpoint`` into the shared checkpoint folder; never a
    machine-local checkpoint.
    """
    checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def store_table(spark: SparkSession, df):
    """Write ``df`` as Parquet below the checkpoint folder and return it as read back.

    Suits large tables that are read several times: they take a fraction of the
    space of :func:`cut_lineage`, and each reader gets only the columns it needs.
    """
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.parquet(path)
