"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Times are epoch based throughout, but the UTC zone
# keeps printed timestamps and any date functions unambiguous.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pre-merge idle-gap sessions inside each task before the shuffle, so a hot key
    # sends session partials rather than every frame to its reducer.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON objects with a repeated key take the last value, as common JSON parsers do,
    # instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Keep streaming state (open sessions, windows, dedup ids) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "telemetra", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings (overridable)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the per-query settings the jobs rely on to an existing session."""
    for key in ("spark.sql.session.timeZone",
                "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition",
                "spark.sql.variant.allowDuplicateKeys",
                "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage.  When it is unset (a local
    run or a test), a fresh folder is created and registered as the setting.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="telemetra-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the Python workers of the running application.

    The package folder is zipped once per Spark application and registered with
    ``addPyFile``, which is how Spark distributes Python code to every executor.
    """
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="telemetra-pkg-"), "telemetra.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
