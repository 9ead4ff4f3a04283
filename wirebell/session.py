"""Session construction and shared scratch space.

Jobs that write tables (outbox, ledger, streaming state) need a folder every
executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the running session.  Only a local
session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "wirebell", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    AQE is on so that shuffle partitions are coalesced and skewed join
    partitions are split at run time; timestamps are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # AQE sizes coalesced partitions by compressed shuffle bytes; HTML
        # compresses well but parses slowly, so keep small partitions apart
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # pages can be large; keep Arrow batches to the Python workers small
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        # remove checkpoint files once the checkpointed data is no longer referenced
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or ``None`` (e.g. over Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def application_id(spark: SparkSession) -> str:
    sc = _context(spark)
    return sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "connect")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by the jobs.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    the setting gets a new private folder, which is then registered as the
    checkpoint directory.  A cluster session without it is an error, because
    a machine-local folder would not be visible to the executors.
    """
    sc = _context(spark)
    configured = sc.getConf().get("spark.checkpoint.dir", None) if sc is not None else None
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if sc is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="wirebell-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python on executors (``mapInPandas``) call this.  The
    package is zipped on the driver and handed to ``SparkContext.addPyFile``
    (``addArtifacts`` over Spark Connect), which distributes it to every
    executor.
    """
    import os
    import zipfile

    sc = _context(spark)
    app = application_id(spark)
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="wirebell-pkg-"), "wirebell.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(app)
