"""Session construction and the shared folder for checkpoints and written snapshots."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every ledgerflow session wants: adaptive execution (runtime coalescing and skew splits),
# a fixed UTC clock so that dates never shift, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ledgerflow's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location (``spark.checkpoint.dir``).

    Checkpoints, stream progress and written snapshots live there so that a lost executor or a
    restarted driver finds them again. Only a local-mode session with no setting gets a fresh
    private folder, so that tests and single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    path = os.path.join(root, *parts) if parts else root
    return path


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several branches read (for example the output of a
    per-department fold), so the work behind them runs once and survives a lost executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerflow`` importable on the executors' Python workers, once per application.

    The pandas folds run this package's functions on executors; their Python may not have the
    package installed, so it is zipped into the shared folder and added with ``addPyFile``, as
    ``spark-submit --py-files`` would.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="ledgerflow-code-") if sc.master.startswith("local") else shared_dir(
        spark, "code", app)
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "ledgerflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
