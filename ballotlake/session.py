"""Session settings, shared folders and size checks used by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: UTC times, adaptive execution with skew splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

# Largest row count of a side that the jobs broadcast without a shuffle.
BROADCAST_ROWS = 200_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs need (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables write them below this folder, never to a
    machine-local path. Only a local-mode session without the setting gets a
    fresh folder of its own, since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        import tempfile

        path = tempfile.mkdtemp(prefix="ballotlake-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/ballotlake/{job}/{uuid.uuid4().hex}"


def fits(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small derived tables (round intervals, round facts) that several
    joins of one job read, so the large scans behind them run only once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its size is checked to be small.

    Above the bound the frame is returned unchanged and the join shuffles, with
    adaptive execution splitting skewed keys.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (mapInPandas, stateful streams).

    The package is zipped once per application into the shared folder and
    added with ``addPyFile``; on a cluster where it is installed already this
    is harmless.
    """
    import os
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    target = new_run_dir(spark, "package")
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "ballotlake"), "zip", os.path.dirname(here), "ballotlake")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
