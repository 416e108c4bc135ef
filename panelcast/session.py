"""Session helpers: where jobs write their stored tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On a
    local master with neither set, a fresh scratch folder is taken, since the
    local disk is then the shared disk; on a cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="panelcast-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/panelcast/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def checkpointed(df):
    """Store ``df`` in the shared folder and cut its lineage (reliable
    checkpoint), so several actions on it compute it once and a lost
    executor re-reads it instead of recomputing the whole plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Like :func:`checkpointed`, for tables with many columns: stored as parquet, of which
    later steps read only the columns that they use."""
    spark = df.sparkSession
    path = new_output_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (once per context).

    Jobs that run Python inside tasks (``mapInPandas``) call this so that a
    cluster whose executors lack the package can still run them: the package
    is zipped into the shared folder and added with ``addPyFile``.
    """
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_output_dir(spark, "pyfiles")
    staging = tempfile.mkdtemp(prefix="panelcast-zip-")
    archive = shutil.make_archive(os.path.join(staging, "panelcast"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    fs_jvm = sc._jvm.org.apache.hadoop.fs
    dest = fs_jvm.Path(f"{target}/panelcast.zip")
    dest.getFileSystem(sc._jsc.hadoopConfiguration()).copyFromLocalFile(
        fs_jvm.Path(archive), dest)
    sc.addPyFile(dest.toString())
    _SHIPPED.add(key)
