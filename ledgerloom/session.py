"""Session helpers: building a session for the command line and finding the shared output folder.

Jobs that store tables (maps, postings, checkpoints) write below one shared folder.  It is taken,
in order, from an explicit argument, the ``spark.ledgerloom.output.dir`` setting, or the folder
the cluster names in ``spark.checkpoint.dir``.  Without any of these the jobs stop with an error:
on a cluster every executor must see the same files, which a machine-local default can't promise.
"""

from __future__ import annotations

import hashlib
import os
import zipfile

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "spark.ledgerloom.output.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming checkpoints."""
    folder = _setting(spark, OUTPUT_SETTING) or _setting(spark, "spark.checkpoint.dir")
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared output folder: set spark.checkpoint.dir (or spark.ledgerloom.output.dir) "
            "to a folder every executor can reach"
        )
    return folder.rstrip("/")


def output_path(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Folder a job writes to: ``<output_dir or shared folder>/<job>``."""
    base = output_dir.rstrip("/") if output_dir else shared_folder(spark) + "/ledgerloom"
    return f"{base}/{job}"


def qualified_path(spark: SparkSession, path: str) -> str:
    """The full address of ``path`` in its own file system, whatever the working directory."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(target).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system Spark reaches."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def source_state_path(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None = None) -> str:
    """Folder of what a job stores for one source folder, so that two sources never share a record or
    replace each other's results."""
    key = hashlib.sha1(qualified_path(spark, tables_dir).encode()).hexdigest()[:12]
    return output_path(spark, f"{job}/{key}", output_dir)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it back, so that later steps neither
    recompute it nor lose it with an executor."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def build_session(app_name: str = "ledgerloom", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by the Arrow and pandas steps).

    It is zipped once per session into the folder from which Spark hands files to executors, so
    no shared folder is involved.  Where the package is installed on the cluster this is harmless.
    """
    context = spark.sparkContext
    if getattr(context, "_ledgerloom_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.join(SparkFiles.getRootDirectory(), "packages")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "ledgerloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    context.addPyFile(archive)
    context._ledgerloom_shipped = True
