"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cohortlens") -> SparkSession:
    """A local session with the settings the jobs are written for.

    AQE is on so that shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is UTC so that dates never shift.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage, and every job that must
    persist an intermediate table writes beneath it.  Only when the setting is
    absent and the master is local, a fresh folder is made and registered; on a
    cluster a machine-local folder would lose data, so that is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its own (any Hadoop) file system; read errors are raised."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below a path; none while the path does not exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(jpath):
        return []
    return [status.getPath().getName() for status in system.listStatus(jpath) if status.isDirectory()]


def files_state(spark: SparkSession, path: str) -> tuple:
    """Name, length and modification time of every file below a path, to notice changed inputs."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(jpath):
        return ()
    files, found = system.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that jobs which read it again don't compute it again."""
    target = new_output_dir(df.sparkSession, label)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def path_join(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python in tasks (training, projections, neighbour blocks)
    pickle functions that refer to this package.  Like ``--py-files``, the
    package is zipped on the driver and distributed with ``addPyFile``, so
    the workers need no installation of their own.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="cohortlens-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(folder, "cohortlens"), "zip", root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
