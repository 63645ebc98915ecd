"""Where jobs write, and how they replace an earlier output without deleting it.

Outputs that must be replaced as a whole (a backup, a published dictionary, a
label export) are written below a new *version* folder of their target, and
become current only when a commit marker for that version is created after all
of its tables were written.  Readers resolve the newest committed version, so
they see either the old output or the complete new one, never a mix.  Earlier
versions are left in place for the operator to remove once they are no longer
needed, the way the database scripts leave their backup tables behind.

Scratch data (checkpoints, streaming state) lives in the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def root_length(spark: SparkSession, root: str) -> int:
    """Length of a folder's full path with its closing slash, whichever way the folder was written."""
    fs, jpath = _hadoop_path(spark, root)
    return len(fs.makeQualified(jpath).toUri().getPath().rstrip("/")) + 1


def full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system, whichever way it was written."""
    fs, jpath = _hadoop_path(spark, path)
    return fs.makeQualified(jpath).toString()


def without_scheme(path: Column) -> Column:
    """A listed file's path without its file system."""
    return F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and is a folder."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it does not exist."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def work_dir(spark: SparkSession) -> str:
    """Shared scratch folder of this session.

    It is ``spark.checkpoint.dir`` when the cluster sets it.  Only a local
    session without one gets a fresh temporary folder, since on a cluster a
    machine-local folder would not survive the loss of the machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="driftkit-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder (HDFS, object store) for checkpoints"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a directory to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/driftkit/{job}/{new_version()}"


def new_version() -> str:
    """Version names sort by creation time."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, target: str) -> str | None:
    """Newest committed version of ``target``, or None if it has none."""
    fs, commits = _hadoop_path(spark, f"{target.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    names = [n for n in names if n.startswith("v")]
    return max(names) if names else None


def current_path(spark: SparkSession, target: str, name: str) -> str:
    """Path of table ``name`` in the newest committed version of ``target``."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing has been committed to {target}")
    return f"{target.rstrip('/')}/{version}/{name}"


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def commit_tables(
    spark: SparkSession,
    target: str,
    tables: Mapping[str, DataFrame],
    *,
    replace: bool = True,
    writer: Callable[[DataFrame, str], None] = write_parquet,
) -> str:
    """Write every table below a new version of ``target``, then commit it.

    With ``replace=False`` an existing committed version is an error and is
    left intact.  Nothing becomes visible to readers of the target unless every
    table was written.  Returns the new version folder.
    """
    target = target.rstrip("/")
    if not replace and current_version(spark, target) is not None:
        raise FileExistsError(f"{target} already holds a committed version; pass force=True to replace it")
    version = new_version()
    for name, df in tables.items():
        writer(df, f"{target}/{version}/{name}")
    fs, marker = _hadoop_path(spark, f"{target}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return f"{target}/{version}"


def snapshot_table(df: DataFrame, target: str, force: bool = True) -> str:
    """Copy one table, as it is, to ``target`` before it is repaired.

    ``force=True`` makes the copy the current one even if an earlier copy
    exists; ``force=False`` fails on an existing copy and leaves it intact.
    """
    return commit_tables(df.sparkSession, target, {"table": df}, replace=force)
