"""Table access and the shared storage folder for written tables.

Jobs that must persist results (feature tables, snapshots, registries) or cut
lineage write under the folder the cluster names in `spark.checkpoint.dir`.
It is read from the session; only a local session without one gets a
fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the parquet table `name` from a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


# Folders made for local sessions that name none, one per application, so
# every job of the application finds the tables the others wrote.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in `spark.checkpoint.dir`. A local session without one
    gets a temporary folder of its own, the same for the whole application;
    a cluster session without one is an error, since a machine-local folder
    is not visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="cabcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared storage root."""
    return os.path.join(checkpoint_root(spark), "cabcast", f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back, so later passes start there instead of recomputing.

    The files are columnar, so each pass reads only its columns, and they
    survive the loss of executors (unlike a local checkpoint or a cache).
    """
    path = fresh_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str, scope: str) -> str:
    """Stable path of a written table `name` for one set of source tables.

    Tables that accumulate across runs (run records, trials, decisions, the
    batch log of incremental preparation) live here, so that a rerun over the
    same sources finds what earlier runs wrote.
    """
    tag = hashlib.sha1(os.path.abspath(scope).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "cabcast", "tables", tag, name)


# A local file system checks and creates a file in two steps; threads of this process take turns.
_CLAIMING = threading.Lock()


def claimed_number(spark: SparkSession, path: str, purpose: str, at_least: int) -> int:
    """The first number from `at_least` on that no other writer has taken for this `purpose` of the table at `path`.

    Taking one creates a file that must not exist yet, beside the table, so two writers never get the
    same; a writer that fails afterwards leaves a gap.
    """
    jvm, number = spark.sparkContext._jvm, at_least
    with _CLAIMING:
        while True:
            claim = jvm.org.apache.hadoop.fs.Path(f"{path}-claims/{purpose}-{number}")
            files = claim.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            try:
                files.create(claim, False).close()  # False: fail if it exists
                return number
            except Py4JJavaError:
                if not files.exists(claim):
                    raise
            number += 1


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_rows(df: DataFrame, path: str) -> None:
    """Append `df` to the parquet table at `path`, also while others append to it.

    Spark gives all writes into one folder the same temporary folder, and the first to end removes it. So the
    files are written to a folder of their own beside the table and then moved into it, each in one step.
    """
    spark = df.sparkSession
    written = f"{path}-appended/{uuid.uuid4().hex[:12]}"
    df.write.parquet(written)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    table = path_of(path)
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(table)
    for part in files.listStatus(path_of(written)):
        name = part.getPath().getName()
        if name.startswith("part-") and not files.rename(part.getPath(), path_of(table, name)):
            raise OSError(f"{name} could not be moved to {path}")


def append_new(df: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append the rows of `df` whose key is not yet in the table at `path`; return the table.

    Rerunning with rows already present adds nothing. The anti join reads only
    the key columns of the existing table.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    new = df if existing is None else df.join(existing.select(*key), list(key), "left_anti")
    append_rows(new, path)
    return spark.read.parquet(path)
