"""Session helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref
import zipfile

from pyspark.sql import DataFrame, SparkSession


#: Folders of tables written by ``store`` in this process.
_STORED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabspark-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder name under the checkpoint root for one run of a job.

    The folder itself is made by whatever Spark writes there, on the file system the path names.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/tabspark/{job}/{uuid.uuid4().hex}"


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it as read back from there.

    Every later use reads the written rows, so a lost executor repeats nothing upstream, and
    values that depend on how rows were dealt to tasks stay fixed.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete what ``store`` wrote for these very tables, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    This is what ``--py-files`` does at submit time: the package is zipped into a temporary file
    of the driver, and ``addPyFile`` sends that file to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or "tabspark" in (spark.conf.get("spark.submit.pyFiles", "") or ""):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="tabspark-")), "tabspark.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("tabspark", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)


def materialize(df):
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a job makes several passes over an expensive intermediate: the
    passes read the checkpoint files, and a lost executor recomputes nothing
    upstream of it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
