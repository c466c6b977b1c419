"""Where jobs keep intermediate and stored results.

Jobs that store stages (CSV round trips, partitioned roll-ups, stream state)
write below the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder must be visible to every executor, so a machine-local temporary
folder is only used when the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session without one is an error, because executors cannot
    share a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="panelforge-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, named for ``label``.

    The folder itself is not created; writers create it. Each call returns a
    different path, so concurrent or repeated runs never share output.
    """
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive lost executors, unlike local checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on the file system where Spark would read it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``, as Spark would find them."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [f.getPath().toString() for f in found or []]


def stored_once(spark: SparkSession, path: str, make: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """The table stored at ``path``. If no complete one is there, ``make`` is
    called for it, so a job that is run again goes on where it stopped."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        writer = make().write.mode("overwrite")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return spark.read.parquet(path)
