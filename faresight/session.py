"""Session-level helpers: the shared work folder and table loading.

Jobs that must write (prediction folders, saved models, stream progress,
checkpoints) write under the folder named by ``spark.checkpoint.dir``, which on
a cluster is shared storage every executor can reach.  The setting is read from
the session and only filled in when it is missing on a local session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders made for local sessions that had no shared folder, by application id.
_LOCAL_SHARED: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir``.  A local session without the setting gets a
    fresh temporary folder; a cluster session without it is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_SHARED.get(sc.applicationId)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage for this cluster"
            )
        path = tempfile.mkdtemp(prefix="faresight-")
        _LOCAL_SHARED[sc.applicationId] = path
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder, unique per call."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut the lineage of a table that several later stages read.

    Writes a reliable checkpoint to the shared folder, so a lost executor
    rereads written blocks instead of recomputing the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


# Rows of one partition of a model fit, and the fewest partitions, so that a small
# table still keeps several cores busy.
FIT_ROWS = 50_000
FIT_PARTITIONS = 16


def place_by_value(df: DataFrame) -> DataFrame:
    """Deal the rows of a persisted table out for an iterative fit.

    The number of partitions follows the row count, and a row's partition and
    place in it follow its values.  Seeded draws of a fit are made per partition,
    so equal rows then give equal models on any cluster and however the input was
    split.
    """
    parts = max(FIT_PARTITIONS, -(-df.count() // FIT_ROWS))
    key = F.xxhash64(*df.columns)
    return df.repartition(parts, key).sortWithinPartitions(key, *df.columns)


@contextmanager
def written_copy(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A copy of the table in the shared folder, read back, for the length of a ``with`` block.

    Several jobs then read the same rows, random draws included, and a lost
    executor rereads them.  Nothing of it stays behind.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, label)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        p, fs = hadoop_path(spark, path)
        fs.delete(p, True)


def hadoop_path(spark: SparkSession, path: str):
    """(Path, FileSystem) of a path on whatever store it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
