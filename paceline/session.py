"""Session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster),
never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime join choice,
# partition coalescing and skew splitting) and UTC as the session zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster an unset folder is an error. A single-machine session
    (``local`` master) without one gets a fresh folder of its own, the way a
    test sets it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="paceline-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that serves it (local, HDFS, S3A ...)."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    except AttributeError:
        return True


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/paceline/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint under the checkpoint folder.

    Later plans read the checkpoint files instead of recomputing (and
    re-planning) the whole lineage, and a lost executor never forces a
    recomputation from the sources.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return df.checkpoint(eager=True)
