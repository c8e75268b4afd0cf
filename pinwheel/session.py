"""Where jobs keep intermediate tables and streaming checkpoints.

Everything goes under the folder the cluster names in `spark.checkpoint.dir`
(a shared file system such as HDFS or an object store), never a machine-local
temporary folder, so a lost executor or a restarted driver still finds it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in `spark.checkpoint.dir`; without one, a cluster job
    stops here. A local session (one machine, as in tests) without one gets a
    new temporary folder, which is then the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pinwheel-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder (for example "
            "an HDFS or object-store path) or call sparkContext.setCheckpointDir()"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/pinwheel/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, purpose: str, fmt: str = "parquet") -> DataFrame:
    """Write `df` under the checkpoint root and read it back, cutting its lineage."""
    path = work_folder(spark, purpose)
    df.write.format(fmt).save(path)
    return spark.read.format(fmt).load(path)
