"""Where jobs keep the tables they write.

Tables that outlive one action (cleaned payments, quarantine, status tables,
models, stream checkpoints) go under the shared folder the cluster names in
``spark.checkpoint.dir``.  Every run takes a fresh sub-folder, so concurrent
or repeated runs never clash and nothing a caller passed in is overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    In local mode, where driver and executors share one machine, an unset
    folder is replaced by a fresh temporary one; on a cluster it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it to a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="repasse-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the storage root."""
    return f"{storage_root(spark)}/{name}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
