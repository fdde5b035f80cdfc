"""Where jobs put the folders they create: under the cluster's shared
checkpoint directory, never on a machine-local temporary path."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint directory to work in."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir`` or one
    set with ``SparkContext.setCheckpointDir``); without one, a folder under
    the session's SQL warehouse directory, the other location a cluster
    configures for shared tables."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise NoSharedFolder(
                "set spark.checkpoint.dir (a folder every executor can reach) before running jobs"
            )
        root = warehouse.rstrip("/") + "/_litscreen_work"
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/litscreen/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str = "rows") -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read
    back: later steps neither compute it again nor depend on the executors
    that made it."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
