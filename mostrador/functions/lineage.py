"""Cutting long lineages with reliable checkpoints in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

SETTING = "spark.checkpoint.dir"


def checkpoint_dir(df: DataFrame) -> str:
    """The session's checkpoint folder: what ``spark.checkpoint.dir`` names, else a folder in the warehouse.

    Both are places that the driver and every executor can reach.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get(SETTING, None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return it with a short lineage.

    A reliable checkpoint survives lost executors, unlike a local one, and
    keeps the data's partitioning, so later joins and aggregations on the same
    keys do not shuffle it again.
    """
    checkpoint_dir(df)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table into the shared checkpoint folder and return a scan of it.

    Like a checkpoint it survives lost executors.  Unlike one it is compressed,
    read by column, and of known size, so that Spark can choose how to join it.
    """
    path = f"{checkpoint_dir(df)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
