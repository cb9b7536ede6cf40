"""Cutting long plans: reliable checkpoints and stored rows in the cluster's checkpoint folder.

Jobs that read the same prepared rows many times (model training, global
ranks) store them once, where they outlive lost executors and hold no
memory.  The checkpoint folder is read from the session
(`spark.checkpoint.dir`); without one, a folder in the warehouse is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the session's checkpoint folder with the context."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(spark.conf.get(CHECKPOINT_DIR_CONF, None)
                            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize df and return a DataFrame that no longer depends on its plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Write df to Parquet in the checkpoint folder and return the stored rows.

    Wide tables take a fraction of a checkpoint's space there, and readers of some columns read only those.
    """
    ensure_checkpoint_dir(df.sparkSession)
    uri = f"{df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().get()}/rows-{uuid.uuid4().hex}"
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)
