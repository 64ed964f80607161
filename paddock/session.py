"""Session helpers: a local session for development and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("paddock")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any.

    Falls back to a folder set on the context; sessions without a context (Spark Connect) rely
    on the setting alone.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that all executors share.

    A local session without one gets a temporary folder. On a cluster the folder must be set, because
    other machines would not see a temporary one.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="paddock-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder; for results that loops build on."""
    spark = df.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def reusable(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder when the session names one.

    Used for a result that one plan reads several times: it is computed once, survives the loss
    of executors, and cuts the lineage. Without a checkpoint folder the plan is returned as is.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return df
