"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "mercato",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Local session with the settings the library is designed for.

    On a cluster build the session with the same SQL settings and a shared
    ``spark.checkpoint.dir``; shuffle partitions should then be sized so a
    partition holds roughly 128-256 MB of shuffle data.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) as the
    cluster names it. Only when neither is set does it fall back to a folder
    under ``spark.sql.warehouse.dir`` and register that as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_mercato_work"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a result once to a fresh folder under the shared work folder and read it back.

    Cuts the lineage like a reliable checkpoint, but for a plan without a shuffle
    (a plain scan) it reads the input once: an eager checkpoint runs the plan to
    count and again to save, and only shuffle output is reused between the two.
    The files survive the loss of any executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Hand Python functions at most ``size`` of rows at a time, or one row, in jobs that run inside.

    Spark otherwise puts up to 64 MB of long texts in a batch, which the executor and
    its Python workers each hold several times over, and workers keep that memory.
    The session's own setting is put back at the end.
    """
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)
