"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall-clock timestamps, adaptive execution (runtime
# broadcast conversion, partition coalescing and skew-join splitting) and ANSI casts.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the runtime settings above to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(app_name: str = "tradeledger", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session for command-line use; on a cluster the master comes from spark-submit."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**JOB_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there.  On a cluster it must be set by the
    deployment.  Only a local-mode session without the setting gets a folder of its own,
    since there the driver and executors share one machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared "
                               "checkpoint folder")
        import tempfile
        conf = tempfile.mkdtemp(prefix="tradeledger-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's own outputs."""
    import os
    import uuid
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the DataFrames made in this block go as soon as an action on them ends.

    Otherwise those of every step of a long job stay on disk until the driver collects garbage.
    Spark reads the setting when a DataFrame is made, not when it runs.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df):
    """Materialises ``df`` in the shared checkpoint folder and returns the checkpointed
    DataFrame, whose plan no longer depends on how it was computed.

    The rows are cached while the checkpoint is written so they are computed once, then
    the cache is released: the checkpoint files, not executor memory, survive the loss
    of an executor.
    """
    checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
