"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "driftwood"
_PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the jobs rely on.

    Dates are UTC calendar dates, so the session zone is UTC. Adaptive
    execution re-plans joins and shuffle sizes from runtime statistics and
    splits skewed shuffle partitions. JSON objects that repeat a key parse,
    with the last value.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def small_parts(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Shuffle parts of about ``size`` for what runs inside, where tasks need many times their input in memory.

    Parts that are grouped by key can be merged but not split, so rows are first
    dealt into many parts; otherwise the parts would grow with the input.
    """
    settings = {_PART_SIZE: size, _FIRST_PARTS: "1000"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, staging and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own; a cluster session
    must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PREFIX}-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{_PREFIX}/{job}/{uuid.uuid4().hex}"


def published_path(spark: SparkSession, name: str) -> str:
    """The lasting place of a published table or snapshot; every run replaces what is there."""
    return f"{shared_root(spark)}/{_PREFIX}/published/{name}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created, once its contents are published.

    Callers pass only folders they made themselves in the same run (fresh
    names under the shared root); nothing that came from an argument or the
    data is removed.
    """
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
    except Exception:
        # Without JVM access (Spark Connect) the staging folder is left in place.
        return


def cut_lineage(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` as Parquet at a new ``path`` and read it back.

    Later stages then restart from the written files, not from the whole
    lineage, when an executor is lost.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
