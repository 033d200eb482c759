"""Session settings and shared storage locations.

Jobs write their tables and models under one shared folder.  It is taken from
``spark.signalfold.output.dir`` when set, else from a sub-folder of the
cluster's ``spark.checkpoint.dir``; the same checkpoint folder is used to cut
lineage with ``DataFrame.checkpoint()``.  Nothing here falls back to a
machine-local temporary folder on a cluster: there, a session without either
setting is an error.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.signalfold.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders of the tables that ``stored`` wrote in this process.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configure(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the operators rely on.

    Days are UTC days, so the session time zone is pinned to UTC.  Adaptive
    execution re-plans joins and coalesces small shuffle partitions at run
    time, and splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_setting(spark: SparkSession) -> str | None:
    """The value of ``spark.checkpoint.dir`` in the session or its SparkContext."""
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, or None if unset.

    Registers it with the SparkContext when only the setting is present, so
    that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = checkpoint_setting(spark)
    if not conf_dir:
        return None
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and models written by the jobs.

    ``spark.signalfold.output.dir`` when set; else a sub-folder of the
    cluster's checkpoint folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return (spark.sparkContext.getCheckpointDir() or shared_dir(spark)).rstrip("/") + "/signalfold-tables"


def output_path(spark: SparkSession, name: str, base_dir: str | None = None) -> str:
    """Location of a written table or model.

    With ``base_dir`` the path is namespaced by the landing folder it was
    built from, so tables and models of different inputs never mix.
    """
    if base_dir is None:
        return f"{output_root(spark)}/{name}"
    return f"{output_root(spark)}/{dataset_slug(base_dir)}/{name}"


def dataset_slug(base_dir: str) -> str:
    clean = base_dir.rstrip("/")
    tail = "".join(ch if ch.isalnum() else "_" for ch in clean.rsplit("/", 1)[-1])
    return f"{tail}-{hashlib.sha1(clean.encode()).hexdigest()[:8]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared output root for one run's state."""
    return f"{output_root(spark)}/_runs/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage and return it with a short lineage.

    Used before iterative work (model fits, recursive forecasts) so that lost
    executors recompute from the materialised copy, not from the raw scans.
    With a checkpoint folder this is ``DataFrame.checkpoint()``; without one
    the frame is written as a table under the output root and read back.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = scratch_path(spark, "lineage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors share.

    A session on one machine (a ``local`` master) may leave it unset and gets a
    new temporary folder; on a cluster an unset folder is an error, since
    executors could not read each other's files.
    """
    folder = checkpoint_setting(spark)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="signalfold-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder in shared storage and read it back.

    What follows reads the files, so a lost executor costs no recomputation of
    what came before, and several readers share one computation.
    """
    path = f"{shared_dir(df.sparkSession)}/signalfold-work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables written by ``stored`` once nothing reads them any more.

    What was derived from them must be written already. Frames that ``stored``
    did not return in this process are left alone.
    """
    for table in tables:
        path = _STORED.pop(table, None)
        if path:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
