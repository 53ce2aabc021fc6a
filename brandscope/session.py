"""Session helpers: building a session for command-line use and locating shared storage.

All intermediate tables, checkpoints and job outputs live under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is visible to every executor, so cut
lineages survive the loss of any executor.
"""

from __future__ import annotations

import gc
import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "brandscope",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC timestamps.

    On a cluster leave ``master`` unset so spark-submit decides; the shared checkpoint
    folder must then come from the cluster's own ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def absolute_path(path: str) -> str:
    """One spelling for each folder; an address with a scheme doesn't depend on the working
    directory and stays as it is."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; it also becomes the checkpoint dir.

    On a cluster the setting is required: writing to a machine-local folder would silently
    break when executors run on other machines. A local-mode session (one machine) without
    the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every "
                               "executor can reach")
        import tempfile
        configured = _LOCAL_FALLBACK.setdefault(sc.applicationId,
                                                tempfile.mkdtemp(prefix="brandscope-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable, shared target."""
    if spark.sparkContext.getCheckpointDir() is None:
        shared_dir(spark)


def job_dir(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None = None) -> str:
    """Stable output folder of one job over one input folder.

    Reruns over the same tables replace the same folder; different input folders never
    share outputs.
    """
    if out_dir:
        return f"{out_dir.rstrip('/')}/{job}"
    digest = hashlib.sha1(absolute_path(tables_dir).encode("utf-8")).hexdigest()[:12]
    label = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return f"{shared_dir(spark)}/brandscope/{label}-{digest}/{job}"


# Spark's setting to delete a query's shuffle files when the query ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CUT_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


# Spark's limit for the size of a batch of rows on its way to a Python worker.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def dropping_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside delete their shuffle files when they end."""
    return _with_setting(spark, _DROP_SHUFFLES, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside hand rows to Python a few megabytes at a time. By default a batch has
    10,000 rows, which is much memory if they hold long texts or lists."""
    return _with_setting(spark, _BATCH_BYTES, "4m")


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete the cached blocks and shuffle files that nothing refers to any more. It
    does so when garbage is collected, which may be long after a model was last used."""
    gc.collect()
    spark._jvm.System.gc()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the table read back.

    Used where a result is reused by several later jobs, or where a nondeterministic
    step (range-partition sampling) must be frozen before it is read twice. One write job
    (``checkpoint()`` runs the plan twice, once to count and once to save), a columnar
    result that later scans prune, and files every executor can reach, so the loss of an
    executor never forces a recomputation of the upstream plan. Nothing reads the job's
    shuffle files again, so they go as soon as the table is written.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/brandscope/_cut/{uuid.uuid4().hex}"
    with dropping_shuffles(spark):
        df.write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    _CUT_TABLES[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``cut_lineage`` returned, once no result still to be computed reads
    them. Any other DataFrame, also one made from such a table, is refused with a KeyError."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_CUT_TABLES.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
