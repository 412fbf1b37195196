"""Session settings and the shared folder where jobs keep their outputs.

Feature vectors are wide (25,822 doubles, about 207 KB a row), so the
default Arrow and Parquet batch sizes, chosen for narrow rows, would build
batches of several gigabytes. ``build_session`` lowers them; callers that
bring their own session should apply ``tune_for_wide_rows``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Rows per Arrow batch handed to Python workers: 256 wide vectors are ~53 MB.
WIDE_ROW_ARROW_BATCH = 256
# Rows per vectorised Parquet batch for wide nested columns.
WIDE_ROW_PARQUET_BATCH = 256
# Heap of a local-mode session when none is given (the JVM default is 1 GB).
LOCAL_DRIVER_MEMORY = "8g"
# Bytes per Arrow batch handed to Python workers, whatever the row count: a
# row holding a block of wide vectors or a whole audio file can be tens of MB.
ARROW_BATCH_BYTES = 64 * 1024 * 1024


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Lower batch sizes so one batch of wide vectors stays well below a gigabyte."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(WIDE_ROW_ARROW_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(WIDE_ROW_PARQUET_BATCH))
    spark.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", str(WIDE_ROW_PARQUET_BATCH))
    return spark


def build_session(master: str | None = None, app_name: str = "cadenza",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC timestamps.

    ``master`` and ``shuffle_partitions`` are left to the cluster's defaults
    when not given; local runs should pass a small partition count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory is None and master and master.startswith("local"):
        # In local mode the driver's heap is every executor's heap.
        driver_memory = LOCAL_DRIVER_MEMORY
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streaming state (current rating per pair, open windows, seen ids)
               # grows with the data; RocksDB keeps it on local disk, not the heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tune_for_wide_rows(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because executors must be able
    to read what another executor wrote. In local mode, when it is unset, a
    fresh folder under the system temporary directory is created and
    registered, so that tests and laptops work without configuration.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder that no other run uses, below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Functions run by ``mapInArrow`` refer to helpers of this package, and
    Python workers only see what the application ships to them. The package
    is zipped on the driver and added with ``addPyFile``, the same mechanism
    as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="cadenza-pkg-"), "cadenza.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _shipped.add(app)
