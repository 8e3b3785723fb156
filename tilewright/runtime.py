"""Spark runtime utilities: shared storage, checkpointing and concurrent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

# By default the writer checks its page size only every 100 rows, which is too infrequent for tiles.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": 4}

_FOLDER_LOCK = threading.Lock()
# Spark's minimum input split size per task.
_SPLIT_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    with _FOLDER_LOCK:
        current = sc.getCheckpointDir()
        if not current or (
            configured and not current.startswith(qualify_path(spark, configured))
        ):
            sc.setCheckpointDir(configured or _get_local_folder(spark))
        return sc.getCheckpointDir()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _get_local_folder(spark: SparkSession) -> str:
    if not _is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="tilewright-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a scratch folder on shared storage."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that tasks and Spark's writers resolve it identically."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path, as resolved by Spark's readers."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the :func:`materialize` result, followed by aggregates observed in the same pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"_{index}") for index, aggregate in enumerate(aggregates)
    ]
    checkpointed_df = materialize(rows.observe(observation, *metrics))
    return checkpointed_df, *observation.get.values()


def materialize_as_parquet(rows: DataFrame, name: str, wide: bool = False) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for better compression and pruning on read.

    Spark decodes thousands of rows of a row group at once, so ``wide`` rows use small row groups.
    """
    folder = new_scratch_folder(rows.sparkSession, name)
    row_group_options = {"parquet.block.size": _SPLIT_BYTES} if wide else {}
    rows.write.options(**PARQUET_OPTIONS, **row_group_options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY) if on_disk else rows.persist()
    finally:
        rows.unpersist()


def get_scan_bytes(scan: DataFrame) -> int:
    """Return the size in bytes of a scan's input files."""
    return scan._jdf.queryExecution().analyzed().stats().sizeInBytes()


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_setting(spark: SparkSession, name: str, default: int) -> int:
    """The session's value of ``spark.tilewright.<name>``."""
    return int(spark.conf.get(f"spark.tilewright.{name}", str(default)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless a limit is already configured.

    Kernels gain nothing from the default of 64 MiB, and both the JVM and its Python workers use
    several times the batch size in off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster, allowing for executors yet to start."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(scan: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan by key if its input files are too small to use all cores."""
    cores = get_parallelism(scan.sparkSession)
    return (
        scan
        if get_scan_bytes(scan) > cores * _SPLIT_BYTES
        else scan.repartition(cores, *key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
