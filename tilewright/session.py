"""SparkSession defaults tuned for wide tile rows. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A row of twelve full tiles takes 3 MB, so default batches of thousands of rows are too large.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.inMemoryColumnarStorage.batchSize": "256",
    # Compressed cells are expensive to decode, so even small inputs are worth parallelizing.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Delete checkpoint files once their DataFrame is unreferenced. Long-running streams need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Data can arrive arbitrarily late, so streams never evict keys. Keep that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Multi-step jobs reuse a lot of generated code, which the default 100-class cache would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every generated class is compiled twice, and slowly.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression makes geometry expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended defaults."""
    builder = SparkSession.builder.appName("tilewright").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
