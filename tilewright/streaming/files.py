"""Streaming jobs that process raster files with ``path``, ``modified_at`` and ``content``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    pmod,
    size,
    substring_index,
)

from tilewright.functions.columns import ColumnOrName
from tilewright.operators.catalog import band_address, with_bands
from tilewright.operators.joins import join_lookup
from tilewright.operators.statistics import summarize_tiles
from tilewright.runtime import (
    run_concurrently,
    materialize_with_metrics,
    materialize_as_parquet,
)
from tilewright.schemas import WINDOW_COLUMNS, layer_columns
from tilewright.sources.geotiff import read_tiles, unreadable_files
from tilewright.streaming.job import StreamJob

# Rows are stored sorted by hash bucket, which lets a scan skip most Parquet pages.
_NUM_BUCKETS = 4096


class RasterIngest(StreamJob):
    """Decodes incoming GeoTIFF files into ``tiles`` and records unreadable files in ``quarantine``.

    The ``log`` table has one row per file, with its ingestion status and tile statistics.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        key_schema = "path string, band int, tile_col int, tile_row int, tile_size int"
        tile_schema = (
            f"{key_schema}, {WINDOW_COLUMNS}, {layer_columns(['layer'], 'double')}"
        )
        self.tiles = self._table("tiles", tile_schema)
        self.quarantine = self._table("quarantine", "path string, reason string")
        stats_schema = "n_tiles bigint, n_data bigint, cell_sum double"
        self.log = self._table("log", f"path string, status string, {stats_schema}")

    def _prepare(self, stream):
        return stream.select("path", "content")

    def _store(self, batch, batch_id):
        tiles, quarantined = run_concurrently(
            self.spark,
            lambda: self.tiles.append(read_tiles(batch), batch_id),
            lambda: self.quarantine.append(unreadable_files(batch), batch_id),
        )
        tile_stats = summarize_tiles(tiles, ["layer"], ["path"])
        ingested = tile_stats.groupBy("path", lit("ingested").alias("status")).agg(
            count("*").alias("n_tiles"),
            F.sum("n_data").alias("n_data"),
            F.sum("cell_sum").alias("cell_sum"),
        )
        rejected = quarantined.select("path", lit("rejected").alias("status"))
        self.log.append(
            ingested.unionByName(rejected, allowMissingColumns=True).fillna(0), batch_id
        )

    def result(self):
        """Return the ingestion log."""
        return self.log.read()


class ReadyScenes(StreamJob):
    """Appends each catalog scene to ``ready`` exactly once, when its last band file arrives.

    There is no watermark, because a band that arrives weeks late must still complete its scene. The
    state holds one small row per file. Expected files are bucketed by directory and received bands
    by scene, so each batch joins against only the buckets it touches.
    """

    def __init__(self, spark: SparkSession, output: str, scenes: DataFrame):
        super().__init__(spark, output)
        bands = with_bands(scenes).withColumn("band", explode("bands"))
        expected = bands.select(
            "scene_id",
            size("bands").alias("n_bands"),
            band_address(col("band")).alias("path"),
        )
        bucketed = expected.withColumn("shelf", _folder_bucket()).orderBy(
            "shelf", "path"
        )
        self._expected = materialize_as_parquet(bucketed, "expected-files")
        arrived_schema = "scene_id bigint, n_bands int, modified_at timestamp_ntz, n_bytes int, shelf int"
        self._arrived = self._table("arrived", arrived_schema)
        ready_schema = "scene_id bigint, first_at timestamp_ntz, ready_at timestamp_ntz, n_bytes bigint"
        self.ready = self._table("ready", ready_schema)

    def _prepare(self, stream):
        arrivals = stream.select(
            "path", "modified_at", length("content").alias("n_bytes")
        )
        return arrivals.dropDuplicates(["path"])

    def _store(self, batch, batch_id):
        bands = _lookup_by_bucket(self._expected, batch, "path", _folder_bucket()).drop(
            "path"
        )
        bucketed = bands.withColumn(
            "shelf", _hash_bucket("scene_id")
        ).sortWithinPartitions("shelf")
        affected_scenes = (
            self._arrived.append(bucketed, batch_id).select("scene_id").distinct()
        )
        received_bands = _lookup_by_bucket(
            self._arrived.read(), affected_scenes, "scene_id", _hash_bucket("scene_id")
        )
        scenes = received_bands.groupBy("scene_id", "n_bands").agg(
            count("*").alias("n_arrived"),
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("ready_at"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        complete = scenes.filter(col("n_arrived") == col("n_bands"))
        self.ready.append(complete.drop("n_arrived", "n_bands"), batch_id)

    def result(self):
        """Return the scenes marked ready so far."""
        return self.ready.read()


def _lookup_by_bucket(
    bucketed: DataFrame, lookup: DataFrame, key: str, bucket: Column
) -> DataFrame:
    """Prune ``bucketed`` to the buckets present in ``lookup``, then join the two on ``key``."""
    bucket_ids_expr = concat_ws(", ", collect_set(bucket.cast("string")))
    lookup, bucket_ids = materialize_with_metrics(lookup, bucket_ids_expr)
    pruned = bucketed.filter(f"shelf IN ({bucket_ids or 'NULL'})").drop("shelf")
    return join_lookup(pruned, lookup, [key])


def _hash_bucket(key: ColumnOrName) -> Column:
    return pmod(F.hash(key), lit(_NUM_BUCKETS))


def _folder_bucket() -> Column:
    filename = substring_index("path", "/", -1)
    return _hash_bucket(left("path", length("path") - length(filename)))
