"""Structured Streaming jobs that process tiles."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tilewright.functions.crs import crs_code
from tilewright.functions.grid import cell_count
from tilewright.functions.quality import clear_count
from tilewright.ml.trees import Tree, tree_bands, predict_cell_class
from tilewright.operators.ground import GROUND_KEY, NEWEST_FIRST, get_latest_classes
from tilewright.schemas import QUALITY, TILE_KEY, WINDOW
from tilewright.streaming.job import StreamJob


class LatestLandCover(StreamJob):
    """Classifies tiles and upserts each ground cell's latest cloud-free class into ``map``."""

    def __init__(self, spark: SparkSession, output: str, tree: Tree):
        super().__init__(spark, output)
        self._tree = tree
        columns = "x double, y double, crs string, prediction int, scene_id bigint"
        self.map = self._table("map", f"{columns}, datetime timestamp_ntz")

    def _prepare(self, stream_df):
        df = stream_df.select(
            "scene_id", "datetime", *WINDOW, QUALITY, *tree_bands(self._tree)
        )
        return df.withColumn("crs", crs_code("crs"))

    def _store(self, df, batch_id):
        latest_df = get_latest_classes(
            df, tree_bands(self._tree), predict_cell_class(self._tree)
        )
        self.map.upsert(latest_df, GROUND_KEY, NEWEST_FIRST, batch_id)

    def result(self):
        """Return one row per ground cell with at least one cloud-free observation."""
        return self.map.read()


class DailyClearCells(StreamJob):
    """Maintains running ``totals`` of tiles, cells and clear cells per day and CRS.

    A tile may be redelivered arbitrarily late, so deduplication uses no watermark and retains all
    tile keys in the state store. Tiles are reduced to their counts before the shuffle.
    """

    _COUNTS = ("n_tiles", "n_cells", "n_clear")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        count_columns = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.totals = self._table("totals", f"day date, crs string, {count_columns}")

    def _prepare(self, stream_df):
        counts_df = stream_df.filter(col("datetime").isNotNull()).select(
            *TILE_KEY,
            col("datetime").cast("date").alias("day"),
            crs_code("crs").alias("crs"),
            lit(1).alias("n_tiles"),
            cell_count().alias("n_cells"),
            clear_count().alias("n_clear"),
        )
        return counts_df.dropDuplicates(list(TILE_KEY)).drop(*TILE_KEY)

    def _store(self, df, batch_id):
        def sum_counts(counts_df):
            return counts_df.groupBy("day", "crs").agg(
                *[F.sum(c).alias(c) for c in self._COUNTS]
            )

        self.totals.merge(
            sum_counts(df), sum_counts, bucket_by=["day"], batch_id=batch_id
        )

    def result(self):
        """Return the running totals, one row per day and CRS."""
        return self.totals.read()
