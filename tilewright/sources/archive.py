"""An archive is a directory with one Parquet file or directory per table: ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, xxhash64

from tilewright.functions.columns import with_codegen_barrier
from tilewright.functions.crs import crs_code
from tilewright.functions.quality import is_clear
from tilewright.operators.catalog import SceneSearch
from tilewright.operators.cells import drop_no_data
from tilewright.operators.joins import (
    get_broadcast_threshold,
    split_by_keys,
    estimate_total_bytes,
)
from tilewright.operators.spatial import reproject_to_lonlat, parse_valid_shapes
from tilewright.runtime import (
    get_parallelism,
    qualify_path,
    materialize_with_metrics,
    path_exists,
    get_setting,
    spread,
    get_scan_bytes,
)
from tilewright.schemas import CELL_KEY, LAYERS, QUALITY, TABLES, TILE_KEY
from tilewright.sources.imagery import Imagery, RemoteImagery, StoredImagery

# Above this size, an extra scan of a tile table's keys is cheaper than shuffling its cells.
_LARGE_SCAN_BYTES = 128 << 20


class Archive:
    """Reads an archive's tables with explicit schemas and deduplicates redelivered rows.

    Filters are passed as arguments because Spark would not push them down past deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a raw table. Its files are listed once, so a job sees a consistent snapshot."""
        if name not in self._scans:
            reader = self.spark.read.schema(TABLES[name])
            self._scans[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._scans[name]

    def spread(self, name: str, *keys: str) -> DataFrame:
        """Return a table, repartitioned by key if its files are too small to use all cores."""
        return spread(self.table(name), *keys)

    def distinct(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate ``df``, a narrow projection of the table ``name``, on ``keys``."""
        df = df.dropDuplicates(list(keys))
        # Spark would coalesce a small shuffle into one task, even if the next step is expensive.
        return (
            df if self._is_bulky(name) else df.repartition(get_parallelism(self.spark))
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(TABLES[name])
        # A glob pattern lets the path match either a single file or a directory.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        # By default, Spark ignores files more than a week older than the newest one.
        reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        return reader.parquet(pattern)

    def scenes(self, search: SceneSearch = SceneSearch()) -> DataFrame:
        """Return one catalog row per scene matching ``search`` (all scenes by default)."""
        return self.distinct(
            "scenes", self.table("scenes").filter(search.matches()), ["scene_id"]
        )

    def pixels(
        self, required_columns: Sequence[str] = (), clear_only: bool = False
    ) -> DataFrame:
        """Return one row per imagery cell that has data in ``required_columns``."""
        pixels = drop_no_data(self.table("pixels"), required_columns)
        if clear_only:
            pixels = pixels.filter(is_clear(QUALITY))
        return pixels.dropDuplicates(list(CELL_KEY))

    def tiles(
        self, layers: Sequence[str] = LAYERS, where: Column | None = None
    ) -> DataFrame:
        """Return one row per tile, with the requested layers and ``crs`` normalized to a code."""
        raw_tiles = (
            self.table("tiles") if where is None else self.table("tiles").filter(where)
        )
        if not layers:
            tiles = self.distinct("tiles", raw_tiles.drop(*LAYERS), TILE_KEY)
            return tiles.withColumn("crs", crs_code("crs"))
        # Pack the layers into an array so generated code copies them in one short loop, not twelve.
        packed = raw_tiles.withColumn("layers", array(*layers)).drop(*LAYERS)
        is_large = self._is_bulky("tiles")
        tiles = (
            _deduplicate_tiles(packed)
            if is_large
            else packed.dropDuplicates(list(TILE_KEY))
        )
        layer_exprs = [
            f"layers[{index}] AS {name}" for index, name in enumerate(layers)
        ]
        normalized = tiles.withColumns(
            {"crs": crs_code("crs"), "layers": expr(with_codegen_barrier("layers"))}
        )
        return normalized.selectExpr("* EXCEPT (layers)", *layer_exprs)

    def sites(self, classes: Sequence[int] | None = None) -> DataFrame:
        """Return the field sites, optionally filtered by ``igbp`` class."""
        sites = self.spread("sites", "siteid")
        return sites if classes is None else sites.filter(col("igbp").isin(*classes))

    def label_polygons(self) -> DataFrame:
        """Return the label features, with ``geometry`` as GeoJSON."""
        return self.spread("label_polygons", "feature_id")

    def features(self, classed_only: bool = False, crs: str | None = None) -> DataFrame:
        """Return the label features that have a valid lon/lat ``shape``.

        ``classed_only`` drops features with a null ``id``. ``crs`` is the source CRS, if not lon/lat.
        """
        labels = self.label_polygons()
        labels = labels.filter(col("id").isNotNull()) if classed_only else labels
        return (
            reproject_to_lonlat(parse_valid_shapes(labels, degrees=False), crs)
            if crs
            else parse_valid_shapes(labels)
        )

    def label_files(self) -> DataFrame:
        """Return the GeoJSON files as ``path`` and ``content`` columns."""
        return self.spread("label_files", "path")

    def raster_files(self) -> DataFrame:
        """Return the raster files as ``path`` and ``content`` columns."""
        return self.spread("raster_files", "path")

    def band_catalog(self) -> DataFrame:
        """Return the catalog with one URI column per band and one row per scene."""
        return self.distinct("band_catalog", self.table("band_catalog"), ["scene_id"])

    def imagery(self, verify: bool = True) -> Imagery:
        """Return a band file source: the ``raster_files`` table if it exists, else catalog URIs."""
        if path_exists(self.spark, f"{self.folder}/raster_files.parquet"):
            # Without block verification, there is too little work to justify repartitioning.
            files = self.raster_files() if verify else self.table("raster_files")
            return StoredImagery(files, verify)
        return RemoteImagery(qualify_path(self.spark, self.folder), verify)

    def _is_bulky(self, name: str) -> bool:
        return get_scan_bytes(self.table(name)) > get_setting(
            self.spark, "bulkyBytes", _LARGE_SCAN_BYTES
        )


def _deduplicate_tiles(tiles: DataFrame) -> DataFrame:
    """Drop duplicate tiles without shuffling the cells of unique tiles.

    A key-only scan finds the duplicated tiles and picks one copy of each by a hash of its file path
    and row index. That list is broadcast to filter out the other copies. If it exceeds the
    broadcast threshold, a Bloom filter on its keys selects the tiles to shuffle instead.
    """
    with_row_id = tiles.withColumn(
        "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    duplicate_keys = (
        with_row_id.groupBy(*TILE_KEY)
        .agg(F.min("_place").alias("_kept"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
        .drop("_copies")
    )
    duplicate_keys, n_bytes = materialize_with_metrics(
        duplicate_keys, estimate_total_bytes(duplicate_keys)
    )
    if n_bytes > get_broadcast_threshold(tiles):
        unique_tiles, possible_duplicates = split_by_keys(
            tiles, duplicate_keys, TILE_KEY
        )
        return unique_tiles.union(possible_duplicates.dropDuplicates(list(TILE_KEY)))
    joined = with_row_id.join(broadcast(duplicate_keys), list(TILE_KEY), "left")
    should_keep = col("_kept").isNull() | (col("_kept") == col("_place"))
    return joined.filter(should_keep).drop("_place", "_kept")


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read a directory's files as ``path`` and ``content``, like an archive file table.

    Select only ``path`` to have the GeoTIFF readers fetch just the bytes they need from each file.
    """
    reader = spark.read.format("binaryFile")
    files = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        str(folder)
    )
    return files.select("path", "content")
