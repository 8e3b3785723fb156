"""Read scenes stored as one GeoTIFF per band into tiles or windows with one layer per band.

``scenes`` is a catalog with one row per ``scene_id`` and either a ``uri_template`` or a URI column
per band. A scene is valid (status ``whole``) if all its band files exist, are readable, are
single-band and share the same grid. Each layer is named after its band, in lowercase.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tilewright.formats.tiff_read import GeoTiff, UnreadableFileError
from tilewright.functions.columns import quoted
from tilewright.kernels import map_rows
from tilewright.operators.catalog import band_uris
from tilewright.operators.joins import prefilter_by_keys, join_lookup, salt_hot_keys
from tilewright.runtime import get_parallelism, materialize_with_metrics
from tilewright.schemas import (
    TILE_KEY,
    TILE_SIZE,
    WINDOW,
    WINDOW_COLUMNS,
    layer_columns,
)
from tilewright.sources.geotiff import (
    CELLS_PER_TASK,
    MISSING,
    describe_files,
    open_image,
    plan_tile_rows,
    read_tiles,
    read_window,
    tile_windows,
    get_window_georeference,
)

WHOLE = "whole"
_BOX = ("col", "row", "cols", "rows")


class Imagery(ABC):
    """Base class for band file sources.

    With ``verify``, the audit decompresses every block and marks corrupt scenes as unreadable. This
    suits jobs that read entire scenes; jobs that read a few windows detect corruption on read.
    """

    def __init__(self, verify: bool):
        self._verify = verify

    def audit(self, scenes: DataFrame, bands: Sequence[str] | None = None) -> DataFrame:
        """Validate each scene's files for the given bands, or for those in its ``bands`` column.

        ``status`` is absent, incomplete, unreadable, misaligned or whole, and ``problems`` lists
        the errors by band. ``crs``, ``extent`` and ``dims`` are set only for valid scenes.
        """
        bands = col("bands") if bands is None else lit(list(bands))
        with_paths = scenes.withColumn(
            "paths", self._resolved(band_uris(scenes, bands))
        )
        band_files = _list_band_files(with_paths, bands, "paths")
        error = when(col("crs").isNull(), coalesce("problem", lit(MISSING)))
        grid = when(col("crs").isNotNull(), struct(*WINDOW, "n_bands"))
        band_error = concat("name", lit(": "), error)
        summary = (
            self._headers(band_files)
            .groupBy("scene_id", "paths")
            .agg(
                count("*").cast("int").alias("n_expected"),
                count_if(~error.eqNullSafe(MISSING)).cast("int").alias("n_present"),
                count("crs").cast("int").alias("n_readable"),
                sort_array(collect_list(band_error)).alias("problems"),
                collect_set(grid).alias("grids"),
            )
        )
        grid = get("grids", 0)
        status = (
            when(col("n_present") == 0, "absent")
            .when(col("n_present") < col("n_expected"), "incomplete")
            .when(col("n_readable") < col("n_expected"), "unreadable")
            .when((size("grids") > 1) | (grid.n_bands > 1), "misaligned")
            .otherwise(WHOLE)
        )
        georeference = {
            name: when(col("status") == WHOLE, grid[name]) for name in WINDOW
        }
        return (
            summary.withColumn("status", status).withColumns(georeference).drop("grids")
        )

    @abstractmethod
    def read_tiles(
        self,
        valid_scenes: DataFrame,
        bands: Sequence[str],
        tile_size: int = TILE_SIZE,
        element: str = "double",
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Read the tiles of scenes that passed :meth:`audit`, passing through the ``keep`` columns.

        ``element`` is the array element type: int or double.
        """

    def read_windows(
        self,
        windows: DataFrame,
        bands: Sequence[str],
        keys: Sequence[str],
        element: str = "double",
    ) -> DataFrame:
        """Read the cells for each row of ``windows``, padding with NoData outside the scene.

        Each row has the ``scene_id`` and ``paths`` of a valid scene, ``keys`` that uniquely
        identify it within that scene, an offset (``col``, ``row``) and a size (``cols``, ``rows``).
        Only blocks that intersect a window are decoded. If one is corrupt, its layer is null and
        ``problem`` holds the error.
        """
        n_cells = F.sum(col("cols").cast("bigint") * col("rows"))
        requests = windows.select("scene_id", "paths", *keys, *_BOX)
        requests, n_cells = materialize_with_metrics(requests, n_cells)
        n_partitions = max(
            get_parallelism(windows.sparkSession),
            (n_cells or 0) * len(bands) // CELLS_PER_TASK,
        )
        sorted_windows = sort_array(
            collect_list(struct("row", "col", "cols", "rows", *keys))
        )
        batches = (
            salt_hot_keys(requests, ["scene_id"], "slice")
            .repartition(n_partitions, "scene_id", "slice")
            .groupBy("scene_id", "paths", "slice")
            .agg(sorted_windows.alias("windows"))
        )
        schema = (
            f"{requests.select(*keys).schema.toDDL()}, {WINDOW_COLUMNS}, problem string"
        )
        return self._read_batches(batches, bands, keys, schema, element)

    def _resolved(self, paths: Column) -> Column:
        """Resolve an array of catalog URIs to the paths used by this source."""
        return paths

    @abstractmethod
    def _headers(self, band_files: DataFrame) -> DataFrame:
        """Return each band file with its header or error, or with neither if it does not exist."""

    @abstractmethod
    def _read_batches(
        self,
        batches: DataFrame,
        bands: Sequence[str],
        keys: Sequence[str],
        schema: str,
        element: str,
    ) -> DataFrame:
        """Return a row of ``schema`` columns and layers for each entry in a batch's ``windows``."""


def _list_band_files(
    scenes: DataFrame, bands: Column, *extra_columns: str
) -> DataFrame:
    """Return one row per scene and band, with the band's ``name`` and ``path``."""
    files = inline(arrays_zip(bands, "paths")).alias("name", "path")
    return scenes.select("scene_id", *extra_columns, files)


def _read_windows(
    images: dict[str, GeoTiff], windows: Iterable[dict]
) -> Iterator[dict]:
    """Yield each window with its georeference and one layer per image; errors go in ``problem``."""
    for window in windows:
        box = tuple(window[name] for name in _BOX)
        record = window | get_window_georeference(next(iter(images.values())), box)
        for name, image in images.items():
            try:
                _, (record[name],) = read_window(image, box)
            except UnreadableFileError as error:
                record["problem"] = str(error)
        yield record


class StoredImagery(Imagery):
    """Reads band files from a table of ``path`` and ``content``.

    Each file is decoded in its own partition, then a single shuffle groups the bands by window.
    """

    def __init__(self, files: DataFrame, verify: bool = True):
        super().__init__(verify)
        self._files = files.select("path", "content")

    def _headers(self, band_files):
        headers = describe_files(
            prefilter_by_keys(self._files, band_files, ["path"]), self._verify
        )
        header_lookup = headers.select("path", "problem", "n_bands", *WINDOW)
        return join_lookup(band_files, header_lookup, ["path"], "left")

    def _contents(
        self, scenes: DataFrame, bands: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        band_files = _list_band_files(scenes, lit(list(bands)), *extra_columns)
        return join_lookup(self._files, band_files, ["path"], many_per_key=True)

    def read_tiles(
        self, valid_scenes, bands, tile_size=TILE_SIZE, element="double", keep=()
    ):
        layers = read_tiles(
            self._contents(valid_scenes, bands, *keep), tile_size, element
        )
        return _pivot_bands(layers, [*TILE_KEY, "tile_size", *keep], bands)

    def _read_batches(self, batches, bands, keys, schema, element):
        def read_file_windows(file):
            with open_image(file["path"], file["content"]) as image:
                yield from _read_windows({"layer": image}, file["windows"])

        files = self._contents(batches, bands, "slice", "windows")
        output_schema = f"{schema}, {layer_columns(['layer'], element)}"
        layers = map_rows(files, read_file_windows, ["scene_id", "name"], output_schema)
        return _pivot_bands(
            layers, ["scene_id", *keys], bands, F.max("problem").alias("problem")
        )


def _pivot_bands(
    layers: DataFrame, keys: Sequence[str], bands: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    layer_map = map_from_entries(collect_list(struct("name", "layer"))).alias("layers")
    band_exprs = [f"layers.{quoted(band)} AS {quoted(band.lower())}" for band in bands]
    grouped = layers.groupBy(*keys, *WINDOW).agg(layer_map, *extra_aggs)
    return grouped.selectExpr("* EXCEPT (layers)", *band_exprs)


class RemoteImagery(Imagery):
    """Reads band files by URI from object stores, HDFS, HTTP(S) or a mounted directory.

    A task opens all bands of a scene and fetches only the blocks that intersect its windows, so
    cell data is never shuffled. Relative paths are resolved against ``base``. A file is treated as
    unreadable if access is denied; transient errors fail the task so that Spark retries it.
    """

    def __init__(self, base: str = "", verify: bool = True):
        super().__init__(verify)
        self._base = f"{str(base).rstrip('/')}/" if base else ""

    def _resolved(self, paths):
        def resolve(uri):
            is_absolute = uri.rlike("^([a-z][a-z0-9]*:)?/")
            return when(is_absolute, uri).otherwise(concat(lit(self._base), uri))

        return transform(paths, resolve)

    def _headers(self, band_files):
        with_path = band_files.filter(col("path").isNotNull())
        repartitioned = with_path.repartition(
            get_parallelism(band_files.sparkSession), "scene_id", "name"
        )
        without_path = band_files.filter(col("path").isNull())
        headers = describe_files(repartitioned, self._verify)
        return headers.unionByName(without_path, allowMissingColumns=True)

    def read_tiles(
        self, valid_scenes, bands, tile_size=TILE_SIZE, element="double", keep=()
    ):
        names = [band.lower() for band in bands]

        def read_tile_row(row):
            with ExitStack() as stack:
                images = [
                    stack.enter_context(open_image(path)) for path in row["paths"]
                ]
                for tile, window in tile_windows(images[0], tile_size, row["tile_row"]):
                    for name, image in zip(names, images):
                        georeference, (tile[name],) = read_window(image, window)
                    yield tile | georeference

        rasters = valid_scenes.select("scene_id", "paths", "dims", *keep)
        tile_rows = plan_tile_rows(rasters, tile_size, len(bands))
        tile_schema = f"tile_col int, tile_row int, tile_size int, {WINDOW_COLUMNS}"
        output_schema = f"{tile_schema}, {layer_columns(names, element)}"
        return map_rows(tile_rows, read_tile_row, ["scene_id", *keep], output_schema)

    def _read_batches(self, batches, bands, keys, schema, element):
        names = [band.lower() for band in bands]

        def read_batch(batch):
            with ExitStack() as stack:
                images = [
                    stack.enter_context(open_image(path)) for path in batch["paths"]
                ]
                yield from _read_windows(dict(zip(names, images)), batch["windows"])

        return map_rows(
            batches,
            read_batch,
            ["scene_id"],
            f"{schema}, {layer_columns(names, element)}",
        )
