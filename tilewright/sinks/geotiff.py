"""Write tiles as GeoTIFF rasters of any size, directly from the executors.

Square regions of a raster are compressed in parallel. One task per file then streams their blocks
into it, holding at most one region in memory. The writers return the manifest, which is also stored
as ``_manifest``: the raster's key, then each file's ``path``, the ``col`` and ``row`` of its first
cell, and its ``crs``, ``extent`` and ``dims``.
"""

import math
from collections.abc import Collection, Sequence
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, lit, struct, when

from tilewright.formats.files import write_file_atomically
from tilewright.formats.tiff_write import (
    BAND_NAME_TAG,
    StorageSpec,
    choose_storage,
    build_ifd_fields,
    encode_blocks,
    encode_header,
)
from tilewright.functions.columns import blocks_spanned, floor_div
from tilewright.functions.grid import make_dims, union_extent
from tilewright.functions.layers import layer_max, layer_min
from tilewright.kernels import map_groups, map_rows
from tilewright.operators.cells import layer_names
from tilewright.operators.joins import join_lookup
from tilewright.operators.regions import paste
from tilewright.operators.resample import warp, warp_mosaic
from tilewright.operators.statistics import count_bins, explode_bins
from tilewright.operators.targets import projected_grids, scene_rasters, shared_grids
from tilewright.runtime import (
    run_concurrently,
    get_parallelism,
    qualify_path,
    materialize,
)
from tilewright.schemas import PLACEMENT, WINDOW_COLUMNS, layer_columns
from tilewright.sinks.tables import write_table
from tilewright.sources.geotiff import (
    describe_files,
    open_image,
    read_window,
    tile_windows,
)

BLOCK_SIZE = 256
# Max values per region across all bands, unless one block has more. A task holds several copies.
_VALUES_PER_REGION = 1 << 18
# This many 8-byte values fit within the 4 GiB file size limit, even with worst-case compression.
_VALUES_PER_PART = 500_000_000
_STORAGE_COLUMNS = "stored_type string, stored_no_data double"
_PLACEMENT_COLUMNS = f"col int, row int, {WINDOW_COLUMNS}"


def write_rasters(
    tiles: DataFrame,
    folder: str,
    layers: Sequence[str] | None = None,
    raster: str = "scene_id",
    part_blocks: int | None = None,
) -> DataFrame:
    """Write one raster per ``raster`` key, covering its tiles' bounding box, one band per layer.

    Bands are tagged with their column names. A first pass over the tiles picks a cell type per
    raster that fits all its layers, widening it to avoid lossy casts or collisions with NoData.
    Each raster is one file, unless ``part_blocks`` limits a file's width and height in blocks.
    """
    layers = layer_names(tiles) if layers is None else list(layers)
    enriched_tiles = join_lookup(
        tiles, _measure_rasters(tiles, layers, raster), [raster]
    )
    return _write(enriched_tiles, folder, layers, raster, part_blocks)


def write_grids(
    tiles: DataFrame,
    folder: str,
    cell_type: str = "float64",
    layers: Sequence[str] | None = None,
    raster: str = "scene_id",
    part_blocks: int | None = None,
    aligned: bool = False,
) -> DataFrame:
    """Like :func:`write_rasters`, but in a single pass, for rasters that start at cell (0, 0).

    Warps and readers produce such rasters. A value that does not fit ``cell_type`` is an error.
    Set ``aligned`` if the tiles are 256x256 cells with no duplicates, as after a warp: they are
    then compressed without being shuffled first.
    """
    layers = layer_names(tiles) if layers is None else list(layers)
    _, no_data = choose_storage(np.empty(0), [cell_type], [])
    metadata = {
        "first_col": 0,
        "first_row": 0,
        "stored_type": cell_type,
        "stored_no_data": no_data,
    }
    enriched_tiles = tiles.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    return _write(enriched_tiles, folder, layers, raster, part_blocks, aligned)


def max_part_blocks(n_bands: int) -> int:
    """Return a ``part_blocks`` value that keeps every file within the TIFF size limit."""
    return max(math.isqrt(_VALUES_PER_PART // n_bands) // BLOCK_SIZE, 1)


def _measure_rasters(tiles: DataFrame, layers: Sequence[str], raster: str) -> DataFrame:
    """Compute each raster's origin cell and the storage spec shared by its blocks and parts."""

    def infer_storage(stats):
        value_range = np.array([stats["low"], stats["high"]], float)
        declared = [
            [spec[name] for spec in stats["declared"]]
            for name in ("cell_type", "no_data")
        ]
        dtype, no_data = choose_storage(value_range, *declared)
        yield {"stored_type": dtype.name, "stored_no_data": no_data}

    declared = when(
        F.col("layer").isNotNull(), struct("layer.cell_type", "layer.no_data")
    )
    exploded_layers = tiles.select(
        raster, *PLACEMENT, explode(array(*layers)).alias("layer")
    )
    stats_df = exploded_layers.groupBy(raster).agg(
        F.min(F.col("tile_col") * F.col("tile_size")).alias("first_col"),
        F.min(F.col("tile_row") * F.col("tile_size")).alias("first_row"),
        F.min(layer_min("layer")).alias("low"),
        F.max(layer_max("layer")).alias("high"),
        collect_set(declared).alias("declared"),
    )
    return map_rows(
        stats_df, infer_storage, [raster, "first_col", "first_row"], _STORAGE_COLUMNS
    )


def _write(
    tiles: DataFrame,
    folder: str,
    layers: Sequence[str],
    raster: str,
    part_blocks: int | None,
    aligned: bool = False,
) -> DataFrame:
    folder = qualify_path(tiles.sparkSession, folder)
    max_region_blocks = max(
        1, math.isqrt(_VALUES_PER_REGION // len(layers)) // BLOCK_SIZE
    )
    region_blocks = (
        1 if aligned else min(max_region_blocks, part_blocks or max_region_blocks)
    )

    def write_part(key, rows):
        sections = (group for _, group in groupby(rows, lambda row: row["is_content"]))
        placement, header = _plan_file(list(next(sections)), layers)
        path = f"{folder}/{_part_name(key[raster], key['part_col'], key['part_row'])}"
        write_file_atomically(
            path, chain([header], (row["content"] for row in next(sections)))
        )
        yield {"path": path, **placement}

    def get_part_index(region):
        return (
            floor_div(region, part_blocks // region_blocks) if part_blocks else lit(0)
        )

    regions = _encode_regions(
        tiles, layers, raster, region_blocks * BLOCK_SIZE, aligned
    )
    parts = {
        "part_col": get_part_index("region_col"),
        "part_row": get_part_index("region_row"),
    }
    order_by = ["is_content", "region_row", "region_col"]
    schema = f"path string, {_PLACEMENT_COLUMNS}"
    written = map_groups(
        regions.withColumns(parts), write_part, [raster, *parts], schema, order_by
    )
    return write_table(written.drop(*parts), f"{folder}/_manifest")


def _encode_regions(
    tiles: DataFrame, layers: Sequence[str], raster: str, side: int, aligned: bool
) -> DataFrame:
    """Encode each region as a metadata row (placement, block lengths) and a row of block data."""

    def explode_region_indices(axis):
        start = F.col(f"tile_{axis}") * F.col("tile_size") - F.col(f"first_{axis}")
        return explode(blocks_spanned(start, F.col(f"dims.{axis}s"), side))

    def encode_region(key, group):
        first_tile = next(group)
        col = first_tile["first_col"] + key["region_col"] * side
        row = first_tile["first_row"] + key["region_row"] * side
        canvas = paste(
            chain([first_tile], group), layers, (col, row, col + side, row + side)
        )
        _, rows, cols = canvas.cells.shape
        window = col, row, canvas.col + cols - col, canvas.row + rows - row
        blocks = encode_blocks(
            canvas.window(*window), _get_storage(first_tile), BLOCK_SIZE
        )
        georef = {
            "crs": canvas.crs,
            "extent": canvas.extent(*window),
            "dims": window[2:],
        }
        metadata = {
            name: first_tile[name] for name in ("stored_type", "stored_no_data")
        } | georef
        lengths = [len(block) for block in blocks]
        yield metadata | {
            "is_content": False,
            "col": col,
            "row": row,
            "lengths": lengths,
        }
        yield {"is_content": True, "content": b"".join(blocks)}

    def encode_aligned_tile(tile):
        if tile["tile_size"] != side:
            raise ValueError(
                f"aligned tiles have {side} cells a side, not {tile['tile_size']}"
            )
        return encode_region(tile, iter([tile]))

    metadata_columns = ["first_col", "first_row", "stored_type", "stored_no_data"]
    region_tiles = (
        tiles.select(raster, *metadata_columns, *PLACEMENT, *layers)
        .withColumn("region_col", explode_region_indices("col"))
        .withColumn("region_row", explode_region_indices("row"))
    )
    block_schema = "is_content boolean, lengths array<int>, content binary"
    schema = f"{_PLACEMENT_COLUMNS}, {_STORAGE_COLUMNS}, {block_schema}"
    region_key = [raster, "region_col", "region_row"]
    if aligned:
        return map_rows(region_tiles, encode_aligned_tile, region_key, schema)
    return map_groups(region_tiles, encode_region, region_key, schema)


def _plan_file(regions: list[dict], layers: Sequence[str]) -> tuple[dict, bytes]:
    """Return the placement of the file for these regions and the bytes that precede their blocks.

    Blocks not covered by any region all point to one shared NoData block, which is written first.
    """
    starts = np.array([(region["col"], region["row"]) for region in regions])
    ends = starts + [region["dims"] for region in regions]
    extents = np.array([region["extent"] for region in regions])
    origin = starts.min(axis=0)
    storage = _get_storage(regions[0])
    crs = regions[0]["crs"]
    dims = tuple((ends.max(axis=0) - origin).tolist())
    extent = (
        *extents[:, :2].min(axis=0).tolist(),
        *extents[:, 2:].max(axis=0).tolist(),
    )

    (no_data_block,) = encode_blocks(np.full((1, 1, 1), np.nan), storage, BLOCK_SIZE)
    starts = (starts - origin) // BLOCK_SIZE
    ends = -((origin - ends) // BLOCK_SIZE)
    offsets = np.zeros((len(layers), *ends.max(axis=0)[::-1]), np.int64)
    lengths = np.full_like(offsets, len(no_data_block))
    next_offset = len(no_data_block)
    for region, (west, north), (east, south) in zip(regions, starts, ends):
        sizes = np.array(region["lengths"])
        window = np.s_[:, north:south, west:east]
        lengths[window].flat, offsets[window].flat = (
            sizes,
            next_offset + sizes.cumsum() - sizes,
        )
        next_offset += sizes.sum()
    fields = build_ifd_fields(dims, storage, crs, extent, layers, block_size=BLOCK_SIZE)
    placement = {
        "col": int(origin[0]),
        "row": int(origin[1]),
        "crs": crs,
        "extent": extent,
        "dims": dims,
    }
    return (
        placement,
        encode_header(fields, offsets.ravel(), lengths.ravel()) + no_data_block,
    )


def _get_storage(row: dict) -> StorageSpec:
    dtype = np.dtype(row["stored_type"])
    return dtype, np.nan if dtype.kind == "f" else int(row["stored_no_data"])


def _part_name(raster, col: int, row: int) -> str:
    name = quote(str(raster).replace(":", "_"), safe="")
    return f"{name}.r{row}c{col}.tif" if row or col else f"{name}.tif"


def write_projected(
    tiles: DataFrame,
    folder: str,
    crs: str | None = None,
    dims: tuple[int, int] | None = None,
    nearest: Collection[str] = (),
    cell_type: str = "float64",
    merge: bool = False,
) -> DataFrame:
    """Write each scene reprojected to ``crs``, resampled to ``dims`` (columns, rows), or both.

    ``crs`` is an EPSG code or PROJ4 string. Layers are resampled bilinearly unless listed in
    ``nearest``. With ``merge``, all scenes go into one raster named mosaic, where the lowest
    ``scene_id`` takes priority. Scenes that cannot be projected are listed in ``_skipped_scenes``.
    """
    grids = materialize(projected_grids(scene_rasters(tiles), crs, dims))
    failed = F.col("problem").isNotNull()
    layers = layer_names(tiles)
    if merge:
        warped = warp_mosaic(
            tiles, shared_grids(grids.filter(~failed), dims), layers, nearest
        )
    else:
        warped = warp(tiles, grids.filter(~failed), layers, nearest)
    raster = "mosaic" if merge else "scene_id"
    part_blocks = max_part_blocks(len(layers))
    manifest, _ = run_concurrently(
        tiles.sparkSession,
        lambda: write_grids(
            warped, folder, cell_type, layers, raster, part_blocks, aligned=True
        ),
        lambda: write_table(
            grids.filter(failed).select("scene_id", "problem"),
            f"{folder}/_skipped_scenes",
        ),
    )
    return manifest


def read_back(
    manifest: DataFrame, layers: Sequence[str], element: str = "double"
) -> DataFrame:
    """Read the named bands of the written rasters as tiles, on the grid they were written from.

    Tiles are padded with NoData where a raster starts east or south of a tile's corner.
    """

    def read_strip(part):
        with open_image(part["path"]) as image:
            band_ids = {
                value: band
                for band, name, value in image.tags()
                if name == BAND_NAME_TAG
            }
            origin = part["col"], part["row"]
            for position, window in tile_windows(
                image, BLOCK_SIZE, part["tile_row"], origin
            ):
                georef, bands = read_window(image, window)
                yield position | georef | {
                    name: bands[band_ids[name] - 1] for name in layers
                }

    schema = f"tile_col int, tile_row int, tile_size int, {WINDOW_COLUMNS}"
    tile_row = explode(blocks_spanned(F.col("row"), F.col("dims.rows"), BLOCK_SIZE))
    strips = _repartition_by_path(manifest.withColumn("tile_row", tile_row), "tile_row")
    return map_rows(
        strips,
        read_strip,
        manifest.columns[:1],
        f"{schema}, {layer_columns(layers, element)}",
    )


def compute_file_histograms(manifest: DataFrame, bins: int) -> DataFrame:
    """Compute an equal-width histogram of each written file's first band.

    Each file is read only once, by a single task.
    """

    def compute_histogram(file):
        with open_image(file["path"]) as image:
            yield count_bins(image.window(0, 0, image.width, image.height)[0], bins)

    key = [manifest.columns[0], "extent"]
    schema = "lo double, hi double, counts array<bigint>"
    return explode_bins(
        map_rows(_repartition_by_path(manifest), compute_histogram, key, schema),
        key,
        bins,
    )


def describe_written_rasters(manifest: DataFrame) -> DataFrame:
    """Read each raster's ``crs``, ``extent``, ``dims`` and ``band_names`` from its file headers."""
    raster = manifest.columns[0]
    headers = describe_files(
        _repartition_by_path(manifest.select(raster, "path", "col", "row"))
    )
    band_names = F.filter("tags", lambda tag: tag["name"] == BAND_NAME_TAG).value
    cols = F.max(F.col("col") + F.col("dims.cols")) - F.min("col")
    rows = F.max(F.col("row") + F.col("dims.rows")) - F.min("row")
    return (
        headers.withColumn("band_names", band_names)
        .groupBy(raster, "crs", "band_names")
        .agg(
            union_extent("extent").alias("extent"),
            make_dims(cols, rows).alias("dims"),
            F.min("col").alias("col"),
            F.min("row").alias("row"),
        )
    )


def _repartition_by_path(manifest: DataFrame, *extra_keys: str) -> DataFrame:
    return manifest.repartition(
        get_parallelism(manifest.sparkSession), "path", *extra_keys
    )
