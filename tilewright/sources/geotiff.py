"""Read GeoTIFF headers and tiles into DataFrames.

``files`` is a DataFrame with a ``path`` column and, optionally, the file bytes in ``content``.
Without ``content``, tasks open the path and fetch only the byte ranges they need. Other columns
are passed through.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tilewright.formats.files import open_file
from tilewright.formats.tiff_read import GeoTiff, UnreadableFileError
from tilewright.functions.columns import blocks_spanned
from tilewright.kernels import Layer, map_rows
from tilewright.runtime import get_parallelism, materialize_with_metrics
from tilewright.schemas import TILE_SIZE, WINDOW_COLUMNS, layer_columns

_HEADER_COLUMNS = (
    f"problem string, {WINDOW_COLUMNS}, n_bands int, cell_width double, cell_height double, "
    "cell_type string, no_data string, is_rgb boolean, "
    "tags array<struct<band: int, name: string, value: string>>"
)
MISSING = "no such file"
CELLS_PER_TASK = 50_000_000


@contextmanager
def open_image(address: str, content: bytes | None = None) -> Iterator[GeoTiff]:
    """Open a GeoTIFF from ``content``, or from ``address`` if no content is given."""
    try:
        with (
            open_file(address) if content is None else pa.BufferReader(content)
        ) as file:
            yield GeoTiff(file)
    except FileNotFoundError as error:
        raise UnreadableFileError(MISSING) from error
    except PermissionError as error:
        raise UnreadableFileError(f"access refused: {error}") from error


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]


def describe_files(files: DataFrame, verify: bool = False) -> DataFrame:
    """Return one row per file with its header, or only an error in ``problem`` if it is unreadable.

    With ``verify``, every block is also decompressed to detect corruption within blocks.
    """

    def read_header(file):
        try:
            with open_image(file["path"], file.get("content")) as image:
                if verify:
                    image.verify()
        except UnreadableFileError as error:
            return [{"problem": str(error)}]
        header = {
            "crs": image.crs,
            "extent": image.extent,
            "dims": (image.width, image.height),
            "n_bands": image.bands,
            "cell_width": image.cell_width,
            "cell_height": image.cell_height,
            "cell_type": image.cell_type,
            "no_data": image.no_data_text,
            "is_rgb": image.is_rgb,
            "tags": image.tags(),
        }
        return [header]

    return map_rows(files, read_header, _passthrough_columns(files), _HEADER_COLUMNS)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` for each file that :func:`read_tiles` skips."""
    headers = describe_files(files, verify=True)
    unreadable = headers.filter(F.col("problem").isNotNull())
    return unreadable.select("path", F.col("problem").alias("reason"))


def tile_windows(
    image: GeoTiff,
    size: int,
    only_row: int | None = None,
    offset: tuple[int, int] = (0, 0),
) -> Iterator[tuple[dict, tuple]]:
    """Yield the grid position and window of each tile in an image, or in a single tile row.

    ``offset`` is the position of the image's first cell on the tile grid. Tiles at the east and
    south edges are cropped.
    """
    tile_cols = range(offset[0] // size, -(-(offset[0] + image.width) // size))
    tile_rows = range(offset[1] // size, -(-(offset[1] + image.height) // size))
    for tile_row, tile_col in product(
        tile_rows if only_row is None else [only_row], tile_cols
    ):
        col = tile_col * size - offset[0]
        row = tile_row * size - offset[1]
        window = col, row, min(size, image.width - col), min(size, image.height - row)
        yield {"tile_col": tile_col, "tile_row": tile_row, "tile_size": size}, window


def get_window_georeference(image: GeoTiff, window: tuple) -> dict:
    """Return a window's ``crs``, ``extent`` and ``dims``."""
    return {
        "crs": image.crs,
        "extent": image.window_extent(*window),
        "dims": window[2:],
    }


def read_window(image: GeoTiff, window: tuple) -> tuple[dict, list[Layer]]:
    """Read a window and return its georeference and one layer per band."""
    layers = [
        Layer(cells, image.cell_type, image.no_data) for cells in image.window(*window)
    ]
    return get_window_georeference(image, window), layers


def plan_tile_rows(rasters: DataFrame, tile_size: int, n_bands: int = 1) -> DataFrame:
    """Explode rasters into one row per ``tile_row``, sizing partitions by total cell count."""
    cell_count = F.col("dims.cols").cast("bigint") * F.col("dims.rows")
    rasters, n_cells = materialize_with_metrics(rasters, F.sum(cell_count))
    n_partitions = max(
        get_parallelism(rasters.sparkSession),
        (n_cells or 0) * n_bands // CELLS_PER_TASK,
    )
    tile_row = explode(blocks_spanned(lit(0), F.col("dims.rows"), tile_size))
    return (
        rasters.withColumn("tile_row", tile_row).drop("dims").repartition(n_partitions)
    )


def read_tiles(
    files: DataFrame, tile_size: int = TILE_SIZE, element: str = "double"
) -> DataFrame:
    """Return one row per readable file, ``band`` (1-based) and tile, with the cells in ``layer``.

    Files given by path are validated first, then repartitioned by tile row so that a large file is
    split across many tasks. ``element`` is the array element type: int or double.
    """
    passthrough = _passthrough_columns(files)
    by_path = "content" not in files.columns
    if by_path:
        readable = describe_files(files, verify=True).filter(F.col("problem").isNull())
        files = plan_tile_rows(readable.select(*passthrough, "dims"), tile_size)

    def decode_tiles(file):
        try:
            with open_image(file["path"], file.get("content")) as image:
                if not by_path and max(image.width, image.height) > tile_size:
                    # Verify before yielding any tiles, so a corrupt file leaves no partial output.
                    image.verify()
                for position, window in tile_windows(
                    image, tile_size, file.get("tile_row")
                ):
                    georeference, layers = read_window(image, window)
                    for band, layer in enumerate(layers, 1):
                        yield position | georeference | {"band": band, "layer": layer}
        except UnreadableFileError as error:
            if by_path:
                raise UnreadableFileError(f"{file['path']}: {error}") from error

    tile_schema = (
        f"band int, tile_col int, tile_row int, tile_size int, {WINDOW_COLUMNS}"
    )
    return map_rows(
        files,
        decode_tiles,
        passthrough,
        f"{tile_schema}, {layer_columns(['layer'], element)}",
    )
