"""Resumable chip export that writes one GeoTIFF per row, plus a CSV index."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tilewright.formats.files import file_exists, write_file_atomically
from tilewright.formats.tiff_write import choose_storage, encode_geotiff
from tilewright.functions.columns import ColumnOrName, as_column
from tilewright.kernels import map_rows
from tilewright.operators.cells import layer_names
from tilewright.runtime import get_parallelism, qualify_path
from tilewright.schemas import WINDOW, WINDOW_COLUMNS, layer_columns
from tilewright.sinks.tables import write_table
from tilewright.sources.geotiff import open_image, read_window

# Matches an empty, "." or ".." path segment, a backslash, or a control character.
_UNSAFE_PATH = r"(^|/)\.{0,2}(/|$)|\\|\p{Cntrl}"


def chip_path(*segments: ColumnOrName) -> Column:
    """Join segments into a relative ``.tif`` path. Any null segment makes the whole path null."""
    parts = [
        part for seg in segments for part in (lit("/"), as_column(seg).cast("string"))
    ]
    return concat(*parts[1:], lit(".tif"))


def write_chips(
    chips: DataFrame,
    folder: str,
    tags: Sequence[str] = (),
    rgb: bool = False,
    resume: bool = True,
) -> DataFrame:
    """Write each row's layers as the bands of a file at its relative ``path``; return the index.

    The columns in ``tags`` are written as GeoTIFF tags. The index, stored as CSV in ``_index``,
    lists them with the path, CRS and bounding box. Files are written atomically, so ``resume``
    can safely skip existing ones. Nothing is written if any path is null, is duplicated or
    escapes the folder.
    """
    _validate_paths(chips)
    layers = layer_names(chips)
    folder = qualify_path(chips.sparkSession, folder)

    def write_chip(chip):
        output_path = f"{folder}/{chip['path']}"
        if not (resume and file_exists(output_path)):
            write_file_atomically(output_path, _encode_chip(chip, layers, tags, rgb))
        yield {}

    selected = chips.select("path", *tags, *WINDOW, *layers)
    written = map_rows(
        selected, write_chip, ["path", *tags, "crs", "extent"], "struct<>"
    )
    return write_table(
        written.select("path", *tags, "crs", "extent.*"), f"{folder}/_index", "csv"
    )


def _validate_paths(chips: DataFrame) -> None:
    error_reason = (
        when(col("path").isNull(), "is null")
        .when(col("path").rlike(_UNSAFE_PATH), "does not name a file within the folder")
        .when(col("count") > 1, "is repeated")
    )
    checked_paths = (
        chips.groupBy("path").count().select("path", error_reason.alias("problem"))
    )
    if invalid_row := checked_paths.filter(col("problem").isNotNull()).first():
        raise ValueError(f"the chip path {invalid_row.path!r} {invalid_row.problem}")


def _encode_chip(
    chip: dict, layers: Sequence[str], tags: Sequence[str], rgb: bool
) -> bytes:
    present_layers = [chip[name] for name in layers if chip[name] is not None]
    no_data_band = np.full(chip["dims"][::-1], np.nan)
    cells = np.stack(
        [no_data_band if chip[name] is None else chip[name].cells for name in layers]
    )
    cell_types = [layer.cell_type for layer in present_layers]
    no_data_values = [layer.no_data for layer in present_layers]
    storage = choose_storage(cells, cell_types, no_data_values)
    tag_values = {name: str(chip[name]) for name in tags if chip[name] is not None}
    return encode_geotiff(
        cells, storage, chip["crs"], chip["extent"], layers, tag_values, rgb=rgb
    )


def read_chips(
    index: DataFrame, folder: str, layers: Sequence[str], element_type: str = "double"
) -> DataFrame:
    """Read the chips listed in an index, with their ``crs``, ``extent``, ``tags`` and layers."""
    folder = qualify_path(index.sparkSession, folder)

    def read_chip(entry):
        with open_image(f"{folder}/{entry['path']}") as image:
            georef, bands = read_window(image, (0, 0, image.width, image.height))
        tags = [(name, value) for band, name, value in image.tags() if not band]
        yield georef | dict(zip(layers, bands)) | {"tags": tags}

    entries = index.drop("crs", "xmin", "ymin", "xmax", "ymax")
    schema = f"{WINDOW_COLUMNS}, tags map<string, string>, {layer_columns(layers, element_type)}"
    repartitioned = entries.repartition(get_parallelism(index.sparkSession), "path")
    return map_rows(repartitioned, read_chip, entries.columns, schema)
