"""Render tiles as PNG thumbnails. Callers supply ranges and palettes so tiles are comparable."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from tilewright.formats.png import encode_png
from tilewright.functions.columns import ColumnOrName
from tilewright.functions.quality import MASKED_CLASSES, clear_cells
from tilewright.kernels import make_tile_udf

Palette = Mapping[int, tuple[int, int, int]]

_IMAGE_COLUMNS = (
    "n_opaque bigint, red_sum bigint, green_sum bigint, blue_sum bigint, png binary"
)
_MAX_COLORS = 65_536


def read_palette(class_colors: DataFrame) -> Palette:
    """Collect a palette from a DataFrame of ``code``, ``red``, ``green`` and ``blue``."""
    rows = (
        class_colors.select("code", "red", "green", "blue")
        .limit(_MAX_COLORS + 1)
        .collect()
    )
    if len(rows) > _MAX_COLORS:
        raise ValueError(f"a palette has at most {_MAX_COLORS} colours")
    return {code: tuple(color) for code, *color in rows}


def _encode_image(pixels: np.ndarray) -> tuple:
    red, green, blue, alpha = pixels.reshape(-1, 4).sum(axis=0, dtype=np.int64).tolist()
    return alpha // 255, red, green, blue, encode_png(pixels)


def true_color_image(
    rgb_layers: Sequence[ColumnOrName],
    ranges: Sequence[tuple[ColumnOrName, ColumnOrName]],
    quality: ColumnOrName | None = None,
    masked_classes: Sequence[int] = MASKED_CLASSES,
) -> Column:
    """Render three layers as an RGBA image, scaling each from its (low, high) range to 0..255.

    Cells with NoData in any channel are transparent, as are masked cells if ``quality`` is given.
    Returns a struct of the ``png``, its opaque pixel count and the sum of each colour channel.
    """

    def render_tile(dims, bounds, *layers):
        pixels = np.zeros((dims[1], dims[0], 4), np.uint8)
        if all(layer is not None for layer in layers):
            cells = np.stack([layer.cells for layer in layers], axis=-1)
            is_opaque = ~np.isnan(cells.sum(axis=-1))
            if len(layers) > 3:
                is_opaque &= clear_cells(cells[..., 3], masked_classes)
            if is_opaque.any():
                low, high = np.array(bounds, np.float64).reshape(3, 2).T
                clipped = np.clip(cells[is_opaque][:, :3], low, high)
                pixels[is_opaque, :3] = (
                    255 * (clipped - low) / np.where(high > low, high - low, 1)
                )
                pixels[is_opaque, 3] = 255
        return _encode_image(pixels)

    bound_cols = [bound for pair in ranges for bound in pair]
    layers = [*rgb_layers] if quality is None else [*rgb_layers, quality]
    return make_tile_udf(render_tile, _IMAGE_COLUMNS)(
        "dims", struct(*bound_cols), *layers
    )


def class_image(class_layer: ColumnOrName, palette: Palette) -> Column:
    """Render a class layer like :func:`true_color_image`. Unknown classes are transparent."""
    sorted_codes = sorted(palette)
    # The trailing NaN sentinel matches no class and maps to transparent.
    codes = np.array([*sorted_codes, np.nan], np.float64)
    colors = np.array(
        [(*palette[code], 255) for code in sorted_codes] + [(0, 0, 0, 0)], np.uint8
    )

    def render_tile(dims, layer):
        cells = np.full(dims[::-1], np.nan) if layer is None else layer.cells
        palette_idx = np.searchsorted(codes, cells)
        return _encode_image(
            colors[np.where(codes[palette_idx] == cells, palette_idx, -1)]
        )

    return make_tile_udf(render_tile, _IMAGE_COLUMNS)("dims", class_layer)
