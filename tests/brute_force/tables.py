"""In-memory archive tables, with NoData represented as NaN."""

import json
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force import geometry
from tests.brute_force.images import read_tiff

BANDS = "b01 b02 b03 b04 b05 b06 b07 b08 b09 b11 b12".split()
LAYERS = ["scl", *BANDS]
RGB = ["b04", "b03", "b02"]
BAND_FILES = {
    "sentinel2_l2a": [name.upper() for name in LAYERS],
    "landsat8_l1tp": "B1 B2 B3 B4 B5 B6 B7".split(),
}


def is_clear(quality):
    return ~np.isnan(quality) & ~np.isin(quality, [0, 1, 8, 9, 10])


def listed(cells):
    """Flatten cells to a list, replacing NoData with None."""
    return [None if value != value else value for value in np.ravel(cells).tolist()]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def centres(extent, width, height):
    xmin, ymin, xmax, ymax = extent
    x = xmin + (np.arange(width) + 0.5) * (xmax - xmin) / width
    return np.meshgrid(x, ymax - (np.arange(height) + 0.5) * (ymax - ymin) / height)


def stack_layers(tile, layer_names):
    no_data_layer = np.full((tile.height, tile.width), np.nan)
    return np.stack([tile.layers.get(name, no_data_layer) for name in layer_names])


def stack_band_images(images, **extra_attrs):
    """Stack images as bands. Return None unless all are readable, single-band and on one grid."""
    if not all(images) or len(images[0].cells) > 1:
        return None
    if len({(image.cells.shape, image.extent, image.crs) for image in images}) > 1:
        return None
    cells = np.vstack([image.cells for image in images])
    return SimpleNamespace(**vars(images[0]) | {"cells": cells} | extra_attrs)


class ArchiveTables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table_name, *key_cols):
        rows = pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        rows_by_key = {tuple(row[column] for column in key_cols): row for row in rows}
        return [SimpleNamespace(**rows_by_key[key]) for key in sorted(rows_by_key)]

    @cached_property
    def scenes(self):
        return self._with_shapes(self.rows("scenes", "scene_id"), "footprint")

    @cached_property
    def sites(self):
        return self._with_shapes(self.rows("sites", "siteid"), "geometry")

    @cached_property
    def features(self):
        return self._with_shapes(self.rows("label_polygons", "feature_id"), "geometry")

    @staticmethod
    def _with_shapes(rows, geometry_col):
        for row in rows:
            row.problem, row.shape = geometry.parse(getattr(row, geometry_col))
        return rows

    @cached_property
    def file_features(self):
        features = []
        for file in self.rows("label_files", "path"):
            try:
                document = json.loads(file.content)
            except ValueError:
                continue
            if (
                isinstance(document, dict)
                and document.get("type") == "FeatureCollection"
            ):
                entries = enumerate(document.get("features") or [])
                features += [
                    self._feature(file.path, index, entry) for index, entry in entries
                ]
        return features

    @staticmethod
    def _feature(path, index, entry):
        def get_field(obj, name, expected_type):
            value = obj.get(name) if isinstance(obj, dict) else None
            return value if type(value) is expected_type else None

        properties = get_field(entry, "properties", dict)
        geom = get_field(entry, "geometry", dict)
        return SimpleNamespace(
            path=path,
            index=index,
            id=get_field(properties, "id", int),
            note=get_field(properties, "note", str),
            type=get_field(geom, "type", str),
            shape=geometry.validate_geometry(geom)[1],
        )

    @cached_property
    def tiles(self):
        tiles = self.rows("tiles", "scene_id", "tile_col", "tile_row")
        for tile in tiles:
            tile.key = (tile.scene_id, tile.tile_col, tile.tile_row)
            tile.crs, tile.extent = geometry.crs_code(tile.crs), tuple(
                tile.extent.values()
            )
            tile.width, tile.height = tile.dims.values()
            tile.col, tile.row = (
                tile.tile_col * tile.tile_size,
                tile.tile_row * tile.tile_size,
            )
            tile.layers = {}
            for name in LAYERS:
                if layer := vars(tile).pop(name):
                    cells = np.array(layer["cells"], float).reshape(
                        tile.height, tile.width
                    )
                    tile.layers[name] = np.where(
                        cells == layer["no_data"], np.nan, cells
                    )
        return tiles

    def rasters(self, layer_names):
        """Yield one raster per scene, mosaicking its tiles into a (layer, row, column) array."""
        for scene_id, tiles in group_by(self.tiles, lambda tile: tile.scene_id).items():
            col = min(tile.col for tile in tiles)
            row = min(tile.row for tile in tiles)
            width = max(tile.col + tile.width for tile in tiles) - col
            height = max(tile.row + tile.height for tile in tiles) - row
            cells = np.full((len(layer_names), height, width), np.nan)
            for tile in tiles:
                top, left = tile.row - row, tile.col - col
                cells[:, top : top + tile.height, left : left + tile.width] = (
                    stack_layers(tile, layer_names)
                )
            extents = np.array([tile.extent for tile in tiles])
            yield SimpleNamespace(
                scene_id=scene_id,
                tiles=tiles,
                crs=tiles[0].crs,
                cells=cells,
                col=col,
                row=row,
                width=width,
                height=height,
                extent=(*extents[:, :2].min(axis=0), *extents[:, 2:].max(axis=0)),
            )

    @cached_property
    def images(self):
        return {
            file.path: read_tiff(file.content)
            for file in self.rows("raster_files", "path")
        }

    def band_images(self, scene, bands):
        """Return a scene's images for the given bands, skipping missing files."""
        paths = [
            scene.uri_template.replace("{}", band)
            for band in bands
            if scene.uri_template
        ]
        return [self.images[path] for path in paths if path in self.images]

    def whole(self, scene, bands):
        """Return a scene's stacked bands, or None if any is missing, unreadable or misaligned."""
        images = self.band_images(scene, bands)
        return (
            stack_band_images(images, scene_id=scene.scene_id)
            if len(images) == len(bands)
            else None
        )

    def whole_scenes(self, collection, bands=None):
        scenes = [scene for scene in self.scenes if scene.collection == collection]
        images = [
            self.whole(scene, bands or BAND_FILES[collection]) for scene in scenes
        ]
        return [image for image in images if image]

    @cached_property
    def pixels(self):
        key_cols = ["scene_id", "tile_col", "tile_row", "column_index", "row_index"]
        df = pq.read_table(f"{self.folder}/pixels.parquet").to_pandas()
        df = df.drop_duplicates(key_cols).set_index(key_cols).sort_index()
        return df.assign(clear=is_clear(df.scl.astype(float)))

    @cached_property
    def palette(self):
        return {
            row.code: (row.red, row.green, row.blue)
            for row in self.rows("class_colors", "code")
        }
