"""Build a small test archive of edge cases. All data, including the corrupt files, is synthetic."""

import json
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.brute_force.geometry import from_utm
from tests.brute_force.images import make_tiff
from tests.brute_force.tables import BAND_FILES, BANDS, LAYERS
from tilewright.schemas import TABLES

ZONE = "EPSG:32633"
WEST = 600000.0
NORTH = 5000040.0
SINUSOIDAL = "+proj=sinu +lon_0=0 +x_0=0 +y_0=0 +R=6371007 +units=m +no_defs"
JUNE_START = datetime(2014, 6, 1)
EARLY_JUNE_END = datetime(2014, 6, 15, 23, 59, 59, 999999)
# Typical red and near-infrared values for water, forest, cropland and developed land.
_RED = np.array([400, 450, 750, 1400])
_INFRARED = np.array([400, 3000, 3200, 2400])


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(DataType.fromDDL(TABLES[name])))


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_archive(output_dir, **tables):
    """Write every archive table as Parquet. Tables that are not provided are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def position(col, row, code=ZONE, west=WEST, north=NORTH):
    """Convert a column and row on the 60 m grid to lon/lat."""
    return [
        round(float(coord), 8)
        for coord in from_utm(west + 60 * col, north - 60 * row, code)
    ]


def make_ring(*corners, **grid):
    return [position(*corner, **grid) for corner in (*corners, corners[0])]


def make_square(col, row, side, **grid):
    return make_ring(
        (col, row),
        (col + side, row),
        (col + side, row + side),
        (col, row + side),
        **grid,
    )


def make_square_in_metres(col, row, side, north=NORTH):
    corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
    return [
        [WEST + 60 * (col + col_offset), north - 60 * (row + row_offset)]
        for col_offset, row_offset in corners
    ]


def polygon(*rings):
    return json.dumps({"type": "Polygon", "coordinates": rings})


def make_point(col, row, **grid):
    return json.dumps(
        {"coordinates": position(col, row, **grid), "type": "Point"}, indent=1
    )


def make_landcover_layers(seed, rows, cols):
    """Generate 12 layers with 10-cell-wide stripes of the four classes and random cloud cover."""
    rng = np.random.default_rng(seed)
    classes = np.broadcast_to(np.arange(cols) // 10 % 4, (rows, cols))
    layers = {
        "scl": rng.choice([4, 4, 4, 5, 5, 6, 7, 11, 0, 1, 8, 9, 10], (rows, cols))
    }
    for band_index, band in enumerate(BANDS):
        base_values = (
            _RED
            if band == "b04"
            else _INFRARED if band == "b08" else _RED + 90 * band_index
        )
        layers[band] = base_values[classes] + rng.integers(-120, 120, (rows, cols))
        layers[band][rng.random((rows, cols)) < 0.01] = 0
    return layers


def cut(
    scene_id,
    layers,
    size=16,
    crs=ZONE,
    cell=60,
    first=(0, 0),
    day=JUNE_START,
    **options,
):
    """Split layer arrays into tile table rows, with tile indices starting at ``first``."""
    rows, cols = next(iter(layers.values())).shape
    west = options.get("west", WEST) + first[0] * size * cell
    north = options.get("north", NORTH) - first[1] * size * cell
    tiles = []
    for top, left in (
        (r, c) for r in range(0, rows, size) for c in range(0, cols, size)
    ):
        dims = {"cols": min(size, cols - left), "rows": min(size, rows - top)}
        xmin = west + left * cell
        ymax = north - top * cell
        tile = {
            "scene_id": scene_id,
            "tile_col": first[0] + left // size,
            "tile_row": first[1] + top // size,
            "tile_size": size,
            "datetime": day,
            "produced_at": JUNE_START,
            "crs": crs,
            "extent": (
                xmin,
                ymax - dims["rows"] * cell,
                xmin + dims["cols"] * cell,
                ymax,
            ),
            "dims": dims,
        }
        storage = {
            "cell_type": options.get("cell_type", "uint16"),
            "no_data": options.get("no_data", 0),
        }
        for name, cells in layers.items():
            window = cells[top : top + size, left : left + size].ravel()
            tile[name] = (
                dims | storage | {"cells": [None if v != v else int(v) for v in window]}
            )
        tiles.append(tile)
    return tiles


def tiles():
    base_tiles = cut(1, make_landcover_layers(1, 37, 40), crs=" epsg:32633 ")
    base_tiles[0]["b03"] = base_tiles[2]["scl"] = base_tiles[3]["b04"] = None
    del base_tiles[4]
    proj4 = "+proj=utm +zone=33 +datum=WGS84 +units=m +no_defs "
    layers_with_nans = {
        name: np.where(v % 17 == 3, np.nan, v)
        for name, v in make_landcover_layers(2, 37, 40).items()
    }
    extreme_layers = {
        name: np.array([[-9999, -19, -20, 0], [5099, 5100, 65535, 70000]])
        for name in BANDS
    }
    constant_layers = {name: np.full((3, 3), 4) for name in LAYERS}
    southern_grid = {
        "crs": "+proj=utm +south +zone=19 +datum=WGS84",
        "north": 7000020.0,
    }
    return [
        *base_tiles,
        *[base_tiles[1]] * 5,
        *cut(2, layers_with_nans, 32, proj4, day=EARLY_JUNE_END, no_data=None),
        # 20 m cells; one in nine shares its centre with a 60 m cell.
        *cut(3, make_landcover_layers(3, 30, 45), cell=20, day=EARLY_JUNE_END),
        *cut(4, make_landcover_layers(4, 16, 20), first=(1, 1), day=None),
        *cut(
            5,
            make_landcover_layers(5, 20, 20),
            day=JUNE_START + timedelta(days=15),
            **southern_grid,
        ),
        *cut(6, make_landcover_layers(6, 9, 9), crs=SINUSOIDAL),
        *cut(
            7,
            extreme_layers | {"scl": np.full((2, 4), 5)},
            cell_type="int16",
            no_data=-9999,
        ),
        *cut(8, constant_layers, size=1, west=WEST + 3000),
        *cut(
            9,
            {name: cells * 0 for name, cells in constant_layers.items()},
            west=WEST + 3300,
        ),
        # A long strip that crosses region and file part boundaries.
        *cut(10, make_landcover_layers(10, 3, 1100), size=100, north=NORTH - 3000),
        *cut(
            10,
            make_landcover_layers(11, 2, 5),
            size=100,
            first=(45, 0),
            north=NORTH - 3000,
        ),
    ]


def pixels():
    rows, rng = [], np.random.default_rng(7)
    for tile in cut(21, make_landcover_layers(21, 70, 78)) + cut(
        22, make_landcover_layers(22, 70, 78), crs="epsg:32633"
    ):
        cols = tile["dims"]["cols"]
        tile_metadata = {
            name: tile[name]
            for name in "scene_id tile_col tile_row crs extent dims".split()
        }
        for index, scl_code in enumerate(tile["scl"]["cells"]):
            label = (tile["tile_col"] * 16 + index % cols) // 10 % 4
            row = tile_metadata | {
                "column_index": index % cols,
                "row_index": index // cols,
            }
            row |= {
                band: tile[band]["cells"][index] or [None, np.nan][index % 2]
                for band in BANDS
            }
            row["scl"] = scl_code or None
            row["label"] = rng.choice([label, None, 3, -7], p=[0.9, 0.07, 0.02, 0.01])
            rows.append(row)
    return rows[1:100] + rows[103:255] + rows[256:] + rows[300:340] + [rows[5]] * 9


def _make_geometries():
    """Return GeoJSON geometries over the test imagery, followed by invalid geometry strings."""
    bow_tie = make_ring((30.2, 2.2), (38.2, 10.3), (38.2, 2.2), (30.2, 8.3))
    angles = np.linspace(0, 2 * np.pi, 300, endpoint=False)
    circle = make_ring(*zip(25 + 4.1 * np.cos(angles), 30 + 4.1 * np.sin(angles)))
    overlapping_polygons = [
        [make_square(11.2, 1.2, 4)],
        [make_square(13.2, 3.2, 5)[::-1]],
    ]
    lon, lat = corner = make_square(1.2, 1.2, 8)[2]
    touching_ring = [corner, [lon + 0.001, lat - 0.002], [lon + 0.002, lat], corner]
    return [
        polygon(make_square(1.2, 1.2, 8)),
        json.dumps({"type": "MultiPolygon", "coordinates": overlapping_polygons}),
        polygon(circle),
        polygon(bow_tie),
        polygon(make_square(1.2, 1.2, 8)),
        polygon(make_square(14.2, 14.2, 20), make_square(15.2, 15.2, 18)),
        polygon(make_square(21.2, 17.2, 5)),
        polygon(touching_ring),
        make_point(3.5, 3.4),
        polygon(make_square(0.1, 35.1, 0.2)),
        polygon(make_square(2.2, 2.2, 12, code="EPSG:32719", north=7000020.0)),
        polygon(make_square(49.7, -0.3, 9)),
        polygon([[16.25, 45.0], [16.5, 45.25], [16.375, 45.125], [16.25, 45.0]]),
        polygon([[3, 44], [17, 44], [17, 46], [3, 46], [3, 44]]),
        '{"type": "Point", "coordinates": [180, -86, 12.5]}',
        None,
        "",
        "null",
        "[1, 2]",
        polygon(make_square(1, 1, 2))[:-9],
        make_point(1, 1) + make_point(2, 2),
        make_point(1, 1) + ', "properties": {"id": 1}',
        "{'type': 'Point', 'coordinates': [1, 2]}",
        '{"type": "LineString", "coordinates": [[1, 2], [3, 4]]}',
        '{"type": "point", "coordinates": [1, 2]}',
        '{"coordinates": [1, 2]}',
        '{"type": "Point"}',
        '{"type": "Point", "coordinates": [[1, 2]]}',
        '{"type": "Point", "coordinates": ["1", "2"]}',
        '{"type": "Point", "coordinates": [1, null]}',
        '{"type": "Point", "coordinates": [1]}',
        '{"coordinates": [[1, 2], [3, 4], [5, 6], [1, 2]], "type": "Polygon"}',
        '{"type": "MultiPolygon", "coordinates": [[]]}',
        '{"type": "MultiPolygon", "coordinates": []}',
        polygon(),
        polygon(make_square(1, 1, 2), []),
        polygon(make_square(1, 1, 2), None),
        polygon(make_square(1, 1, 2)[:-1]),
        polygon([[1, 2], [3, 4], [1, 2]]),
        polygon(
            [[600000, 5000000], [600100, 5000000], [600000, 5000100], [600000, 5000000]]
        ),
    ]


def label_polygons():
    shapes = list(enumerate(_make_geometries()))
    rows = [
        {"feature_id": 100 - i, "id": i % 4, "geometry": geojson}
        for i, geojson in shapes
    ]
    rows += [{"feature_id": 1, "id": None, "geometry": shapes[0][1]}]
    projected_shapes = [
        polygon(
            make_square_in_metres(2.2, 2.2, 17), make_square_in_metres(4.2, 4.2, 3)
        ),
        polygon(make_square_in_metres(3.2, 3.2, 4, north=7000020.0)),
        polygon(make_square_in_metres(0.01, 0.01, 0.02)),
        polygon(make_square_in_metres(0, -900, 5)),
        json.dumps({"type": "Point", "coordinates": [WEST + 30, NORTH - 30]}),
    ]
    for i, geojson in enumerate(projected_shapes):
        rows.append({"feature_id": 300 + i, "id": i or None, "geometry": geojson})
    return rows + [{"feature_id": 200, "id": -(2**40), "geometry": shapes[0][1]}]


def label_files():
    def make_feature(properties, geojson):
        return {
            "type": "Feature",
            "properties": properties,
            "geometry": geojson and json.loads(geojson),
        }

    def make_collection(features):
        return json.dumps({"features": features, "type": "FeatureCollection"}, indent=2)

    stripe_features = [
        make_feature(
            {"id": i},
            polygon(make_ring((c, 0.2), (c + 8, 0.2), (c + 8, 30.2), (c, 30.2))),
        )
        for i, c in enumerate([1.2, 11.2, 21.2, 31.2])
    ]
    edge_case_features = [
        make_feature(
            {"id": 2, "note": 'R&D "old" 林\n'}, polygon(make_square(1.2, 1.2, 2))
        ),
        make_feature({"id": 1.0, "note": 5}, polygon(make_square(1.2, 1.2, 30))),
        make_feature({"id": "1"}, make_point(1, 1)),
        make_feature(None, None),
        make_feature([], polygon()),
        make_feature(
            {"id": True, "extra": {"id": 3}},
            '{"type": "LineString", "coordinates": []}',
        ),
        None,
        7,
    ]
    contents = {
        "b/stripes.geojson": make_collection(stripe_features),
        "c/copy.geojson": make_collection(stripe_features),
        "B/odd.geojson": make_collection(edge_case_features),
        "cut-off.geojson": make_collection(stripe_features)[:-3],
        "trailing.geojson": make_collection(stripe_features) + "}",
        "members.geojson": make_collection(stripe_features) + ', "x": 1',
        "lone.geojson": json.dumps(stripe_features[0]),
        "featureless.geojson": '{"type": "FeatureCollection"}',
        "empty.geojson": "",
    }
    return [
        {"path": path, "modified_at": JUNE_START, "content": text}
        for path, text in contents.items()
    ]


def sites():
    corner = json.dumps({"type": "Point", "coordinates": make_square(0, 0, 40)[2]})
    points = [
        corner,
        make_point(39.9, 36.9),
        make_point(20.5, 20.5),
        make_point(1023.5, 51.5),
        make_point(110.5, 5.5),
    ]
    points += [
        make_point(210.5, 5.5),
        make_point(310.5, 5.5),
        make_point(410.5, 5.5),
        make_point(510.5, 5.5),
    ]
    rows = [
        {"siteid": i, "igbp": 12 + i % 2, "geometry": geojson}
        for i, geojson in enumerate(points)
    ]
    for i, geojson in enumerate(_make_geometries()):
        rows.append(
            {
                "siteid": 100 + i,
                "igbp": [12, 13, 12, 5, None][i % 5],
                "geometry": geojson,
            }
        )
    return rows


def make_scene(
    scene_id, collection="landsat8_l1tp", cover=5.0, day=JUNE_START, col=0, **overrides
):
    return {
        "scene_id": scene_id,
        "collection": collection,
        "datetime": day,
        "eo_cloud_cover": cover,
        "footprint": polygon(make_square(col, 0, 40)),
        "uri_template": f"scenes/100%20 é {scene_id}/{{}}/{{}}.tif",
        "published_at": JUNE_START,
    } | overrides


def scenes():
    return [
        make_scene(1, "sentinel2_l2a", 30.0),
        *[make_scene(2, "sentinel2_l2a", 30.0)] * 3,
        make_scene(3, "sentinel2_l2a", None),
        make_scene(30, cover=10.0, day=EARLY_JUNE_END),
        *[make_scene(31, cover=10.0)] * 2,
        make_scene(32, cover=0.0, day=JUNE_START + timedelta(days=15)),
        make_scene(33, col=100),
        make_scene(34, col=100, cover=6.0),
        make_scene(35, col=200),
        make_scene(36, col=300, cover=None),
        make_scene(37, col=400, day=None),
        make_scene(38, col=500, uri_template=None),
        make_scene(39, footprint=None),
        make_scene(40, footprint=polygon(make_square(0, 0, 40))[:50]),
        make_scene(
            41,
            "Landsat8_L1TP",
            0.0,
            footprint=polygon(make_square(-9, -9, 60), make_square(15, 15, 9)),
        ),
        make_scene(
            42,
            None,
            50.0,
            footprint=polygon([[-180, -90], [180, -90], [180, 90], [-180, -90]]),
        ),
    ]


def scene_changes():
    one_hour_later = JUNE_START + timedelta(hours=1)
    changes = [
        ("put", make_scene(1, cover=None)),
        ("delete", {"scene_id": 2, "published_at": one_hour_later}),
        ("put", make_scene(2, cover=1.0)),
        ("delete", {"scene_id": 3, "published_at": one_hour_later}),
        ("put", make_scene(3, cover=2.0, published_at=one_hour_later)),
        ("put", make_scene(30, cover=3.0, published_at=JUNE_START - timedelta(days=1))),
        ("PUT", make_scene(31, cover=4.0, published_at=one_hour_later)),
        ("delete", {"scene_id": 77, "published_at": one_hour_later}),
        ("put", make_scene(78)),
    ]
    rows = [
        {"change_id": i - 4, "op": op, **row} for i, (op, row) in enumerate(changes)
    ]
    return rows + rows[:2]


def make_band_files(row, layers, **tiff_options):
    """Return a scene's band files keyed by path, cycling through TIFF layouts across bands."""
    layouts = [
        {},
        {"order": ">", "tile": 16},
        {"compression": 8, "predictor": 2, "strip_rows": 7},
    ]
    files = {}
    for i, (band, cells) in enumerate(zip(BAND_FILES[row["collection"]], layers)):
        content = make_tiff(
            cells.astype("uint16"), no_data=0, **layouts[i % 3] | tiff_options
        )
        files[row["uri_template"].replace("{}", band)] = content
    return files


def make_file_rows(files):
    return [
        {
            "path": path,
            "modified_at": JUNE_START + timedelta(hours=i * 7 % 50),
            "content": content,
        }
        for i, (path, content) in enumerate(files.items())
    ]


def raster_files():
    catalog, files = {row["scene_id"]: row for row in scenes()}, {}

    def add_scene_files(scene_id, rows=37, cols=40, scale=1, **tiff_options):
        layers = list(make_landcover_layers(scene_id, rows, cols).values())
        bands = layers if scene_id < 30 else [cells * scale for cells in layers[1:]]
        files.update(make_band_files(catalog[scene_id], bands, **tiff_options))

    def get_band_path(scene_id, band):
        return catalog[scene_id]["uri_template"].replace("{}", band)

    for scene_id in (1, 3, 30, 32, 39):
        add_scene_files(scene_id)
    add_scene_files(2, 5, 300)
    add_scene_files(33, west=WEST + 6000)
    add_scene_files(34, west=WEST + 6000)
    add_scene_files(35, scale=0, west=WEST + 12000)
    add_scene_files(36, 4, 4, epsg=4326, west=16.0, north=45.0, cell=0.001)
    files[get_band_path(3, "B05")] = make_tiff(
        np.ones((37, 40), "uint16"), west=WEST + 60
    )
    files[get_band_path(32, "B2")] = make_tiff(np.full((37, 40), 1234, "uint16"))
    files[get_band_path(33, "B3")] = files[get_band_path(33, "B3")][:-1]
    del files[get_band_path(39, "B7")]
    float_cells = np.array([[[0.5, np.nan], [-1.25, 3e8]]] * 2)
    metadata_prefix = (
        '<GDALMetadata><Item name="b">1 &lt; 2</Item><Item name="a" sample="1">x</Item>'
    )
    files |= {
        "side/float32.tif": make_tiff(
            float_cells.astype("float32"), no_data="nan", planar=True
        ),
        "side/float64.dat": make_tiff(
            float_cells, order=">", no_data=-1.25, compression=8
        ),
        "side/int8.tif": make_tiff(
            np.array([[-128, 127]], "int8"), no_data=-128, predictor=2
        ),
        "side/rgba.tif": make_tiff(
            np.arange(24, dtype="uint8").reshape(4, 2, 3),
            rgb=True,
            metadata=metadata_prefix + '<Item name="B"></Item></GDALMetadata>',
        ),
        "side/lzw.tif": make_tiff(np.ones((2, 2), "uint8"), compression=5),
        "side/no-code.tif": make_tiff(np.ones((2, 2), "uint8"), epsg=None),
        "side/notes.xml": b"<notes>not an image</notes>",
        "side/empty.tif": b"",
    }
    return make_file_rows(files)


def class_colors():
    return [
        {
            "code": code,
            "class_name": f"class {code}",
            "red": 20 * code,
            "green": 255,
            "blue": code,
        }
        for code in (0, 4, 5, 8, 9)
    ]


def make_full_archive():
    factories = [scenes, scene_changes, raster_files, tiles, pixels]
    factories += [label_files, label_polygons, sites, class_colors]
    return {factory.__name__: factory() for factory in factories}
