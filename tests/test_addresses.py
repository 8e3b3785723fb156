"""Test reading band files by URI, including per-band catalog columns and unreadable files."""

import urllib.error
import urllib.request

import numpy as np
import pytest

from tests import made_up
from tests.brute_force.images import make_tiff
from tests.brute_force.tables import listed
from tests.compare import assert_same_rows, collect_rows
from tilewright.formats.tiff_read import UnreadableFileError
from tilewright.jobs.chips import build_chip_dataset, fetch_tiles_and_chips
from tilewright.jobs.ingest import ingest_scenes
from tilewright.operators.spatial import parse_valid_shapes
from tilewright.schemas import RGB
from tilewright.sinks.tables import read_table
from tilewright.sources.geotiff import open_image
from tilewright.sources.imagery import RemoteImagery

SITES = [
    {"siteid": i, "igbp": 12, "geometry": made_up.make_point(col, row)}
    for i, (col, row) in enumerate([(5.5, 6.5), (290.5, 35.5), (400.5, 5.5)])
]


def damaged(content):
    # Simulate corruption by overwriting the end of the last block.
    return content[:-40] + b"\xff" * 40


def write_files(output_dir, files):
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)


@pytest.mark.parametrize("bands", [RGB, ("B4", "B3", "B2")])
def test_fetches_from_catalog_with_uri_column_per_band(spark, tmp_path, bands):
    layers = [made_up.make_landcover_layers(0, 40, 300)[band] for band in RGB]
    uris = [
        "red 100%.tif",
        str(tmp_path / "other/green?v=1"),
        f"file://{tmp_path}/é.tif",
    ]
    files = [
        make_tiff(layer.astype("uint16"), no_data=0, tile=16, compression=8)
        for layer in layers
    ]
    write_files(tmp_path, dict(zip([uris[0], "other/green?v=1", "é.tif"], files)))
    write_files(tmp_path, {"damaged.tif": damaged(files[2])})
    uri_by_band = dict(zip(RGB, uris))
    overrides = [
        {},
        {"b02": "damaged.tif"},
        {"b02": "other"},
        {"b03": None},
        dict.fromkeys(RGB),
    ]
    rows = [
        uri_by_band | {"scene_id": i} | override for i, override in enumerate(overrides)
    ]
    fetched_df = fetch_tiles_and_chips(
        RemoteImagery(tmp_path),
        made_up.make_dataframe(spark, "band_catalog", rows),
        parse_valid_shapes(made_up.make_dataframe(spark, "sites", SITES)),
        tmp_path / "report",
        bands,
    )

    cells = np.pad(
        np.where(layers, layers, np.nan), ((0,), (25,), (25,)), constant_values=np.nan
    )
    windows = {
        ("tile", 0, None): cells[:, 25:65, 25:281],
        ("tile", 1, None): cells[:, 25:65, 281:325],
        ("chip", None, 0): cells[:, 6:56, 5:55],
        ("chip", None, 1): cells[:, 35:85, 290:340],
    }
    actual_df = fetched_df.select(
        "scene_id", "kind", "tile_col", "siteid", "red", "green", "blue"
    )
    assert_same_rows(
        actual_df, [(0, *key, *map(listed, window)) for key, window in windows.items()]
    )
    expected_reasons = [
        (1, "unreadable"),
        (2, "unreadable"),
        (3, "incomplete"),
        (4, "absent"),
    ]
    assert_same_rows(
        read_table(spark, tmp_path / "report").select("scene_id", "reason"),
        expected_reasons,
    )


@pytest.fixture
def partly_damaged(spark, tmp_path):
    """Write an archive of standalone files whose less cloudy scene has a corrupt south-east block."""
    footprint = made_up.polygon(made_up.make_square(0, 0, 300))
    scenes = [
        made_up.make_scene(i, cover=float(i), footprint=footprint) for i in (1, 2)
    ]
    made_up.write_archive(tmp_path, scenes=scenes, sites=SITES)
    (tmp_path / "raster_files.parquet").unlink()
    layers = list(made_up.make_landcover_layers(0, 40, 300).values())[1:]
    for scene in scenes:
        write_files(
            tmp_path, made_up.make_band_files(scene, layers, tile=16, compression=8)
        )
    blue_band_path = tmp_path / scenes[0]["uri_template"].replace("{}", "B2")
    blue_band_path.write_bytes(damaged(blue_band_path.read_bytes()))
    return tmp_path


def test_corrupt_block_quarantines_only_affected_scene(spark, partly_damaged):
    tiles_df = ingest_scenes(
        spark, partly_damaged, partly_damaged / "out", "landsat8_l1tp"
    )
    assert_same_rows(tiles_df.select("scene_id", "tile_col"), [(2, 0), (2, 1)])
    quarantine_df = read_table(spark, partly_damaged / "out/quarantine")
    assert collect_rows(quarantine_df.select("scene_id", "problems")) == [
        (1, ["B2: block 56 is damaged"])
    ]


def test_corrupt_block_drops_only_overlapping_chips(spark, partly_damaged):
    index_df = build_chip_dataset(spark, partly_damaged, partly_damaged / "out")
    assert collect_rows(index_df.select("path")) == [("12/0.tif",)]
    missing_imagery_df = read_table(
        spark, partly_damaged / "out/reports/sites_without_imagery"
    )
    assert collect_rows(missing_imagery_df) == [(1, 1)]


@pytest.mark.parametrize(
    "status, error", [(403, UnreadableFileError), (503, urllib.error.HTTPError)]
)
def test_http_403_raises_unreadable_and_503_propagates(monkeypatch, status, error):
    # The host is fake and the response is mocked; no connection is opened.
    def fake_urlopen(request, timeout):
        raise urllib.error.HTTPError(request.full_url, status, "no", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(error, match=str(status)), open_image(
        "https://imagery.invalid/a.tif"
    ):
        pass
