"""Test the low-level GeoTIFF helpers against an independent reference reader and writer."""

import io
import urllib.error
import urllib.request

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force.images import make_tiff, read_tiff
from tilewright.formats.tiff_read import GeoTiff, UnreadableFileError
from tilewright.formats.tiff_write import choose_storage, encode_geotiff
from tilewright.sources.geotiff import open_image

LAYOUTS = st.fixed_dictionaries(
    {
        "order": st.sampled_from("<>"),
        "tile": st.sampled_from([None, 16]),
        "strip_rows": st.sampled_from([None, 1, 5, 100]),
        "planar": st.booleans(),
        "compression": st.sampled_from([1, 8]),
        "predictor": st.sampled_from([1, 2]),
    }
)
CELL_TYPES = st.sampled_from(
    ["uint8", "int8", "uint16", "int16", "int32", "float32", "float64"]
)
SHAPES = st.tuples(st.integers(1, 3), st.integers(1, 40), st.integers(1, 40))


def parse(content):
    return GeoTiff(pa.BufferReader(content))


def random_cells(shape, cell_type):
    return np.random.default_rng(shape).integers(-128, 128, shape).astype(cell_type)


@given(LAYOUTS, CELL_TYPES, SHAPES, st.integers(-9, 40), st.integers(-9, 40))
@settings(deadline=None)
def test_windowed_reads_across_layouts(layout, cell_type, shape, col, row):
    cells = random_cells(shape, cell_type)
    image = parse(make_tiff(cells, no_data=7, **layout))
    pad_width = [(0, 0), (9, 70), (9, 70)]
    padded = np.pad(
        np.where(cells == 7, np.nan, cells), pad_width, constant_values=np.nan
    )
    assert image.cell_type == cell_type
    expected = padded[:, row + 9 : row + 28, col + 9 : col + 29]
    np.testing.assert_array_equal(image.window(col, row, 20, 19), expected)


def test_file_truncated_at_any_offset_is_unreadable():
    content = make_tiff(
        random_cells((1, 5, 5), "uint16"), strip_rows=2, no_data=0, metadata="<a/>"
    )
    for length in range(len(content)):
        with pytest.raises(UnreadableFileError):
            parse(content[:length])


@given(st.data())
@settings(deadline=None, max_examples=500)
def test_corruption_raises_only_unreadable_file_error(data):
    # Simulate corruption by replacing one byte of a valid file.
    content = bytearray(
        make_tiff(random_cells((2, 5, 5), "int16"), strip_rows=2, compression=8)
    )
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    try:
        image = parse(bytes(content))
        image.verify()
    except UnreadableFileError:
        return
    assert image.window(0, 0, 5, 5).shape == (image.bands, 5, 5)


@given(CELL_TYPES, SHAPES, st.sampled_from([None, 16]))
@settings(deadline=None)
def test_encoded_files_round_trip_through_reference_reader(
    cell_type, shape, block_size
):
    cells = random_cells(shape, cell_type).astype(float)
    cells[cells % 5 == 0] = np.nan
    band_names = ["red", "a<b", "é"][: len(cells)]
    extent = (10.0, 50 - shape[1] / 4, 10 + shape[2] / 2, 50.0)
    storage = choose_storage(cells, [cell_type], [1])
    image = read_tiff(
        encode_geotiff(
            cells,
            storage,
            "EPSG:4326",
            extent,
            band_names,
            {"note": '"R&D"'},
            block_size,
        )
    )
    np.testing.assert_array_equal(image.cells, cells)
    assert (image.crs, image.extent, image.keys[1025]) == ("EPSG:4326", extent, 1)
    assert image.tags[0] == (0, "note", '"R&D"')
    assert image.tags[1:] == [
        (band, "BAND_NAME", name) for band, name in enumerate(band_names, 1)
    ]
    assert len(image.fields.get(338, ())) == len(cells) - 1
    assert list(image.fields) == sorted(image.fields)


@pytest.mark.parametrize(
    ("values", "cell_types", "sentinels", "wanted"),
    [
        ([1, 2], ["uint16"], [0], ("uint16", 0)),
        ([0, 2], ["uint8", "uint16"], [None, 0], ("uint16", 65535)),
        ([0, 65535], ["uint16"], [None], ("int32", -(2**31))),
        ([-5, 9], ["int16", "uint16"], [-9999, 0], ("int32", -9999)),
        ([300], ["uint8"], [0], ("int16", 0)),
        ([-(2**31)], ["int32"], [None], ("float64", np.nan)),
        ([], [], [], ("uint8", 255)),
    ],
)
def test_choose_storage_avoids_no_data_collisions(
    values, cell_types, sentinels, wanted
):
    dtype, no_data = choose_storage(np.array([*values, np.nan]), cell_types, sentinels)
    np.testing.assert_equal((dtype.name, no_data), wanted)


@pytest.mark.parametrize("honours_ranges", [True, False])
def test_https_reads_fetch_only_required_blocks(monkeypatch, honours_ranges):
    # The host is fake and the responses are mocked; no connection is opened.
    cells = random_cells((1, 1024, 1024), "int16")
    content = make_tiff(cells, tile=128)
    response_sizes = []

    def fake_urlopen(request, timeout):
        if not request.full_url.endswith("/a%20b.tif"):
            raise urllib.error.HTTPError(request.full_url, 404, "not found", {}, None)
        if not response_sizes:
            response_sizes.append(0)
            raise ConnectionResetError
        start, end = map(
            int, request.get_header("Range").removeprefix("bytes=").split("-")
        )
        response = io.BytesIO(content[start : end + 1] if honours_ranges else content)
        range_headers = {"Content-Range": f"bytes {start}-{end}/{len(content)}"}
        response.headers = range_headers if honours_ranges else {}
        response_sizes.append(len(response.getvalue()))
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with open_image("https://imagery.invalid/a b.tif") as image:
        np.testing.assert_array_equal(
            image.window(500, 700, 50, 50), cells[:, 700:750, 500:550]
        )
    assert sum(response_sizes) <= len(content) / (20 if honours_ranges else 1)
    with pytest.raises(UnreadableFileError, match="no such file"):
        open_image("https://imagery.invalid/other.tif").__enter__()
