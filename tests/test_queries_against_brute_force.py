"""Test queries that cannot be expressed in SQL against brute-force reference implementations."""

import numpy as np
import pytest

from tests.brute_force import queries as brute_force
from tests.brute_force.images import read_png
from tests.brute_force.tables import RGB, group_by, is_clear, stack_layers
from tests.compare import assert_same_rows, collect_rows
from tilewright.ml.presets import LAND_COVER_PALETTE
from tilewright.plans import (
    catalog,
    clusters,
    exports,
    images,
    labels,
    landcover,
    scans,
    sites,
    streams,
    tiles,
)

QUERIES = [
    catalog.best_scene_per_site,
    catalog.catalog_file_audit,
    catalog.catalog_search,
    catalog.site_coverage_gaps,
    catalog.site_scene_join,
    clusters.kmeans_refine,
    exports.landcover_overview,
    exports.overview_raster,
    labels.geometry_reproject,
    labels.label_band_signatures,
    labels.label_conflicts,
    labels.label_rasterize,
    labels.label_validation,
    labels.polygon_band_statistics,
    labels.projected_label_recovery,
    labels.tile_label_join,
    labels.training_funnel,
    labels.training_pixels,
    landcover.landcover_patches,
    scans.geojson_scan,
    scans.raster_catalog_ingest,
    scans.raster_catalog_scan,
    scans.raster_metadata_scan,
    scans.raster_scan,
    sites.chip_dataset,
    sites.chip_scan,
    sites.geometry_centroid,
    sites.site_time_series,
    streams.stream_best_scene,
    streams.stream_raster_ingest,
    tiles.extent_reprojected,
    tiles.overview_pyramid,
    tiles.tile_describe,
    tiles.tile_space_time_filter,
]
# Queries that return or sample at projected coordinates are compared with a tolerance of 0.1 mm.
REPROJECTION_QUERIES = {
    exports.overview_raster,
    labels.geometry_reproject,
    tiles.extent_reprojected,
}


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_query_matches_brute_force(spark, archive, query):
    expected = getattr(brute_force, query.__name__)(archive)
    assert_same_rows(
        query(spark, archive.folder),
        expected,
        1e-4 if query in REPROJECTION_QUERIES else 1e-9,
    )


@pytest.mark.parametrize(
    "query",
    [
        catalog.catalog_file_audit,
        catalog.site_scene_join,
        labels.polygon_band_statistics,
        sites.chip_scan,
    ],
    ids=name_of,
)
def test_query_matches_brute_force_with_salted_keys_and_no_broadcasts(
    spark, archive, as_if_huge, query
):
    assert_same_rows(
        query(spark, archive.folder), getattr(brute_force, query.__name__)(archive)
    )


@pytest.mark.parametrize(
    "query", [images.render_rgb, images.render_color_ramp], ids=name_of
)
def test_thumbnails_decode_to_expected_pixels(spark, archive, query):
    rows = collect_rows(query(spark, archive.folder))
    decoded = [(*row, read_png(png).tolist()) for *row, png in rows]
    assert_same_rows(decoded, getattr(brute_force, query.__name__)(archive))


def stretched_tiles(archive):
    rgb_tiles = []
    for tile in archive.tiles:
        cells, (quality,) = stack_layers(tile, RGB), stack_layers(tile, ["scl"])
        rgb_tiles.append(
            (tile, cells, is_clear(quality) & ~np.isnan(cells).any(axis=0))
        )
    values = np.sort(
        np.hstack([cells[:, usable_mask] for _, cells, usable_mask in rgb_tiles])
    )
    low, high = (
        values[:, -(-percentile * values.shape[1] // 100) - 1] for percentile in (3, 97)
    )
    bounds = np.column_stack([low, high]).ravel()
    return [
        (*t.key, t.width, t.height, usable_mask.sum(), *bounds, pixels.tolist())
        for t, cells, usable_mask in rgb_tiles
        if (
            pixels := brute_force.render_true_color(cells, usable_mask, low, high)
        ).any()
    ]


def test_stretched_composite_uses_quantiles_of_all_usable_cells(spark, archive):
    rows = collect_rows(images.stretched_composite(spark, archive.folder))
    expected = stretched_tiles(archive)
    assert_same_rows([(*row, read_png(png).tolist()) for *row, png in rows], expected)


def test_scene_overview_histogram_matches_warped_cells(spark, archive):
    histograms = group_by(
        images.scene_overview(spark, archive.folder).collect(), lambda r: r[0]
    )
    for scene_id, extent, cells in brute_force.lonlat_overviews(archive):
        bins = sorted(histograms.pop(scene_id, []))
        values = cells[~np.isnan(cells)]
        assert len(bins) == (
            0 if not len(values) else 1 if np.ptp(values) < 1e-6 else 50
        )
        running_total = 0
        for bin_index, row in enumerate(bins):
            assert row.bin == bin_index and row[5:] == pytest.approx(extent, abs=1e-9)
            edges = (
                values.min()
                + np.ptp(values) * np.array([bin_index, bin_index + 1]) / 50
            )
            assert (row.bin_lo, row.bin_hi) == pytest.approx(edges, abs=0.01)
            running_total += row.n_cells
            assert (
                (values < edges[1] - 0.01).sum()
                <= running_total
                <= (values < edges[1] + 0.01).sum()
            )
        assert running_total == len(values)
    assert not histograms


def test_landcover_thumbnails_show_predicted_classes(spark, archive):
    tiles_by_key = {tile.key: tile for tile in archive.tiles}
    rows = images.landcover_thumbnails(spark, archive.folder).collect()
    decoded = [(*row[:5], read_png(row.png).tolist()) for row in rows]
    assert_same_rows(decoded, [(*row[:5], row[-1]) for row in stretched_tiles(archive)])
    for row in rows:
        classes = brute_force.classify_by_threshold(
            *stack_layers(tiles_by_key[row[:3]], brute_force.SCORED_LAYERS)
        )
        expected = brute_force.class_colors(classes, LAND_COVER_PALETTE)
        np.testing.assert_equal(read_png(row.class_png), expected)


def test_raster_quantiles_have_rank_error_within_one_percent(spark, archive):
    quantiles = {
        row[:2]: row for row in scans.raster_quantiles(spark, archive.folder).collect()
    }
    for path, image in archive.images.items():
        for band, cells in enumerate(image.cells if image else [], 1):
            if n_data := len(data := cells[~np.isnan(cells)]):
                row, tolerance = quantiles.pop((path, band)), n_data / 100 + 1
                assert row.n_data == n_data
                for value, rank in ((row.q03, 0.03 * n_data), (row.q97, 0.97 * n_data)):
                    assert (
                        (data < value).sum() - tolerance
                        <= rank
                        <= (data <= value).sum() + tolerance
                    )
    assert not quantiles
