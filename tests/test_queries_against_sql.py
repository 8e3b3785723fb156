"""Test queries against their reference SQL."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.conftest import SYNTHETIC
from tilewright.plans import (
    catalog,
    clusters,
    exports,
    images,
    landcover,
    learning,
    statistics,
    streams,
    tiles,
)

ARCHIVES = [SYNTHETIC, "sf0.01"]

REFERENCE_SQL = {
    landcover.tile_score: landcover.TILE_SCORE_SQL,
    landcover.landcover_area: landcover.LANDCOVER_AREA_SQL,
    landcover.landcover_change: landcover.LANDCOVER_CHANGE_SQL,
    landcover.landcover_smooth: landcover.LANDCOVER_SMOOTH_SQL,
    catalog.catalog_build: catalog.CATALOG_BUILD_SQL,
    catalog.catalog_upsert: catalog.CATALOG_UPSERT_SQL,
    tiles.crs_distinct: tiles.CRS_DISTINCT_SQL,
    tiles.rgb_tile_filter: tiles.RGB_TILE_FILTER_SQL,
    tiles.cloud_mask: tiles.CLOUD_MASK_SQL,
    tiles.tile_convert_type: tiles.TILE_CONVERT_TYPE_SQL,
    tiles.tile_clamp: tiles.TILE_CLAMP_SQL,
    tiles.tile_explode: tiles.TILE_EXPLODE_SQL,
    tiles.tile_assemble: tiles.TILE_ASSEMBLE_SQL,
    tiles.scene_retile: tiles.SCENE_RETILE_SQL,
    statistics.tile_statistics: statistics.TILE_STATISTICS_SQL,
    statistics.band_quantiles_approx: statistics.BAND_QUANTILES_SQL,
    statistics.scene_quantiles_approx: statistics.SCENE_QUANTILES_SQL,
    statistics.band_histogram: statistics.BAND_HISTOGRAM_SQL,
    statistics.scene_cloud_fraction: statistics.SCENE_CLOUD_FRACTION_SQL,
    images.clear_mosaic: images.CLEAR_MOSAIC_SQL,
    exports.geotiff_write: exports.GEOTIFF_WRITE_SQL,
    exports.geotiff_write_multiband: exports.GEOTIFF_WRITE_MULTIBAND_SQL,
    exports.geotiff_write_overview: exports.GEOTIFF_WRITE_OVERVIEW_SQL,
    exports.tile_files_export: exports.TILE_FILES_EXPORT_SQL,
    learning.pixel_features: learning.PIXEL_FEATURES_SQL,
    learning.confusion_matrix: learning.CONFUSION_MATRIX_SQL,
    learning.classification_accuracy: learning.CLASSIFICATION_ACCURACY_SQL,
    clusters.kmeans_cost: clusters.KMEANS_COST_SQL,
    streams.stream_scene_ready: streams.READY_SCENES_SQL,
    streams.stream_landcover_latest: streams.LATEST_LANDCOVER_SQL,
    streams.stream_daily_clear_cells: streams.DAILY_CLEAR_CELLS_SQL,
    streams.stream_tile_assemble: streams.STREAMED_TILES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, archive, query):
    expected_columns, expected_rows = run_sql(archive.folder, REFERENCE_SQL[query])
    result = query(spark, archive.folder)
    assert result.columns == expected_columns
    assert_same_rows(result, expected_rows)
