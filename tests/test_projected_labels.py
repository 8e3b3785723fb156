"""Tests for labels in a projected CRS, specified by the caller or inferred from candidates."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel

from tests import made_up
from tests.brute_force import geometry
from tests.compare import assert_same_rows, collect_rows
from tilewright.functions.layers import data_count, layer_max
from tilewright.jobs.projected_labels import recover_labels
from tilewright.jobs.tile_model import classify_tiles, fit_tile_model
from tilewright.ml.classifier import NoTrainingCells, random_forest
from tilewright.sinks.tables import read_table
from tilewright.sources.archive import Archive


def features(*rings):
    polygons = map(made_up.polygon, rings)
    return [
        {"feature_id": n, "id": n, "geometry": polygon}
        for n, polygon in enumerate(polygons)
    ]


def ring_to_web_mercator(ring):
    return np.column_stack(geometry.to_web(*np.transpose(ring))).tolist()


@pytest.fixture
def drawn_in_web_mercator(spark, tmp_path):
    rings = [
        ring_to_web_mercator(made_up.make_square(col, 1.2, 8)) for col in (1.2, 11.2)
    ]
    tiles = made_up.cut(1, made_up.make_landcover_layers(0, 40, 20))
    return made_up.write_archive(tmp_path, tiles=tiles, label_polygons=features(*rings))


def test_only_labels_matching_one_utm_zone_are_reprojected_and_rasterized(
    spark, tmp_path
):
    tiles = made_up.cut(1, made_up.make_landcover_layers(0, 16, 32))
    tiles += made_up.cut(
        2,
        made_up.make_landcover_layers(0, 16, 16),
        crs="+proj=utm +zone=10 +datum=WGS84",
    )
    rings = [made_up.make_square_in_metres(col, 2.2, 3) for col in (2.2, 20.2, 99.2)]
    rings += [
        made_up.make_square(1.2, 1.2, 3),
        [[1e300, 0], [2e300, 0], [1e300, 1], [1e300, 0]],
    ]
    made_up.write_archive(tmp_path, tiles=tiles, label_polygons=features(*rings))
    crs_matches = recover_labels(spark, tmp_path, tmp_path / "out")
    expected = [
        (0, "EPSG:32610", 2, 9),
        (0, made_up.ZONE, 2, 9),
        (1, made_up.ZONE, 1, 9),
    ]
    assert_same_rows(
        crs_matches.select("feature_id", "crs", "n_candidates", "n_cells"), expected
    )

    [(*key, geometry_text)] = collect_rows(read_table(spark, tmp_path / "out/labels"))
    assert key == [1, 1]
    np.testing.assert_allclose(
        geometry.parse(geometry_text)[1],
        [[made_up.make_square(20.2, 2.2, 3)]],
        atol=1e-8,
    )
    label_tiles = read_table(spark, tmp_path / "out/label_tiles")
    label_stats = label_tiles.select(
        "scene_id", "tile_col", data_count("label"), layer_max("label")
    )
    assert collect_rows(label_stats) == [(1, 1, 9, 1)]
    unresolved_labels = read_table(
        spark, tmp_path / "out/reports/unplaced_labels"
    ).drop("fits")
    assert_same_rows(
        unresolved_labels, [(0, "fits_several"), (2, "fits_none"), (4, "fits_none")]
    )


def test_explicit_label_crs_can_differ_from_imagery_crs(
    spark, drawn_in_web_mercator, tmp_path
):
    crs_matches = recover_labels(
        spark, drawn_in_web_mercator, tmp_path / "out", "epsg:3857"
    )
    expected = [(n, "EPSG:3857", 1, 64) for n in (0, 1)]
    assert_same_rows(
        crs_matches.select("feature_id", "crs", "n_scenes", "n_cells"), expected
    )


def test_tile_model_accepts_custom_classifier_and_scores_without_labels(
    spark, drawn_in_web_mercator, tmp_path
):
    archive = Archive(spark, drawn_in_web_mercator)
    tiles = archive.tiles()
    labels = archive.features(crs="EPSG:3857")
    model, training = fit_tile_model(tiles, labels, random_forest())
    assert isinstance(model.stages[-1].stages[0], RandomForestClassificationModel)
    model.save(str(tmp_path / "model"))
    scored = PipelineModel.load(str(tmp_path / "model")).transform(tiles)
    assert "label" not in scored.columns and scored.count() > 4 * training.count() > 0
    assert scored.filter("prediction <> int(b08 > 1200)").isEmpty()


def test_projected_labels_without_crs_match_no_tiles(
    spark, drawn_in_web_mercator, tmp_path
):
    with pytest.raises(NoTrainingCells, match="the 'join' step"):
        classify_tiles(spark, drawn_in_web_mercator, tmp_path / "out")
