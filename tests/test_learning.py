"""Edge-case tests for classification and clustering."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, lit, when

from tests import made_up
from tests.brute_force.queries import assign
from tests.compare import assert_same_rows
from tilewright.ml.centres import update_centres, tally_points
from tilewright.ml.classifier import CellClassifier, NoTrainingCells, assemble_features
from tilewright.ml.clustering import (
    fit_clusters,
    fit_scene_clusters,
    build_kmeans_pipeline,
)
from tilewright.ml.stages import ExplodeTiles
from tilewright.operators.cells import explode_tiles
from tilewright.schemas import CELL_KEY

BANDS = ["b08", "b04"]


@pytest.fixture
def tiles(spark):
    return made_up.make_dataframe(
        spark, "tiles", made_up.cut(1, made_up.make_landcover_layers(0, 20, 40))
    )


def test_save_and_load_preserve_bands_mask_and_labels(spark, tiles, tmp_path):
    label = when(col("b08") < 1200, -5).otherwise(2**40)
    cells = explode_tiles(tiles).withColumn("label", label)
    trained = CellClassifier.train(cells, BANDS, masked=[4, 9])
    trained.save(str(tmp_path / "model"))
    loaded = CellClassifier.load(spark, str(tmp_path / "model"))
    assert (loaded.bands, loaded.masked, loaded.tree) == (BANDS, [4, 9], trained.tree)

    rule_predictions = loaded.predict(cells)
    assert rule_predictions.filter("prediction <> label OR scl IN (4, 9)").isEmpty()
    rule_predictions = rule_predictions.select(*CELL_KEY, "prediction")
    pipeline_predictions = loaded.pipeline.transform(cells.drop("label"))
    assert_same_rows(
        pipeline_predictions.select(*CELL_KEY, "_prediction"), rule_predictions
    )
    tile_predictions = explode_tiles(loaded.score_tiles(tiles), ["prediction"])
    assert_same_rows(
        tile_predictions.select(*CELL_KEY, "prediction").dropna(), rule_predictions
    )


def test_single_class_produces_single_leaf_tree(tiles):
    assert (
        CellClassifier.train(
            explode_tiles(tiles).withColumn("label", lit(0)), BANDS
        ).tree
        == 0
    )


def test_training_without_labelled_cells_raises_descriptive_error(tiles):
    unlabelled = explode_tiles(tiles).withColumn("label", lit(None).cast("int"))
    with pytest.raises(NoTrainingCells, match="labelled"):
        CellClassifier.train(unlabelled, BANDS)


def test_assemble_features_does_not_require_label(tiles):
    assert len(assemble_features(explode_tiles(tiles), BANDS).first().features) == 2


def test_spark_ml_pipeline_accepts_tiles_and_can_be_saved(tiles, tmp_path):
    stages = [ExplodeTiles(), *build_kmeans_pipeline(BANDS, k=2).getStages()]
    Pipeline(stages=stages).fit(tiles).save(str(tmp_path / "model"))
    scored = PipelineModel.load(str(tmp_path / "model")).transform(tiles)
    assert scored.select("prediction", col("b08") < 1200).distinct().count() == 2


@pytest.mark.parametrize("n_different", [1, 3, 5])
def test_up_to_k_distinct_points_each_form_a_cluster(spark, n_different):
    distinct_points = np.random.default_rng(0).integers(1, 9000, (2, n_different))
    layers = {
        band: np.tile(values, (7, 1)) for band, values in zip(BANDS, distinct_points)
    }
    tiles = made_up.make_dataframe(spark, "tiles", made_up.cut(1, layers))
    expected = sorted(distinct_points.T.tolist())
    centres, stats = fit_clusters(explode_tiles(tiles), BANDS, [5])[5]
    assert centres.tolist() == expected and not stats.costs.any()
    rows = sorted(fit_scene_clusters(tiles, BANDS, 5).collect())
    assert [[row.b08, row.b04, row.cost] for row in rows] == [
        [*centre, 0] for centre in expected
    ]


def test_empty_cluster_is_reseeded_at_farthest_point():
    points = np.array([[0.0, 1.0, 10.0]])
    centres = np.array([[1.0], [99.0]])
    assert update_centres(centres, tally_points(points, centres), 2, 0.01).tolist() == [
        [1],
        [10],
    ]


def test_rare_values_form_their_own_clusters(spark):
    skewed_value = when(col("id") < 3, col("id") + 0.1).otherwise(500.3)
    centres, stats = fit_clusters(
        spark.range(400_000).select(skewed_value.alias("b04")), ["b04"], [5]
    )[5]
    assert centres.ravel() == pytest.approx([0.1, 1.1, 2.1, 500.3])
    assert stats.counts.tolist() == [1, 1, 1, 399_997]


def test_centres_equal_cluster_means_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    cluster_ids = rng.integers(3, size=(300, 500))
    layers = {
        band: 3000 * cluster_ids + rng.integers(1000, 1400, cluster_ids.shape)
        for band in BANDS
    }
    means = [
        [cells[cluster_ids == n].mean() for cells in layers.values()] for n in range(3)
    ]
    source_tiles = made_up.make_dataframe(spark, "tiles", made_up.cut(1, layers, 64))
    for tiles in (source_tiles.coalesce(1), source_tiles.repartition(5)):
        global_centres = fit_clusters(explode_tiles(tiles, BANDS), BANDS, [3])[
            3
        ].centres
        scene_centres = [
            row[2:4] for row in sorted(fit_scene_clusters(tiles, BANDS, 3).collect())
        ]
        np.testing.assert_allclose(
            [global_centres, scene_centres], [means, means], rtol=1e-12
        )


def test_cluster_stats_cover_all_cells_of_scene_too_large_for_one_task(spark):
    layers = {band: made_up.make_landcover_layers(0, 300, 400)[band] for band in BANDS}
    tiles = made_up.make_dataframe(
        spark, "tiles", made_up.cut(1, layers, 128, no_data=None)
    )
    rows = sorted(fit_scene_clusters(tiles, BANDS, 5).collect())
    points = np.column_stack([cells.ravel() for cells in layers.values()])
    assignments, distances = assign(points, [(row.b08, row.b04) for row in rows])
    assert [row.n_cells for row in rows] == np.bincount(
        assignments, minlength=5
    ).tolist()
    assert [row.cost for row in rows] == pytest.approx(
        np.bincount(assignments, distances)
    )


def test_blockwise_kmeans_matches_spark_ml(tiles):
    cells = explode_tiles(tiles, BANDS)
    expected = np.unique(
        build_kmeans_pipeline(BANDS, 5).fit(cells).stages[-1].clusterCenters(), axis=0
    )
    np.testing.assert_allclose(
        fit_clusters(cells, BANDS, [5])[5].centres, expected, rtol=1e-12
    )
