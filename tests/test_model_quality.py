"""Tests that fitted models perform close to brute-force baselines and report exact metrics."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force.learning import (
    within_cluster_sum_of_squares,
    fit_greedy_tree,
    best_kmeans_cost,
)
from tests.brute_force.queries import (
    assign,
    compute_coverage,
    first_feature_by_cell,
    tile_points,
)
from tests.brute_force.tables import BANDS, LAYERS, group_by, is_clear, stack_layers
from tests.compare import assert_same_rows
from tilewright.plans import clusters, landcover, learning
from tilewright.schemas import CELL_KEY
from tilewright.sinks.tables import read_table

SEVEN_BANDS = BANDS[:7]


def labelled_pixels(archive):
    pixels = archive.pixels[archive.pixels.clear].dropna(subset=[*BANDS, "label"])
    diagonal = sum(
        pixels.index.get_level_values(name) for name in ("tile_col", "tile_row")
    )
    return pixels.assign(held_out=diagonal % 4 == 0)


def fit_baseline_model(training):
    tree = fit_greedy_tree(training[BANDS].to_numpy(), training.label.to_numpy())
    return lambda cells: tree(cells[BANDS].to_numpy())


def to_indexed_pandas(df, key_columns):
    return df.toArrow().to_pandas().set_index(list(key_columns)).sort_index()


def assert_accuracy_near_baseline(predictions, cells, training, tolerance):
    assert set(predictions) <= set(training.label)
    baseline_accuracy = (fit_baseline_model(training)(cells) == cells.label).mean()
    assert (predictions == cells.label).mean() >= baseline_accuracy - tolerance


def assert_accuracy_report(spark, output_dir, correct_by_group):
    expected = [
        (key, len(correct), correct.sum(), correct.mean())
        for key, correct in correct_by_group.items()
    ]
    assert_same_rows(read_table(spark, output_dir / "reports/accuracy"), expected)


def test_tree_is_accurate_on_training_and_holdout_tiles(spark, archive, tmp_path):
    cells = labelled_pixels(archive)
    result = to_indexed_pandas(
        learning.pixel_classify(spark, archive.folder, str(tmp_path)), CELL_KEY
    )
    correct_by_split = (result.prediction == result.label).groupby(result.held_out)
    assert_accuracy_report(spark, tmp_path, dict(list(correct_by_split)))
    assert result.index.equals(cells.index)
    assert (result[["label", "held_out"]] == cells[["label", "held_out"]]).all(
        axis=None
    )
    training = cells[~cells.held_out]
    holdout = cells[cells.held_out]
    assert_accuracy_near_baseline(
        result.prediction[~cells.held_out], training, training, 0.02
    )
    if min(len(training), len(holdout)) >= 1000:
        assert_accuracy_near_baseline(
            result.prediction[cells.held_out], holdout, training, 0.04
        )


def test_pixel_score_covers_labelled_and_unlabelled_cells(spark, archive):
    valid_cells = archive.pixels.query("clear").dropna(subset=BANDS)
    training = labelled_pixels(archive)
    result = to_indexed_pandas(learning.pixel_score(spark, archive.folder), CELL_KEY)
    assert result.index.equals(valid_cells.index)
    assert_accuracy_near_baseline(
        result.prediction[training.index], training, training, 0.02
    )
    assert (
        result.prediction == fit_baseline_model(training)(valid_cells)
    ).mean() >= 0.8


def test_compared_classifiers_are_accurate_on_holdout_tiles(spark, archive, tmp_path):
    cells = labelled_pixels(archive)
    training = cells[~cells.held_out]
    holdout = cells[cells.held_out]
    result = to_indexed_pandas(
        learning.classifier_comparison(spark, archive.folder, str(tmp_path)), CELL_KEY
    )
    assert_accuracy_report(
        spark,
        tmp_path,
        {column: result[column] == result.label for column in result.columns[1:]},
    )
    assert result.index.equals(holdout.index) and (result.label == holdout.label).all()
    if min(len(training), len(holdout)) >= 1000:
        for model in ("by_tree", "by_forest", "by_logistic"):
            assert_accuracy_near_baseline(result[model], holdout, training, 0.04)


def test_classifier_rules_report_cell_count_per_node(spark, archive):
    cells = labelled_pixels(archive)
    nodes = {
        row.node_id: row
        for row in learning.classifier_rules(spark, archive.folder).collect()
    }

    def check_and_predict(node_id, node_cells):
        node = nodes.pop(node_id)
        label_counts = node_cells.label.value_counts()
        assert (
            node.n_pixels == len(node_cells) > 0
            and label_counts[node.prediction] == label_counts.max()
        )
        if node.band is None:
            assert node.threshold is None and node_id < 64
            return pd.Series(node.prediction, node_cells.index)
        left_mask = node_cells[node.band] <= node.threshold
        children = enumerate(
            [node_cells[left_mask], node_cells[~left_mask]], start=2 * node_id
        )
        return pd.concat(
            [
                check_and_predict(child_id, child_cells)
                for child_id, child_cells in children
            ]
        )

    assert_accuracy_near_baseline(
        check_and_predict(1, cells).sort_index(), cells, cells, 0.02
    )
    assert not nodes


def test_saved_model_scores_every_valid_cell(spark, archive):
    scored = landcover.saved_model_scoring(spark, archive.folder)
    rows_by_tile = {row[:3]: row for row in scored.collect()}
    points, predictions = [], []
    for tile in archive.tiles:
        cells = stack_layers(tile, LAYERS).reshape(12, -1)
        valid_mask = is_clear(cells[0]) & ~np.isnan(cells).any(axis=0)
        if valid_mask.any():
            row = rows_by_tile.pop(tile.key)
            assert (row.width, row.height, row.n_scored) == (
                tile.width,
                tile.height,
                valid_mask.sum(),
            )
            assert [
                value is not None for value in row.prediction
            ] == valid_mask.tolist()
            points.append(cells[1:, valid_mask].T)
            predictions += [value for value in row.prediction if value is not None]
    assert not rows_by_tile
    expected = fit_baseline_model(labelled_pixels(archive))(
        pd.DataFrame(np.vstack(points), columns=BANDS)
    )
    assert (expected == predictions).mean() >= 0.8


def test_supervised_job_labels_and_classifies_every_cell(spark, archive):
    scene_dfs = []
    for image, coverage in compute_coverage(
        archive.whole_scenes("sentinel2_l2a"), archive.file_features
    ):
        labels = {
            cell: feature.id
            for cell, feature in first_feature_by_cell(coverage).items()
        }
        rows, cols = np.nonzero(~np.isnan(image.cells[1:]).any(axis=0))
        scene_df = pd.DataFrame(image.cells[1:, rows, cols].T, columns=BANDS)
        scene_df["label"] = [labels.get(cell, np.nan) for cell in zip(rows, cols)]
        scene_df["clear"] = is_clear(image.cells[0, rows, cols])
        scene_dfs.append(
            scene_df.assign(scene_id=image.scene_id, scene_col=cols, scene_row=rows)
        )
    key_columns = ["scene_id", "scene_col", "scene_row"]
    cells = pd.concat(scene_dfs).set_index(key_columns).sort_index()
    result = to_indexed_pandas(
        landcover.landcover_supervised(spark, archive.folder), key_columns
    )
    assert result.index.equals(cells.index) and (result.clear == cells.clear).all()
    np.testing.assert_array_equal(result.label, cells.label)
    train_mask = cells.clear & cells.label.notna()
    assert set(result.prediction) <= set(cells.label[train_mask])
    assert_accuracy_near_baseline(
        result.prediction[train_mask], cells[train_mask], cells[train_mask], 0.02
    )


def test_pipeline_fitted_on_labelled_tiles_classifies_all_tiles(
    spark, archive, tmp_path
):
    scored = landcover.tile_model_fit_apply(spark, archive.folder, str(tmp_path))
    rows_by_tile = {row[:3]: row for row in scored.collect()}
    training = []
    for tile, coverage in compute_coverage(archive.tiles, archive.features):
        cells = stack_layers(tile, LAYERS)
        valid_mask = is_clear(cells[0]) & ~np.isnan(cells).any(axis=0)
        if valid_mask.any():
            row = rows_by_tile.pop(tile.key)
            assert [
                value is not None for value in row.prediction
            ] == valid_mask.ravel().tolist()
            tile_samples = [
                (*cells[1:, r, c], feature.id, row.prediction[r * tile.width + c])
                for (r, c), feature in first_feature_by_cell(coverage).items()
                if valid_mask[r, c]
            ]
            n_correct = sum(
                label == prediction for *_, label, prediction in tile_samples
            )
            assert row[3:8] == (
                tile.width,
                tile.height,
                valid_mask.sum(),
                len(tile_samples),
                n_correct,
            )
            training += tile_samples
    assert not rows_by_tile
    training = pd.DataFrame(training, columns=[*BANDS, "label", "prediction"])
    assert_accuracy_near_baseline(training.prediction, training, training, 0.02)
    report = read_table(spark, tmp_path / "reports/training_accuracy").first()
    assert report[:2] == (len(training), (training.label == training.prediction).sum())
    assert not read_table(spark, tmp_path / "reports/confusion_matrix").isEmpty()


def check_clusters(points, rows, bands, k, count_column):
    """Assert that the rows describe converged clusters; return point assignments and distances."""
    rows = sorted(rows, key=lambda row: row.cluster)
    centres = [[row[band] for band in bands] for row in rows]
    assert [row.cluster for row in rows] == list(
        range(min(k, len(np.unique(points, axis=0))))
    )
    assert centres == sorted(centres)
    assignments, distances = assign(points, centres)
    assert [row[count_column] for row in rows] == np.bincount(assignments).tolist()
    assert all(row[count_column] for row in rows)
    if "cost" in rows[0]:
        assert [row.cost for row in rows] == pytest.approx(
            np.bincount(assignments, distances)
        )
    assert distances.sum() <= 1.02 * within_cluster_sum_of_squares(points, assignments)
    return assignments, distances


def test_pixel_kmeans_converges_and_reports_most_frequent_labels(spark, archive):
    pixels = archive.pixels.dropna(subset=BANDS)
    points = pixels[BANDS].to_numpy()
    rows = clusters.pixel_kmeans(spark, archive.folder).collect()
    assignments, distances = check_clusters(points, rows, BANDS, 5, "n_pixels")
    assert distances.sum() <= 2 * best_kmeans_cost(points, 5)
    for row in rows:
        assert row.top_label == min(
            pixels.label[assignments == row.cluster].mode(), default=None
        )


def test_kmeans_converges_for_every_k(spark, archive):
    points = archive.pixels.dropna(subset=SEVEN_BANDS)[SEVEN_BANDS].to_numpy()
    rows_by_k = group_by(
        clusters.kmeans_choose_k(spark, archive.folder).collect(), lambda row: row.k
    )
    assert sorted(rows_by_k) == list(range(2, 9))
    for k, rows in rows_by_k.items():
        _, distances = check_clusters(points, rows, SEVEN_BANDS, k, "n_pixels")
        assert [row.total_cost for row in rows] == pytest.approx([distances.sum()] * k)
        assert distances.sum() <= 2 * best_kmeans_cost(points, k)


def test_kmeans_converges_for_every_scene(spark, archive):
    rows = clusters.kmeans_per_scene(spark, archive.folder).collect()
    rows_by_scene = group_by(rows, lambda row: row.scene_id)
    cost = 0
    baseline_cost = 0
    for scene_id, tiles in group_by(archive.tiles, lambda tile: tile.scene_id).items():
        if len(points := tile_points(tiles, SEVEN_BANDS)):
            _, distances = check_clusters(
                points, rows_by_scene.pop(scene_id), SEVEN_BANDS, 5, "n_cells"
            )
            cost = cost + distances.sum()
            baseline_cost = baseline_cost + best_kmeans_cost(points, 5)
    assert not rows_by_scene and cost <= 1.5 * baseline_cost


def test_unsupervised_job_clusters_every_cell_with_all_bands(spark, archive):
    scene_dfs = []
    for image in archive.whole_scenes("landsat8_l1tp"):
        rows, cols = np.nonzero(~np.isnan(image.cells).any(axis=0))
        scene_df = pd.DataFrame(image.cells[:, rows, cols].T)
        scene_dfs.append(
            scene_df.assign(scene_id=image.scene_id, scene_col=cols, scene_row=rows)
        )
    key_columns = ["scene_id", "scene_col", "scene_row"]
    cells = pd.concat(scene_dfs).set_index(key_columns).sort_index()
    result = to_indexed_pandas(
        landcover.landcover_unsupervised(spark, archive.folder), key_columns
    )
    assert result.index.equals(cells.index) and set(result.prediction) == set(range(5))
    points = cells.to_numpy()
    cost = result.sq_distance.sum()
    wcss = within_cluster_sum_of_squares(points, result.prediction.to_numpy())
    assert wcss * (1 - 1e-9) <= cost <= 1.02 * wcss
    assert cost <= 2 * best_kmeans_cost(points, 5)
