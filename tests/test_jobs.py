"""End-to-end tests for job outputs, quarantine tables, reports and the CLI."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import made_up
from tests.brute_force import queries as brute_force
from tests.brute_force.images import make_tiff, read_png, read_tiff
from tests.brute_force.tables import centres, stack_layers
from tests.compare import assert_same_rows, collect_rows
from tilewright.cli import JOBS, build_parser, main
from tilewright.jobs.chips import build_chip_dataset
from tilewright.jobs.ingest import ingest_scenes
from tilewright.jobs.overviews import render_composites
from tilewright.jobs.supervised import classify_land_cover
from tilewright.jobs.unsupervised import cluster_land_cover
from tilewright.ml.classifier import NoTrainingCells, random_forest
from tilewright.sinks.tables import read_table
from tilewright.sources.archive import read_folder
from tilewright.sources.geojson import read_features, rejected_files
from tilewright.sources.geotiff import read_tiles, unreadable_files


@pytest.fixture(scope="module")
def loose_archive(made_up_archive, tmp_path_factory):
    """Create the synthetic archive with band files stored on disk instead of in a table."""
    folder = tmp_path_factory.mktemp("loose")
    for name in ("scenes.parquet", "sites.parquet"):
        (folder / name).symlink_to(f"{made_up_archive.folder}/{name}")
    for file in made_up.raster_files():
        (folder / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["path"]).write_bytes(file["content"])
    return folder


def read_table_rows(spark, path, *columns):
    return collect_rows(read_table(spark, path).select(*columns))


def test_ingest_quarantines_invalid_scenes_and_matches_across_file_sources(
    spark, made_up_archive, loose_archive, tmp_path
):
    columns = [
        "scene_id",
        "tile_col",
        "tile_row",
        "crs",
        "extent.*",
        "scl.cells",
        "b12.cells",
    ]
    expected = collect_rows(
        ingest_scenes(spark, made_up_archive.folder, tmp_path).select(*columns)
    )
    ingest_scenes(spark, loose_archive, tmp_path)
    assert len(expected) == 3
    assert_same_rows(read_table_rows(spark, tmp_path / "tiles", *columns), expected)
    assert read_table_rows(spark, tmp_path / "quarantine", "scene_id", "reason") == [
        (3, "misaligned")
    ]


def test_read_tiles_by_path_matches_read_by_content(spark, loose_archive):
    files = read_folder(spark, loose_archive, "*.tif")
    columns = ["path", "band", "extent.*", "layer.*"]
    by_path = read_tiles(files.select("path"), tile_size=32).select(*columns)
    assert_same_rows(by_path, read_tiles(files, tile_size=32).select(*columns))


def test_file_with_corrupt_block_yields_no_tiles(spark):
    # Simulate corruption by overwriting the end of the last block.
    cells = made_up.make_landcover_layers(0, 64, 64)["b04"].astype("uint16")
    corrupt_tiff = make_tiff(cells, tile=16, compression=8)[:-300] + b"\xff" * 300
    files = made_up.make_dataframe(
        spark, "raster_files", made_up.make_file_rows({"a.tif": corrupt_tiff})
    )
    assert read_tiles(files, tile_size=16).isEmpty()
    assert unreadable_files(files).collect() == [("a.tif", "block 15 is damaged")]


def test_geojson_reader_infers_property_types_and_reports_rejected_files(spark):
    files = made_up.make_dataframe(spark, "label_files", made_up.label_files())
    features = read_features(files.where(col("path") == "c/copy.geojson"))
    assert features.dtypes[2] == ("id", "bigint")
    assert dict(rejected_files(files).collect()) == {
        "cut-off.geojson": "not one complete JSON object",
        "trailing.geojson": "not one complete JSON object",
        "members.geojson": "not one complete JSON object",
        "empty.geojson": "not one complete JSON object",
        "lone.geojson": "not a FeatureCollection",
    }


def test_chip_job_writes_tagged_chips_from_files_on_disk(
    spark, made_up_archive, loose_archive, tmp_path
):
    build_chip_dataset(spark, loose_archive, tmp_path)
    expected = list(brute_force.chip_dataset(made_up_archive))
    geometry_by_site = {site.siteid: site.geometry for site in made_up_archive.sites}
    assert len(list(tmp_path.glob("chips/*/*.tif"))) == len(expected) > 5
    for siteid, igbp, _, acquired_at, path, crs, *extent, red, green, blue in expected:
        image = read_tiff((tmp_path / "chips" / path).read_bytes())
        assert (image.crs, *image.extent) == (crs, *extent)
        np.testing.assert_equal(
            image.cells.reshape(3, -1), np.array([red, green, blue], float)
        )
        expected_tags = [
            str(siteid),
            str(igbp),
            geometry_by_site[siteid],
            str(acquired_at),
        ]
        assert [value for _, _, value in image.tags[:4]] == expected_tags
    assert (4, 33) in read_table_rows(
        spark, tmp_path / "reports/sites_without_imagery", "*"
    )


def test_supervised_job_writes_maps_and_reports_with_custom_classifier(
    spark, made_up_archive, tmp_path
):
    cells = classify_land_cover(
        spark, made_up_archive.folder, tmp_path, random_forest()
    )
    cells = cells.toArrow().to_pandas()
    source, image = made_up_archive.whole_scenes("sentinel2_l2a")[0], (
        tmp_path / "maps/1.tif"
    )
    image = read_tiff(image.read_bytes())
    assert (image.width, image.height, image.cell_type, image.no_data) == (
        10,
        9,
        "float64",
        "nan",
    )
    assert image.crs == source.crs and image.extent == pytest.approx(
        source.extent, abs=1e-6
    )
    assert [value for _, _, value in image.tags] == ["prediction", "red", "grn", "blu"]
    assert set(image.cells[0][~np.isnan(image.cells[0])]) == {0, 1, 2, 3}
    source.cells = source.cells[4:]
    expected_red = brute_force.bilinear(source, *centres(image.extent, 10, 9))
    np.testing.assert_allclose(image.cells[1], expected_red)

    reports_dir = tmp_path / "reports"
    training = cells[cells.clear & cells.label.notna()]
    n_correct = (training.label == training.prediction).sum()
    assert n_correct > 0.9 * len(training)
    accuracy_rows = read_table_rows(
        spark, reports_dir / "training_accuracy", "n_pixels", "n_correct"
    )
    assert accuracy_rows == [(len(training), n_correct)]
    matrix = np.array(
        sorted(read_table_rows(spark, reports_dir / "confusion_matrix", "*"))
    )[:, 1:]
    assert (matrix.sum(), matrix.trace()) == (len(training), n_correct)
    assert read_table_rows(spark, reports_dir / "skipped_scenes", "scene_id") == [(3,)]
    assert len(read_table_rows(spark, reports_dir / "skipped_labels", "reason")) == 7


def test_supervised_job_error_names_step_that_dropped_all_cells(spark, tmp_path):
    scene = made_up.make_scene(1, "sentinel2_l2a")
    layers = made_up.make_landcover_layers(1, 20, 20)
    layers["scl"][:] = 9
    files = made_up.make_file_rows(made_up.make_band_files(scene, layers.values()))
    made_up.write_archive(
        tmp_path, scenes=[scene], raster_files=files, label_files=made_up.label_files()
    )
    with pytest.raises(NoTrainingCells, match="the 'mask' step"):
        classify_land_cover(spark, tmp_path, tmp_path / "output")


def test_cluster_maps_assign_cells_to_nearest_reported_centre(
    spark, made_up_archive, tmp_path
):
    cells = cluster_land_cover(spark, made_up_archive.folder, tmp_path)
    report = np.array(
        sorted(read_table_rows(spark, tmp_path / "reports/clusters", "*"))
    )
    assert report[0, -1] == pytest.approx(cells.agg(F.sum("sq_distance")).first()[0])
    assert report[:, 1:8].tolist() == sorted(report[:, 1:8].tolist())
    for source in made_up_archive.whole_scenes("landsat8_l1tp"):
        image = read_tiff((tmp_path / f"maps/{source.scene_id}.tif").read_bytes())
        assignments, distances = brute_force.assign(
            source.cells.reshape(7, -1).T, report[:, 1:8]
        )
        np.testing.assert_equal(
            image.cells.ravel(), np.where(np.isnan(distances), np.nan, assignments)
        )
        assert (image.cell_type, image.crs) == ("int8", source.crs)
        assert image.extent == pytest.approx(source.extent, abs=1e-9)
        assert image.tags == [(1, "BAND_NAME", "prediction")]


def test_each_composite_includes_its_class_map(spark, made_up_archive, tmp_path):
    tiles_by_key = {tile.key: tile for tile in made_up_archive.tiles}
    for row in render_composites(spark, made_up_archive.folder, tmp_path).collect():
        (classes,) = stack_layers(tiles_by_key[row[:3]], ["scl"])
        expected = brute_force.class_colors(classes, made_up_archive.palette)
        np.testing.assert_equal(read_png(row.class_png), expected)


def test_cli_runs_job(spark, made_up_archive, tmp_path, monkeypatch):
    monkeypatch.setattr("tilewright.cli.build_session", lambda settings: spark)
    main(["validate-labels", made_up_archive.folder, str(tmp_path)])
    validation_rows = list(brute_force.label_validation(made_up_archive))
    rejected_rows = [row for row in validation_rows if row[1] != "ok"]
    assert_same_rows(
        read_table_rows(spark, tmp_path / "quarantine", "feature_id", "status"),
        rejected_rows,
    )
    assert len(read_table_rows(spark, tmp_path / "accepted", "geometry")) == len(
        validation_rows
    ) - len(rejected_rows)


def test_cli_writes_query_result(spark, made_up_archive, tmp_path, monkeypatch):
    monkeypatch.setattr("tilewright.cli.build_session", lambda settings: spark)
    main(["query", "geometry-centroid", made_up_archive.folder, str(tmp_path)])
    assert_same_rows(
        read_table(spark, tmp_path), brute_force.geometry_centroid(made_up_archive)
    )


@pytest.mark.parametrize(
    ("query", "report", "listed"),
    [
        ("raster-scan", "unreadable_files", ("side/empty.tif", "empty file")),
        ("geojson-scan", "rejected_files", ("lone.geojson", "not a FeatureCollection")),
    ],
)
def test_cli_writes_report_with_query_result(
    spark, made_up_archive, tmp_path, monkeypatch, query, report, listed
):
    monkeypatch.setattr("tilewright.cli.build_session", lambda settings: spark)
    main(["query", query, made_up_archive.folder, str(tmp_path)])
    assert listed in read_table_rows(
        spark, tmp_path / "reports" / report, "path", "reason"
    )
    assert not read_table(spark, tmp_path).isEmpty()


def test_cli_registers_each_job_with_its_own_options():
    parser = build_parser()
    for job in JOBS:
        assert (
            parser.parse_args([job.__name__.replace("_", "-"), "in", "out"]).job is job
        )
    assert parser.parse_args(
        ["export-projected", "in", "out", "--dims", "3x4"]
    ).dims == (3, 4)
    with pytest.raises(SystemExit):
        parser.parse_args(["validate-labels", "in", "out", "--dims", "3x4"])
