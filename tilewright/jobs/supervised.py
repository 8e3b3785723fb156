"""Supervised land-cover classification from Sentinel-2 imagery and hand-drawn labels."""

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tilewright.functions.grid import scene_position
from tilewright.functions.quality import is_clear
from tilewright.jobs.scenes import filter_usable_scenes
from tilewright.ml.classifier import CellClassifier, NoTrainingCells
from tilewright.ml.evaluation import accuracy, confusion_matrix
from tilewright.operators.catalog import COLLECTION_BANDS, SENTINEL_2, SceneSearch
from tilewright.operators.cells import explode_tiles, filter_usable_cells
from tilewright.operators.joins import join_lookup, with_rank
from tilewright.operators.labels import (
    FUNNEL_STEPS,
    burn_features,
    extract_labelled_cells,
    compute_training_funnel,
    with_label_layer,
)
from tilewright.operators.resample import warp
from tilewright.operators.spatial import reproject_to_lonlat
from tilewright.operators.targets import downsampled_grids, tile_frames
from tilewright.runtime import run_concurrently, get_parallelism, materialize
from tilewright.schemas import (
    BANDS,
    BLUE,
    CELL_KEY,
    GREEN,
    LAYERS,
    PLACEMENT,
    QUALITY,
    RED,
    TILE_KEY,
    WINDOW,
)
from tilewright.sinks.geotiff import write_grids
from tilewright.sinks.tables import read_table, write_table
from tilewright.sources.archive import Archive
from tilewright.sources.geojson import read_features, rejected_files
from tilewright.sources.imagery import Imagery

_BAND_FILES = COLLECTION_BANDS[SENTINEL_2]
_MAP_COLORS = {RED: "red", GREEN: "grn", BLUE: "blu"}


def classify_land_cover(
    spark: SparkSession,
    source: str,
    output: str,
    classifier: Classifier | None = None,
    shrink: int = 4,
    mask_clouds: bool = False,
    label_crs: str | None = None,
) -> DataFrame:
    """Train a land-cover classifier on clear, labelled cells, then classify every cell.

    Writes ``maps`` (one GeoTIFF per scene with class and true-colour bands, downsampled by a
    factor of ``shrink``) and ``reports`` (model metrics and skipped input). ``mask_clouds`` leaves
    cloudy cells unclassified. ``label_crs`` is the CRS of the labels, if not lon/lat. Returns one
    row per classified cell.
    """
    archive = Archive(spark, source)
    reports_dir = f"{output}/reports"
    imagery = archive.imagery()
    catalog = archive.scenes(SceneSearch(SENTINEL_2))
    scenes, features = run_concurrently(
        spark,
        lambda: filter_usable_scenes(
            imagery, catalog, _BAND_FILES, f"{reports_dir}/skipped_scenes"
        ),
        lambda: _read_labels(archive, reports_dir, label_crs),
    )
    label_rasters = _rasterize_labels(scenes, features)
    training_cells = _read_training_cells(imagery, scenes, label_rasters)
    tiles = imagery.read_tiles(scenes, _BAND_FILES)
    if training_cells.isEmpty():
        raise NoTrainingCells(diagnose_empty_training_set(tiles, features))
    model = CellClassifier.train(training_cells, BANDS, classifier)

    scored = model.score_tiles(tiles, clear_only=mask_clouds).withColumnsRenamed(
        _MAP_COLORS
    )
    classified = materialize(scored.drop(*BANDS))
    labelled, *_ = run_concurrently(
        spark,
        lambda: with_label_layer(classified, label_rasters, keep_unlabelled=True),
        lambda: _write_maps(
            classified, downsampled_grids(scenes, shrink), f"{output}/maps"
        ),
        lambda: write_training_reports(
            model.predict(training_cells), model.labels, reports_dir
        ),
    )
    cells = explode_tiles(labelled, [QUALITY, "label", "prediction"]).withColumns(
        scene_position()
    )
    clear = is_clear(QUALITY).alias("clear")
    prediction = col("prediction").cast("bigint")
    return cells.filter(prediction.isNotNull()).select(
        "scene_id", "scene_col", "scene_row", clear, "label", prediction
    )


def _read_labels(archive: Archive, reports_dir: str, crs: str | None) -> DataFrame:
    """Return valid label features ranked by path and feature index, and report rejected ones."""
    files = archive.label_files()
    features = materialize(read_features(files, {"id": "bigint"}, degrees=not crs))
    reject_reason = coalesce("geometry.problem", when(col("id").isNull(), "no_class"))
    rejected = features.select(
        "path", "feature_index", reject_reason.alias("reason")
    ).dropna()
    write_table(rejected, f"{reports_dir}/skipped_labels")
    write_table(rejected_files(files), f"{reports_dir}/skipped_label_files")
    ranked = with_rank(
        features.filter(reject_reason.isNull()), ["path", "feature_index"]
    )
    shapes = ranked.select("rank", "id", "geometry.shape").repartition(
        get_parallelism(archive.spark)
    )
    return reproject_to_lonlat(shapes, crs) if crs else shapes


def _rasterize_labels(scenes: DataFrame, features: DataFrame) -> DataFrame:
    """Rasterize the label features for each tile, using only the scene headers."""
    frames = tile_frames(scenes.select("scene_id", *WINDOW))
    labels_by_window = burn_features(frames, features, priority="rank")
    return materialize(
        join_lookup(frames, labels_by_window, WINDOW).select(*TILE_KEY, "burned")
    )


def _read_training_cells(
    imagery: Imagery, scenes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Read the usable labelled cells. Tiles without labels are not decoded."""
    frames = tile_frames(scenes).join(
        labels.select(*TILE_KEY), list(TILE_KEY), "left_semi"
    )
    offsets = {axis: col(f"tile_{axis}") * col("tile_size") for axis in ("col", "row")}
    windows = frames.withColumns(offsets).select("*", "dims.*")
    tiles = imagery.read_windows(windows, _BAND_FILES, ["tile_col", "tile_row"])
    cells = extract_labelled_cells(tiles, labels, LAYERS)
    return materialize(
        filter_usable_cells(cells, BANDS).select(*CELL_KEY, *LAYERS, "label")
    )


def write_training_reports(
    predictions: DataFrame, labels: Sequence[int], reports_dir: str
) -> None:
    """Write the ``training_accuracy`` and the ``confusion_matrix`` of scored training cells."""
    write_table(accuracy(predictions), f"{reports_dir}/training_accuracy")
    write_table(
        confusion_matrix(predictions, labels), f"{reports_dir}/confusion_matrix"
    )


def _write_maps(classified: DataFrame, grids: DataFrame, output_dir: str) -> None:
    bands = ["prediction", *_MAP_COLORS.values()]
    write_grids(
        warp(classified, grids, bands, nearest=["prediction"]), output_dir, aligned=True
    )


def diagnose_empty_training_set(tiles: DataFrame, features: DataFrame) -> str:
    """Return a message naming the first empty preprocessing step, with counts for every step."""
    steps = {"read": "n_tiles", **FUNNEL_STEPS}
    totals = (
        compute_training_funnel(tiles, features, BANDS)
        .agg(*map(F.sum, steps.values()))
        .first()
    )
    counts = {step: total or 0 for step, total in zip(steps, totals)}
    empty_step = next(step for step, total in counts.items() if not total)
    return f"the '{empty_step}' step left nothing to train on; left after each step: {counts}"


def train_model(
    spark: SparkSession, source: str, output: str, classifier: Classifier | None = None
) -> DataFrame:
    """Train a model on the archive's labelled pixels and save it under ``output``.

    Each model is saved to its own directory before the ``model`` table is updated to point to it,
    so scoring can run concurrently with training. Returns that single-row table.
    """
    pixels = Archive(spark, source).pixels([*BANDS, "label"], clear_only=True)
    cells = materialize(pixels.select(*CELL_KEY, *LAYERS, "label"))
    model = CellClassifier.train(cells, BANDS, classifier)
    model_dir = f"models/{uuid.uuid4().hex[:12]}"
    model.save(f"{output}/{model_dir}")
    entry = accuracy(model.predict(cells)).withColumn("folder", lit(model_dir))
    return write_table(
        entry.withColumnRenamed("accuracy", "training_accuracy"), f"{output}/model"
    )


def score_imagery(
    spark: SparkSession, source: str, output: str, trained: str | None = None
) -> DataFrame:
    """Classify the archive's tiles with a saved model and write the ``class_tiles`` table.

    ``trained`` is the output path of :func:`train_model` and defaults to ``output``.
    """
    trained = trained or output
    entry = read_table(spark, f"{trained}/model").first()
    model = CellClassifier.load(spark, f"{trained}/{entry.folder}")
    scored = model.score_tiles(Archive(spark, source).tiles([QUALITY, *model.bands]))
    class_tiles = scored.select("scene_id", "datetime", *PLACEMENT, "prediction")
    return write_table(
        class_tiles.filter(col("prediction").isNotNull()), f"{output}/class_tiles"
    )
