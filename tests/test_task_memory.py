"""Test that peak task memory does not grow with partition size."""

import tracemalloc
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, rand, sequence, transform

from tests import made_up
from tilewright import kernels
from tilewright.jobs.overviews import stretch_composites
from tilewright.ml import blocks
from tilewright.ml.clustering import fit_clusters, fit_scene_clusters, refine_centres
from tilewright.ml.presets import THRESHOLD_TREE
from tilewright.ml.trees import predict_class_layer
from tilewright.operators import sketches, smoothing
from tilewright.operators.bilinear import aggregate_contributions
from tilewright.operators.statistics import summarize
from tilewright.runtime import materialize_as_parquet
from tilewright.schemas import LAYERS, RGB
from tilewright.sinks import geotiff


@pytest.fixture
def watch(monkeypatch, tmp_path):
    """Provide a helper that patches a function to log result sizes and returns a log reader."""
    log_path = tmp_path / "sizes"

    def install_spy(module, name, size_fn):
        original = getattr(module, name)

        def spy(*args):
            result = original(*args)
            with open(log_path, "a") as log_file:
                log_file.write(f"{size_fn(result)}\n")
            return result

        monkeypatch.setattr(module, name, spy)
        return lambda: [int(line) for line in log_path.read_text().split()]

    return install_spy


@pytest.fixture
def unpacked(spark, watch):
    """Enable large Arrow batches and yield a reader for the cell count of each layer unpacked."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    yield watch(kernels, "_flat_cells", lambda flattened: len(flattened[0]))
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def mosaic(spark, layers, scene_size):
    """Build a single-partition scene with equal-width stripes of values 1 to 4 in every layer."""
    cells = np.broadcast_to(
        np.arange(scene_size) * 4 // scene_size + 1, (scene_size, scene_size)
    )
    tiles = made_up.make_dataframe(spark, "tiles", made_up.cut(1, {"scl": cells}, 32))
    return tiles.withColumns({name: F.col("scl") for name in layers}).coalesce(1)


def test_fit_clusters_does_not_cache_per_cell_vectors_on_heap(spark):
    n_cells, bands = 200_000, ["b01", "b02", "b03"]
    cells = spark.range(n_cells).withColumns(
        {band: F.col("id") % 3 * 1000 for band in bands}
    )
    jvm_context = spark.sparkContext._jsc.sc()
    existing_rdd_ids = {info.id() for info in jvm_context.getRDDStorageInfo()}
    cached_bytes = [0]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit_clusters, cells, bands, [3])
        while wait([future], 0.02).not_done:
            rdd_infos = jvm_context.getRDDStorageInfo()
            cached_bytes.append(
                sum(
                    info.memSize()
                    for info in rdd_infos
                    if info.id() not in existing_rdd_ids
                )
            )
    assert future.result()[3].tally.counts.sum() == n_cells
    assert max(cached_bytes) < 32 * n_cells


def test_wide_rows_are_stored_in_small_row_groups(spark):
    cells = transform(sequence(lit(1), lit(65_536)), lambda _: rand(0)).alias("cells")
    df = materialize_as_parquet(
        spark.range(32, numPartitions=1).select(cells), "cells", wide=True
    )
    (file,) = df.inputFiles()
    assert df.count() == 32 and pq.read_metadata(file).num_row_groups >= 3


def test_multiband_raster_is_encoded_block_by_block(spark, watch, tmp_path):
    read_sizes = watch(geotiff, "paste", lambda canvas: canvas.cells.size)
    manifest = geotiff.write_rasters(mosaic(spark, LAYERS, 320), tmp_path / "rasters")
    summary = summarize(
        geotiff.read_back(manifest, LAYERS, "int"), LAYERS, ["scene_id"]
    )
    assert [row.cell_sum for row in summary.collect()] == [320 * 800] * 12
    assert manifest.count() == 1 and max(read_sizes()) == 12 * 256 * 256


def test_fit_scene_clusters_processes_partition_in_chunks(spark, unpacked, monkeypatch):
    monkeypatch.setattr(blocks, "_MODELS_AT_ONCE", 1, raising=False)
    bands = LAYERS[1:8]
    rows = sorted(fit_scene_clusters(mosaic(spark, bands, 512), bands, 4).collect())
    assert [(row.b01, row.n_cells) for row in rows] == [
        (n, 512 * 128) for n in (1, 2, 3, 4)
    ]
    assert max(unpacked()) * len(bands) <= 1 << 19


def test_refine_centres_processes_partition_in_chunks(spark, unpacked):
    bands = LAYERS[1:4]
    fit = refine_centres(
        blocks.tiles_to_blocks(mosaic(spark, bands, 512), bands), [[0] * 3, [5] * 3]
    )
    assert fit.centres.tolist() == [[1.5] * 3, [3.5] * 3]
    assert fit.tally.counts.tolist() == [512 * 256] * 2
    assert max(unpacked()) * len(bands) <= 1 << 19


def test_approximate_quantiles_processes_partition_in_chunks(
    spark, unpacked, monkeypatch
):
    monkeypatch.setattr(sketches, "_SUMMARIES_AT_ONCE", 2)
    probabilities = {"low": 0.25, "high": 0.76}
    quantiles = sketches.approximate_quantiles(
        mosaic(spark, LAYERS, 512), LAYERS, probabilities
    )
    assert [row[1:] for row in quantiles.collect()] == [(512 * 512, 1, 4)] * 12
    assert max(unpacked()) * len(LAYERS) <= 1 << 19


def test_decision_tree_scores_batch_in_chunks(spark, unpacked):
    scored = mosaic(spark, ["b04", "b08"], 512).withColumn(
        "class", predict_class_layer(THRESHOLD_TREE)
    )
    assert summarize(scored, ["class"], []).first().n_data == 512 * 384
    assert max(unpacked()) * 3 <= 1 << 19


def test_thumbnail_rendering_processes_batch_in_chunks(spark, unpacked):
    thumbnails = stretch_composites(mosaic(spark, RGB, 768), {4: (0, 160, 0)}).collect()
    expected = [(col, row, 32 * 32) for col in range(6, 24) for row in range(24)]
    assert (
        sorted((tile.tile_col, tile.tile_row, tile.n_usable) for tile in thumbnails)
        == expected
    )
    assert max(unpacked()) <= 1 << 19


def test_majority_filter_processes_mosaic_in_small_regions(spark, watch):
    read_sizes = watch(smoothing, "paste", lambda canvas: canvas.cells.size)
    smoothed = smoothing.majority_filter(mosaic(spark, ["scl"], 768), "scl")
    assert smoothed.agg(count("*"), F.sum("n_changed")).first() == (24 * 24, 0)
    assert max(read_sizes()) <= 1 << 19


def test_aggregate_contributions_uses_bounded_memory():
    def make_contribution(index):
        position = np.uint16(index % 100)
        sums = np.array([index % 100 / 2, 0.5])
        return {"positions": position.tobytes(), "sums": sums.tobytes(), "source": None}

    tracemalloc.start()
    try:
        positions, means = aggregate_contributions(
            map(make_contribution, range(20_000)), ["b04"], ()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert positions.tolist() == means[0].tolist() == list(range(100))
    assert peak_bytes < 2 << 20
