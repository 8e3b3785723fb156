"""Unsupervised land-cover clustering from Landsat 8 band files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tilewright.functions.grid import scene_position
from tilewright.jobs.scenes import filter_usable_scenes
from tilewright.ml.clustering import (
    cluster_schema,
    cluster_layers,
    cluster_rows,
    fit_clusters,
)
from tilewright.operators.catalog import COLLECTION_BANDS, LANDSAT_8, SceneSearch
from tilewright.operators.cells import explode_tiles, layer_names
from tilewright.runtime import (
    run_concurrently,
    create_small_table,
    materialize_as_parquet,
)
from tilewright.schemas import PLACEMENT
from tilewright.sinks.geotiff import write_grids
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive

_RESULT_SCHEMA = (
    "scene_id bigint, scene_col int, scene_row int, prediction int, sq_distance double"
)


def cluster_land_cover(
    spark: SparkSession, source: str, output: str, k: int = 5
) -> DataFrame:
    """Group the cells of all scenes into ``k`` spectral clusters.

    Writes ``maps`` (one full-resolution GeoTIFF of cluster assignments per scene) and ``reports``
    (cluster centres, costs and skipped scenes). Returns one row per cell.
    """
    archive = Archive(spark, source)
    band_files = COLLECTION_BANDS[LANDSAT_8]
    imagery = archive.imagery()
    catalog = archive.scenes(SceneSearch(LANDSAT_8))
    scenes = filter_usable_scenes(
        imagery, catalog, band_files, f"{output}/reports/skipped_scenes"
    )
    # Materialize the cells only once. Parquet compresses them to about the size of the band files.
    tiles = materialize_as_parquet(
        imagery.read_tiles(scenes, band_files), "tiles", wide=True
    )
    bands = layer_names(tiles)

    model = fit_clusters(explode_tiles(tiles), bands, [k]).get(k)
    if model is None:
        return create_small_table(spark, [], _RESULT_SCHEMA)
    clusters = create_small_table(spark, cluster_rows(model), cluster_schema(bands))
    clusters = clusters.withColumn("total_cost", lit(float(model.tally.costs.sum())))
    assigned = tiles.withColumn("nearest", cluster_layers(bands, model.centres))
    clustered = assigned.select("scene_id", *PLACEMENT, "nearest.*")
    cell_type = "int8" if k < 128 else "int32"
    run_concurrently(
        spark,
        lambda: write_grids(clustered, f"{output}/maps", cell_type, ["prediction"]),
        lambda: write_table(clusters.coalesce(1), f"{output}/reports/clusters"),
    )
    cells = explode_tiles(clustered).withColumns(scene_position())
    return cells.select(
        "scene_id", "scene_col", "scene_row", "prediction", "sq_distance"
    ).dropna()
