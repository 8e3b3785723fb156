"""Streaming jobs that process newly published scenes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, sequence, when

from tilewright.functions.columns import floor_div
from tilewright.operators.catalog import (
    LEAST_CLOUDY_FIRST,
    SceneSearch,
    select_best_scenes,
)
from tilewright.operators.spatial import parse_valid_shapes
from tilewright.runtime import materialize_as_parquet
from tilewright.streaming.job import StreamJob

# Sites are indexed by the grid cell of their south-west corner. Under 3,000 cells cover the globe.
_GRID_CELL_DEGREES = 5
# Sites larger than a grid cell get this sentinel ID and are read by every batch.
_OVERSIZED_CELL_ID = 1 << 20


class BestScenes(StreamJob):
    """Upserts each site's least cloudy scene matching ``search`` into the ``best`` table.

    Sites are stored sorted by grid cell, so each batch reads only those near its scenes.
    """

    def __init__(
        self, spark: SparkSession, output: str, sites: DataFrame, search: SceneSearch
    ):
        super().__init__(spark, output)
        bbox = F.col("shape.bbox")
        fits_cell = (
            greatest(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin) <= _GRID_CELL_DEGREES
        )
        cell_id = when(
            fits_cell, _grid_cell_id(_index(bbox.xmin), _index(bbox.ymin))
        ).otherwise(_OVERSIZED_CELL_ID)
        indexed_sites = sites.select("siteid", "shape", cell_id.alias("sheet")).orderBy(
            "sheet", "siteid"
        )
        self._sites = materialize_as_parquet(indexed_sites, "sites")
        self._search = search
        schema = "siteid bigint, scene_id bigint, datetime timestamp_ntz, eo_cloud_cover double"
        self.best = self._table("best", schema)

    def _prepare(self, stream):
        matching_scenes = stream.filter(self._search.matches())
        return matching_scenes.select(
            "scene_id", "datetime", "eo_cloud_cover", "footprint"
        )

    def _store(self, batch, batch_id):
        candidate_sites = self._sites.filter(
            F.col("sheet").isin(_OVERSIZED_CELL_ID, *_find_candidate_grid_cells(batch))
        )
        updates = select_best_scenes(candidate_sites, batch).drop("n_candidates")
        self.best.upsert(updates, ["siteid"], LEAST_CLOUDY_FIRST, batch_id)

    def result(self):
        """Return one row per site that has a matching scene."""
        return self.best.read()


def _find_candidate_grid_cells(scenes: DataFrame) -> list[int]:
    """Return the IDs of the grid cells that overlap the scenes' bounding boxes.

    Neighboring cells to the west and south are included, as their sites may extend into a scene.
    """
    bbox = F.col("shape.bbox")
    grid_cells = (
        parse_valid_shapes(scenes.select("footprint").distinct(), "footprint")
        .withColumn("col", explode(sequence(_index(bbox.xmin) - 1, _index(bbox.xmax))))
        .withColumn("row", explode(sequence(_index(bbox.ymin) - 1, _index(bbox.ymax))))
        .select(_grid_cell_id(F.col("col"), F.col("row")))
    )
    return [cell_id for (cell_id,) in grid_cells.distinct().collect()]


def _index(degrees: Column) -> Column:
    return floor_div(degrees, _GRID_CELL_DEGREES)


def _grid_cell_id(col: Column, row: Column) -> Column:
    return row * 100 + col
