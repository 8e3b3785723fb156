"""Queries that cluster cells by their band values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    mode,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tilewright.ml.blocks import tiles_to_blocks
from tilewright.ml.clustering import (
    assign_cells,
    cluster_schema,
    cluster_rows,
    fit_clusters,
    fit_scene_clusters,
    refine_centres,
)
from tilewright.ml.presets import SIGNATURE_BANDS, SIGNATURE_CENTRES
from tilewright.operators.cells import explode_tiles
from tilewright.plans.common import TILE_VIEWS_SQL
from tilewright.runtime import materialize, create_small_table
from tilewright.schemas import BANDS
from tilewright.sources.archive import Archive

_SEVEN_BANDS = BANDS[:7]


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact sums of squared distances to the preset signatures over all imagery."""
    cells = explode_tiles(Archive(spark, folder).tiles(SIGNATURE_BANDS))
    assigned = assign_cells(cells, SIGNATURE_BANDS, SIGNATURE_CENTRES)

    def aggregate_cluster(cluster_id):
        sq_distance = when(col("cluster") == cluster_id, col("sq_distance"))
        return struct(
            count(sq_distance).alias("n_cells"),
            zeroifnull(F.sum(sq_distance)).alias("cost"),
        )

    totals = assigned.agg(
        array(*map(aggregate_cluster, range(len(SIGNATURE_CENTRES)))).alias("clusters"),
        zeroifnull(F.sum("sq_distance")).alias("total_cost"),
    )
    clusters = totals.select(
        posexplode("clusters").alias("cluster", "it"), "total_cost"
    )
    return clusters.select("cluster", "it.*", "total_cost")


KMEANS_COST_SQL = f"""{TILE_VIEWS_SQL},
nearest AS (
    SELECT list_min(distances) AS distance, list_position(distances, distance) - 1 AS cluster
    FROM (SELECT [((b04 - c[1]) ** 2 + (b08 - c[2]) ** 2 + (b11 - c[3]) ** 2)::BIGINT
                  FOR c IN {[list(centre) for centre in SIGNATURE_CENTRES]}] AS distances
          FROM cell WHERE b04 IS NOT NULL AND b08 IS NOT NULL AND b11 IS NOT NULL))
SELECT *, (sum(cost) OVER ())::BIGINT AS total_cost
FROM (SELECT cluster::INT AS cluster, count(distance) AS n_cells,
             coalesce(sum(distance), 0)::BIGINT AS cost
      FROM range(5) AS clusters(cluster) LEFT JOIN nearest USING (cluster) GROUP BY cluster)
"""


def kmeans_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means initialized from the preset signatures, so cluster IDs keep their meaning."""
    blocks = tiles_to_blocks(
        Archive(spark, folder).tiles(SIGNATURE_BANDS), SIGNATURE_BANDS
    )
    model = refine_centres(blocks, SIGNATURE_CENTRES, steps=20)
    return create_small_table(
        spark, cluster_rows(model), cluster_schema(SIGNATURE_BANDS)
    )


def kmeans_per_scene(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five clusters to each scene independently, from small scenes to very large mosaics."""
    return fit_scene_clusters(
        Archive(spark, folder).tiles(_SEVEN_BANDS), _SEVEN_BANDS, k=5
    )


def kmeans_choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means for k from 2 to 8 and return the clusters and total costs, to help choose k."""
    cells = materialize(
        Archive(spark, folder).pixels(_SEVEN_BANDS).select(*_SEVEN_BANDS)
    )
    rows = [
        (k, *row, float(model.tally.costs.sum()))
        for k, model in fit_clusters(cells, _SEVEN_BANDS, range(2, 9)).items()
        for row in cluster_rows(model)
    ]
    clusters = create_small_table(
        spark, rows, f"k int, {cluster_schema(_SEVEN_BANDS)}, total_cost double"
    )
    return clusters.withColumnRenamed("n_cells", "n_pixels").drop("cost")


def pixel_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five spectral clusters and assign each the most frequent label among its cells."""
    cells = materialize(Archive(spark, folder).pixels(BANDS).select(*BANDS, "label"))
    top_labels = {}
    if model := fit_clusters(cells, BANDS, [5]).get(5):
        labelled = assign_cells(
            cells.dropna(subset="label"), BANDS, model.centres.tolist()
        )
        top_labels = dict(
            labelled.groupBy("cluster").agg(mode("label", deterministic=True)).collect()
        )
    rows = [(*row, top_labels.get(row[0])) for row in cluster_rows(model)]
    clusters = create_small_table(
        spark, rows, f"{cluster_schema(BANDS)}, top_label int"
    )
    return clusters.withColumnRenamed("n_cells", "n_pixels")
