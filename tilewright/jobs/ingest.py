"""Ingest band files, labels and catalog changes into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tilewright.functions.shapes import parse_geometry
from tilewright.jobs.scenes import filter_usable_scenes
from tilewright.operators.catalog import COLLECTION_BANDS, SENTINEL_2, SceneSearch
from tilewright.runtime import run_concurrently, materialize
from tilewright.schemas import TILE_SIZE
from tilewright.sinks.tables import StoredTable, write_table
from tilewright.sources.archive import Archive


def ingest_scenes(
    spark: SparkSession,
    source: str,
    output: str,
    collection: str = SENTINEL_2,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Ingest a collection's band files into a tile table with one layer per band.

    Writes the ``tiles`` table and a ``quarantine`` table of scenes that fail validation. Rerunning
    the job overwrites both.
    """
    archive = Archive(spark, source)
    bands = COLLECTION_BANDS[collection]
    imagery = archive.imagery()
    scenes = archive.scenes(SceneSearch(collection))
    usable_scenes = filter_usable_scenes(imagery, scenes, bands, f"{output}/quarantine")
    return write_table(
        imagery.read_tiles(usable_scenes, bands, tile_size, "int"), f"{output}/tiles"
    )


def validate_labels(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Split labels into ``accepted`` and ``quarantine`` tables and return all with a status."""
    missing_class_status = when(col("id").isNull(), "no_class")
    status = coalesce(
        parse_geometry("geometry").problem, missing_class_status, lit("ok")
    )
    labels_with_status = materialize(
        Archive(spark, source).label_polygons().withColumn("status", status)
    )
    is_valid = col("status") == "ok"
    run_concurrently(
        spark,
        lambda: write_table(
            labels_with_status.filter(is_valid).drop("status"), f"{output}/accepted"
        ),
        lambda: write_table(
            labels_with_status.filter(~is_valid), f"{output}/quarantine"
        ),
    )
    return labels_with_status


class SceneCatalog:
    """A stored scene catalog with idempotent, order-independent updates.

    Each scene stores the timestamp and change ID of its latest version. Deleted scenes are kept as
    tombstones, so late-arriving older changes have no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def load(self, scenes: DataFrame) -> None:
        """Upsert catalog rows. A change record with the same timestamp takes precedence."""
        change_columns = {"change_id": lit(None).cast("bigint"), "op": lit("put")}
        self.apply(scenes.withColumns(change_columns))

    def apply(self, changes: DataFrame) -> None:
        """Atomically merge the changes whose ``op`` is put or delete."""

        def get_latest_versions(versions):
            value_columns = [name for name in versions.columns if name != "scene_id"]
            latest_version = max_by(
                struct(*value_columns), struct("published_at", "change_id")
            )
            return (
                versions.groupBy("scene_id")
                .agg(latest_version.alias("it"))
                .select("scene_id", "it.*")
            )

        valid_changes = changes.filter(col("op").isin("put", "delete"))
        self.table.merge(
            get_latest_versions(valid_changes),
            get_latest_versions,
            bucket_by=["scene_id"],
        )

    def scenes(self) -> DataFrame:
        """Return the active scenes, excluding tombstones."""
        return self.table.read().filter(col("op") == "put").drop("op", "change_id")


def update_catalog(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge the change feed into ``catalog``, seeding it from the archive's scenes on first run."""
    archive = Archive(spark, source)
    catalog = SceneCatalog(spark, f"{output}/catalog")
    if not catalog.table.exists():
        catalog.load(archive.table("scenes"))
    catalog.apply(archive.table("scene_changes"))
    return catalog.scenes()
