"""Test that streaming results are independent of arrival order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.brute_force import queries as brute_force
from tests.compare import assert_same_rows, run_sql
from tilewright.operators.joins import join_lookup
from tilewright.plans import streams
from tilewright.schemas import TABLES
from tilewright.sinks.tables import StoredTable
from tilewright.streaming import files, runners

CASES = [
    (runners.follow_files, "raster_files", brute_force.stream_raster_ingest),
    (runners.follow_ready_scenes, "raster_files", streams.READY_SCENES_SQL),
    (runners.follow_best_scenes, "scenes", brute_force.stream_best_scene),
    (runners.follow_land_cover, "tiles", streams.LATEST_LANDCOVER_SQL),
    (runners.follow_clear_cells, "tiles", streams.DAILY_CLEAR_CELLS_SQL),
    (runners.follow_cells, "pixels", streams.STREAMED_TILES_SQL),
]


@pytest.mark.parametrize(
    ("follow", "table", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_exactly_once_results_with_out_of_order_input_and_restart(
    spark, made_up_archive, tmp_path, monkeypatch, follow, table, expected
):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    (source_dir / f"{table}.parquet").mkdir(parents=True)
    for name in TABLES.keys() - {table}:
        (source_dir / f"{name}.parquet").symlink_to(
            f"{made_up_archive.folder}/{name}.parquet"
        )
    rows = getattr(made_up, table)()
    random.Random(0).shuffle(rows)
    first_batch = rows[: len(rows) // 2]
    second_batch = rows[len(rows) // 2 :]

    def write_batch(name, batch_rows):
        pq.write_table(
            made_up.make_arrow_table(table, batch_rows),
            source_dir / f"{table}.parquet" / name,
        )

    original_commit = StoredTable._commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError(
            "stopped after the table changed but before the stream noted it"
        )

    write_batch("first.parquet", first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "_commit", commit_then_fail)
        follow(spark, source_dir, output_dir)
    write_batch("second.parquet", second_batch)
    if table != "raster_files":
        follow(spark, source_dir, output_dir)
        write_batch("again.parquet", first_batch)

    result = follow(spark, source_dir, output_dir).withColumnRenamed("cells", "red")
    if callable(expected):
        assert_same_rows(result, expected(made_up_archive))
    else:
        columns, expected_rows = run_sql(made_up_archive.folder, expected)
        assert_same_rows(result.select(*columns), expected_rows)


def test_landcover_batch_writes_only_affected_rows(spark, tmp_path):
    input_dir = tmp_path / "tiles.parquet"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def ingest_batch(name, tiles):
        pq.write_table(made_up.make_arrow_table("tiles", tiles), input_dir / name)
        result = runners.follow_land_cover(spark, tmp_path, output_dir)
        return result, sum(
            pq.read_metadata(path).num_rows
            for path in output_dir.glob("map/**/*.parquet")
        )

    _, n_before = ingest_batch(
        "wide.parquet", made_up.cut(1, made_up.make_landcover_layers(1, 64, 64))
    )
    newer_tiles = made_up.cut(
        2, made_up.make_landcover_layers(2, 4, 4), day=made_up.EARLY_JUNE_END
    )
    latest_df, n_after = ingest_batch("small.parquet", newer_tiles)
    assert (
        0
        < n_after - n_before
        == latest_df.filter("scene_id = 2").count()
        <= 16
        < n_before
    )


def test_file_batch_joins_only_matching_catalog_rows(spark, tmp_path, monkeypatch):
    template_expr = "concat('scene', id, '/{}.tif') AS uri_template"
    scene_exprs = ["id AS scene_id", "'landsat8_l1tp' AS collection", template_expr]
    spark.range(500).selectExpr(*scene_exprs).write.parquet(
        str(tmp_path / "scenes.parquet")
    )
    input_dir = tmp_path / "raster_files.parquet"
    join_input_counts = []

    def join_lookup_spy(df, *args):
        join_input_counts.append(df.count())
        return join_lookup(df, *args)

    def ingest_batch(scene, bands):
        path_expr = f"concat('scene{scene}/B', id, '.tif') AS path"
        file_exprs = [
            path_expr,
            "timestamp_ntz '2014-06-01' AS modified_at",
            "X'0000' AS content",
        ]
        batch_df = spark.range(bands.start, bands.stop).selectExpr(*file_exprs)
        batch_df.write.mode("append").parquet(str(input_dir))
        ready_scenes = runners.follow_ready_scenes(spark, tmp_path, tmp_path / "output")
        return ready_scenes.select("scene_id", "n_bytes")

    monkeypatch.setattr(files, "join_lookup", join_lookup_spy)
    assert_same_rows(ingest_batch(3, range(1, 7)), [])
    assert_same_rows(ingest_batch("-unknown", range(1, 8)), [])
    assert_same_rows(ingest_batch(3, range(6, 9)), [(3, 14)])
    assert 7 <= max(join_input_counts) <= 21
