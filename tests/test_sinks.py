"""Test that writes are atomic and interrupted jobs can be safely rerun."""

import csv
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, when

from tests import made_up
from tests.brute_force.images import read_tiff
from tests.compare import assert_same_rows, collect_rows, run_sql
from tilewright.jobs.ingest import SceneCatalog
from tilewright.plans.catalog import CATALOG_UPSERT_SQL
from tilewright.runtime import create_small_table
from tilewright.sinks.chips import chip_path, write_chips
from tilewright.sinks.tables import StoredTable, read_table, write_table


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    df = spark.range(50).withColumn("n", col("id"))
    table.merge(df, add_up, ["id"])
    failing_expr = when(col("id") == 40, raise_error("stopped")).otherwise(col("n"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            df, lambda union_df: add_up(union_df).withColumn("n", failing_expr), ["id"]
        )
    with pytest.raises(Exception, match="stopped"):
        write_table(df.withColumn("n", failing_expr), tmp_path)
    assert_same_rows(read_table(spark, tmp_path), df)


def test_merge_rewrites_only_affected_buckets_and_is_idempotent_per_batch(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path)
    df = spark.range(50).withColumn("n", col("id"))
    table.merge(df, add_up, ["id"], batch_id=0)
    buckets_before = set(tmp_path.glob("*/bucket=*"))
    for _ in range(2):
        table.merge(df.filter("id = 7"), add_up, ["id"], batch_id=1)
    assert len(set(tmp_path.glob("*/bucket=*")) - buckets_before) == 1
    assert_same_rows(table.read(), [(n, 14 if n == 7 else n) for n in range(50)])


@pytest.mark.parametrize("keyed", [False, True])
def test_many_batches_are_compacted_into_few_folders(
    spark, tmp_path, monkeypatch, keyed
):
    monkeypatch.setattr("tilewright.sinks.tables._FOLDERS_PER_TIER", 3)
    table = StoredTable(spark, tmp_path)
    for batch_id in range(14):
        batch_df = create_small_table(
            spark, [(batch_id % 5, batch_id)], "id int, n int"
        )
        if keyed:
            table.upsert(batch_df, ["id"], ["-n"], batch_id)
        else:
            assert_same_rows(table.append(batch_df, batch_id), batch_df)
    latest_version = json.loads(max((tmp_path / "_versions").iterdir()).read_text())
    assert len(latest_version["folders"]) == 4
    assert_same_rows(
        read_table(spark, tmp_path), [(n % 5, n) for n in range(9 * keyed, 14)]
    )


def test_catalog_upsert_handles_out_of_order_and_duplicate_changes(
    spark, tmp_path, made_up_archive
):
    catalog = SceneCatalog(spark, tmp_path)
    changes = made_up.scene_changes()
    catalog.load(made_up.make_dataframe(spark, "scenes", made_up.scenes()))
    for batch in (changes[1::3], changes[::-1], changes[2:4]):
        catalog.apply(made_up.make_dataframe(spark, "scene_changes", batch))
    assert_same_rows(
        catalog.scenes(), run_sql(made_up_archive.folder, CATALOG_UPSERT_SQL)[1]
    )


@pytest.fixture
def chips(spark):
    tiles = made_up.make_dataframe(
        spark, "tiles", made_up.cut(1, made_up.make_landcover_layers(0, 16, 48))
    )
    path = chip_path("scene_id", "tile_col").alias("path")
    note = lit(' a,"b"\n<c>').alias("note")
    return tiles.select(
        path, note, "datetime", "crs", "extent", "dims", "b04", "b03", "b02"
    )


@pytest.mark.parametrize(
    "path", ["nullif(path, '1/1.tif')", "'same.tif'", "'../' || path", "'/' || path"]
)
def test_invalid_chip_paths_are_rejected_before_writing(chips, tmp_path, path):
    with pytest.raises(ValueError, match="chip path"):
        write_chips(chips.withColumn("path", expr(path)), tmp_path / "chips")
    assert not list(tmp_path.iterdir())


def test_resumed_export_skips_completed_files_and_matches_uninterrupted_export(
    chips, tmp_path
):
    baseline_dir = tmp_path / "whole"
    resumed_dir = tmp_path / "100% re%20sumed"
    tags = ["note", "datetime"]
    expected_index = collect_rows(write_chips(chips, baseline_dir, tags, rgb=True))
    write_chips(chips.filter("path = '1/1.tif'"), resumed_dir, tags, rgb=True)
    stat_before = (resumed_dir / "1/1.tif").stat()
    assert_same_rows(write_chips(chips, resumed_dir, tags, rgb=True), expected_index)
    assert (resumed_dir / "1/1.tif").stat().st_ino == stat_before.st_ino
    files = [
        {file.name: file.read_bytes() for file in (root / "1").iterdir()}
        for root in (baseline_dir, resumed_dir)
    ]
    assert files[0] == files[1] and sorted(files[0]) == ["0.tif", "1.tif", "2.tif"]

    image = read_tiff(files[0]["0.tif"])
    assert image.fields[262] == (2,)
    assert image.tags[:2] == [
        (0, "note", ' a,"b"\n<c>'),
        (0, "datetime", "2014-06-01 00:00:00"),
    ]
    parts = [
        part.read_text().splitlines(keepends=True)
        for part in baseline_dir.glob("_index/*/*.csv")
    ]
    index_by_path = {row["path"]: row for part in parts for row in csv.DictReader(part)}
    entry = index_by_path["1/0.tif"]
    assert len(index_by_path) == 3 and (entry["note"], entry["crs"]) == (
        ' a,"b"\n<c>',
        image.crs,
    )
    assert (
        tuple(float(entry[bound]) for bound in ("xmin", "ymin", "xmax", "ymax"))
        == image.extent
    )
