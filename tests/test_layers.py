"""Tests for layer column functions and conversion between tiles and cells."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import made_up
from tests.compare import assert_same_rows
from tilewright.functions import layers
from tilewright.functions.crs import crs_code, is_utm
from tilewright.functions.quality import MASKED_CLASSES, cloud_mask
from tilewright.operators.cells import assemble_tiles, drop_no_data, explode_tiles
from tilewright.operators.sketches import approximate_quantiles
from tilewright.operators.statistics import quantiles
from tilewright.runtime import create_small_table
from tilewright.schemas import DIMS, TILE_KEY, layer_type


def make_single_row_tiles(spark, *layer_specs, element="int"):
    """Build a single-row tile per ``(no_data, cells)`` pair; ``None`` produces a null layer."""
    rows = [
        (
            ((len(spec[1]), 1), (len(spec[1]), 1, "int32", *spec))
            if spec
            else ((2, 1), None)
        )
        for spec in layer_specs
    ]
    return create_small_table(spark, rows, f"dims {DIMS}, layer {layer_type(element)}")


def values(df, *columns):
    return [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]


def test_statistics_skip_sentinels_and_nulls(spark):
    int32_max = 2**31 - 1
    mixed_spec = (9, [9, None, -3, int32_max, int32_max])
    tiles = make_single_row_tiles(spark, mixed_spec, (None, [0]), (0, [0, None]), None)
    stat_fns = [layers.data_count, layers.layer_sum, layers.layer_min, layers.layer_max]
    assert values(
        tiles, *[stat_fn("layer") for stat_fn in (*stat_fns, layers.has_data)]
    ) == [
        (3, 2 * int32_max - 3, -3, int32_max, True),
        (1, 0, 0, 0, True),
        (0, 0, None, None, False),
        (None, None, None, None, False),
    ]
    assert values(tiles, layers.dimensions("layer")) == [(5, 1), (1, 1), (2, 1), None]


@pytest.mark.parametrize(
    ("cell_type", "wanted"),
    [
        ("uint8", [None, None, 0, 127, 255, None, None, None]),
        ("int8", [None, -128, 0, 127, None, None, None, None]),
        ("int32", [-129, -128, 0, 127, 255, 256, None, None]),
        (
            "float32",
            [-129, -128.5, float(np.float32(-0.9)), 127.5, 255.5, 256, 2.0**40, None],
        ),
    ],
)
def test_convert_cell_type_truncates_toward_zero_and_nulls_overflow(
    spark, cell_type, wanted
):
    cells = [-129.0, -128.5, -0.9, 127.5, 255.5, 256.0, 2.0**40, 7.0]
    tiles = make_single_row_tiles(spark, (7.0, cells), element="double")
    assert values(tiles, layers.convert_cell_type("layer", cell_type).cells) == [wanted]


def test_clamp_preserves_no_data(spark):
    tiles = make_single_row_tiles(spark, (0, [0, None, 1, 5, 9]), None)
    assert values(tiles, layers.clamp("layer", 2, 6).cells) == [
        [None, None, 2, 5, 6],
        None,
    ]


def test_cloud_mask_matches_composed_layer_functions(spark):
    tiles = make_single_row_tiles(spark, (4, [*range(12), None]))
    flags = layers.convert_cell_type(layers.is_in("layer", MASKED_CLASSES), "uint8")
    expected = [None, None, 0, 0, None, 0, 0, 0, None, None, None, 0, None]
    assert values(tiles, layers.with_no_data(flags, 1).cells) == [expected]
    assert values(tiles, cloud_mask("layer").cells) == [expected]


def test_crs_code_normalizes_equivalent_crs_strings(spark):
    expected_by_crs = {
        " ePsG:32617 ": ("EPSG:32617", True),
        "+datum=WGS84  +south +zone=7 +proj=utm": ("EPSG:32707", True),
        "+proj=utm +zone=17 +datum=NAD83 ": ("+proj=utm +zone=17 +datum=NAD83", False),
        "+proj=utm +zone=61 +datum=WGS84": ("+proj=utm +zone=61 +datum=WGS84", False),
        "EPSG:32661": ("EPSG:32661", False),
        "epsg:x": ("epsg:x", False),
    }
    crs_df = create_small_table(
        spark, [(crs,) for crs in expected_by_crs], "crs string"
    )
    assert values(crs_df, crs_code("crs"), is_utm(crs_code("crs"))) == list(
        expected_by_crs.values()
    )


def test_explode_and_assemble_round_trip_full_and_partial_tiles(spark):
    rows = made_up.cut(1, made_up.make_landcover_layers(0, 257, 300), 256)
    tiles = made_up.make_dataframe(spark, "tiles", rows)
    bands = ["scl", "b04"]
    cells = explode_tiles(tiles, bands)
    reassembled = assemble_tiles(cells.union(cells.limit(99)).repartition(3), bands)
    columns = [*TILE_KEY, "dims.*", *map(layers.cells, bands)]
    assert_same_rows(reassembled.select(*columns), tiles.select(*columns))


@pytest.mark.parametrize(
    ("cells", "message"),
    [([(0, 0, 1), (0, 0, 2)], "different values"), ([(2, 0, 1)], "outside its tile")],
)
def test_assemble_tiles_rejects_conflicting_or_out_of_bounds_cells(
    spark, cells, message
):
    schema = f"column_index int, row_index int, value int, dims {DIMS}"
    cells_df = create_small_table(spark, [(*cell, (2, 1)) for cell in cells], schema)
    with pytest.raises(Exception, match=message):
        assemble_tiles(cells_df, ["value"], keys=["dims"]).collect()


def test_explode_tiles_rejects_layer_size_mismatch(spark):
    tiles = make_single_row_tiles(spark, (0, [1, 2, 3]))
    with pytest.raises(Exception, match="size of its tile"):
        explode_tiles(
            tiles.withColumn("dims", col("dims").withField("cols", lit(2)))
        ).collect()


def test_drop_no_data_ignores_missing_columns(spark):
    cells = create_small_table(spark, [(0.0,), (None,), (float("nan"),)], "red double")
    assert values(drop_no_data(cells, ["red", "label"]), "red") == [0.0]


def test_exact_quantiles_support_full_int32_range(spark):
    numbers = np.sort(np.random.default_rng(0).integers(-(2**31), 2**31, 100)).tolist()
    counts = create_small_table(
        spark, [(1, number, 3) for number in numbers], "key int, value int, n int"
    )
    actual = quantiles(counts, ["key"], {"low": 0.07, "high": 0.975, "top": 1})
    assert actual.collect() == [(1, 300, numbers[6], numbers[97], numbers[99])]


def test_approximate_quantiles_bound_rank_error_on_high_cardinality_floats(spark):
    cells = np.random.default_rng(0).permutation(1_000_000) / 8
    tiles = make_single_row_tiles(
        spark, *[(None, chunk) for chunk in cells.reshape(10, -1)], element="double"
    )
    actual = approximate_quantiles(
        tiles, ["layer"], {"low": 0.03, "high": 0.97}
    ).first()
    assert actual.n_data == 1_000_000
    assert (actual.low * 8, actual.high * 8) == pytest.approx(
        (30_000, 970_000), abs=100
    )
