"""Cell statistics across tiles: summaries, quantiles and histograms."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tilewright.functions.columns import with_codegen_barrier, quoted
from tilewright.functions.layers import array_sum, data_values
from tilewright.operators.joins import join_lookup
from tilewright.runtime import cached, materialize

_BUCKET_BITS = 16


def _explode_values(
    tiles: DataFrame, layers: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return one row per cell: ``keys``, the layer index as ``band``, and a nullable ``value``."""
    keys = list(map(quoted, keys))
    layer_array = with_codegen_barrier(f"array({', '.join(map(quoted, layers))})")
    return (
        tiles.selectExpr(*keys, f"posexplode({layer_array}) AS (band, layer)")
        .selectExpr(*keys, "band", "layer.no_data", "layer.cells")
        .selectExpr(*keys, "band", "no_data", "explode(cells) AS cell")
        .selectExpr(*keys, "band", "nullif(cell, no_data) AS value")
    )


def _explode_non_null_values(
    tiles: DataFrame, layers: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return _explode_values(tiles, layers, keys).filter(col("value").isNotNull())


def _with_band_names(df: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Replace the indices in ``band``, which are cheaper to group by, with layer names."""
    return df.withColumn("band", get(lit(list(layers)), col("band")))


def summarize(
    tiles: DataFrame, layers: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute cell counts, sum, min and max per key and ``band``, skipping null layers."""
    summary = (
        _explode_values(tiles, layers, keys)
        .groupBy(*keys, "band")
        .agg(
            count("value").alias("n_data"),
            (count("*") - count("value")).alias("n_nodata"),
            coalesce(F.sum("value"), lit(0)).alias("cell_sum"),
            F.min("value").alias("cell_min"),
            F.max("value").alias("cell_max"),
        )
    )
    return _with_band_names(summary, layers)


def summarize_tiles(
    tiles: DataFrame, layers: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute cell counts, sum, min and max per tile and ``band``, without a shuffle."""
    layer_array = with_codegen_barrier(f"array({', '.join(map(quoted, layers))})")
    exploded = tiles.select(*keys, posexplode(expr(layer_array)).alias("band", "layer"))
    data = exploded.filter(col("layer").isNotNull()).select(
        *keys,
        "band",
        array_size("layer.cells").alias("size"),
        data_values("layer").alias("data"),
    )
    is_integral = isinstance(data.schema["data"].dataType.elementType, IntegralType)
    n_data = array_size("data").cast("bigint")
    summary = data.select(
        *keys,
        "band",
        n_data.alias("n_data"),
        (col("size") - n_data).alias("n_nodata"),
        array_sum("data", "bigint" if is_integral else "double").alias("cell_sum"),
        array_min("data").alias("cell_min"),
        array_max("data").alias("cell_max"),
    )
    return _with_band_names(summary, layers)


def value_counts(
    tiles: DataFrame, layers: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences (``n``) of each data ``value`` per key and ``band``.

    Imagery has few distinct values, so map-side aggregation keeps the shuffle small, and grouping
    by value distributes a hot key across the cluster.
    """
    return _count_values(_explode_non_null_values(tiles, layers, keys), layers, keys)


def cell_value_counts(
    cells: DataFrame, bands: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values per key and ``band`` in a table with one row per cell."""
    values = cells.select(*keys, posexplode(array(*bands)).alias("band", "value"))
    return _count_values(values.filter(col("value").isNotNull()), bands, keys)


def _count_values(
    values: DataFrame, layers: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return _with_band_names(
        values.groupBy(*keys, "band", "value").agg(count("*").alias("n")), layers
    )


def quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles from integer value counts, one column per probability.

    The quantile for p is the value at position ceil(p * n) of a key's n (``n_data``) sorted values.
    Running totals are computed within value buckets and then across buckets, so that no window
    partition exceeds 65,536 rows.
    """
    if not isinstance(counts.schema["value"].dataType, IntegralType):
        raise TypeError("exact quantiles need whole numbers; use approximate_quantiles")

    def running_total(partition_cols, order_col):
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("n").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def quantile(p):
        fraction = Fraction(str(p))
        cum_count = col("before") + col("within")
        reaches_rank = (
            cum_count * fraction.denominator >= col("n_data") * fraction.numerator
        )
        return F.min(when(reaches_rank, col("value")))

    bucket_keys = [*keys, "bucket"]
    bucketed = counts.withColumn("bucket", shiftright("value", _BUCKET_BITS))
    with cached(
        bucketed.withColumn("within", running_total(bucket_keys, "value"))
    ) as ranked:
        bucket_totals = ranked.groupBy(*bucket_keys).agg(F.sum("n").alias("n"))
        bucket_offsets = bucket_totals.select(
            *bucket_keys,
            (running_total(keys, "bucket") - col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy(*keys)).alias("n_data"),
        )
        quantile_cols = [quantile(p).alias(name) for name, p in probabilities.items()]
        return materialize(
            ranked.join(bucket_offsets, bucket_keys)
            .groupBy(*keys, "n_data")
            .agg(*quantile_cols)
        )


def histogram_of_counts(counts: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Build an equal-width histogram over each key's value range, in one pass over the imagery."""
    counts = materialize(counts)
    ranges = counts.groupBy(*keys).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    low = col("lo").cast("double")
    span = col("hi") - low
    bin_index = least(floor((col("value") - low) * bins / span), lit(bins - 1))
    group_keys = [*keys, "lo", "hi"]
    sparse_counts = (
        join_lookup(counts, ranges, keys)
        .groupBy(
            *group_keys, when(span > 0, bin_index).otherwise(0).cast("int").alias("bin")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy(*group_keys)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("filled"))
    )
    all_bins = sequence(lit(0), when(span > 0, bins - 1).otherwise(0))
    dense_counts = transform(
        all_bins, lambda i: zeroifnull(try_element_at("filled", i))
    )
    return explode_bins(sparse_counts.withColumn("counts", dense_counts), keys, bins)


def count_bins(cells: np.ndarray, bins: int) -> dict:
    """Return ``lo``, ``hi`` and equal-width bin ``counts`` for a kernel's in-memory raster."""
    data = cells[~np.isnan(cells)]
    if not data.size:
        return {}
    low, high = data.min(), data.max()
    if low == high:
        return {"lo": low, "hi": high, "counts": [data.size]}
    bin_indices = np.minimum((data - low) * bins / (high - low), bins - 1).astype(int)
    return {
        "lo": low,
        "hi": high,
        "counts": np.bincount(bin_indices, minlength=bins).tolist(),
    }


def explode_bins(histograms: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Return one row per bin, including empty bins. A single-valued key has only bin 0."""
    low = col("lo").cast("double")
    span = col("hi") - low
    return histograms.select("*", posexplode("counts").alias("bin", "n_cells")).select(
        *keys,
        "bin",
        (low + col("bin") * span / bins).alias("bin_lo"),
        (low + (col("bin") + 1) * span / bins).alias("bin_hi"),
        "n_cells",
    )
