"""K-means clustering of cells. Every fit, including initialization, uses all cells.

Each iteration of Lloyd's algorithm is a pass over packed blocks, which use a few bytes per cell.
Whole-table models are initialized with Spark ML's estimator. Clusters are numbered in ascending
order of their centres.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tilewright.functions.columns import quoted
from tilewright.kernels import make_cell_udf, map_rows
from tilewright.ml.blocks import (
    cells_to_blocks,
    sample_from_blocks,
    evaluate_centres,
    read_tally,
    tally_blocks,
    tiles_to_blocks,
)
from tilewright.ml.centres import Fit, cluster_means, update_centres, nearest_centre
from tilewright.ml.stages import DropNoData
from tilewright.operators.cells import drop_no_data
from tilewright.operators.joins import join_lookup
from tilewright.runtime import (
    cached,
    run_concurrently,
    materialize,
    materialize_with_metrics,
)

_SEED = 42
# Centres have converged once another iteration would reduce the cost by less than this fraction.
_TOLERANCE = 0.01
# Iteration limit and centre-shift threshold for whole-table fits, applied before that check.
_STEPS, _LEAST_MOVE = 20, 1e-4
# Per-scene initialization: number of sampling passes, and candidates per cluster in each pass.
_SEEDING_PASSES, _OVERSAMPLING = 2, 2
_SCENE_STATE_SCHEMA = "settled boolean, centres array<array<double>>, counts array<bigint>, costs array<double>"


def refine_centres(
    blocks: DataFrame, seeds: Sequence[Sequence[float]], steps: int = 20
) -> Fit:
    """Run up to ``steps`` Lloyd iterations from the given centres, preserving cluster indices."""
    centres = np.array(seeds, np.float64)
    with cached(materialize(blocks)) as blocks:
        for _ in range(steps + 1):
            fit = evaluate_centres(blocks, {0: centres})[0]
            if np.array_equal(centres := cluster_means(*fit), fit.centres):
                break
    return fit


def _fit_until_converged(
    blocks: DataFrame, seeds: dict[int, np.ndarray]
) -> dict[int, Fit]:
    """Update the centres for each k until convergence, sharing each pass over all cells."""
    fits, active = {}, seeds
    while active:
        fits |= evaluate_centres(blocks, active)
        updated = {k: update_centres(*fits[k], k, _TOLERANCE) for k in active}
        active = {k: centres for k, centres in updated.items() if centres is not None}
    return fits


def build_kmeans_pipeline(bands: Sequence[str], k: int, max_iter: int = 20) -> Pipeline:
    """Build a Spark ML k-means pipeline for cells. Prepend :class:`ExplodeTiles` to use tiles."""
    assembler = VectorAssembler(inputCols=list(bands), outputCol="features")
    kmeans = KMeans(k=k, maxIter=max_iter, seed=_SEED)
    return Pipeline(stages=[DropNoData(bands), assembler, kmeans])


def fit_clusters(
    cells: DataFrame, bands: Sequence[str], ks: Sequence[int]
) -> dict[int, Fit]:
    """Fit a model for each k, with fewer clusters only if there are fewer than k distinct cells.

    ``cells`` is read several times, so it should be persisted. The Lloyd iterations may leave a
    cluster empty or stop before convergence; the evaluation passes that follow correct both.
    """
    cells = drop_no_data(cells, bands).select(*bands)
    if cells.isEmpty():
        return {}
    seeds = _seed_centres(cells, bands, ks)
    blocks = materialize(cells_to_blocks(cells, bands))
    return _fit_until_converged(blocks, _run_lloyd_iterations(blocks, seeds))


def _seed_centres(
    cells: DataFrame, bands: Sequence[str], ks: Sequence[int]
) -> dict[int, np.ndarray]:
    """Initialize the centres for each k by running Spark ML's k-means|| on all cells."""

    def init(k):
        model = KMeans(k=k, maxIter=0, seed=_SEED, solver="row").fit(features)
        return np.array(model.clusterCenters())

    # There are no nulls here, but Spark ML requires the array elements to be non-nullable.
    features_col = array(*[coalesce(band, lit(0.0)) for band in bands]).alias(
        "features"
    )
    # Spark ML puts three objects per cell on the heap, unless its row solver gets cached input.
    with cached(cells.select(features_col), on_disk=True) as features:
        return dict(
            zip(
                ks,
                run_concurrently(cells.sparkSession, *[partial(init, k) for k in ks]),
            )
        )


def _run_lloyd_iterations(
    blocks: DataFrame, seeds: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Run Lloyd's algorithm in shared passes and return the distinct centres for each k."""
    latest, active = dict(seeds), seeds
    for _ in range(_STEPS):
        latest |= {
            k: cluster_means(*fit)
            for k, fit in evaluate_centres(blocks, active).items()
        }
        shifts = {
            k: np.linalg.norm(latest[k] - active[k], axis=1).max() for k in active
        }
        if not (active := {k: latest[k] for k in active if shifts[k] > _LEAST_MOVE}):
            break
    return {k: np.unique(centres, axis=0) for k, centres in latest.items()}


def fit_scene_clusters(tiles: DataFrame, bands: Sequence[str], k: int) -> DataFrame:
    """Fit each scene and return a row per ``cluster`` with its centre, ``n_cells`` and ``cost``.

    All scenes share the same passes, regardless of size, and drop out once they converge. The first
    passes oversample candidates (k-means||; Bahmani et al., 2012), the next weights them so that
    they can be merged down to k, and the rest are iterations of Lloyd's algorithm.
    """
    blocks = materialize(tiles_to_blocks(tiles, bands, ["scene_id"]))
    active = _sample_scene_candidates(blocks, k)
    n_active = 1
    states = []
    while n_active:
        updated = _update_scene_centres(blocks, active, k)
        state, n_active = materialize_with_metrics(updated, count_if(~col("settled")))
        active = state.filter(~col("settled")).select("scene_id", "centres")
        states.append(state)

    converged = reduce(DataFrame.unionByName, states).filter("settled")
    exploded = posexplode(arrays_zip("centres", "counts", "costs")).alias(
        "cluster", "it"
    )
    return converged.select("scene_id", exploded).select(
        "scene_id",
        "cluster",
        *[col("it.centres")[index].alias(band) for index, band in enumerate(bands)],
        col("it.counts").alias("n_cells"),
        col("it.costs").alias("cost"),
    )


def _sample_scene_candidates(blocks: DataFrame, k: int) -> DataFrame:
    initial_sample = sample_from_blocks(blocks, _OVERSAMPLING * k, _SEED)
    candidates = initial_sample.withColumnRenamed("drawn", "centres")
    for pass_index in range(1, _SEEDING_PASSES):
        candidates = materialize(candidates)
        joined = join_lookup(blocks, candidates, ["scene_id"])
        sampled = sample_from_blocks(joined, _OVERSAMPLING * k, _SEED + pass_index)
        merged_centres = sort_array(array_union("centres", "drawn")).alias("centres")
        candidates = candidates.join(sampled, "scene_id").select(
            "scene_id", merged_centres
        )
    return candidates


def _update_scene_centres(
    blocks: DataFrame, active_scenes: DataFrame, k: int
) -> DataFrame:
    """Run one update pass over the scenes whose ``centres`` have not converged yet."""

    def update_scene(scene):
        centres = np.array(scene["centres"])
        tally = read_tally(scene["slots"])
        updated = update_centres(centres, tally, k, _TOLERANCE)
        state = {
            "settled": updated is None,
            "counts": tally.counts,
            "costs": tally.costs,
        }
        yield state | {"centres": (centres if updated is None else updated).tolist()}

    joined = join_lookup(blocks, active_scenes, ["scene_id"])
    scene_stats = (
        tally_blocks(
            joined, lambda block: {block["scene_id"]: np.array(block["centres"])}
        )
        .groupBy(col("model").alias("scene_id"))
        .agg(collect_list(struct("slot", "number", "worst")).alias("slots"))
        .join(active_scenes, "scene_id")
    )
    return map_rows(scene_stats, update_scene, ["scene_id"], _SCENE_STATE_SCHEMA)


def cluster_rows(fit: Fit | None) -> list[tuple]:
    """Convert a fit to rows of cluster index, centre, cell count and cost."""
    if fit is None:
        return []
    clusters = zip(
        fit.centres.tolist(), fit.tally.counts.tolist(), fit.tally.costs.tolist()
    )
    return [
        (cluster, *centre, n, cost)
        for cluster, (centre, n, cost) in enumerate(clusters)
    ]


def cluster_schema(bands: Sequence[str]) -> str:
    """Return the DDL schema for :func:`cluster_rows`."""
    centre_fields = ", ".join(f"`{band}` double" for band in bands)
    return f"cluster int, {centre_fields}, n_cells bigint, cost double"


def assign_cells(
    cells: DataFrame, bands: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Return the cells with data in ``bands``, with their nearest ``cluster`` and ``sq_distance``.

    Distances are exact when both cells and centres are integers.
    """

    def sq_distance(centre):
        literals = [
            f"{value}{'L' if isinstance(value, int) else 'D'}" for value in centre
        ]
        diffs = [
            f"({quoted(band)} - ({literal}))" for band, literal in zip(bands, literals)
        ]
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    distances = {
        f"_to_{index}": sq_distance(centre) for index, centre in enumerate(centres)
    }
    nearest = [
        when(col(name) == col("sq_distance"), i) for i, name in enumerate(distances)
    ]
    return (
        drop_no_data(cells, bands)
        .withColumns(distances)
        .withColumn("sq_distance", least(*distances, lit(None)))
        .withColumn("cluster", coalesce(*nearest))
        .drop(*distances)
    )


def cluster_layers(bands: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct of the tile layers ``prediction`` (nearest centre) and ``sq_distance``."""

    def assign_clusters(*layers):
        is_valid = ~np.isnan(sum(layers))
        results = np.full((2, len(is_valid)), np.nan)
        results[:, is_valid] = nearest_centre(
            np.stack([arr[is_valid] for arr in layers]), centres
        )
        return results

    cell_types = {
        "prediction": "int8" if len(centres) < 128 else "int32",
        "sq_distance": "float64",
    }
    return make_cell_udf(assign_clusters, cell_types)(*bands)
