"""Connected-component labelling of equal-valued cells (patches) across tile boundaries.

Each region is labelled independently. Patches that do not touch the region's border are final.
Border patches are reduced to their totals and the border edges they touch. Those that share an edge
are linked, then aggregated by connected component. No task processes more than one region or a
bounded number of links, regardless of scene size.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    explode,
    inline,
    monotonically_increasing_id,
    struct,
)

from tilewright.operators.components import connected_components, label_components
from tilewright.operators.regions import Canvas, map_regions
from tilewright.runtime import materialize

# In a kernel, a patch is an array row with these fields. A boundary edge is a row with the column
# and row of a cell edge's midpoint, both doubled, and the index of the patch on its inner side.
_PATCH = ("first_row", "first_col", "value", "n_cells")
_PIECE_COLUMNS = (
    "first_row array<int>, first_col array<int>, value array<int>, n_cells array<bigint>, "
    "edges array<bigint>"
)


def find_patches(tiles: DataFrame, layer: str, region_side: int = 1024) -> DataFrame:
    """Return one row per 4-connected component of equal ``layer`` values in each scene.

    A patch is identified by its first cell in row-major order, ``first_row`` and ``first_col``, and
    has ``n_cells`` cells. NoData cells are excluded.
    """

    def label_region(key, canvas):
        return _split_at_border(*_label(canvas), key, region_side)

    labelled = map_regions(tiles, [layer], region_side, label_region, _PIECE_COLUMNS)
    # Checkpoint to keep the generated ids stable.
    with_ids = materialize(labelled.withColumn("id", monotonically_increasing_id()))
    patches = with_ids.select("scene_id", "id", "edges", inline(arrays_zip(*_PATCH)))
    touches_border = array_size("edges") > 0
    interior = patches.filter(~touches_border).select("scene_id", *_PATCH)
    return interior.unionByName(
        _merge_adjacent_patches(patches.filter(touches_border))
    ).withColumnRenamed("value", layer)


def _merge_adjacent_patches(patches: DataFrame) -> DataFrame:
    """Merge equal-valued patches that share a border edge, summing their cell counts."""
    by_edge = patches.withColumn("edge", explode("edges")).groupBy(
        "scene_id", "value", "edge"
    )
    links = by_edge.agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b")
    components = connected_components(links.select("a", "b").distinct())
    return (
        patches.join(components, "id", "left")
        .groupBy("scene_id", "value", coalesce("component", "id"))
        .agg(
            F.min(struct("first_row", "first_col")).alias("first"),
            F.sum("n_cells").alias("n"),
        )
        .select("scene_id", "first.*", "value", F.col("n").alias("n_cells"))
    )


def _label(canvas: Canvas) -> tuple[np.ndarray, np.ndarray]:
    """Return a canvas's patches, built from runs of equal cells, and its boundary edges."""
    (cells,) = canvas.cells
    is_data = ~np.isnan(cells)
    run_starts = is_data.copy()
    run_starts[:, 1:] &= cells[:, 1:] != cells[:, :-1]
    run_ids = np.cumsum(run_starts).reshape(cells.shape) - 1
    linked = (cells[1:] == cells[:-1]) & (run_starts[1:] | run_starts[:-1])
    roots = label_components(
        int(run_starts.sum()), run_ids[:-1][linked], run_ids[1:][linked]
    )
    first_run, run_to_patch = np.unique(roots, return_inverse=True)
    row, col = (index[first_run] for index in np.nonzero(run_starts))
    sizes = np.bincount(run_to_patch[run_ids[is_data]])
    values = cells[row, col].astype(np.int64)
    patches = np.column_stack([row + canvas.row, col + canvas.col, values, sizes])

    edges = []
    last_row = cells.shape[0] - 1
    last_col = cells.shape[1] - 1
    all_cols = np.arange(last_col + 1)
    all_rows = np.arange(last_row + 1)
    sides = (
        (0, all_cols, 0, 1),
        (last_row, all_cols, 2, 1),
        (all_rows, 0, 1, 0),
        (all_rows, last_col, 1, 2),
    )
    for rows, cols, dy, dx in sides:
        rows, cols = (
            index[is_data[rows, cols]] for index in np.broadcast_arrays(rows, cols)
        )
        x = 2 * (cols + canvas.col) + dx
        y = 2 * (rows + canvas.row) + dy
        edges.append(np.column_stack([x, y, run_to_patch[run_ids[rows, cols]]]))
    return patches, np.concatenate(edges)


def _split_at_border(
    patches: np.ndarray, edges: np.ndarray, key: dict, region_side: int
) -> Iterator[dict]:
    """Yield one row with all of a region's interior patches, then one row per border patch."""
    on_border = np.zeros(len(edges), bool)
    for coords, region_idx in zip(edges.T, (key["region_col"], key["region_row"])):
        # There is no neighbouring region before a scene's first row or column.
        on_border |= np.isin(
            coords, [2 * region_side * region_idx, 2 * region_side * (region_idx + 1)]
        ) & (coords > 0)
    x, y, patch_ids = edges[on_border][np.argsort(edges[on_border, 2])].T
    border_patch_ids, offsets = np.unique(patch_ids, return_index=True)
    no_edges, *edges_by_patch = np.split(x << 32 | y, offsets)
    yield dict(zip(_PATCH, np.delete(patches, border_patch_ids, axis=0).T)) | {
        "edges": no_edges
    }
    for patch, patch_edges in zip(patches[border_patch_ids], edges_by_patch):
        yield dict(zip(_PATCH, patch[:, None])) | {"edges": patch_edges}
