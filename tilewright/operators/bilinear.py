"""Task-level bilinear resampling for warps: compute per-tile weighted sums and aggregate them."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, groupby

import numpy as np

from tilewright.functions.projections import conversion_steps, parse_crs
from tilewright.kernels import downcast_values
from tilewright.schemas import DIMS, EXTENT, TILE_SIZE

# A target cell is NoData if the total weight of its valid neighbours is below this.
MIN_WEIGHT = 1e-6
# Coordinates are interpolated from this many nodes per axis if the error is within the tolerance.
_INTERPOLATION_NODES = 6
_TOLERANCE_CELLS = 1e-8
_CONTRIBUTIONS_PER_BATCH = 256
# Fields needed to sample a tile in another task. ``reach`` is the target cell range in one block.
_SOURCE_FIELDS = {
    "crs": "string",
    "extent": EXTENT,
    "dims": DIMS,
    "bounds": EXTENT,
    "target": f"struct<crs: string, extent: {EXTENT}, dims: {DIMS}>",
    "reach": "struct<west: int, north: int, east: int, south: int>",
    "dtype": "string",
    "is_data": "binary",
    "data": "binary",
}
CONTRIBUTION_SCHEMA = (
    "tile_col int, tile_row int, positions binary, sums binary, "
    f"source struct<{', '.join(f'{name}: {data_type}' for name, data_type in _SOURCE_FIELDS.items())}>"
)


def iter_tile_contributions(
    tiles: list[dict], layers: Sequence[str], nearest_layers: Collection[str]
) -> Iterator[tuple[dict, dict]]:
    """Yield ``(tile, contribution)`` for every block of its ``target`` that a tile affects.

    A contribution holds the ``sums`` for some cell ``positions``, or the packed tile as ``source``
    if that is smaller, which is the case unless the scene is downsampled.
    """
    nearest_indices = [
        index for index, name in enumerate(layers) if name in nearest_layers
    ]

    def get_crs_pair(tile):
        return tile["crs"], tile["target"][0]

    for (source, target), group in groupby(
        sorted(tiles, key=get_crs_pair), get_crs_pair
    ):
        group = list(map(_shift_to_target_origin, group) if source == target else group)
        to_source = converter(target, source)
        for tile, cell_range in zip(
            group, _target_cell_ranges(group, converter(source, target))
        ):
            for contribution in _iter_block_contributions(
                tile, cell_range, to_source, layers, nearest_indices
            ):
                yield tile, contribution


def _shift_to_target_origin(tile: dict) -> dict:
    """Offset a tile by its target's top-left corner. Small coordinates keep weights accurate."""
    crs, extent, dims = tile["target"]
    offsets = (extent[0], extent[3]) * 2

    def translate(box):
        return tuple(coord - offset for coord, offset in zip(box, offsets))

    boxes = {"extent": translate(tile["extent"]), "bounds": translate(tile["bounds"])}
    return tile | boxes | {"target": (crs, translate(extent), dims)}


def converter(source: str, target: str) -> Callable:
    """A function from arrays of x and y in one coordinate system to those in another."""
    steps = (
        []
        if source == target
        else conversion_steps(parse_crs(source), parse_crs(target), np)
    )

    def convert(x, y):
        with np.errstate(all="ignore"):
            for step in steps:
                x, y = step(x, y)
        return np.broadcast_arrays(x, y)

    return convert


def convert_grid(
    convert: Callable, x: np.ndarray, y: np.ndarray, slack: float
) -> np.ndarray:
    """Apply ``convert`` to the regular grid given by row vector ``x`` and column vector ``y``.

    Projections are smooth enough over a block for a polynomial through a few exact points to match
    them at a fraction of the cost. If the error at any check point exceeds the tolerance ``slack``,
    every point is converted exactly.
    """

    def compute_weights(n_points):
        node_basis, grid_basis = (
            np.vander(np.linspace(-1, 1, n), _INTERPOLATION_NODES)
            for n in (_INTERPOLATION_NODES, n_points)
        )
        return grid_basis @ np.linalg.inv(node_basis)

    if min(len(x), len(y)) > 4 * _INTERPOLATION_NODES:
        nodes = np.array(
            convert(
                *[
                    np.linspace(axis[0], axis[-1], _INTERPOLATION_NODES)
                    for axis in (x, y)
                ]
            )
        )
        origin = nodes[:, :1, :1]
        interpolated = (
            compute_weights(len(y)) @ (nodes - origin) @ compute_weights(len(x)).T
            + origin
        )
        # Interpolation error is largest near the ends of each axis.
        cols, rows = ([len(axis) // 12, -1 - len(axis) // 12] for axis in (x, y))
        if (
            abs(interpolated[:, rows][..., cols] - convert(x[cols], y[rows])) <= slack
        ).all():
            return interpolated
    return convert(x, y)


def lattice(extents: np.ndarray, n_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced x and y over each extent, broadcastable to (extent, row, column)."""
    xmin, ymin, xmax, ymax = extents.T
    x = np.linspace(xmin, xmax, n_points, axis=1)
    y = np.linspace(ymin, ymax, n_points, axis=1)
    return x[:, None, :], y[:, :, None]


def _target_cell_ranges(tiles: list[dict], to_target: Callable) -> list[list[int]]:
    """Return the (west, north, east, south) range of target cells that each tile may affect."""
    extents = np.array([tile["extent"] for tile in tiles])
    cell_sizes = (extents[:, 2:] - extents[:, :2]) / [tile["dims"] for tile in tiles]
    # Pad by one cell: half for the bilinear kernel, half for edges that curve when reprojected.
    x, y = to_target(*lattice(extents + np.hstack([-cell_sizes, cell_sizes]), 5))
    xmin, ymin, xmax, ymax = np.array([tile["target"][1] for tile in tiles]).T[
        ..., None, None
    ]
    dims = np.array([tile["target"][2] for tile in tiles])
    relative_coords = np.stack(
        [(x - xmin) / (xmax - xmin), (ymax - y) / (ymax - ymin)], axis=1
    )
    start = np.ceil(np.fmin.reduce(relative_coords, axis=(2, 3)) * dims - 0.5)
    stop = np.floor(np.fmax.reduce(relative_coords, axis=(2, 3)) * dims + 0.5)
    clipped = [np.nan_to_num(bound).clip(0, dims) for bound in (start, stop)]
    return np.hstack(clipped).astype(int).tolist()


def _iter_block_contributions(
    tile: dict,
    cell_range: list[int],
    to_source: Callable,
    layers: Sequence[str],
    nearest_indices: list[int],
) -> Iterator[dict]:
    west, north, east, south = cell_range
    if west >= east or north >= south:
        return
    cols, rows = tile["dims"]
    empty_layer = np.full((rows, cols), np.nan)
    cells = np.array(
        [empty_layer if tile[name] is None else tile[name].cells for name in layers]
    )
    is_data = ~np.isnan(cells)
    data = downcast_values(cells[is_data])
    packed = {
        "dtype": data.dtype.name,
        "is_data": np.packbits(is_data).tobytes(),
        "data": data.tobytes(),
    }
    # Each target cell needs an 8-byte sum and an 8-byte weight per layer.
    break_even_cells = (len(packed["is_data"]) + data.nbytes) / (16 * len(layers))
    for top in range(north - north % TILE_SIZE, south, TILE_SIZE):
        for left in range(west - west % TILE_SIZE, east, TILE_SIZE):
            block_key = {"tile_col": left // TILE_SIZE, "tile_row": top // TILE_SIZE}
            start = max(west, left), max(north, top)
            stop = min(east, left + TILE_SIZE), min(south, top + TILE_SIZE)
            source = tile | packed | {"reach": (*start, *stop)}
            if (stop[0] - start[0]) * (stop[1] - start[1]) > break_even_cells:
                yield block_key | {
                    "source": tuple(source[name] for name in _SOURCE_FIELDS)
                }
                continue
            positions, sums = _block_sums(
                source, _planes(is_data, data), to_source, nearest_indices
            )
            if sums.size:
                yield block_key | {
                    "positions": positions.tobytes(),
                    "sums": sums.tobytes(),
                }


def _block_sums(
    source: dict, planes: np.ndarray, to_source: Callable, nearest_indices: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the block's cells that a tile contributes to, and its sums there."""
    west, north, east, south = source["reach"]
    _, (xmin, ymin, xmax, ymax), (cols, rows) = source["target"]
    tolerance = (
        _TOLERANCE_CELLS
        * (source["extent"][2] - source["extent"][0])
        / source["dims"][0]
    )
    col = np.arange(west, east)
    row = np.arange(north, south)[:, None]
    x = xmin + (col + 0.5) * ((xmax - xmin) / cols)
    y = ymax - (row + 0.5) * ((ymax - ymin) / rows)
    in_range, sums = _sample_tile(
        source, planes, *convert_grid(to_source, x, y, tolerance), nearest_indices
    )
    block_width = min(TILE_SIZE, cols - west + west % TILE_SIZE)
    return (row % TILE_SIZE * block_width + col % TILE_SIZE)[in_range].astype(
        np.uint16
    ), sums


def _planes(is_data: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return values and weights shaped (2, layer, cell), with 0 for NoData and one-cell padding."""
    n_layers, rows, cols = is_data.shape
    planes = np.zeros((2, n_layers, rows + 2, cols + 2))
    planes[0, :, 1:-1, 1:-1][is_data] = data
    planes[1, :, 1:-1, 1:-1] = is_data
    return planes.reshape(2, n_layers, -1)


def _sample_tile(
    tile: dict,
    planes: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    nearest_indices: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the points in the scene and in the tile's sampling range, and their sums."""
    xmin, ymin, xmax, ymax = tile["extent"]
    cols, rows = tile["dims"]
    west, south, east, north = tile["bounds"]
    u = (x - xmin) / ((xmax - xmin) / cols) + 0.5
    v = (ymax - y) / ((ymax - ymin) / rows) + 0.5
    in_range = (u > 0) & (u < cols + 1) & (v > 0) & (v < rows + 1)
    in_range &= (x >= west) & (x <= east) & (y >= south) & (y <= north)
    u, v = u[in_range], v[in_range]
    col = u.astype(np.intp)
    row = v.astype(np.intp)
    stride = cols + 2
    u = u - col
    v = v - row
    offset = row * stride + col
    upper = (
        planes.take(offset, axis=-1) * (1 - u) + planes.take(offset + 1, axis=-1) * u
    )
    lower = (
        planes.take(offset + stride, axis=-1) * (1 - u)
        + planes.take(offset + stride + 1, axis=-1) * u
    )
    sums = upper * (1 - v) + lower * v
    for index in nearest_indices:
        sums[:, index] = planes[:, index, offset + (v >= 0.5) * stride + (u >= 0.5)]
    return in_range, sums


def _iter_partial_sums(
    contributions: Iterable[dict],
    layers: Sequence[str],
    nearest_layers: Collection[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and sums of each contribution, unpacking and sampling packed tiles."""
    nearest_indices = [
        index for index, name in enumerate(layers) if name in nearest_layers
    ]
    get_converter = cache(converter)
    for contribution in contributions:
        if contribution["source"] is None:
            positions = np.frombuffer(contribution["positions"], np.uint16)
            yield positions, np.frombuffer(contribution["sums"]).reshape(
                2, len(layers), -1
            )
            continue
        source = dict(zip(_SOURCE_FIELDS, contribution["source"]))
        cols, rows = source["dims"]
        bits = np.unpackbits(np.frombuffer(source["is_data"], np.uint8)).view(bool)
        is_data = bits[: len(layers) * rows * cols].reshape(-1, rows, cols)
        planes = _planes(is_data, np.frombuffer(source["data"], source["dtype"]))
        yield _block_sums(
            source,
            planes,
            get_converter(source["target"][0], source["crs"]),
            nearest_indices,
        )


def aggregate_contributions(
    contributions: Iterable[dict],
    layers: Sequence[str],
    nearest_layers: Collection[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and weighted means of the block's cells that one scene's tiles affect.

    At most four tiles contribute to a cell. A downsampled mosaic maps a large number of tiles to
    one block, so contributions are summed in batches.
    """
    partial_sums = _iter_partial_sums(contributions, layers, nearest_layers)
    positions, totals = next(
        partial_sums, (np.empty(0, np.uint16), np.empty((2, len(layers), 0)))
    )
    for batch in batched(partial_sums, _CONTRIBUTIONS_PER_BATCH):
        position_arrays, sum_arrays = zip((positions, totals), *batch)
        positions, inverse = np.unique(
            np.concatenate(position_arrays), return_inverse=True
        )
        combined = np.concatenate(sum_arrays, axis=-1)
        totals = np.array(
            [[np.bincount(inverse, layer) for layer in plane] for plane in combined]
        )
    sums, weights = totals
    return positions, sums / np.where(weights >= MIN_WEIGHT, weights, np.nan)
