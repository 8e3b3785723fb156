"""Reference implementations that compute expected rows, each named after the query it checks."""

from datetime import datetime
import json
from functools import cache
from math import floor

import numpy as np

from tests.brute_force import geometry
from tests.brute_force.geometry import (
    box,
    from_utm,
    project_to_zone,
    is_utm,
    transform_shape,
    find_intersecting_pairs,
)
from tests.brute_force.tables import (
    BAND_FILES,
    BANDS,
    LAYERS,
    RGB,
    centres,
    group_by,
    is_clear,
    listed,
    stack_layers,
)

SCORED_LAYERS = ["scl", "b04", "b08"]
SPECTRAL_SIGNATURES = [
    (400, 400, 300),
    (450, 3000, 1600),
    (750, 3200, 2200),
    (1400, 2400, 2600),
    (4500, 5000, 3800),
]


def _get_valid_shapes(rows):
    return [(row, row.shape) for row in rows if row.shape]


def _in_early_june(row):
    return bool(row.datetime) and datetime(2014, 6, 1) <= row.datetime < datetime(
        2014, 6, 16
    )


def _is_clear_landsat(scene):
    cloud_cover = scene.eo_cloud_cover
    return (
        scene.collection == "landsat8_l1tp"
        and cloud_cover is not None
        and cloud_cover <= 10
    )


def _matches_search(scene):
    return _is_clear_landsat(scene) and _in_early_june(scene)


@cache
def _scenes_by_site(tables):
    pairs = find_intersecting_pairs(
        _get_valid_shapes(tables.sites), _get_valid_shapes(tables.scenes)
    )
    by_site = group_by(pairs, lambda pair: pair[0].siteid)
    return [
        (site, [scene for _, scene in by_site[site.siteid]]) for site in tables.sites
    ]


def _get_least_cloudy_scene(scenes):
    return min(
        scenes,
        key=lambda scene: (
            scene.eo_cloud_cover is None,
            scene.eo_cloud_cover,
            scene.scene_id,
        ),
    )


def _get_candidate_scenes(tables, predicate):
    for site, scenes in _scenes_by_site(tables):
        if site.igbp in (12, 13) and (scenes := list(filter(predicate, scenes))):
            yield site, scenes


def site_scene_join(tables):
    for site, scenes in _scenes_by_site(tables):
        for scene in scenes:
            yield site.siteid, scene.scene_id, site.igbp, scene.collection, scene.datetime, scene.eo_cloud_cover


def best_scene_per_site(tables):
    for site, scenes in _scenes_by_site(tables):
        if scenes:
            best = _get_least_cloudy_scene(scenes)
            scene_fields = (
                best.scene_id,
                best.datetime,
                best.eo_cloud_cover,
                best.uri_template,
            )
            yield site.siteid, *scene_fields, len(scenes)


def stream_best_scene(tables):
    for site, scenes in _get_candidate_scenes(tables, _is_clear_landsat):
        best = _get_least_cloudy_scene(scenes)
        yield site.siteid, best.scene_id, best.datetime, best.eo_cloud_cover


def catalog_search(tables):
    return {
        (
            scene.scene_id,
            scene.datetime,
            scene.eo_cloud_cover,
            scene.footprint,
            scene.uri_template,
        )
        for _, scenes in _get_candidate_scenes(tables, _matches_search)
        for scene in scenes
    }


def site_coverage_gaps(tables):
    for site, scenes in _scenes_by_site(tables):
        scenes = [scene for scene in scenes if scene.collection == "landsat8_l1tp"]
        scenes_in_range = list(filter(_in_early_june, scenes))
        min_cloud_cover = min(
            {scene.eo_cloud_cover for scene in scenes_in_range} - {None}, default=None
        )
        if site.igbp in (12, 13) and (min_cloud_cover is None or min_cloud_cover > 10):
            reasons = {
                "invalid_geometry": site.shape,
                "no_scene": scenes,
                "out_of_dates": scenes_in_range,
            }
            reason = next(
                (name for name, found in reasons.items() if not found), "too_cloudy"
            )
            yield site.siteid, reason, len(scenes), len(
                scenes_in_range
            ), min_cloud_cover


def catalog_file_audit(tables):
    for scene in tables.scenes:
        if bands := BAND_FILES.get(scene.collection):
            images = tables.band_images(scene, bands)
            checks = {
                "absent": not images,
                "incomplete": len(images) < len(bands),
                "unreadable": not all(images),
                "misaligned": not tables.whole(scene, bands),
            }
            status = next((name for name, failed in checks.items() if failed), "whole")
            yield scene.scene_id, len(bands), len(images), sum(
                map(bool, images)
            ), status


def _extract_window(raster, col, row, cols, rows):
    """Return a raster window's extent and cells, padding out-of-bounds cells with NaN."""
    xmin, ymin, xmax, ymax = raster.extent
    dx = (xmax - xmin) / raster.width
    dy = (ymax - ymin) / raster.height
    row_idx = np.arange(row, row + rows)[:, None]
    col_idx = np.arange(col, col + cols)
    in_bounds = (
        (row_idx >= 0)
        & (row_idx < raster.height)
        & (col_idx >= 0)
        & (col_idx < raster.width)
    )
    cells = raster.cells[
        :, row_idx.clip(0, raster.height - 1), col_idx.clip(0, raster.width - 1)
    ]
    extent = (
        xmin + col * dx,
        ymax - (row + rows) * dy,
        xmin + (col + cols) * dx,
        ymax - row * dy,
    )
    return extent, np.where(in_bounds, cells, np.nan)


def split_into_tiles(image):
    for row in range(0, image.height, 256):
        for col in range(0, image.width, 256):
            size = min(256, image.width - col), min(256, image.height - row)
            extent, cells = _extract_window(image, col, row, *size)
            yield (col // 256, row // 256, image.crs, *extent, *size), cells


def raster_scan(tables):
    for path, image in tables.images.items():
        for tile_fields, cells in split_into_tiles(image) if image else ():
            for band, layer in enumerate(cells, 1):
                yield path, band, *tile_fields, image.cell_type, listed(layer)


def stream_raster_ingest(tables):
    for path, image in tables.images.items():
        if image:
            n_tiles = len(list(split_into_tiles(image))) * len(image.cells)
            yield path, "ingested", n_tiles, (~np.isnan(image.cells)).sum(), np.nansum(
                image.cells
            )
        else:
            yield path, "rejected", 0, 0, 0.0


def raster_catalog_scan(tables):
    return raster_catalog_ingest(tables, "landsat8_l1tp")


def raster_catalog_ingest(tables, collection="sentinel2_l2a"):
    for image in tables.whole_scenes(collection):
        for tile_fields, cells in split_into_tiles(image):
            yield image.scene_id, *tile_fields, *map(listed, cells)


def raster_metadata_scan(tables):
    for path, image in tables.images.items():
        if not image:
            yield path, 0, *[None] * 14
            continue
        color_interps = (
            ["red", "green", "blue"] if image.fields[262] == (2,) else ["gray"]
        )
        header = (
            image.width,
            image.height,
            image.crs,
            *image.extent,
            *image.cell,
            image.cell_type,
            image.no_data,
        )
        for band in range(1, len(image.cells) + 1):
            tags = [
                sorted(f"{k}={v}" for n, k, v in image.tags if n == scope)
                for scope in (0, band)
            ]
            yield path, band, *header, (color_interps + ["undefined"] * band)[
                band - 1
            ], *tags


def geojson_scan(tables):
    for feature in tables.file_features:
        geom_fields = [None] * 3
        if feature.shape:
            n_rings = (
                0 if feature.type == "Point" else len(geometry.get_rings(feature.shape))
            )
            geom_fields = [n_rings, *geometry.points(feature.shape).T.tolist()]
        yield feature.path, feature.index, feature.id, feature.note, feature.type, bool(
            feature.shape
        ), *geom_fields


def label_validation(tables):
    for feature in tables.features:
        yield feature.feature_id, feature.problem or (
            "no_class" if feature.id is None else "ok"
        )


def geometry_centroid(tables):
    for site in tables.sites:
        yield site.siteid, site.igbp, *(
            geometry.centroid(site.shape) if site.shape else (None, None)
        )


def geometry_reproject(tables):
    for feature, shape in _get_valid_shapes(tables.features):
        points = geometry.points(shape)
        zone = min(floor((points[0, 0] + 180) / 6) + 1, 60)
        crs = f"EPSG:{(32700 if points[0, 1] < 0 else 32600) + zone}"
        projected = project_to_zone(shape, crs)
        utm_points = (
            geometry.points(projected) if projected else [(None, None)] * len(points)
        )
        for index, ((lon, lat), utm) in enumerate(zip(points, utm_points)):
            web_mercator = (
                geometry.to_web(lon, lat) if abs(lat) <= 85.06 else (None, None)
            )
            yield feature.feature_id, index, crs, *utm, *web_mercator


def label_conflicts(tables):
    labelled_shapes = _get_valid_shapes(
        feature for feature in tables.features if feature.id is not None
    )
    for a, b in find_intersecting_pairs(labelled_shapes, labelled_shapes):
        if a.feature_id < b.feature_id and a.id != b.id:
            yield a.feature_id, b.feature_id, a.id, b.id


def _footprint(raster):
    return transform_shape(box(*raster.extent), lambda x, y: from_utm(x, y, raster.crs))


def _web_mercator_bounds(tiles):
    return geometry.bounds(
        [transform_shape(_footprint(tile), geometry.to_web)[0] for tile in tiles]
    )


def tile_describe(tables):
    for tile in tables.tiles:
        bounds = geometry.bounds(_footprint(tile)) if is_utm(tile.crs) else [None] * 4
        cell_width = (tile.extent[2] - tile.extent[0]) / tile.width
        yield *tile.key, tile.crs, *tile.extent, tile.width, tile.height, cell_width, list(
            tile.layers
        ), *bounds


def extent_reprojected(tables):
    for raster in tables.rasters(["b04"]):
        yield raster.scene_id, len(raster.tiles), *(
            _web_mercator_bounds(raster.tiles) if is_utm(raster.crs) else [None] * 4
        )


def tile_space_time_filter(tables):
    aoi = box(-100, -30, 11.25, 60)
    for tile in tables.tiles:
        if (
            is_utm(tile.crs)
            and _in_early_june(tile)
            and geometry.intersects(_footprint(tile), aoi)
        ):
            yield *tile.key, tile.datetime, tile.crs, *tile.extent


def compute_coverage(rasters, features):
    """Yield each raster with a (feature, cell mask) pair per intersecting feature, in input order."""
    for crs, group in group_by(rasters, lambda raster: raster.crs).items():
        projected = [
            (feature, project_to_zone(shape, crs))
            for feature, shape in _get_valid_shapes(features)
        ]
        projected = [(pair, pair[1]) for pair in projected if pair[1]]
        pairs = find_intersecting_pairs(
            [(i, box(*r.extent)) for i, r in enumerate(group)], projected
        )
        matches = group_by(pairs, lambda pair: pair[0])
        for i, raster in enumerate(group):
            x, y = centres(raster.extent, raster.width, raster.height)
            yield raster, [
                (feature, geometry.contains_points(shape, x, y))
                for _, (feature, shape) in matches[i]
            ]


def first_feature_by_cell(coverage):
    """Map each covered (row, column) to the first labelled feature that covers it."""
    labelled = [(feature, mask) for feature, mask in coverage if feature.id is not None]
    return {
        (r, c): feature
        for feature, mask in reversed(labelled)
        for r, c in np.argwhere(mask).tolist()
    }


@cache
def _tile_coverage(tables):
    return list(compute_coverage(tables.tiles, tables.features))


def tile_label_join(tables):
    for tile, coverage in _tile_coverage(tables):
        for feature, _ in coverage:
            yield *tile.key, feature.feature_id, feature.id


def label_rasterize(tables):
    for tile, coverage in _tile_coverage(tables):
        if label_by_cell := {
            cell: feature.id
            for cell, feature in first_feature_by_cell(coverage).items()
        }:
            labels = [
                label_by_cell.get(cell) for cell in np.ndindex(tile.height, tile.width)
            ]
            yield *tile.key, tile.width, tile.height, labels, len(label_by_cell)


def projected_label_recovery(tables):
    tiles_by_crs = group_by(
        [tile for tile in tables.tiles if is_utm(tile.crs)], lambda tile: tile.crs
    )
    for feature in (f for f in tables.features if f.problem == "out_of_range"):
        _, shape = geometry.validate_geometry(
            json.loads(feature.geometry), limits=np.inf
        )
        counts_by_crs = {}
        for crs, tiles in tiles_by_crs.items():
            grids = [centres(tile.extent, tile.width, tile.height) for tile in tiles]
            masks = [geometry.contains_points(shape, *grid) for grid in grids]
            if scene_ids := {
                tile.scene_id for tile, mask in zip(tiles, masks) if mask.any()
            }:
                counts_by_crs[crs] = len(scene_ids), sum(mask.sum() for mask in masks)
        for crs, counts in counts_by_crs.items():
            lons, lats = geometry.from_utm(*geometry.points(shape).T, crs)
            yield feature.feature_id, crs, feature.id, len(counts_by_crs), *counts, [
                *lons
            ], [*lats]


def training_pixels(tables):
    for tile, coverage in _tile_coverage(tables):
        cells = stack_layers(tile, LAYERS)
        for (row, col), feature in first_feature_by_cell(coverage).items():
            quality, *bands = cells[:, row, col]
            if is_clear(quality) and not np.isnan(bands).any():
                yield *tile.key, col, row, feature.feature_id, feature.id, bands


def training_funnel(tables):
    for scene_id, tiles in group_by(
        _tile_coverage(tables), lambda pair: pair[0].scene_id
    ).items():
        counts = np.zeros(5, int)
        for tile, coverage in tiles:
            label_masks = [mask for feature, mask in coverage if feature.id is not None]
            cells = stack_layers(tile, LAYERS)
            labelled = np.any(label_masks, axis=0)
            clear = labelled & is_clear(cells[0])
            complete = clear & ~np.isnan(cells).any(axis=0)
            counts += 1, bool(label_masks), labelled.sum(), clear.sum(), complete.sum()
        steps = zip(["join", "burn", "mask", "nodata"], counts[1:])
        yield scene_id, *counts, next(
            (step for step, remaining in steps if not remaining), None
        )


def label_band_signatures(tables):
    samples = []
    for tile, coverage in _tile_coverage(tables):
        cells = stack_layers(tile, LAYERS)
        for label in {feature.id for feature, _ in coverage} - {None}:
            label_mask = np.any(
                [mask for feature, mask in coverage if feature.id == label], axis=0
            )
            samples.append((label, cells[1:, label_mask & is_clear(cells[0])]))
    for label, group in group_by(samples, lambda pair: pair[0]).items():
        for band, values in zip(BANDS, np.hstack([cells for _, cells in group])):
            if len(valid := values[~np.isnan(values)]):
                yield label, band, len(
                    valid
                ), valid.mean(), valid.std(), valid.min(), valid.max()


def polygon_band_statistics(tables):
    samples = [
        (
            (feature.feature_id, tile.scene_id, feature.id),
            stack_layers(tile, SCORED_LAYERS)[:, mask],
        )
        for tile, coverage in _tile_coverage(tables)
        for feature, mask in coverage
        if mask.any()
    ]
    for key, group in group_by(samples, lambda pair: pair[0]).items():
        cells = np.hstack([cells for _, cells in group])
        valid = cells[1:, is_clear(cells[0]) & ~np.isnan(cells).any(axis=0)]
        means = valid.mean(axis=1) if valid.size else (None, None)
        yield *key, cells.shape[1], valid.shape[1], *means


def point_to_cell(raster, point):
    xmin, ymin, xmax, ymax = raster.extent
    dx = (xmax - xmin) / raster.width
    dy = (ymax - ymin) / raster.height
    return floor((point[0] - xmin) / dx), floor((ymax - point[1]) / dy)


def projected_centroid(site, code):
    if not hasattr(site, "centre"):
        site.centre = [[np.array([geometry.centroid(site.shape)])]]
    projected = project_to_zone(site.centre, code)
    return projected and tuple(projected[0][0][0])


def extract_chip(raster, point):
    col, row = point_to_cell(raster, point)
    return _extract_window(raster, col - 25, row - 25, 50, 50)


@cache
def _join_sites_to_tiles(tables):
    matches = []
    for crs, tiles in group_by(tables.tiles, lambda tile: tile.crs).items():
        xmin, ymin, xmax, ymax = np.array([tile.extent for tile in tiles]).T
        for site, _ in _get_valid_shapes(tables.sites):
            if point := projected_centroid(site, crs):
                x, y = point
                tile_indices = np.flatnonzero(
                    (xmin <= x) & (x < xmax) & (ymin < y) & (y <= ymax)
                )
                matches += [(site, tiles[index], point) for index in tile_indices]
    return matches


def site_time_series(tables):
    for site, tile, point in _join_sites_to_tiles(tables):
        col, row = point_to_cell(tile, point)
        quality, *bands = stack_layers(tile, ["scl", "b02", "b03", "b04", "b08"])[
            :, row, col
        ]
        scene_cell = tile.col + col, tile.row + row
        yield site.siteid, tile.scene_id, tile.datetime, *scene_cell, is_clear(
            quality
        ), *listed(bands)


def chip_scan(tables):
    rasters = {raster.scene_id: raster for raster in tables.rasters(RGB)}
    for site, tile, point in _join_sites_to_tiles(tables):
        extent, cells = extract_chip(rasters[tile.scene_id], point)
        yield site.siteid, tile.scene_id, tile.crs, *extent, *map(listed, cells)


def chip_dataset(tables):
    for site, scenes in _get_candidate_scenes(tables, _matches_search):
        scene = _get_least_cloudy_scene(scenes)
        image = tables.whole(scene, ["B4", "B3", "B2"])
        if image and (point := projected_centroid(site, image.crs)):
            extent, cells = extract_chip(image, point)
            if (cells[0] > 0).any():
                chip_fields = (
                    scene.scene_id,
                    scene.datetime,
                    f"{site.igbp}/{site.siteid}.tif",
                )
                yield site.siteid, site.igbp, *chip_fields, image.crs, *extent, *map(
                    listed, cells
                )


def overview_pyramid(tables):
    for raster in tables.rasters(["b08"]):
        cells, level = raster.cells[0], 0
        valid_indices = np.argwhere(~np.isnan(cells)).tolist()
        values = {
            (c + raster.col, r + raster.row): cells[r, c] for r, c in valid_indices
        }
        while len(values) > 1 or (values and not level):
            parents = group_by(
                values.items(), lambda item: (item[0][0] // 2, item[0][1] // 2)
            )
            values = {
                cell: sum(v for _, v in children) / len(children)
                for cell, children in parents.items()
            }
            level += 1
            yield from (
                (raster.scene_id, level, *cell, value) for cell, value in values.items()
            )


def flood_fill_patches(classes):
    """Yield (first row, first column, class, size) for each 4-connected patch, using flood fill."""
    unvisited = {
        (r, c): classes[r, c] for r, c in np.argwhere(~np.isnan(classes)).tolist()
    }
    for start in list(unvisited):
        if start in unvisited:
            value, patch = unvisited.pop(start), [start]
            for row, col in patch:
                for neighbor in (
                    (row + 1, col),
                    (row - 1, col),
                    (row, col + 1),
                    (row, col - 1),
                ):
                    if unvisited.get(neighbor) == value:
                        del unvisited[neighbor]
                        patch.append(neighbor)
            yield *start, int(value), len(patch)


def classify_by_threshold(quality, red, nir):
    classes = np.select([nir < 1200, red < 550, red < 1000], [0.0, 1.0, 2.0], 3.0)
    return np.where(is_clear(quality) & ~np.isnan(red + nir), classes, np.nan)


def landcover_patches(tables):
    for raster in tables.rasters(SCORED_LAYERS):
        for row, col, value, size in flood_fill_patches(
            classify_by_threshold(*raster.cells)
        ):
            yield raster.scene_id, row + raster.row, col + raster.col, value, size


def bilinear(raster, x, y):
    """Sample the first band by bilinear interpolation at points given in the raster's CRS."""
    xmin, ymin, xmax, ymax = raster.extent
    in_bounds = (x >= xmin) & (x <= xmax) & (y >= ymin) & (y <= ymax)
    u = (x[in_bounds] - xmin) / (xmax - xmin) * raster.width + 0.5
    v = (ymax - y[in_bounds]) / (ymax - ymin) * raster.height + 0.5
    padded = np.pad(raster.cells[0], 1, constant_values=np.nan)
    weighted_sum = 0
    total_weight = 0
    for col, row in (
        (u.astype(int) + i, v.astype(int) + j) for i in (0, 1) for j in (0, 1)
    ):
        weight = (1 - abs(u - col)) * (1 - abs(v - row)) * ~np.isnan(padded[row, col])
        weighted_sum = weighted_sum + weight * np.nan_to_num(padded[row, col])
        total_weight = total_weight + weight
    values = np.full(x.shape, np.nan)
    values[in_bounds] = weighted_sum / np.where(
        total_weight >= 1e-6, total_weight, np.nan
    )
    return values


def _zone_overviews(tables, layers, resample):
    rasters = [raster for raster in tables.rasters(layers) if is_utm(raster.crs)]
    for crs, scenes in group_by(rasters, lambda raster: raster.crs).items():
        extent = _web_mercator_bounds(
            [tile for scene in scenes for tile in scene.tiles]
        )
        x, y = geometry.to_utm(
            *geometry.from_web_mercator(*centres(extent, 558, 507)), crs
        )
        overview = np.full(x.shape, np.nan)
        for scene in scenes:
            overview = np.where(np.isnan(overview), resample(scene, x, y), overview)
        yield crs, overview


def landcover_overview(tables):
    def sample_nearest_class(raster, x, y):
        xmin, ymin, xmax, ymax = raster.extent
        col = np.floor((x - xmin) / (xmax - xmin) * raster.width).clip(-1, raster.width)
        row = np.floor((ymax - y) / (ymax - ymin) * raster.height).clip(
            -1, raster.height
        )
        padded = np.pad(classify_by_threshold(*raster.cells), 1, constant_values=np.nan)
        return padded[row.astype(int) + 1, col.astype(int) + 1]

    for crs, overview in _zone_overviews(tables, SCORED_LAYERS, sample_nearest_class):
        for value, count in zip(
            *np.unique(overview[~np.isnan(overview)], return_counts=True)
        ):
            yield crs, value, count


def overview_raster(tables):
    for crs, overview in _zone_overviews(tables, ["b04"], bilinear):
        for row, col in np.ndindex(16, 18):
            block = overview[32 * row : 32 * row + 32, 32 * col : 32 * col + 32]
            if len(valid := block[~np.isnan(block)]):
                yield crs, col, row, len(valid), valid.mean()


def lonlat_overviews(tables):
    """Yield (scene_id, extent, cells) for each Landsat scene's lon/lat overview."""
    for image in tables.whole_scenes("landsat8_l1tp", ["B2"]):
        if is_utm(image.crs):
            extent = geometry.bounds(_footprint(image))
            x, y = geometry.to_utm(*centres(extent, 256, 256), image.crs)
            yield image.scene_id, extent, bilinear(image, x, y)


def render_true_color(cells, valid_mask, low, high):
    """Render (3, row, column) cells as RGBA pixels, using a linear stretch in integer arithmetic."""
    pixels = np.zeros((*valid_mask.shape, 4), int)
    for channel, (band, lo, hi) in enumerate(zip(cells, low, high)):
        if valid_mask.any() and hi > lo:
            clipped = band[valid_mask].clip(lo, hi).astype(int)
            pixels[valid_mask, channel] = 255 * (clipped - int(lo)) // int(hi - lo)
    pixels[valid_mask, 3] = 255
    return pixels


def class_colors(classes, palette):
    pixels = np.zeros((*classes.shape, 4), int)
    for code, color in palette.items():
        pixels[classes == code] = (*color, 255)
    return pixels


def _image_row(tile, pixels):
    *rgb_sums, alpha_sum = pixels.sum(axis=(0, 1))
    return (
        *tile.key,
        tile.width,
        tile.height,
        alpha_sum // 255,
        *rgb_sums,
        pixels.tolist(),
    )


def render_rgb(tables):
    for raster in tables.rasters(RGB):
        low, high = (
            ufunc.reduce(raster.cells, axis=(1, 2)) for ufunc in (np.fmin, np.fmax)
        )
        for tile in raster.tiles:
            cells = stack_layers(tile, RGB)
            yield _image_row(
                tile, render_true_color(cells, ~np.isnan(cells).any(axis=0), low, high)
            )


def render_color_ramp(tables):
    for tile in tables.tiles:
        if "scl" in tile.layers:
            yield _image_row(tile, class_colors(tile.layers["scl"], tables.palette))


def tile_points(tiles, bands):
    points = np.hstack(
        [stack_layers(tile, bands).reshape(len(bands), -1) for tile in tiles]
    ).T
    return points[~np.isnan(points).any(axis=1)]


def assign(points, centroids):
    sq_distances = np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def run_lloyd_iterations(points, centroids, steps):
    for _ in range(steps):
        assignments, _ = assign(points, centroids)
        clusters = [points[assignments == i] for i in range(len(centroids))]
        centroids = [
            cluster.mean(axis=0) if len(cluster) else centroid
            for cluster, centroid in zip(clusters, centroids)
        ]
    return centroids


def kmeans_refine(tables):
    points = tile_points(tables.tiles, ["b04", "b08", "b11"])
    centroids = run_lloyd_iterations(points, np.array(SPECTRAL_SIGNATURES, float), 20)
    assignments, sq_distances = assign(points, centroids)
    for cluster_id, centroid in enumerate(centroids):
        yield cluster_id, *centroid, (assignments == cluster_id).sum(), sq_distances[
            assignments == cluster_id
        ].sum()
