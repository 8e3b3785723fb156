"""Encode cells as a band-interleaved, Deflate-compressed GeoTIFF."""

import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

import numpy as np

from tilewright.formats import tiff_tags as tag
from tilewright.functions.projections import parse_crs

BAND_NAME_TAG = "BAND_NAME"
_RAW_DEFLATE = -15

# A cell type and its NoData value.
StorageSpec = tuple[np.dtype, float]

_deflated_padding_cache: dict[tuple, bytes] = {}


def choose_storage(
    cells: np.ndarray, cell_types: Iterable[str], no_data_values: Iterable[float | None]
) -> StorageSpec:
    """Choose a cell type that fits every value and a NoData value that no data cell uses.

    The layers' type and NoData value are preserved where possible; otherwise the type is widened.
    ``cells`` only needs to contain the minimum and maximum data values.
    """
    declared = np.result_type(*(set(cell_types) or {"uint8"}))
    if declared.kind == "f":
        return declared, np.nan
    data_min = np.fmin.reduce(cells, axis=None, initial=np.inf)
    data_max = np.fmax.reduce(cells, axis=None, initial=-np.inf)
    no_data_values = set(no_data_values)
    preferred = sorted(no_data_values - {None})
    for dtype in (
        declared,
        *(np.promote_types(declared, wider) for wider in ("int16", "int32")),
    ):
        limits = np.iinfo(dtype)
        if limits.bits <= 32 and limits.min <= data_min and data_max <= limits.max:
            for value in (*preferred, limits.min or limits.max):
                is_unused = (
                    no_data_values == {value} or not data_min <= value <= data_max
                )
                if (
                    limits.min <= value <= limits.max
                    and is_unused
                    and not (cells == value).any()
                ):
                    return dtype, int(value)
    return np.dtype("float64"), np.nan


def encode_geotiff(
    cells: np.ndarray,
    storage: StorageSpec,
    crs: str,
    extent: tuple,
    band_names: Sequence[str],
    tags: Mapping[str, str] | None = None,
    block_size: int | None = None,
    rgb: bool = False,
) -> bytes:
    """Encode ``cells`` (band, row, column; NaN for NoData) as a tiled or single-strip GeoTIFF."""
    blocks = encode_blocks(cells, storage, block_size)
    lengths = np.array([len(block) for block in blocks])
    dims = cells.shape[:0:-1]
    fields = build_ifd_fields(
        dims, storage, crs, extent, band_names, tags, block_size, rgb
    )
    return encode_header(fields, lengths.cumsum() - lengths, lengths) + b"".join(blocks)


def build_ifd_fields(
    dims: tuple[int, int],
    storage: StorageSpec,
    crs: str,
    extent: tuple,
    band_names: Sequence[str],
    tags: Mapping[str, str] | None = None,
    block_size: int | None = None,
    rgb: bool = False,
) -> dict:
    """Build the image file directory (IFD) fields, excluding block offsets and byte counts."""
    dtype, no_data = storage
    (cols, rows), n_bands = dims, len(band_names)
    xmin, ymin, xmax, ymax = extent
    sample_format = next(
        code for code, kind in tag.SAMPLE_KINDS.items() if kind == dtype.kind
    )
    fields = {
        tag.WIDTH: (tag.LONG, [cols]),
        tag.HEIGHT: (tag.LONG, [rows]),
        tag.BITS_PER_SAMPLE: (tag.SHORT, [8 * dtype.itemsize] * n_bands),
        tag.COMPRESSION: (tag.SHORT, [tag.DEFLATE]),
        tag.PHOTOMETRIC: (tag.SHORT, [tag.RGB if rgb else tag.GRAY]),
        tag.SAMPLES_PER_PIXEL: (tag.SHORT, [n_bands]),
        tag.PLANAR_CONFIGURATION: (tag.SHORT, [2]),
        tag.EXTRA_SAMPLES: (tag.SHORT, [0] * (n_bands - (3 if rgb else 1))),
        tag.SAMPLE_FORMAT: (tag.SHORT, [sample_format] * n_bands),
        tag.PIXEL_SCALE: (tag.DOUBLE, [(xmax - xmin) / cols, (ymax - ymin) / rows, 0]),
        tag.TIE_POINT: (tag.DOUBLE, [0, 0, 0, xmin, ymax, 0]),
        tag.METADATA: (tag.ASCII, _metadata(tags or {}, band_names)),
        tag.NO_DATA: (tag.ASCII, str(no_data)),
        **_build_crs_fields(crs),
    }
    if block_size:
        fields[tag.TILE_WIDTH] = fields[tag.TILE_HEIGHT] = (tag.SHORT, [block_size])
    else:
        fields[tag.ROWS_PER_STRIP] = (tag.LONG, [rows])
    return fields


def encode_header(fields: dict, offsets: np.ndarray, lengths: np.ndarray) -> bytes:
    """Encode the header that precedes the blocks; ``offsets`` are relative to its end."""
    tiled = tag.TILE_WIDTH in fields
    offsets_tag = tag.TILE_OFFSETS if tiled else tag.STRIP_OFFSETS
    byte_counts_tag = tag.TILE_BYTE_COUNTS if tiled else tag.STRIP_BYTE_COUNTS
    fields = fields | {byte_counts_tag: (tag.LONG, lengths)}
    offsets = offsets + len(
        _serialize_header(fields | {offsets_tag: (tag.LONG, offsets)})
    )
    if (offsets + lengths).max() >= 1 << 32:
        raise ValueError("a GeoTIFF holds at most 4 GiB; write this raster in parts")
    return _serialize_header(fields | {offsets_tag: (tag.LONG, offsets)})


def encode_blocks(
    cells: np.ndarray, storage: StorageSpec, block_size: int | None
) -> list[bytes]:
    """Encode ``cells`` as compressed blocks, band by band in row-major order."""
    dtype, no_data = storage
    missing = np.isnan(cells)
    encoded = np.where(missing, no_data, cells).astype(dtype.newbyteorder("<"))
    if (
        dtype.kind != "f"
        and not (missing | ((encoded == cells) & (encoded != no_data))).all()
    ):
        raise ValueError(f"a value does not fit {dtype.name} with {no_data} as NoData")
    return list(_compress_blocks(encoded, block_size, no_data))


def _compress_blocks(
    cells: np.ndarray, size: int | None, no_data: float
) -> Iterator[bytes]:
    for band in cells:
        if not size:
            yield zlib.compress(band.tobytes(), 1)
            continue
        for top in range(0, band.shape[0], size):
            for left in range(0, band.shape[1], size):
                window = band[top : top + size, left : left + size]
                block = np.full((size, size), no_data, cells.dtype)
                block[: len(window), : window.shape[1]] = window
                yield _compress_block(block, n_used=len(window))


def _compress_block(block: np.ndarray, n_used: int) -> bytes:
    """Compress a block to a zlib stream, caching the deflated padding after ``n_used`` rows."""
    padding = block[n_used:]
    key = padding.shape, padding[:1, :1].tobytes()
    if key not in _deflated_padding_cache:
        _deflated_padding_cache[key] = zlib.compress(padding.tobytes(), 1, _RAW_DEFLATE)
    compressor = zlib.compressobj(1)
    compressed_rows = compressor.compress(block[:n_used]) + compressor.flush(
        zlib.Z_FULL_FLUSH
    )
    return (
        compressed_rows
        + _deflated_padding_cache[key]
        + struct.pack(">I", zlib.adler32(block))
    )


def _metadata(tags: Mapping[str, str], band_names: Sequence[str]) -> str:
    items = [
        f"<Item name={quoteattr(name)}>{escape(text)}</Item>"
        for name, text in tags.items()
    ]
    for sample, name in enumerate(band_names):
        items.append(
            f'<Item name="{BAND_NAME_TAG}" sample="{sample}">{escape(name)}</Item>'
        )
    return f"<GDALMetadata>{''.join(items)}</GDALMetadata>"


def _build_geo_keys(crs: str) -> dict[int, int | float | str]:
    if crs.startswith("EPSG:"):
        code = int(crs.removeprefix("EPSG:"))
        if 4000 <= code < 5000:
            return {tag.MODEL_TYPE_KEY: tag.GEOGRAPHIC, tag.GEOGRAPHIC_CRS_KEY: code}
        return {tag.MODEL_TYPE_KEY: tag.PROJECTED, tag.PROJECTED_CRS_KEY: code}
    projection = parse_crs(crs)
    keys = {
        tag.MODEL_TYPE_KEY: tag.GEOGRAPHIC,
        tag.CITATION_KEY: crs,
        tag.GEOGRAPHIC_CRS_KEY: tag.USER_DEFINED,
        tag.DATUM_KEY: tag.USER_DEFINED,
        tag.ANGULAR_UNITS_KEY: tag.DEGREE,
        tag.ELLIPSOID_KEY: tag.USER_DEFINED,
        tag.SEMI_MAJOR_AXIS_KEY: float(projection.radius),
        tag.SEMI_MINOR_AXIS_KEY: float(projection.radius * (1 - projection.flattening)),
    }
    if projection.method in tag.METHODS:
        method, parameters = tag.METHODS[projection.method]
        keys |= {
            key: float(getattr(projection, name)) for name, key in parameters.items()
        }
        keys |= {
            tag.MODEL_TYPE_KEY: tag.PROJECTED,
            tag.PROJECTED_CRS_KEY: tag.USER_DEFINED,
            tag.PROJECTION_KEY: tag.USER_DEFINED,
            tag.METHOD_KEY: method,
            tag.LINEAR_UNITS_KEY: tag.METRE,
        }
    return keys


def _build_crs_fields(crs: str) -> dict:
    keys = _build_geo_keys(crs) | {tag.RASTER_TYPE_KEY: tag.PIXEL_IS_AREA}
    directory = [1, 1, 0, len(keys)]
    doubles = []
    text = ""
    for key, value in sorted(keys.items()):
        if isinstance(value, str):
            directory += [key, tag.GEO_TEXT, len(value) + 1, len(text)]
            text += value + "|"
        elif isinstance(value, float):
            directory += [key, tag.GEO_DOUBLES, 1, len(doubles)]
            doubles.append(value)
        else:
            directory += [key, 0, 1, value]
    return {
        tag.GEO_KEYS: (tag.SHORT, directory),
        tag.GEO_DOUBLES: (tag.DOUBLE, doubles),
        tag.GEO_TEXT: (tag.ASCII, text),
    }


def _serialize_header(fields: dict) -> bytes:
    """Serialize the TIFF header, out-of-line values and IFD, skipping empty fields."""
    body, entries = bytearray(), []
    for tag_id, (field_type, values) in sorted(fields.items()):
        if not len(values):
            continue
        if field_type == tag.ASCII:
            packed = values.encode() + b"\0"
            count = len(packed)
        else:
            packed = np.array(values, "<" + tag.FIELD_TYPES[field_type]).tobytes()
            count = len(values)
        if len(packed) > 4:
            body += bytes(len(body) % 2) + packed
            packed = struct.pack("<I", 8 + len(body) - len(packed))
        entries.append(struct.pack("<HHI4s", tag_id, field_type, count, packed))
    body += bytes(len(body) % 2)
    directory = struct.pack("<H", len(entries)) + b"".join(entries) + bytes(4)
    return b"II*\0" + struct.pack("<I", 8 + len(body)) + body + directory
