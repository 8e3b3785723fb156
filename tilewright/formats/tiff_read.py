"""Read the header and windows of a classic, north-up GeoTIFF, fetching only the blocks needed."""

import struct
import sys
import zlib
from xml.etree import ElementTree

import numpy as np

from tilewright.formats import tiff_tags as tag

_CELL_TYPES = ("u1", "i1", "u2", "i2", "u4", "i4", "f4", "f8")


class UnreadableFileError(ValueError):
    """Raised when a file is not a valid or supported GeoTIFF."""


class GeoTiff:
    """Reader for the first image in ``file``, via ``size()`` and ``read_at(length, offset)``."""

    def __init__(self, file):
        self._file, self._size = file, file.size()
        self._decoded: dict[int, np.ndarray] = {}
        self._read_directory()
        self._read_layout()
        self._read_grid()
        self.is_rgb = self._number(tag.PHOTOMETRIC, tag.GRAY) == tag.RGB
        self.no_data_text = self._text(tag.NO_DATA)
        self.no_data = _parse_no_data(self.no_data_text, self._dtype)

    def window(self, col: int, row: int, cols: int, rows: int) -> np.ndarray:
        """Read a window as (band, row, column) floats; NoData and out-of-bounds cells are NaN."""
        cells = np.full((self.bands, rows, cols), np.nan)
        col_start = max(col, 0)
        col_end = min(col + cols, self.width)
        row_start = max(row, 0)
        row_end = min(row + rows, self.height)
        if col_start >= col_end or row_start >= row_end:
            return cells
        # Adjacent windows share strips, so cache the decoded blocks of the previous window.
        cache, self._decoded = self._decoded, {}
        for top in range(
            row_start - row_start % self._block_rows, row_end, self._block_rows
        ):
            r0 = max(row_start, top)
            r1 = min(row_end, top + self._block_rows)
            for left in range(
                col_start - col_start % self._block_cols, col_end, self._block_cols
            ):
                c0 = max(col_start, left)
                c1 = min(col_end, left + self._block_cols)
                index_in_plane = (
                    top // self._block_rows * self._across + left // self._block_cols
                )
                for plane in range(self._planes):
                    index = plane * self._across * self._down + index_in_plane
                    block = cache[index] if index in cache else self._decode(index)
                    self._decoded[index] = block
                    bands = slice(plane, plane + len(block))
                    overlap = block[:, r0 - top : r1 - top, c0 - left : c1 - left]
                    cells[bands, r0 - row : r1 - row, c0 - col : c1 - col] = overlap
        if self.no_data is not None:
            cells[cells == self.no_data] = np.nan
        return cells

    def window_extent(self, col: int, row: int, cols: int, rows: int) -> tuple:
        """Return the (xmin, ymin, xmax, ymax) extent of a window."""
        return (
            self._west + col * self.cell_width,
            self._north - (row + rows) * self.cell_height,
            self._west + (col + cols) * self.cell_width,
            self._north - row * self.cell_height,
        )

    def verify(self) -> None:
        """Raise ``UnreadableFileError`` if any block cannot be decoded."""
        for index in range(len(self._offsets)):
            self._inflate(index)

    def tags(self) -> list[tuple[int, str, str]]:
        """Return (band, name, value) for each metadata tag; band 0 marks file-level tags."""
        try:
            items = ElementTree.fromstring(self._text(tag.METADATA) or "<none/>").iter(
                "Item"
            )
            return [
                (int(i.get("sample", -1)) + 1, i.get("name", ""), i.text or "")
                for i in items
            ]
        except (ElementTree.ParseError, ValueError):
            return []

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length > self._size:
            raise UnreadableFileError("cut off: the tags lie past the end of the file")
        return self._file.read_at(length, offset)

    def _read_directory(self) -> None:
        header = self._file.read_at(8, 0) if self._size >= 8 else b""
        if header[:4] not in (b"II*\0", b"MM\0*"):
            raise UnreadableFileError(
                "not a classic TIFF" if self._size else "empty file"
            )
        self._order = "<" if header[:2] == b"II" else ">"
        (ifd_offset,) = struct.unpack(self._order + "I", header[4:])
        (count,) = struct.unpack(self._order + "H", self._read(ifd_offset, 2))
        self._fields = {}
        entries = struct.iter_unpack(
            self._order + "HHI4s", self._read(ifd_offset + 2, 12 * count)
        )
        for tag_id, field_type, n_values, value in entries:
            if field_type in tag.FIELD_TYPES and n_values:
                dtype = np.dtype(self._order + tag.FIELD_TYPES[field_type])
                length = n_values * dtype.itemsize
                if length > 4:
                    value = self._read(*struct.unpack(self._order + "I", value), length)
                self._fields[tag_id] = np.frombuffer(value, dtype, n_values)

    def _numbers(self, tag_id: int) -> list:
        return self._fields[tag_id].tolist() if tag_id in self._fields else []

    def _number(self, tag_id: int, default: int = 0) -> int:
        values = self._fields.get(tag_id)
        return default if values is None or values.dtype.kind == "f" else int(values[0])

    def _text(self, tag_id: int) -> str | None:
        if tag_id not in self._fields:
            return None
        return self._fields[tag_id].tobytes().rstrip(b"\0").decode(errors="replace")

    def _read_layout(self) -> None:
        self.width = self._number(tag.WIDTH)
        self.height = self._number(tag.HEIGHT)
        self.bands = self._number(tag.SAMPLES_PER_PIXEL, 1)
        self._compression = self._number(tag.COMPRESSION, tag.UNCOMPRESSED)
        if self._compression not in (tag.UNCOMPRESSED, tag.DEFLATE):
            raise UnreadableFileError(f"unsupported compression {self._compression}")
        self._predictor = self._number(tag.PREDICTOR, 1)
        if self._predictor not in (1, 2):
            raise UnreadableFileError(f"unsupported predictor {self._predictor}")
        kind = tag.SAMPLE_KINDS.get(self._number(tag.SAMPLE_FORMAT, 1))
        dtype_code = f"{kind}{self._number(tag.BITS_PER_SAMPLE, 1) / 8:g}"
        if (
            dtype_code not in _CELL_TYPES
            or len(set(self._numbers(tag.BITS_PER_SAMPLE))) != 1
        ):
            raise UnreadableFileError("unsupported cell type")
        self._dtype = np.dtype(self._order + dtype_code)
        self.cell_type = self._dtype.name

        tiled = tag.TILE_OFFSETS in self._fields
        self._block_cols = self._number(tag.TILE_WIDTH) if tiled else self.width
        strip_rows = self._number(tag.ROWS_PER_STRIP, self.height)
        self._block_rows = self._number(tag.TILE_HEIGHT) if tiled else strip_rows
        if (
            min(self.width, self.height, self.bands, self._block_cols, self._block_rows)
            < 1
        ):
            raise UnreadableFileError("no image size")
        self._planes = (
            self.bands if self._number(tag.PLANAR_CONFIGURATION, 1) == 2 else 1
        )
        self._across = -(-self.width // self._block_cols)
        self._down = -(-self.height // self._block_rows)
        self._offsets = self._numbers(tag.TILE_OFFSETS if tiled else tag.STRIP_OFFSETS)
        self._lengths = self._numbers(
            tag.TILE_BYTE_COUNTS if tiled else tag.STRIP_BYTE_COUNTS
        )
        n_blocks = self._planes * self._across * self._down
        ranges_valid = all(
            isinstance(n, int) and n >= 0 for n in self._offsets + self._lengths
        )
        if not (ranges_valid and len(self._offsets) == len(self._lengths) == n_blocks):
            raise UnreadableFileError("the list of blocks does not match the image")
        if any(
            start + length > self._size
            for start, length in zip(self._offsets, self._lengths)
        ):
            raise UnreadableFileError("cut off: a block lies past the end of the file")

    def _read_grid(self) -> None:
        scale = self._numbers(tag.PIXEL_SCALE)
        tie_point = self._numbers(tag.TIE_POINT)
        if len(scale) < 2 or len(tie_point) < 6 or not (scale[0] > 0 and scale[1] > 0):
            raise UnreadableFileError("no pixel scale and tie point")
        self.cell_width = float(scale[0])
        self.cell_height = float(scale[1])
        self._west = tie_point[3] - tie_point[0] * self.cell_width
        self._north = tie_point[4] + tie_point[1] * self.cell_height
        self.extent = self.window_extent(0, 0, self.width, self.height)

        key_directory = self._numbers(tag.GEO_KEYS)[4:]
        entries = zip(key_directory[::4], key_directory[1::4], key_directory[3::4])
        keys = {key: value for key, tag_location, value in entries if not tag_location}
        code = keys.get(tag.PROJECTED_CRS_KEY) or keys.get(tag.GEOGRAPHIC_CRS_KEY)
        citation = (self._text(tag.GEO_TEXT) or "").partition("|")[0]
        if code == tag.USER_DEFINED and "+proj=" in citation:
            self.crs = citation
        elif code and code != tag.USER_DEFINED:
            self.crs = f"EPSG:{code}"
        else:
            raise UnreadableFileError("no EPSG code")

    def _inflate(self, index: int) -> bytes:
        """Return a block's uncompressed bytes, excluding padding rows below the image."""
        top = index // self._across % self._down * self._block_rows
        row_bytes = (
            self._block_cols * (self.bands // self._planes) * self._dtype.itemsize
        )
        expected_length = min(self._block_rows, self.height - top) * row_bytes
        raw = self._file.read_at(self._lengths[index], self._offsets[index])
        if self._compression == tag.DEFLATE:
            raw = _decompress(
                raw, limit=min(self._block_rows * row_bytes + 1, sys.maxsize)
            )
        if len(raw) < expected_length:
            raise UnreadableFileError(f"block {index} is damaged")
        return raw[:expected_length]

    def _decode(self, index: int) -> np.ndarray:
        shape = (-1, self._block_cols, self.bands // self._planes)
        block = np.frombuffer(self._inflate(index), self._dtype).reshape(shape)
        if self._predictor == 2:
            uint = f"u{self._dtype.itemsize}"
            block = (
                block.view(self._order + uint)
                .cumsum(axis=1, dtype=uint)
                .view(self.cell_type)
            )
        return block.transpose(2, 0, 1)


def _decompress(stream: bytes, limit: int) -> bytes:
    """Decompress a zlib stream; return empty bytes if corrupt, truncated or over ``limit``."""
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(stream, limit)
    except zlib.error:
        return b""
    return raw if decompressor.eof else b""


def _parse_no_data(text: str | None, dtype: np.dtype) -> float | None:
    """Parse the NoData value as stored in ``dtype``; return None if no cell can equal it."""
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    if dtype.kind == "f":
        with np.errstate(over="ignore"):
            return None if np.isnan(value) else float(dtype.type(value))
    limits = np.iinfo(dtype)
    return value if value.is_integer() and limits.min <= value <= limits.max else None
