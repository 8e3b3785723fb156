"""Reference TIFF and PNG codecs based on the specifications, for testing the readers and writers."""

import html
import re
import struct
import zlib
from types import SimpleNamespace

import numpy as np

_STRUCT_FORMATS = {1: "B", 2: "s", 3: "H", 4: "I", 12: "d"}


def make_tiff(
    cells,
    west=600000.0,
    north=5000040.0,
    cell=60.0,
    epsg=32633,
    order="<",
    tile=None,
    strip_rows=None,
    planar=False,
    compression=1,
    predictor=1,
    no_data=None,
    metadata=None,
    rgb=False,
):
    """Encode (row, column) or (band, row, column) cells as a GeoTIFF, with the IFD first."""
    cells = cells[None] if cells.ndim == 2 else cells
    n_bands, height, width = cells.shape
    block_cols, block_rows = (tile, tile) if tile else (width, strip_rows or height)
    blocks = []
    for plane in (
        [band[..., None] for band in cells] if planar else [cells.transpose(1, 2, 0)]
    ):
        for top in range(0, height, block_rows):
            for left in range(0, width, block_cols):
                block = plane[top : top + block_rows, left : left + block_cols]
                if tile:
                    block = np.pad(
                        block, [(0, tile - n) for n in block.shape[:2]] + [(0, 0)]
                    )
                block = block.copy().view(f"u{cells.itemsize}")
                if predictor == 2:
                    block[:, 1:] = block[:, 1:] - block[:, :-1]
                raw = block.astype(block.dtype.newbyteorder(order)).tobytes()
                blocks.append(zlib.compress(raw) if compression == 8 else raw)
    geo_keys = [1025, 0, 1, 1] + (
        [2048 if epsg == 4326 else 3072, 0, 1, epsg] if epsg else []
    )
    fields = {
        256: (3, [width]),
        257: (3, [height]),
        258: (3, [8 * cells.itemsize] * n_bands),
        259: (3, [compression]),
        262: (3, [2 if rgb else 1]),
        277: (3, [n_bands]),
        284: (3, [2 if planar else 1]),
        317: (3, [predictor]),
        339: (3, [" uif".index(cells.dtype.kind)] * n_bands),
        33550: (12, [cell, cell, 0]),
        33922: (12, [0, 0, 0, west, north, 0]),
        34735: (3, [1, 1, 0, len(geo_keys) // 4, *geo_keys]),
        325 if tile else 279: (4, [len(block) for block in blocks]),
        **({322: (3, [tile]), 323: (3, [tile])} if tile else {278: (4, [block_rows])}),
    }
    for tag, text in ((42112, metadata), (42113, no_data)):
        if text is not None:
            fields[tag] = (2, str(text).encode() + b"\0")

    def build_header(start):
        fields[324 if tile else 273] = (
            4,
            np.cumsum([start, *map(len, blocks[:-1])]).tolist(),
        )
        entries, values = b"", b""
        for tag, (field_type, items) in sorted(fields.items()):
            fmt = f"{order}{len(items)}{_STRUCT_FORMATS[field_type]}"
            packed = items if field_type == 2 else struct.pack(fmt, *items)
            if len(packed) > 4:
                value_offset = 14 + 12 * len(fields) + len(values)
                values = values + packed
                packed = struct.pack(order + "I", value_offset)
            entries += struct.pack(order + "HHI4s", tag, field_type, len(items), packed)
        start = (b"II" if order == "<" else b"MM") + struct.pack(
            order + "HIH", 42, 8, len(fields)
        )
        return start + entries + bytes(4) + values

    return build_header(len(build_header(0))) + b"".join(blocks)


def read_tiff(content):
    """Decode a full TIFF image, returning None if it is unreadable."""
    try:
        return _read_tiff(content)
    except (KeyError, ValueError, struct.error, zlib.error):
        return None


def _read_tiff(content):
    order = {b"II*\0": "<", b"MM\0*": ">"}[content[:4]]
    (ifd_offset,) = struct.unpack_from(order + "I", content, 4)
    fields = {}
    for entry_offset in range(
        ifd_offset + 2,
        ifd_offset + 2 + 12 * struct.unpack_from(order + "H", content, ifd_offset)[0],
        12,
    ):
        tag, field_type, count, value_pointer = struct.unpack_from(
            order + "HHII", content, entry_offset
        )
        fmt = f"{order}{count}{_STRUCT_FORMATS[field_type]}"
        value_offset = value_pointer if struct.calcsize(fmt) > 4 else entry_offset + 8
        fields[tag] = struct.unpack_from(fmt, content, value_offset)
    scalars = {tag: values[0] for tag, values in fields.items()}
    width = scalars[256]
    height = scalars[257]
    n_bands = scalars.get(277, 1)
    dtype = np.dtype(f"{' uif'[scalars.get(339, 1)]}{scalars[258] // 8}")
    block_cols = scalars.get(322, width)
    block_rows = scalars.get(323, scalars.get(278, height))
    block_bands = 1 if scalars.get(284) == 2 else n_bands
    block_ranges = zip(fields.get(324) or fields[273], fields.get(325) or fields[279])
    cells = np.zeros((n_bands, height + block_rows, width + block_cols))
    for band in range(0, n_bands, block_bands):
        for top in range(0, height, block_rows):
            for left in range(0, width, block_cols):
                offset, length = next(block_ranges)
                (raw,) = struct.unpack_from(f"{length}s", content, offset)
                raw = {1: bytes, 8: zlib.decompress}[scalars[259]](raw)
                block = np.frombuffer(raw, f"{order}u{dtype.itemsize}")
                block = block.astype(f"u{dtype.itemsize}").reshape(
                    -1, block_cols, block_bands
                )
                for col in range(1, block_cols if scalars.get(317) == 2 else 0):
                    block[:, col] += block[:, col - 1]
                window = cells[band : band + block_bands, top : top + len(block), left:]
                window[..., :block_cols] = block.view(dtype).transpose(2, 0, 1)
    cells = cells[:, :height, :width]
    no_data = scalars[42113][:-1].decode() if 42113 in scalars else None
    if no_data is not None:
        cells[cells == float(no_data)] = np.nan
    geo_keys = dict(zip(fields[34735][4::4], fields[34735][7::4]))
    (dx, dy, _), (west, north) = fields[33550], fields[33922][3:5]
    pattern = r'<Item name="(.*?)"(?: sample="(\d+)")?>(.*?)</Item>'
    items = re.findall(pattern, scalars.get(42112, b"").decode(), re.DOTALL)
    return SimpleNamespace(
        cells=cells,
        crs=f"EPSG:{geo_keys.get(3072) or geo_keys[2048]}",
        extent=(west, north - height * dy, west + width * dx, north),
        cell=(dx, dy),
        width=width,
        height=height,
        cell_type=dtype.name,
        no_data=no_data,
        tags=[
            (int(n or -1) + 1, html.unescape(k), html.unescape(v)) for k, n, v in items
        ],
        fields=fields,
        keys=geo_keys,
    )


def read_png(content):
    """Decode an RGBA PNG with unfiltered scanlines into a (row, column, 4) pixel array."""
    assert content[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        body, checksum = struct.unpack_from(f">{length}sI", content, offset + 8)
        assert checksum == zlib.crc32(chunk_type + body)
        chunks[chunk_type], offset = (
            chunks.get(chunk_type, b"") + body,
            offset + 12 + length,
        )
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    assert format_fields == [8, 6, 0, 0, 0] and b"IEND" in chunks
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:].reshape(height, width, 4)
