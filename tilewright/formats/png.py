"""Encode pixels as an 8-bit RGBA PNG."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_RGBA_COLOR_TYPE = 6


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a (row, column, 4) array of bytes as a PNG."""
    rows, cols, _ = pixels.shape
    # Each scanline starts with a filter type byte; 0 means no filter.
    scanlines = np.zeros((rows, 1 + 4 * cols), np.uint8)
    scanlines[:, 1:] = pixels.reshape(rows, -1)
    return (
        _SIGNATURE
        + _encode_chunk(
            b"IHDR", struct.pack(">IIBBBBB", cols, rows, 8, _RGBA_COLOR_TYPE, 0, 0, 0)
        )
        + _encode_chunk(b"IDAT", zlib.compress(scanlines, 1))
        + _encode_chunk(b"IEND", b"")
    )


def _encode_chunk(tag: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + tag
        + data
        + struct.pack(">I", zlib.crc32(tag + data))
    )
