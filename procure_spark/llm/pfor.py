"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers in blocks of 128.

Block layout (little-endian)::

    base        4 bytes                 block minimum, subtracted from every value
    width       1 byte                  bit width of the residual at the chosen percentile
    count       1 byte                  number of exceptions (residuals that exceed the width)
    size        1 byte                  bytes needed for the largest exception's high bits
    low bits    width * 16 bytes        one 128-bit plane per bit of the width
    positions   count bytes             index of each exception within the block
    high bits   size * count bytes      the exceptions' high bits, one plane per byte
"""

from __future__ import annotations

import math

import numpy as np

from procure_spark.llm.arrays import lengths_to_offsets, expand_ranges

BLOCK_SIZE = 128
PERCENTILE = 90.0

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("count", "u1"), ("size", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def pack(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the packed bytes and the block offsets.

    A partial final block is padded with its last value.
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    sorted_blocks = np.sort(blocks, axis=1)
    header["base"] = base = sorted_blocks[:, 0]
    cutoff = sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1]
    header["width"] = width = _bit_length(cutoff - base)
    header["size"] = size = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8

    residuals = blocks - base[:, None]
    block_idx, position = np.nonzero(
        residuals > (2**width - 1).astype(np.uint32)[:, None]
    )
    header["count"] = count = np.bincount(block_idx, minlength=len(blocks))
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + width * _BIT_PLANE_BYTES + count * (1 + size)
    )

    data = np.zeros(offsets[-1], np.uint8)
    _unaligned_view(data, _HEADER_DTYPE)[offsets[:-1]] = header
    plane_starts = offsets[:-1] + _HEADER_DTYPE.itemsize
    for bit in range(width.max(initial=0)):
        if bit % 8 == 0:
            octets = (residuals >> bit).astype(np.uint8).ravel()
        plane = np.packbits(octets & (1 << bit % 8), bitorder="little").view(
            f"V{_BIT_PLANE_BYTES}"
        )
        _unaligned_view(data, plane.dtype)[
            plane_starts[width > bit] + bit * _BIT_PLANE_BYTES
        ] = plane[width > bit]

    _, position_offsets = expand_ranges(
        plane_starts + width * _BIT_PLANE_BYTES,
        plane_starts + width * _BIT_PLANE_BYTES + count,
    )
    data[position_offsets] = position
    high_bits = residuals[block_idx, position] >> width[block_idx]
    for byte in range(size.max(initial=0)):
        has_byte = size[block_idx] > byte
        data[(position_offsets + (byte + 1) * count[block_idx])[has_byte]] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return data, offsets


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``."""
    header = _unaligned_view(data, _HEADER_DTYPE)[starts]
    width, count, size = (
        header[name].astype(np.int64) for name in ("width", "count", "size")
    )
    plane_starts = starts + _HEADER_DTYPE.itemsize

    octets = np.zeros((4, len(starts) * BLOCK_SIZE), np.uint8)
    for bit in range(width.max(initial=0)):
        plane = np.zeros(len(starts), f"V{_BIT_PLANE_BYTES}")
        plane[width > bit] = _unaligned_view(data, plane.dtype)[
            plane_starts[width > bit] + bit * _BIT_PLANE_BYTES
        ]
        octets[bit // 8] += np.unpackbits(plane.view(np.uint8), bitorder="little") * (
            1 << bit % 8
        )
    values = np.stack(list(octets), axis=1).view("<u4").reshape(-1, BLOCK_SIZE)

    block_idx, position_offsets = expand_ranges(
        plane_starts + width * _BIT_PLANE_BYTES,
        plane_starts + width * _BIT_PLANE_BYTES + count,
    )
    high_bits = np.zeros(len(block_idx), np.int64)
    for byte in range(size.max(initial=0)):
        has_byte = size[block_idx] > byte
        high_bits[has_byte] |= (
            data[(position_offsets + (byte + 1) * count[block_idx])[has_byte]].astype(
                np.int64
            )
            << 8 * byte
        )
    values[block_idx, data[position_offsets]] |= (high_bits << width[block_idx]).astype(
        np.uint32
    )
    return (values + header["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _unaligned_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view of ``data`` whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray(max(len(data) - dtype.itemsize + 1, 0), dtype, data, strides=(1,))
