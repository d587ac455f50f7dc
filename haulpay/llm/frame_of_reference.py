"""Patched frame-of-reference (PFOR) coding of uint32 values (Zukowski et al., ICDE 2006).

Each block holds 256 values and can be decoded independently. It has four sections:

1. A header: the block minimum, the bit width, and the count and byte size of the patches.
2. The low ``width`` bits of each value's delta from the minimum, as one 32-byte plane per bit.
3. The one-byte position of each exception (a delta too large for the bit width).
4. The patches: each exception's bits above ``width``, little-endian.
"""

from math import ceil

import numpy as np

BLOCK_SIZE = 256
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_bytes", "u1")]
)


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode a whole number of blocks and return the encoded bytes and each block's byte size.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    blocks = values.reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = (blocks - headers["minimum"][:, None]).astype("<u4", copy=False)
    sorted_deltas = np.sort(deltas, axis=1)
    widths = _bit_length(sorted_deltas[:, ceil(BLOCK_SIZE * percentile / 100) - 1])
    high_bits = deltas >> widths[:, None].astype(np.uint32)
    block_ids, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    headers["width"] = widths
    headers["patches"] = np.bincount(block_ids, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_length(sorted_deltas[:, -1]) - widths + 7) // 8

    delta_bytes = np.ascontiguousarray(deltas.view(np.uint8).reshape(-1, 4).T)
    planes = np.empty((len(blocks), 32, _PLANE_BYTES), np.uint8)
    for bit in range(widths.max(initial=0)):
        planes[:, bit] = np.packbits(delta_bytes[bit // 8] & 1 << bit % 8).reshape(
            -1, _PLANE_BYTES
        )
    patches = (
        high_bits[block_ids, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )

    sizes = _section_sizes(headers)
    section_ids = _section_ids_per_byte(sizes)
    data = np.empty(len(section_ids), np.uint8)
    data[section_ids == 0] = headers.view(np.uint8)
    data[section_ids == 1] = planes[_first(32, widths)].ravel()
    data[section_ids == 2] = positions
    data[section_ids == 3] = patches[_first(4, headers["patch_bytes"][block_ids])]
    return data, sizes.sum(axis=1)


def unpack_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks that start at ``offsets`` and span all of ``data``."""
    headers = (
        data[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths = headers["width"]
    section_ids = _section_ids_per_byte(_section_sizes(headers))

    planes = np.zeros((len(headers), 32, _PLANE_BYTES), np.uint8)
    planes[_first(32, widths)] = data[section_ids == 1].reshape(-1, _PLANE_BYTES)
    delta_bytes = np.zeros((4, len(headers) * BLOCK_SIZE), np.uint8)
    for bit in range(widths.max(initial=0)):
        delta_bytes[bit // 8] |= np.unpackbits(planes[:, bit].ravel()) * np.uint8(
            1 << bit % 8
        )
    deltas = np.stack(delta_bytes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)

    block_ids = np.repeat(np.arange(len(headers)), headers["patches"])
    patches = np.zeros((len(block_ids), 4), np.uint8)
    patches[_first(4, headers["patch_bytes"][block_ids])] = data[section_ids == 3]
    deltas[block_ids, data[section_ids == 2]] |= (
        patches.view("<u4").ravel() << widths[block_ids]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    widths = headers["width"].astype(np.int64)
    num_patches = headers["patches"].astype(np.int64)
    header_sizes = np.full(len(headers), _HEADER_DTYPE.itemsize)
    return np.stack(
        [
            header_sizes,
            widths * _PLANE_BYTES,
            num_patches,
            num_patches * headers["patch_bytes"],
        ],
        1,
    )


def _section_ids_per_byte(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.tile(np.arange(4, dtype=np.uint8), len(sizes)), sizes.ravel())


def _first(num_columns: int, counts: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``counts[row]`` columns of each row."""
    return np.arange(num_columns) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
