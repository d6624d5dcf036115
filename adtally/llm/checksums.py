"""CRC-32C of many byte strings at once, plain and masked."""

from __future__ import annotations

from functools import cache

import numpy as np

_POLYNOMIAL = 0x82F63B78
_BLOCK = 256


def _step(crc: np.ndarray, bits: int) -> np.ndarray:
    for _ in range(bits):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return crc


@cache
def _pair_table() -> np.ndarray:
    return _step(np.arange(1 << 16, dtype=np.uint32), 16)


@cache
def _block_tables() -> list[np.ndarray]:
    """What a block of zeros makes of each byte of a checksum."""
    return [_step(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), 8 * _BLOCK) for k in range(4)]


def crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Checksum of each ``data[offsets[i]:offsets[i + 1]]`` (uint8).

    Strings are laid out in blocks with zeros in front, which leave a checksum that starts at 0 as it is; blocks are
    summed side by side and then chained.
    """
    sizes = np.diff(offsets)
    blocks = -(-sizes // _BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    padded = np.zeros(first[-1] * _BLOCK, np.uint8)
    padded[np.arange(offsets[0], offsets[-1]) - offsets[0] + np.repeat(first[1:] * _BLOCK - (offsets[1:] - offsets[0]), sizes)] = data[offsets[0]: offsets[-1]]
    start = first[1:] * _BLOCK - sizes
    for k in range(4):  # a checksum starts with all bits set
        padded[start[sizes > k] + k] ^= 0xFF
    table, columns = _pair_table(), np.ascontiguousarray(padded.view("<u2").reshape(-1, _BLOCK // 2).T)
    each = np.zeros(first[-1], np.uint32)
    for column in columns:
        each = table[(each ^ column) & np.uint32(0xFFFF)] ^ (each >> np.uint32(16))
    out, shift = np.zeros(len(sizes), np.uint32), _block_tables()
    order = np.argsort(-blocks, kind="stable")
    for k in range(int(blocks.max(initial=0))):
        on = order[: np.searchsorted(-blocks[order], -k, "left")]
        crc = out[on]
        out[on] = each[first[on] + k] ^ shift[0][crc & 255] ^ shift[1][(crc >> 8) & 255] ^ shift[2][(crc >> 16) & 255] ^ shift[3][crc >> 24]
    for i in np.flatnonzero(sizes < 4):  # shorter than the start value itself
        crc = np.array([0xFFFFFFFF], np.uint32)
        for byte in data[offsets[i]: offsets[i + 1]]:
            crc = _step(crc ^ np.uint32(byte), 8)
        out[i] = crc[0]
    return ~out


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotated and offset, so that a checksum of data that holds checksums stays meaningful."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
