"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

The encoding is a header, the fixed-width remainders of all deltas, and then their unary quotients.
Storing the two sections separately adds no bits and lets encoding and decoding be vectorized.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Compress ascending, non-negative 64-bit integers. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    mean_delta = int(values[-1]) / len(values) if len(values) else 0
    width = round(math.log2(max(mean_delta * math.log(2), 1)))

    remainders = np.empty((width, len(deltas)), np.uint8)
    for bit in range(width):
        remainders[bit] = (deltas >> bit) & 1
    lengths = (deltas >> width) + 1
    quotients = np.zeros(lengths.sum(), np.uint8)
    quotients[np.cumsum(lengths) - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    deltas = (np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1) << width
    for bit, plane in enumerate(bits[: count * width].reshape(width, count)):
        deltas |= plane.astype(np.int64) << bit
    return np.cumsum(deltas)
