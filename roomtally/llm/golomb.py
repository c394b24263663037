"""Golomb-Rice coding (power-of-two divisor) of sorted non-negative integers.

The deltas between n sorted random integers below u take about log2(u / n) + 1.5 bits each.
"""

from __future__ import annotations

import struct

import numpy as np

# The header holds the number of deltas and the bit width of their remainders.
_HEADER_FORMAT = "<IB"


def compress(sorted_values: np.ndarray) -> bytes:
    """Encode each delta as a fixed-width remainder and a unary quotient, all remainders first."""
    deltas = np.diff(sorted_values, prepend=0)
    width = max(int(deltas.sum()) // max(len(deltas), 1), 1).bit_length() - 1
    remainders = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(-1, 64)[
        :, 64 - width :
    ]
    unary_lengths = (deltas >> width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    bits = np.append(remainders, quotients)
    return struct.pack(_HEADER_FORMAT, len(deltas), width) + np.packbits(bits).tobytes()


def expand(code: bytes) -> np.ndarray:
    """Decode the output of `compress` back into the original sorted integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, code)
    bits = np.unpackbits(
        np.frombuffer(code, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    padded = np.pad(
        bits[: count * width].reshape(count, width), [(0, 0), (64 - width, 0)]
    )
    remainders = np.packbits(padded).view(">u8").astype(np.int64)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
