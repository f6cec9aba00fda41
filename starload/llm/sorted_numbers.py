"""Elias-Fano encoding of sorted integers, using about 2 + log2(mean gap) bits per value."""

import struct

import numpy as np

# First value, value count, and number of low bits stored verbatim per value.
_HEADER = struct.Struct("<qIB")


def pack_sorted(values: np.ndarray) -> bytes:
    """Encode one or more ascending non-negative integers as their low bits, then unary-coded gaps of the high bits."""
    offsets, count = values - values[0], len(values)
    width = max(int(offsets[-1]) // count, 1).bit_length() - 1
    high_bits = np.zeros((offsets[-1] >> width) + count, bool)
    high_bits[(offsets >> width) + np.arange(count)] = True
    bits = np.concatenate(
        [*((offsets & (1 << bit)) > 0 for bit in range(width)), high_bits]
    )
    return _HEADER.pack(values[0], count, width) + np.packbits(bits).tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the integers encoded by `pack_sorted`."""
    first, count, width = _HEADER.unpack_from(packed)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, offset=_HEADER.size)).view(
        bool
    )
    offsets = np.flatnonzero(bits[count * width :]) - np.arange(count)
    for low_bits in bits[: count * width].reshape(width, count)[::-1]:
        offsets = offsets << 1 | low_bits
    return offsets + first
