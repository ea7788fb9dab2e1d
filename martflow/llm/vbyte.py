"""Byte-aligned variable-length integers with their control bits kept apart.

Each value takes one to four data bytes; two control bits per value, four values
to a control byte, tell how many.  Both directions are table lookups in numpy.
"""

from __future__ import annotations

import numpy as np

# The four byte lengths that each control byte stands for, lowest bits first.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    v = np.ascontiguousarray(values, dtype="<u4")
    longer = [np.flatnonzero(v > most) for most in (0xFF, 0xFFFF, 0xFFFFFF)]
    code = np.zeros(-(-len(v) // 4) * 4, dtype=np.uint8)
    for at in longer:
        code[at] += 1
    end = np.cumsum(code[: len(v)], dtype=np.int64) + np.arange(1, len(v) + 1)
    start = end - code[: len(v)] - 1
    data = np.empty(end[-1] if len(v) else 0, dtype=np.uint8)
    data[start] = v.astype(np.uint8)
    for i, at in enumerate(longer, 1):
        data[start[at] + i] = (v[at] >> np.uint32(8 * i)).astype(np.uint8)
    a, b, c, d = code.reshape(-1, 4).T
    return (a | b << 2 | c << 4 | d << 6).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` values."""
    length = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    start = np.cumsum(length) - length
    raw = np.frombuffer(data, dtype=np.uint8)
    values = raw[start].astype("<u4")
    for i in range(1, int(length.max(initial=0))):
        at = np.flatnonzero(length > i)
        values[at] |= raw[start[at] + i].astype("<u4") << np.uint32(8 * i)
    return values
