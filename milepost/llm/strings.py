"""Array arithmetic on text inside tasks: substring names and word positions.

A substring's *name* is a 64-bit polynomial hash, so equal substrings have
equal names wherever they start and names of any length cost the same after
one pass over the text. Working memory is about 50 bytes per text byte of the
piece at hand; callers hand over pieces of half a megabyte (or one document,
if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# White space between words: space and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32


def power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base (``up``) or of its inverse (``down``), modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(1 << (n - 1).bit_length(), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window, from the running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


class Names:
    """Names of substrings of one piece of bytes, or of the stretches in a row of names."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_VALUES[data] if data.dtype == np.uint8 else data) * power("up", len(data)), out=self._sums[1:])
        self._down = power("down", len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The name of each ``data[start:end]``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def rolling(self, length: int) -> np.ndarray:
        """The unscrambled name of every substring of one length."""
        return (self._sums[length:] - self._sums[:-length]) * self._down[:len(self._sums) - length]


def pieces(column: pa.Array, limit: int = 500_000) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column (null: empty) as UTF-8, in runs of about ``limit`` bytes, with each run's first row."""
    first, held, size = 0, [], 0
    for i, value in enumerate(column.cast(pa.large_binary())):
        text = value.as_py() or b""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts, each followed by a line feed, in one array; and where each starts, plus the end."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return data, starts


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``joined`` texts."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]
