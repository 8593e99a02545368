"""Hashes of many byte spans at once, for texts as they lie in Arrow memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread over all places; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes in runs of whole texts, each of about ``most_bytes`` or one longer text.

    Yields the position of the run's first text, the bytes, and the texts'
    bounds in them. Null texts are empty.
    """
    if not len(column):
        return
    texts = column.fill_null("").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    ends = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        until = max(first + 1, int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1)
        yield first, data[ends[first]:ends[until]], ends[first:until + 1] - ends[first]
        first = until


class SpanHash:
    """Polynomial hashes modulo 2**64 of byte spans, read off running sums."""

    def __init__(self, seed: int, fold_case: bool = False):
        rng = np.random.default_rng(seed)
        self.letters = rng.integers(0, 2**64, 256, dtype=np.uint64)
        if fold_case:
            self.letters[65:91] = self.letters[97:123]
        self.base = int(rng.integers(0, 2**62)) * 4 + 3
        self.powers = self.inverse = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        n = len(data)
        if n >= len(self.powers):
            size = max(n + 1, 2 * len(self.powers))
            for name, base in (("powers", self.base), ("inverse", pow(self.base, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(self.letters[data] * self.powers[:n], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.inverse[start])
