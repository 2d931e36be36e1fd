"""Variable-length numeric arrays, stored as a binary column so Spark does not deserialize them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.append(0, np.cumsum(sizes, dtype=np.int64)))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike) -> RaggedArray:
        """Return a view of a binary or string column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        itemsize = np.dtype(dtype).itemsize
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        bounds, remainders = np.divmod(offsets - offsets[0], itemsize)
        if remainders.any():
            raise ValueError(
                f"A row does not hold a whole number of {itemsize}-byte values"
            )
        return cls(np.frombuffer(data or b"", dtype, bounds[-1], offsets[0]), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def sums(self) -> np.ndarray:
        """Return the sum of each row's integer values."""
        sums = np.zeros(len(self.bounds) - 1, np.int64)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return sums

    def spelled(self, vocabulary: pa.Array) -> pa.Array:
        """Decode each row by concatenating the ``vocabulary`` byte strings that its values index."""
        tokens = vocabulary.take(self.values)
        offsets = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1)
        data = np.frombuffer(tokens.buffers()[2] or b"", np.uint8)
        return RaggedArray(data, offsets[self.bounds]).to_binary()
