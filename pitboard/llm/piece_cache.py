"""A bounded cache of token ids for short pieces of text.

Token ids are stored as *packed ids*: a binary value of little-endian unsigned 32-bit integers. Spark
can shuffle, slice and checksum such a value without deserializing its elements, and a trainer can
read it with ``numpy.frombuffer``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pitboard.llm.arrays import to_ragged_bytes

TOKEN_DTYPE = np.dtype("<u4")

# About 100 MB per Python worker.
CACHE_CAPACITY = 650_000
MAX_CACHED_PIECE_BYTES = 48


class PieceCache:
    """Memoizes ``encode``, which maps binary pieces to packed ids, for each distinct piece."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = CACHE_CAPACITY
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __len__(self) -> int:
        return len(self._known)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all pieces as a ragged array (values, bounds)."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        misses = np.flatnonzero(np.equal(packed_ids, None))
        if len(misses):
            encoded = self._encode(dict_array.dictionary.take(misses))
            packed_ids[misses] = encoded.to_numpy(zero_copy_only=False)
            cacheable = misses[
                np.diff(to_ragged_bytes(dict_array.dictionary)[1])[misses]
                <= MAX_CACHED_PIECE_BYTES
            ]
            self._remember(distinct[cacheable], packed_ids[cacheable])
        data, bounds = to_ragged_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(TOKEN_DTYPE), bounds // TOKEN_DTYPE.itemsize

    def _remember(self, pieces: np.ndarray, packed_ids: np.ndarray) -> None:
        """Cache pieces, evicting the newest entries first: frequent pieces tend to appear early."""
        num_inserts = min(len(pieces), self._capacity)
        for _ in range(len(self._known) + num_inserts - self._capacity):
            self._known.popitem()
        self._known.update(
            zip(pieces[:num_inserts], packed_ids[:num_inserts], strict=True)
        )
