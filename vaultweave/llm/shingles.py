"""Word shingling and Jaccard similarity thresholds for comparing texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from vaultweave.llm.blocks import EncodedWords, make_struct_array

# The 64-bit golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix ``values`` into unsigned 64-bit hashes. The result depends on the order in which values are combined."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


@dataclass(frozen=True)
class JaccardThreshold:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Methods that take set sizes accept both scalars and NumPy arrays.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and a similarity lies between 1 and 100 percent"
            )

    def links(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold. Also accepts Columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_common(self, size):
        """Return the minimum number of shingles that a set of this size must share with any matching set."""
        return -(-self.percent * size // 100)

    def sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle hashes in ascending order."""
        return pa.array(list(self._sets(texts)), pa.list_(pa.int64()))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's ``size``, ``digest`` and hash-ordered ``prefix`` for prefix filtering.

        The standard prefix is extended by a margin, so matching sets share at least as many prefix shingles as the
        smaller margin, rather than just one (Wang, Li and Feng, 2012). ``spare`` is how many may be unmatched.
        """
        shingle_sets = list(self._sets(texts))
        size = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        min_overlap = self.least_common(size)
        prefix_length = np.minimum(size, size - min_overlap + _margin(size))
        return make_struct_array(
            size=size,
            digest=pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
                pa.binary(),
            ),
            prefix=pa.array(
                [
                    shingles[:end]
                    for shingles, end in zip(shingle_sets, prefix_length, strict=True)
                ],
                pa.list_(pa.int64()),
            ),
            spare=prefix_length - np.minimum(min_overlap, _margin(min_overlap)),
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = EncodedWords.of(texts)
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[words.codes]
        for word_hashes in np.split(
            hashes, np.searchsorted(words.rows, np.arange(1, len(texts)))
        ):
            width = min(self.width, len(word_hashes))
            shingles = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
            for offset in range(width):
                shingles = combine_hashes(
                    shingles, word_hashes[offset : offset + len(shingles)]
                )
            sorted_shingles = np.sort(shingles.view(np.int64))
            yield np.delete(
                sorted_shingles,
                np.flatnonzero(sorted_shingles[1:] == sorted_shingles[:-1]),
            )


def _margin(size: np.ndarray) -> np.ndarray:
    return 8 + size // 20
