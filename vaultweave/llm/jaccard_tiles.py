"""Filter and verify candidate pairs of shingle sets within a single tile, inside one task.

Both the prefix filters and the exact overlap are computed as incidence matrix products.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa

from vaultweave.llm.shingles import JaccardThreshold, combine_hashes

# One row per linked set in a tile: the number of rows it links to and the smallest id in its tile-local component.
LINKS_SCHEMA = "leader long, partners long, root long"

# Incidence matrices are built and multiplied this many columns at a time.
_CHUNK_SIZE = 2048


def make_tile_verifier(
    threshold: JaccardThreshold, num_hash_orders: int
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Return a function that maps a tile's key and sets to rows of ``LINKS_SCHEMA``.

    A pair is verified only if its prefixes overlap in rarest-first order and in all ``num_hash_orders`` hash orders.
    """

    def verify_tile(key, sets):
        hub, low_band, high_band = (part.as_py() for part in key)
        leader_ids = sets["leader"].to_numpy()
        row_counts = sets["rows"].to_numpy()
        left, right = _find_linked_pairs(
            sets, hub, low_band, high_band, threshold, num_hash_orders
        )
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        link_counts = np.zeros(len(leader_ids), np.int64)
        np.add.at(link_counts, src, row_counts[dst])
        result = pa.table(
            {
                "leader": leader_ids,
                "partners": link_counts,
                "root": _find_component_roots(leader_ids, src, dst),
            }
        )
        return result.filter(link_counts > 0)

    return verify_tile


def _find_linked_pairs(
    sets: pa.Table,
    hub: int,
    low_band: int,
    high_band: int,
    threshold: JaccardThreshold,
    num_hash_orders: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of linked pairs whose smallest common hub is ``hub``, so each pair is counted once."""
    sizes, bands, prefix_lengths = (
        sets[name].to_numpy() for name in ("size", "band", "prefix_length")
    )
    bundles, weights, hubs = (
        sets[name].to_numpy() for name in ("bundles", "weights", "hubs")
    )

    def get_prefix(order: int, row: int) -> np.ndarray:
        sort_idx = (
            np.argsort(combine_hashes(bundles[row].view(np.uint64), order))
            if order
            else slice(None)
        )
        return bundles[row][sort_idx][
            : np.searchsorted(np.cumsum(weights[row][sort_idx]), prefix_lengths[row])
            + 1
        ]

    left, right = np.nonzero((bands == low_band)[:, None] & (bands == high_band))
    mask = threshold.links(
        np.minimum(sizes[left], sizes[right]), sizes[left], sizes[right]
    )
    if low_band == high_band:
        mask &= left < right
    left, right = left[mask], right[mask]
    mask = _compute_overlaps(left, right, lambda row: hubs[row][hubs[row] < hub]) == 0
    for order in range(num_hash_orders + 1):
        left, right = left[mask], right[mask]
        mask = _compute_overlaps(left, right, partial(get_prefix, order)) > 0
    left, right = left[mask], right[mask]
    mask = threshold.links(
        _compute_overlaps(left, right, bundles.__getitem__, weights),
        sizes[left],
        sizes[right],
    )
    return left[mask], right[mask]


def _compute_overlaps(
    left: np.ndarray,
    right: np.ndarray,
    get_values: Callable[[int], np.ndarray],
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the intersection size of each row pair's distinct values, weighted if ``weights`` is given."""
    if len(left) == 0:
        return np.zeros(0, np.int64)
    rows = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    row_to_idx = np.zeros(rows[-1] + 1, np.intp)
    row_to_idx[rows] = np.arange(len(rows))
    row_values = [get_values(row) for row in rows]
    _, first_idx, inverse_idx, counts = np.unique_all(np.concatenate(row_values))
    is_shared = counts[inverse_idx] > 1
    row_idx = np.repeat(np.arange(len(rows)), [len(values) for values in row_values])[
        is_shared
    ]
    col_idx = (np.cumsum(counts > 1) - 1)[inverse_idx[is_shared]]
    col_weights = (
        np.ones(len(first_idx))
        if weights is None
        else np.concatenate(weights[rows])[first_idx]
    )[counts > 1]
    overlaps = np.zeros((len(rows), len(rows)), np.int64)
    for start in range(0, len(col_weights), _CHUNK_SIZE):
        chunk_weights = col_weights[start : start + _CHUNK_SIZE]
        in_chunk = (start <= col_idx) & (col_idx < start + _CHUNK_SIZE)
        incidence = np.zeros((len(rows), len(chunk_weights)))
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += ((incidence * chunk_weights) @ incidence.T).astype(np.int64)
    return overlaps[row_to_idx[left], row_to_idx[right]]


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's connected component, given the edges between ``src`` and ``dst``."""
    roots = ids.copy()
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, src, roots[dst])
    return roots
