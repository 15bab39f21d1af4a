"""DartMinHash (Christiani, 2020): signatures whose coordinates match with probability equal to weighted Jaccard.

Each element's hash seeds a set of random points (darts) in a weight-rank plane. A dart hits a set if
its weight is below the element's weight in that set. Each dart maps to one signature coordinate, which
keeps its lowest-ranked hit. Darts are generated only up to a rank limit high enough to fill all k
coordinates, so a set of n elements takes about n + k log k steps instead of n * k.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np

from crewledger.llm.batches import GOLDEN_GAMMA, WeightedSets, mix64, expand_counts

# Poisson(1) dart count for a unit-area cell, indexed by the top 16 bits of the cell's hash.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def _hits_in_region(
    sets: WeightedSets, rank_limit: np.ndarray, weight_level: int, rank_level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, rank and 16 random bits of each hit in one region.

    A region spans 2**level - 1 to 2**(level + 1) - 1 on each axis and is divided into unit-area cells.
    """
    min_weight = 2.0**weight_level - 1
    min_rank = 2.0**rank_level - 1
    cell_width = 2.0 ** (weight_level - rank_level)
    n_weight_cells = np.minimum(
        np.ceil((sets.weight - min_weight) / cell_width), 2**rank_level
    ).astype(np.int64)
    n_rank_cells = np.minimum(
        np.ceil((rank_limit - min_rank) * cell_width), 2**weight_level
    ).astype(np.int64)
    element_index, offset = expand_counts(n_weight_cells * n_rank_cells)
    weight_index, rank_index = np.divmod(offset, n_rank_cells[element_index])

    region_hashes = mix64(
        sets.element * GOLDEN_GAMMA + np.uint64(weight_level << 8 | rank_level)
    )
    cell_hashes = mix64(
        region_hashes[element_index]
        + (weight_index << weight_level | rank_index).view(np.uint64) * GOLDEN_GAMMA
    )
    cell_index, offset = expand_counts(
        _POISSON_TABLE[(cell_hashes >> np.uint64(48)).view(np.int64)].astype(np.int64)
    )
    dart_hashes = mix64(cell_hashes[cell_index] + offset.view(np.uint64)).view(np.int64)

    element_index = element_index[cell_index]
    weight = (
        min_weight
        + (weight_index[cell_index] + (dart_hashes & 0xFFFF) / 2.0**16) * cell_width
    )
    rank = (
        min_rank
        + (rank_index[cell_index] + (dart_hashes >> 32 & 0xFFFFFFFF) / 2.0**32)
        / cell_width
    )
    hits = np.flatnonzero(
        (weight < sets.weight[element_index]) & (rank < rank_limit[element_index])
    )
    return sets.row[element_index[hits]], rank[hits], dart_hashes[hits] >> 16 & 0xFFFF


def _filter_sets(sets: WeightedSets, mask: np.ndarray) -> WeightedSets:
    return sets if mask.all() else WeightedSets(*(values[mask] for values in sets))


def _iter_hits(
    sets: WeightedSets, rank_limit: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for weight_level in itertools.count():
        sets = active_sets = _filter_sets(sets, sets.weight > 2.0**weight_level - 1)
        if not len(sets.row):
            return
        for rank_level in itertools.count():
            active_sets = _filter_sets(
                active_sets, rank_limit[active_sets.row] > 2.0**rank_level - 1
            )
            if not len(active_sets.row):
                break
            yield _hits_in_region(
                active_sets, rank_limit[active_sets.row], weight_level, rank_level
            )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of length `size` per set. Row indices must be contiguous from 0, and weights positive."""
    rank_limit = size * (math.log(size) + 2) / np.bincount(sets.row, sets.weight)
    min_ranks = np.full((len(rank_limit), size), np.inf)
    while len(sets.row):
        for row, rank, bits in _iter_hits(sets, rank_limit):
            np.minimum.at(min_ranks.reshape(-1), row * size + (bits * size >> 16), rank)
        sets = _filter_sets(sets, np.isinf(min_ranks).any(axis=1)[sets.row])
        rank_limit = rank_limit * 2
    return min_ranks.view(np.uint64)


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into `bands` equal LSH bands and hash each band to one key."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(signatures + position_salts)
        .reshape(len(signatures), bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
