"""Plan a Hamming distance search using the generalised pigeonhole principle.

The 64 bits are divided into parts, and each part is assigned a threshold of at least -1. If the sum
of (threshold + 1) over all parts equals distance + 1, then any two fingerprints within that distance
are within the threshold in at least one part. Thresholds are chosen per fingerprint, which avoids
probing the parts where it has many candidate matches. The method is from
Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64
# Candidates are counted exactly on each piece of a part, and the pieces are assumed independent.
PIECE_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
PROBES_PER_BATCH = 1 << 19

Part = tuple[int, ...]


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def extract_part_values(bits: np.ndarray, part: Part) -> np.ndarray:
    """Return the bits of `part` as an integer for each fingerprint."""
    return bits[:, part] @ (1 << np.arange(len(part), dtype=np.int64))


def choose_part_count(num_fingerprints: int, distance: int) -> int:
    """Return the part count that minimises search cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        num_probes = sum(
            _hamming_ball_size(width, (distance - i) // num_parts)
            for i in range(num_parts)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def group_bits(
    cooccurrences: np.ndarray, num_fingerprints: int, num_parts: int
) -> list[Part]:
    """Build equal-sized parts by seeding each with a skewed bit and adding the most correlated bits.

    `cooccurrences` counts the fingerprints that have each pair of bits set. Grouping correlated bits
    keeps the other parts selective, so the thresholds can favour those parts.
    """
    joint = cooccurrences / max(num_fingerprints, 1)
    marginal = np.diag(joint)
    variance = marginal * (1 - marginal) + 1e-9
    squared_corr = ((joint - np.outer(marginal, marginal)) ** 2 + 1e-18) / np.outer(
        variance, variance
    )
    unassigned = np.argsort(variance, kind="stable").tolist()
    groups = []
    for remaining_parts in range(num_parts, 0, -1):
        size = len(unassigned) // remaining_parts
        group = [unassigned.pop(0)]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(squared_corr[np.ix_(group, unassigned)].sum(axis=0).argmax())
                )
            )
        groups.append(tuple(group))
    return groups


def split_part(part: Part) -> list[Part]:
    return [
        part[start : start + PIECE_BITS] for start in range(0, len(part), PIECE_BITS)
    ]


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per fingerprint and part, by dynamic programming over the parts.

    `costs[f, p, n]` is the cost of threshold n - 1. For each fingerprint, the chosen values of n sum
    to the maximum n.
    """
    num_fingerprints, num_parts, num_levels = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for part_index in range(1, num_parts):
        total_costs = np.full((num_fingerprints, num_levels, num_levels), np.inf)
        for level in range(num_levels):
            total_costs[:, level:, level] = (
                min_costs[:, : num_levels - level] + costs[:, part_index, level, None]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))

    remaining = np.full(num_fingerprints, num_levels - 1)
    allocations = []
    for best_levels in reversed(backpointers):
        allocations.append(best_levels[np.arange(num_fingerprints), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning and the statistics used to estimate candidate counts for each part."""

    distance: int
    fingerprints: int
    parts: Sequence[Part]
    # Per piece: the fraction of all fingerprints at Hamming distance 0, 1, ... from each value.
    nearby: dict[Part, np.ndarray]

    @classmethod
    def of(
        cls,
        distance: int,
        num_fingerprints: int,
        parts: Sequence[Part],
        histograms: dict[Part, np.ndarray],
    ) -> SearchPlan:
        distributions = {}
        for piece, histogram in histograms.items():
            values = np.arange(1 << len(piece))
            fractions = distributions[piece] = np.zeros((len(values), distance + 1))
            fractions[:, 0] = histogram[values] / max(num_fingerprints, 1)
            for bit in range(len(piece)):
                fractions[:, 1:] += fractions[values ^ (1 << bit), :-1]
        return cls(distance, num_fingerprints, parts, distributions)

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Compute the threshold of each part for each fingerprint."""
        num_levels = self.distance + 1
        costs = np.zeros((len(bits), len(self.parts), num_levels + 1))
        for part_index, part in enumerate(self.parts):
            probe_counts = np.array(
                [_hamming_ball_size(len(part), radius) for radius in range(num_levels)]
            )
            costs[:, part_index, 1:] = (
                self._candidates(bits, part) + PROBE_COST * probe_counts
            )
        return allocate_thresholds(costs)

    def buckets(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Yield (is_probe, rows, bucket_keys) for the buckets each fingerprint is indexed in or probes."""
        bits = unpack_bits(fingerprints)
        thresholds = self.thresholds(bits)
        for part_index, part in enumerate(self.parts):
            bucket_keys = extract_part_values(bits, part) | (
                part_index << (FINGERPRINT_BITS // 2)
            )
            yield False, np.arange(len(bucket_keys)), bucket_keys
            for radius in range(thresholds[:, part_index].max() + 1):
                rows = np.flatnonzero(thresholds[:, part_index] >= radius)
                masks = _bit_flip_masks(len(part), radius)
                for batch_rows in np.array_split(
                    rows, len(rows) * len(masks) // PROBES_PER_BATCH + 1
                ):
                    yield True, np.repeat(batch_rows, len(masks)), (
                        bucket_keys[batch_rows, None] ^ masks
                    ).ravel()

    def _candidates(self, bits: np.ndarray, part: Part) -> np.ndarray:
        """Estimate each fingerprint's candidate count within Hamming distance 0, 1, ... in `part`."""
        fractions, *others = (
            self.nearby[piece][extract_part_values(bits, piece)]
            for piece in split_part(part)
        )
        for other in others:
            convolved = [
                (fractions[:, : d + 1] * other[:, d::-1]).sum(axis=1)
                for d in range(self.distance + 1)
            ]
            fractions = np.column_stack(convolved)
        return self.fingerprints * fractions.cumsum(axis=1)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, flipped) for flipped in range(radius + 1))


@cache
def _bit_flip_masks(width: int, flipped: int) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(width), flipped)],
        np.int64,
    )
