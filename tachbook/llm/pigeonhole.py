"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and assign them thresholds of at least -1 that sum to
``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold of at least one
partition. This holds for any such allocation, so each fingerprint can use its cheapest one: skipping
partitions where its bit pattern is common and using a larger threshold where it is rare.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BITS = 64
# Partition histograms are built over chunks of at most this many bits, which are assumed to be independent.
CHUNK_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 8


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Return a bit matrix with one row per fingerprint, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def bit_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every bitmask that sets at most ``radius`` of the positions in ``bits``."""
    return np.array(
        [
            mask(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ],
        np.int64,
    )


def mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, (distance + 1 + part) // n_parts - 1)
            for part in range(n_parts)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, min(distance + 1, BITS) + 1), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[list[int]]:
    """Group correlated bits into partitions, given how many fingerprints have each pair of bits set.

    This concentrates the skew in a few partitions, which fingerprints with common values there can then skip.
    """
    mean = np.diag(cooccurrence) / n_fingerprints
    std = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = np.abs(
        cooccurrence / n_fingerprints - np.outer(mean, mean)
    ) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for part in range(n_parts):
        partition = [
            unassigned.pop(correlation[np.ix_(unassigned, unassigned)].sum(1).argmax())
        ]
        while len(partition) < (BITS + part) // n_parts:
            partition.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, partition)].sum(1).argmax()
                )
            )
        partitions.append(partition)
    return partitions


def split_partition(partition: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(np.array(partition), math.ceil(len(partition) / CHUNK_BITS))


def compute_chunk_values(bits: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bits[:, chunk] @ (1 << np.arange(len(chunk)))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint using dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the distance. The
    shifted values ``threshold + 1`` must sum to the distance plus one.
    """
    n_parts, n_choices, n_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for part in range(1, n_parts):
        options = [
            min_costs[budget::-1] + costs[part, : budget + 1]
            for budget in range(n_choices)
        ]
        backpointers.append(np.array([option.argmin(0) for option in options]))
        min_costs = np.array([option.min(0) for option in options])
    remaining = np.full(n_fingerprints, n_choices - 1)
    allocated = []
    for backpointer in reversed(backpointers):
        allocated.append(backpointer[remaining, np.arange(n_fingerprints)])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and, for each chunk, the fraction of fingerprints at each Hamming distance from each value."""

    distance: int
    fingerprints: int
    partitions: list[list[int]]
    shares: list[list[np.ndarray]]

    @classmethod
    def from_histograms(
        cls, distance: int, partitions: list[list[int]], histograms: np.ndarray
    ) -> "SearchPlan":
        """Build a plan from one value histogram per chunk, ordered by partition and then by chunk."""
        total = int(histograms[0].sum())
        values = np.arange(2**CHUNK_BITS)
        rows = iter(histograms)

        def compute_fractions(counts: np.ndarray) -> np.ndarray:
            masks_by_radius = (
                values[np.bitwise_count(values) == radius]
                for radius in range(distance + 1)
            )
            return (
                np.array(
                    [
                        counts[values[:, None] ^ masks].sum(1)
                        for masks in masks_by_radius
                    ]
                )
                / total
            )

        fractions = [
            [compute_fractions(next(rows)) for _ in split_partition(partition)]
            for partition in partitions
        ]
        return cls(distance, total, partitions, fractions)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = unpack_bits(fingerprints)
        return allocate_thresholds(
            np.array([self._costs(bits, part) for part in range(len(self.partitions))])
        )

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield tuples of partition index, lookup keys and the corresponding query fingerprints."""
        for part, thresholds in enumerate(self.thresholds(fingerprints)):
            partition = self.partitions[part]
            for flip_mask in bit_flip_masks(partition, thresholds.max(initial=-1)):
                queries = fingerprints[
                    thresholds >= np.bitwise_count(flip_mask.view(np.uint64))
                ]
                yield part, (queries & mask(partition)) ^ flip_mask, queries

    def _costs(self, bits: np.ndarray, part: int) -> np.ndarray:
        """Return the estimated candidate count plus the probe cost, per threshold and fingerprint."""
        partition = self.partitions[part]
        radii = range(self.distance + 1)
        candidates = np.zeros((self.distance + 1, len(bits)))
        candidates[0] = self.fingerprints
        for chunk, fractions in zip(split_partition(partition), self.shares[part]):
            distribution = fractions[:, compute_chunk_values(bits, chunk)]
            candidates = np.array(
                [
                    (candidates[: radius + 1] * distribution[radius::-1]).sum(0)
                    for radius in radii
                ]
            )
        n_probes = np.array(
            [
                [float(_hamming_ball_size(len(partition), threshold))]
                for threshold in radii
            ]
        )
        return np.vstack(
            [np.zeros(len(bits)), candidates.cumsum(0) + PROBE_COST * n_probes]
        )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, size) for size in range(radius + 1))
