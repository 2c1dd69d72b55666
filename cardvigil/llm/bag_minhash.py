"""BagMinHash signatures for bags of word shingles (Ertl, KDD 2018).

Weights are discretised to integers, which is exact for counts. Each weight level of each element
has a rate-1 Poisson process whose points are assigned to random signature slots. A slot keeps the
earliest point across the bag's active levels (those not above the element's weight). Two bags then
match in a slot with probability equal to their weighted Jaccard similarity.

Levels are not enumerated individually. A single process represents a range of levels and is split
in half only if its first point is early enough to affect the signature, so a high-weight element
costs little more than a low-weight one.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardvigil.llm.batches import (
    indices_within_runs,
    splitmix64,
    hash_shingles,
    split_words,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class ShingleBags(NamedTuple):
    """Shingle multisets for `count` texts: each text's distinct elements, with their weights and text indices."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def total_weights(self) -> np.ndarray:
        """Return the number of shingles in each text."""
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a separate hash for each occurrence of an element, and its text index, ordered by text.

        The resulting hash sets have exactly the same overlap as the bags.
        """
        hashes = np.repeat(self.elements, self.weights) + indices_within_runs(
            self.weights
        ).astype(np.uint64)
        return hashes, np.repeat(self.owners, self.weights)

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit words per text. Equal bags have equal digests."""
        words = np.zeros((2, self.count), np.uint64)
        hashes = self.elements + self.weights.astype(np.uint64)
        for word in words:
            hashes = splitmix64(hashes)
            np.add.at(word, self.owners, hashes)
        return words.T


class _Processes(NamedTuple):
    """Poisson processes, each covering `width` levels, of which the lowest `reached` are active for its bag."""

    owner: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    reached: np.ndarray
    time: np.ndarray

    def only(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Count the shingles of `shingle_size` words in each text, ignoring case and spacing."""
    words, text_indices = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes, text_indices = hash_shingles(
        word_hashes[encoded.indices.to_numpy()], text_indices, shingle_size
    )
    for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_indices)) + 1):
        text_hashes.sort()
    is_run_start = np.diff(text_indices, prepend=-1) != 0
    is_run_start[1:] |= hashes[1:] != hashes[:-1]
    starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        len(texts),
        text_indices[starts],
        hashes[starts],
        np.diff(starts, append=len(hashes)),
    )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` 32-bit values for each bag, one per row.

    Points are sampled only up to a time limit. Once all of a bag's slots are filled, later points
    cannot change them. The few bags with empty slots are retried with the limit doubled.
    """
    slot_minima = np.full((bags.count, num_slots), _EMPTY_SLOT)
    total_weights = bags.total_weights()
    time_limits = num_slots * (np.log(num_slots) + 2.5) / np.maximum(total_weights, 1)
    roots = _init_root_processes(bags)
    while len(roots.owner):
        _sample_points(
            _split_to_active_levels(roots, time_limits), time_limits, slot_minima
        )
        roots = roots.only((slot_minima == _EMPTY_SLOT).any(axis=1)[roots.owner])
        time_limits *= 2
    return (slot_minima & _LOW_32_BITS_MASK).astype(np.uint32)


def _init_root_processes(bags: ShingleBags) -> _Processes:
    """Create the processes for level ranges 1, 2-3, 4-7 and so on. Most elements need only the first."""
    num_ranges = np.frexp(bags.weights)[1]
    bag_idx, element, weight = (
        np.repeat(field, num_ranges)
        for field in (bags.owners, bags.elements, bags.weights)
    )
    width = 1 << indices_within_runs(num_ranges)
    seed = splitmix64(element + width.astype(np.uint64))
    return _Processes(
        bag_idx, seed, width, weight - width + 1, _hash_to_exponential(seed) / width
    )


def _split_to_active_levels(
    processes: _Processes, time_limits: np.ndarray
) -> _Processes:
    """Split ranges into single levels, keeping the active ones that have a point within the time limit."""
    levels = []
    while len(processes.owner):
        processes = processes.only(
            (processes.reached > 0) & (processes.time <= time_limits[processes.owner])
        )
        levels.append(processes.only(processes.width == 1))
        bag_idx, seed, width, num_active, time = processes.only(processes.width > 1)
        # The first point falls in either half with equal probability. The other half's waiting time starts there.
        half = width // 2
        lower_seed = splitmix64(seed ^ np.uint64(1))
        upper_seed = splitmix64(seed ^ np.uint64(2))
        in_lower = splitmix64(seed) % np.uint64(2) == 0
        halves = (
            (
                bag_idx,
                lower_seed,
                half,
                num_active,
                time + ~in_lower * _hash_to_exponential(lower_seed) / half,
            ),
            (
                bag_idx,
                upper_seed,
                half,
                num_active - half,
                time + in_lower * _hash_to_exponential(upper_seed) / half,
            ),
        )
        processes = _Processes(*map(np.concatenate, zip(*halves)))
    return _Processes(*map(np.concatenate, zip(*levels)))


def _sample_points(
    levels: _Processes, time_limits: np.ndarray, slot_minima: np.ndarray
) -> None:
    """Sample each level's points into `slot_minima` in place, packing time in the high bits and hash in the low."""
    num_slots = slot_minima.shape[1]
    bag_idx = levels.owner
    seed = levels.seed
    times = levels.time[:, None]
    draws, num_drawn = seed[:, None], 1
    while len(bag_idx):
        in_limit = times <= time_limits[bag_idx, None]
        hashes = splitmix64(draws[in_limit])
        slot_idx = (
            np.repeat(bag_idx * num_slots, in_limit.sum(axis=1))
            + (hashes >> np.uint64(32)).astype(np.int64) % num_slots
        )
        # The bit patterns of positive floats sort in the same order as their values.
        sort_keys = times[in_limit].astype(np.float32).view(np.uint32).astype(
            np.uint64
        ) << np.uint64(32)
        np.minimum.at(
            slot_minima.reshape(-1), slot_idx, sort_keys | hashes & _LOW_32_BITS_MASK
        )

        # Few processes need many points, so each iteration draws half as many as all previous iterations combined.
        remaining = np.flatnonzero(in_limit[:, -1])
        bag_idx = bag_idx[remaining]
        seed = seed[remaining]
        draws = splitmix64(
            seed[:, None]
            + np.arange(num_drawn, num_drawn + (num_drawn + 1) // 2, dtype=np.uint64)
        )
        times = times[remaining, -1:] + _hash_to_exponential(draws).cumsum(axis=1)
        num_drawn += draws.shape[1]


def _hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to an exponential variate with rate 1."""
    return -np.log(((hashes >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52)
