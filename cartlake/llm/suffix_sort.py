"""Blockwise suffix sorting with a difference cover, for the text held by a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. Only suffixes at difference cover
positions are fully ranked. For any two suffixes, there is a shift smaller than the cover's period that moves both
onto such positions. Comparing them therefore takes one period of bytes and two ranks, regardless of the length of
their common prefix. The suffix array is produced one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from cartlake.llm.batches import run_start_mask, sliding_byte_view


def difference_cover(order: int) -> tuple[np.ndarray, int]:
    """Return residues whose differences cover all values modulo a period, and the period (Colbourn and Ling, 2000)."""
    steps = [1, order + 1, 2 * order + 1, 4 * order + 3, 2 * order + 2, 1]
    repeats = [order, 1, order, 2 * order + 1, order + 1, order]
    return np.cumsum([0, *np.repeat(steps, repeats)]), 24 * order**2 + 36 * order + 13


def _rank_keys(keys: np.ndarray) -> np.ndarray:
    """Return the rank of each key, defined as the number of strictly smaller keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(
        np.arange(len(keys)) * run_start_mask(keys[order])
    )
    return ranks


def _pad_ranks(ranks: np.ndarray, count: int) -> np.ndarray:
    """Append decreasing negative ranks so that a suffix sorts before any longer suffix it is a prefix of."""
    return np.concatenate([ranks, -1 - np.arange(count)])


class SuffixOrder:
    """Compares and sorts the suffixes of a byte array, identified by their start offsets."""

    def __init__(self, data: np.ndarray, cover_order: int = 1):
        cover, period = difference_cover(cover_order)
        self._period = period
        self._per_period = len(cover)
        self._heads = sliding_byte_view(data, f"S{period}")
        self._leads = sliding_byte_view(data, ">u8")
        self._slots = np.searchsorted(cover, np.arange(period))
        in_cover = np.isin(
            np.add.outer(np.arange(period), np.arange(period)) % period, cover
        )
        self._shifts = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
        sample = np.add.outer(np.arange(0, len(data), period), cover).ravel()
        self._ranks = _pad_ranks(
            self._rank_sample(sample[sample < len(data)]), 2 * len(cover)
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. A sampled position shifted by whole periods is also in the sample."""
        ranks = _rank_keys(self._heads[sample])
        step = self._per_period
        sum_without_ties = len(ranks) * (len(ranks) - 1) // 2
        while ranks.sum() < sum_without_ties:
            shifted_ranks = _pad_ranks(ranks, step)[step:] + step
            ranks = _rank_keys(ranks * (len(ranks) + step) + shifted_ranks)
            step = 2 * step
        return ranks

    def _wins_tie(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the right one, given equal bytes over the first period."""
        shift = self._shifts[left % self._period, right % self._period]

        def get_shifted_rank(suffixes: np.ndarray) -> np.ndarray:
            periods, residues = np.divmod(suffixes + shift, self._period)
            return self._ranks[periods * self._per_period + self._slots[residues]]

        return get_shifted_rank(left) < get_shifted_rank(right)

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_prefixes = self._heads[left]
        right_prefixes = self._heads[right]
        return np.where(
            left_prefixes == right_prefixes,
            self._wins_tie(left, right),
            left_prefixes < right_prefixes,
        )

    def sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first period of bytes, then break ties with a vectorized quicksort on the sample ranks."""
        ranks = _rank_keys(self._heads[suffixes])
        tied = np.random.default_rng(0).permutation(
            np.flatnonzero(np.bincount(ranks)[ranks] > 1)
        )
        pivots = np.empty_like(ranks)
        while len(tied):
            groups = ranks[tied]
            pivots[groups] = tied
            pivot = pivots[groups]
            below_pivot = self._wins_tie(suffixes[tied], suffixes[pivot])
            rank_offsets = np.bincount(groups[below_pivot], minlength=len(ranks))[
                groups
            ] + (tied != pivot)
            ranks[tied] += np.where(below_pivot, 0, rank_offsets)
            tied = tied[tied != pivot]
        ordered = np.empty_like(suffixes)
        ordered[ranks] = suffixes
        return ordered

    def _buckets_of(self, suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Count the sorted splitters that precede each suffix. The first eight bytes resolve most comparisons."""
        bounds, prefixes = (
            self._leads[positions].astype(np.uint64)
            for positions in (splitters, suffixes)
        )
        low = np.searchsorted(bounds, prefixes, "left")
        high = np.searchsorted(bounds, prefixes, "right")
        while len(unresolved := np.flatnonzero(low < high)):
            mid = (low[unresolved] + high[unresolved]) // 2
            after_mid = self.precedes(splitters[mid], suffixes[unresolved])
            low[unresolved[after_mid]], high[unresolved[~after_mid]] = (
                mid[after_mid] + 1,
                mid[~after_mid],
            )
        return low.astype(np.min_scalar_type(len(splitters)))

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 14
    ) -> Iterator[np.ndarray]:
        """Yield sorted suffixes in buckets of about ``bucket_size``, using randomly sampled suffixes as splitters."""
        n_buckets = len(suffixes) // bucket_size + 1
        splitters = self.sort(np.random.default_rng(0).choice(suffixes, n_buckets - 1))
        buckets = np.concatenate(
            [
                self._buckets_of(chunk, splitters)
                for chunk in np.array_split(suffixes, n_buckets)
            ]
        )
        for bucket in range(n_buckets):
            yield self.sort(suffixes[buckets == bucket])
