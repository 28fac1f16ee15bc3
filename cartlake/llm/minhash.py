"""Shingle sets and their compact representations for candidate generation: MinHash bands and odd sketches.

Based on Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014. Each
MinHash sample flips one bit of a bitmap. Samples shared by two documents cancel in the XOR of their bitmaps, so its
popcount depends only on the few that differ. At high similarities, two bits per sample therefore give almost as
accurate an estimate as the full signatures.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cartlake.llm.batches import Texts, in_range, mix, run_start_mask, span_hashes

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate document search.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace, and only A to Z are lower-cased.
        percent: Minimum Jaccard similarity of shingle sets, as a percentage, for linking two documents.
        miss_rate: False negative rate for a pair exactly at the threshold. Applies per stage (banding, sketch
            filtering). The rate is far lower for more similar pairs.
        samples: MinHash samples per document.
        sketch_bits: Size of an odd sketch in bits. Must be a multiple of 64.
        max_bands: Maximum number of buckets per document. Higher values allow longer bands and fewer false positives.
        seed: Random seed for the hash functions.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    samples: int = 512
    sketch_bits: int = 1024
    max_bands: int = 48
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band, using the longest bands that satisfy ``miss_rate``."""
        for rows in range(self.samples, 0, -1):
            collision_prob = (self.percent / 100) ** rows
            for bands in range(1, min(self.max_bands, self.samples // rows) + 1):
                if (1 - collision_prob) ** bands <= self.miss_rate:
                    return bands, rows
        raise ValueError("So low a similarity needs more bands or a higher miss rate.")

    def max_distance(self) -> int:
        """Return the sketch Hamming distance cutoff that satisfies ``miss_rate`` for a pair at the threshold.

        Each mismatched sample flips two random bits, from which the exact distance distribution is computed.
        """
        decrement_probs = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def apply_bit_flip(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * decrement_probs, -1) + np.roll(
                pmf * (1 - decrement_probs), 1
            )

        match_prob, pmf = self.percent / 100, (decrement_probs == 0).astype(float)
        for _ in range(self.samples):
            pmf = match_prob * pmf + (1 - match_prob) * apply_bit_flip(
                apply_bit_flip(pmf)
            )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate))

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        If a text has fewer than ``shingle_words`` words, they form a single shingle.
        """
        data = texts.data + in_range(texts.data, "A", "Z") * np.uint8(
            ord("a") - ord("A")
        )
        starts, ends = texts.runs((data != ord(" ")) & ~in_range(data, "\t", "\r"))
        words = span_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, texts.bounds)
        words_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
        shingles = words
        for step in range(1, self.shingle_words):
            shingles = mix(shingles) + np.roll(words, -step) * (words_left > step)
        shingles, sets = mix(shingles).view(np.int64), []
        for start, stop in pairwise(bounds.tolist()):
            text_shingles = np.sort(
                shingles[
                    start : max(stop - self.shingle_words + 1, min(start + 1, stop))
                ]
            )
            sets.append(text_shingles[run_start_mask(text_shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per shingle set, with each sample rehashed using a position-specific salt."""
        salts = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.samples, dtype=np.uint64
        )
        multipliers = salts.astype(np.uint32) | 1
        min_hashes = np.full(
            (len(sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        permuted = np.empty((_SHINGLE_BATCH_SIZE, self.samples), np.uint32)
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for offset in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                batch = odd_hashes[offset : offset + _SHINGLE_BATCH_SIZE]
                np.minimum(
                    row,
                    np.multiply(batch, multipliers, out=permuted[: len(batch)]).min(
                        axis=0
                    ),
                    out=row,
                )
        return mix(min_hashes + salts)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's odd sketch: the parity of the sample count at each bit, packed into longs."""
        count = len(signatures)
        bits = (signatures % self.sketch_bits).astype(np.int64) + np.arange(count)[
            :, None
        ] * self.sketch_bits
        parities = np.bincount(bits.ravel(), minlength=count * self.sketch_bits) & 1
        return np.packbits(parities.astype(bool)).view(np.int64).reshape(count, -1)

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Return one LSH bucket key per signature and band."""
    return (
        signatures[:, : bands * rows]
        .reshape(-1, bands, rows)
        .sum(axis=2)
        .view(np.int64)
    )
