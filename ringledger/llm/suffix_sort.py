"""Sparse suffix sorting of a byte string using polynomial hashes.

Prefix hashes give the hash of any substring in constant time. A binary search over them finds the
longest common prefix (LCP) of two suffixes, and the next byte orders them, so a comparison takes
logarithmic time (Karp and Rabin, 1987; Prezza, "In-place sparse suffix sorting", 2018). The
comparisons in each mergesort step are vectorized.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ringledger.llm.arrays import is_run_start, run_bounds

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PolynomialHash:
    """Polynomial hash modulo 2 ** 64 with an odd base. Caches the base's powers across texts."""

    def __init__(self, base: int = 0x9E3779B97F4A7C15):
        self.base = base
        self.powers = self.inverses = np.empty(0, np.uint64)

    def over(self, text: np.ndarray) -> HashedText:
        """Precompute the prefix hashes needed to hash substrings of ``text``."""
        if len(self.powers) <= len(text):
            size = len(text) * 5 // 4 + 1
            self.powers = np.cumprod(np.full(size, self.base, np.uint64))
            self.inverses = np.cumprod(
                np.full(size, pow(self.base, -1, 2**64), np.uint64)
            )
            self.inverses *= np.uint64(self.base)
        prefix_hashes = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * self.powers[: len(text)], out=prefix_hashes[1:])
        return HashedText(text, prefix_hashes, self.inverses)


class HashedText:
    """A byte string with the hashes of all its prefixes."""

    def __init__(
        self, text: np.ndarray, prefix_hashes: np.ndarray, inverses: np.ndarray
    ):
        self.text = text
        self._prefixes = prefix_hashes
        self._inverses = inverses

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the given substrings. Equal substrings have equal hashes regardless of position."""
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._inverses[starts]

    def sliding_hashes(self, length: int) -> np.ndarray:
        """Hash every substring of the given length."""
        sums = self._prefixes[length:] - self._prefixes[:-length]
        return np.multiply(sums, self._inverses[: len(sums)], out=sums)

    def hashed_extension(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
    ) -> np.ndarray:
        """Return each suffix pair's LCP length, up to ``max_lcp``. May be wrong if hashes collide."""
        lcp = max_lcp.copy()
        mismatched = np.flatnonzero(
            self.hashes(left, max_lcp) != self.hashes(right, max_lcp)
        )
        left = left[mismatched]
        right = right[mismatched]
        low = np.zeros_like(mismatched)
        high = max_lcp[mismatched]
        for _ in range(int(high.max(initial=1) - 1).bit_length()):
            middle = (low + high) >> 1
            is_equal = self.hashes(left, middle) == self.hashes(right, middle)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle)
        lcp[mismatched] = low
        return lcp

    def exact_extension(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
    ) -> np.ndarray:
        """Return exact LCP lengths, up to ``max_lcp``, by comparing bytes in linear time."""
        width = int(max_lcp.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.text, (0, width)), width)
        is_mismatch = windows[left] != windows[right]
        is_mismatch[:, -1] = True
        return np.minimum(is_mismatch.argmax(axis=1), max_lcp)


class SuffixArray:
    """The suffixes at ``starts``, truncated to ``lengths``, sorted within runs of equal ``groups``.

    ``order`` lists the suffixes by rank. ``shared`` is the LCP array: each suffix's common prefix
    length with its predecessor, or -1 at the start of a group. Adjacent suffixes are verified byte
    by byte. If a hash collision caused a wrong order, the sort is retried with exact comparisons.
    """

    def __init__(
        self,
        text: HashedText,
        starts: np.ndarray,
        lengths: np.ndarray,
        groups: np.ndarray,
    ):
        self._text = text
        self._starts = starts
        self._lengths = lengths
        self.shared = np.full(len(starts), -1)
        ranks = np.flatnonzero(~is_run_start(groups))
        for lcp_fn in (text.hashed_extension, text.exact_extension):
            self.order = self._mergesort(run_bounds(groups), lcp_fn)
            neighbours = self.order[ranks - 1], self.order[ranks]
            in_order, self.shared[ranks] = self._compare(
                *neighbours, text.exact_extension
            )
            if in_order.all():
                break
        self._ranks = np.argsort(self.order)

    def names(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return ids that are equal for suffixes in one group whose first ``length`` bytes match."""
        return np.cumsum(self.shared < length)[self._ranks[suffixes]]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lcp_fn: Extension
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether ``left`` sorts before or equal to ``right``, and their LCP length."""
        left_length = self._lengths[left]
        right_length = self._lengths[right]
        left, right, max_lcp = (
            self._starts[left],
            self._starts[right],
            np.minimum(left_length, right_length),
        )
        lcp = lcp_fn(left, right, max_lcp)
        left_byte, right_byte = (
            self._text.text.take(start + lcp, mode="clip") for start in (left, right)
        )
        return (
            np.where(
                lcp == max_lcp, left_length <= right_length, left_byte < right_byte
            ),
            lcp,
        )

    def _mergesort(self, bounds: np.ndarray, lcp_fn: Extension) -> np.ndarray:
        """Merge bottom-up: place each right run by binary search, then fill in the left run."""
        order = np.arange(bounds[-1])
        sizes = np.diff(bounds)
        index_in_group = order - np.repeat(bounds[:-1], sizes)
        for level in range(int(sizes.max(initial=1) - 1).bit_length()):
            width = 1 << level
            is_right = index_in_group & width > 0
            right_indices = np.flatnonzero(is_right)
            index_in_run = index_in_group[right_indices] % width
            high = right_indices - index_in_run
            low = high - width
            right_suffixes = order[right_indices]
            while len(pending := np.flatnonzero(low < high)):
                middle = (low[pending] + high[pending]) >> 1
                is_after, _ = self._compare(
                    order[middle], right_suffixes[pending], lcp_fn
                )
                low[pending[is_after]] = middle[is_after] + 1
                high[pending[~is_after]] = middle[~is_after]
            # Positions only decrease after a hash collision; the running max keeps a valid permutation.
            positions = np.maximum.accumulate(low) + index_in_run
            is_free = np.ones(len(order), bool)
            is_free[positions] = False
            order[is_free], order[positions] = order[~is_right], right_suffixes
        return order
