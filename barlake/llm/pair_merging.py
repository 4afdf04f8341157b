"""Vectorized byte-pair encoding (BPE) merges over a batch of pre-tokens.

The pre-tokens are concatenated into one array. In each sweep, every pre-token that can still merge
applies its lowest-ranked pair, with ties going to the leftmost. A sweep takes a few array
operations for the whole batch, and the pre-token with the most merges sets the number of sweeps.
"""

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

REMOVED_SYMBOL = -1
_NO_RANK = (1 << 30) - 1
_POSITION_BITS = 32
# Longer pre-tokens fall back to a heap, since n symbols could cost the whole batch n sweeps.
_MAX_SWEEP_LENGTH = 256


def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each symbol pair as one integer key. Symbol ids must be below one million."""
    return left.astype(np.int64) * 1_000_003 + right


class MergeRules:
    """A vocabulary's merge table, mapping ``(left, right)`` symbols to ``(rank, merged)``."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self._pairs = np.array(list(rules), np.int32).reshape(-1, 2)
        # Looking up an unknown pair returns -1, which selects the trailing sentinel entry.
        merges = np.array([*rules.values(), (_NO_RANK, REMOVED_SYMBOL)], np.int32)
        self._ranks = merges[:, 0].astype(np.int64)
        self._merged = merges[:, 1].copy()

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply the merge rules within each non-empty pre-token.

        Each token is stored at its first symbol's position; the rest hold ``REMOVED_SYMBOL``.
        """
        sentinel = len(symbols)
        symbols = np.append(symbols, REMOVED_SYMBOL).astype(np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        positions = np.arange(sentinel + 1)
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[starts] = next_pos[ends - 1] = next_pos[sentinel] = sentinel
        rule_ids = self._index.get_indexer(encode_pairs(symbols, symbols[next_pos]))
        priority = self._ranks[rule_ids] << _POSITION_BITS | positions
        no_merge = _NO_RANK << _POSITION_BITS

        oversized = ends - starts > _MAX_SWEEP_LENGTH
        for start, end in zip(starts[oversized], ends[oversized], strict=True):
            symbols[start:end] = self._apply_by_heap(symbols[start:end].tolist())
            priority[start:end] = no_merge

        while len(starts):
            # Finished pre-tokens join the preceding range, but have no merge left to be selected.
            best = np.minimum.reduceat(priority, starts)
            can_merge = best < no_merge
            starts = starts[can_merge]
            left = best[can_merge] & (1 << _POSITION_BITS) - 1
            right = next_pos[left]
            symbols[left], symbols[right], priority[right] = (
                self._merged[rule_ids[left]],
                REMOVED_SYMBOL,
                no_merge,
            )
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors] = left
            for changed, following in ((left, successors), (prev_pos[left], left)):
                matches = self._index.get_indexer(
                    encode_pairs(symbols[changed], symbols[following])
                )
                rule_ids[changed], priority[changed] = (
                    matches,
                    self._ranks[matches] << _POSITION_BITS | changed,
                )
        return symbols[:-1]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(encode_pairs(*self._pairs.T))

    @cached_property
    def _by_pair(self) -> dict[tuple[int, ...], tuple[int, int]]:
        merges = zip(self._ranks[:-1].tolist(), self._merged[:-1].tolist(), strict=True)
        return dict(zip(map(tuple, self._pairs.tolist()), merges, strict=True))

    def _apply_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one oversized pre-token in O(n log n), in the same order as the vectorized path."""
        symbols = [*symbols, REMOVED_SYMBOL]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(left: int) -> tuple[int, int] | None:
            return self._by_pair.get((symbols[left], symbols[next_pos[left]]))

        def push_candidate(left: int) -> None:
            if left >= 0 and (merge := lookup_merge(left)):
                heapq.heappush(heap, (merge[0], left, merge[1]))

        for position in range(len(symbols) - 1):
            push_candidate(position)
        while heap:
            rank, left, merged = heapq.heappop(heap)
            if lookup_merge(left) == (rank, merged):
                right = next_pos[left]
                symbols[left], symbols[right] = merged, REMOVED_SYMBOL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[:-1]
