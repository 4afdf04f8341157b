"""Suffix array construction by grouping on Lyndon prefixes, without recursion or renaming.

Implements GSACA, from Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array
Construction" (2016). A suffix's longest Lyndon prefix extends to the next smaller suffix. The
first phase sorts the suffixes into groups by that prefix, and the second orders each group by the
suffixes that follow the prefix.

Both phases are sequential within a text, so they are vectorized across thousands of short texts.
Each step is a few array operations over the whole batch.
"""

import numpy as np

from barlake.llm.ragged import concat_ranges, run_offsets
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

_NO_GROUP = -1


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text in a ragged byte array, as indices into ``data``."""
    lengths = np.diff(offsets)
    lengths, starts = lengths[lengths > 0], offsets[:-1][lengths > 0]
    ends = starts + lengths
    # Positions leave room for a sentinel, smaller than any suffix, before and after each text.
    sentinels_before = np.repeat(np.arange(1, len(lengths) + 1), lengths)
    sentinels = np.append(0, ends + np.arange(1, len(lengths) + 1))
    positions = np.arange(len(data)) + sentinels_before
    by_first_byte = np.sort((sentinels_before << 8 | data) << 32 | positions)

    groups = _Groups(len(data), len(data) + len(sentinels))
    group_offsets = run_offsets(by_first_byte >> 32)
    groups.create(by_first_byte & 0xFFFFFFFF, group_offsets, group_offsets[:-1])
    previous_smaller, next_smaller = _group_by_lyndon_prefix(groups, starts, ends)
    next_smaller[sentinels] = -1
    order = _order_groups(
        groups.of, previous_smaller, next_smaller, sentinels[1:], starts, ends
    )
    return order - sentinels_before


class _Groups:
    """Ordered groups of suffixes. Each occupies a range of slots, and its id is the first slot.

    Deletion is lazy: a promoted suffix gets a new list entry, and its stale one is skipped on read.
    """

    def __init__(self, slots: int, num_positions: int) -> None:
        self.of = np.full(num_positions, _NO_GROUP, np.int32)
        self.ending_at = np.empty(slots + 1, np.int32)
        self._end, self._list_start, self._list_size = np.empty((3, slots), np.int32)
        # A suffix is promoted once per run of suffixes pointing to it, so at most n moves in total.
        self._lists = np.empty(2 * slots, np.int32)
        self._listed = 0

    def create(
        self, members: np.ndarray, offsets: np.ndarray, group_ids: np.ndarray
    ) -> None:
        """Create one group per row of a ragged array of positions."""
        sizes = offsets[1:] - offsets[:-1]
        self.of[members] = group_ids.repeat(sizes)
        self._end[group_ids], self.ending_at[group_ids + sizes] = (
            group_ids + sizes,
            group_ids,
        )
        self._list_start[group_ids], self._list_size[group_ids] = (
            self._listed + offsets[:-1],
            sizes,
        )
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffix positions in the given groups, in ascending order within each."""
        sizes = self._list_size[group_ids]
        entries = self._lists[concat_ranges(self._list_start[group_ids], sizes)]
        return entries[self.of[entries] == group_ids.repeat(sizes)]

    def promote(self, positions: np.ndarray, counts: np.ndarray) -> None:
        """Move suffixes to new groups directly after their old ones, ordered by ascending count."""
        keys = self.of[positions].astype(np.int64) << 32 | counts
        order = keys.argsort(kind="stable")[np.count_nonzero(keys < 0) :]
        positions, keys = positions[order], keys[order]
        old_offsets = run_offsets(keys >> 32)
        new_offsets = run_offsets(keys)
        old_ids = keys[old_offsets[:-1]] >> 32
        num_moved = old_offsets[1:] - old_offsets[:-1]
        self._end[old_ids] = ends = self._end[old_ids] - num_moved
        self.ending_at[ends[ends > old_ids]] = old_ids[ends > old_ids]
        self.create(
            positions, new_offsets, concat_ranges(ends, num_moved)[new_offsets[:-1]]
        )


def _group_by_lyndon_prefix(
    groups: _Groups, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Process each text's groups in descending order; return previous- and next-smaller pointers.

    A group's prefix extends that of its members' previous smaller suffixes, which are therefore
    promoted. Unprocessed suffixes are smaller than the current ones, so a linked list of them gives
    the pointers directly. Consecutive members in that list share their previous smaller suffix.
    """
    left = np.arange(-1, len(groups.of) - 1, dtype=np.int32)
    right = left + 2
    while len(ends):
        group_ids = groups.ending_at[ends]
        members = groups.members(group_ids)
        predecessors = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
        run_bounds = is_boundary.nonzero()[0]
        parents = predecessors[run_bounds[:-1]]
        counts = run_bounds[1:] - run_bounds[:-1]
        successors = right[members[run_bounds[1:] - 1]]
        left[members] = parents.repeat(counts)
        right[parents], left[successors] = successors, parents
        groups.promote(parents, counts)
        is_active = group_ids > starts
        ends = group_ids[is_active]
        starts = starts[is_active]
    return left, right


def _order_groups(
    group_by_position: np.ndarray,
    previous_smaller: np.ndarray,
    next_smaller: np.ndarray,
    sources: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Scan each suffix array forward from its sentinel, filling each group from its first slot.

    The suffixes whose Lyndon prefix ends just before the current suffix lie on the chain of
    previous-smaller pointers from its left neighbour. Each takes the next free slot in its group.
    """
    slots = int(ends.max(initial=0))
    order = np.empty(slots, np.int32)
    next_free = np.arange(slots, dtype=np.int32)
    ranks, candidates = starts - 1, sources - 1
    while len(ranks):
        induced = (next_smaller[candidates] == sources).nonzero()[0]
        suffixes = candidates[induced]
        group_ids = group_by_position[suffixes]
        target_slots = next_free[group_ids]
        order[target_slots], next_free[group_ids] = suffixes, target_slots + 1
        candidates[induced] = previous_smaller[suffixes]
        exhausted = next_smaller[candidates] != sources
        ranks = ranks + exhausted
        if not (is_active := ranks < ends).all():
            state = (ranks, ends, sources, candidates, exhausted)
            ranks, ends, sources, candidates, exhausted = (
                array[is_active] for array in state
            )
        sources = np.where(exhausted, order[ranks], sources)
        candidates = np.where(exhausted, sources - 1, candidates)
    return order
