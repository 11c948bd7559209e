"""Position and set-relation pruning for the Jaccard similarity join (based on Wang et al., 2017).

Within a posting list, entries with the same set size form a block sorted by position. A probe scans
a block only up to the last position that can still reach the required overlap, and skips the rest.

Similar sets are delta-encoded against a common pivot. Distances from the pivot to other sets are
computed once, and each member's distances are derived from them by looking up only its delta.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np

from magnetide.llm.words import lengths_to_offsets, offsets_to_segment_ids, spans

PAIRS_PER_STEP = 1 << 20


def jaccard_slack(
    total_size: np.ndarray, distance: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return a margin that is non-negative when two sets meet the Jaccard threshold.

    `total_size` is the sum of the set sizes and `distance` the size of their symmetric difference.
    """
    return (100 - threshold_pct) * total_size - (100 + threshold_pct) * distance


def min_overlap(size: np.ndarray | int, threshold_pct: int) -> np.ndarray | int:
    return -(-size * threshold_pct // 100)


def prefix_length(size: int, threshold_pct: int, min_hits: int = 1) -> int:
    """Return the prefix length that covers the first `min_hits` tokens shared by matching sets."""
    return size - min_overlap(size, threshold_pct) + min_hits


def probe_posting_lists(
    tokens: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    threshold_pct: int,
    min_hits: int = 1,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield entry pairs whose token can be among the first `min_hits` shared by matching sets.

    Entries must be sorted by token, size and position. Each entry probes the blocks with a set size
    no larger than its own. Pairs are yielded in batches of bounded size.
    """
    positions = np.maximum(positions - min_hits + 1, 0)
    is_list_start = np.append(True, tokens[1:] != tokens[:-1])
    is_block_start = is_list_start | np.append(True, sizes[1:] != sizes[:-1])
    list_ids = np.cumsum(is_list_start) - 1
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (list_ids << 32 | sizes)[block_starts]
    entry_keys = block_ids << 32 | positions

    min_size = min_overlap(sizes, threshold_pct)
    max_size = np.clip(
        (sizes - positions) * (100 + threshold_pct) // threshold_pct - sizes,
        min_size - 1,
        sizes,
    )
    first_block = np.searchsorted(block_keys, list_ids << 32 | min_size)
    n_blocks = (
        np.searchsorted(block_keys, list_ids << 32 | max_size, side="right")
        - first_block
    )

    batch_ids = np.cumsum(np.bincount(list_ids)[list_ids]) // PAIRS_PER_STEP
    for probes in np.split(
        np.arange(len(tokens)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        blocks = spans(first_block[probes], n_blocks[probes])
        probes = np.repeat(probes, n_blocks[probes])
        starts = block_starts[blocks]
        required_overlap = -(
            -(sizes[probes] + sizes[starts]) * threshold_pct // (100 + threshold_pct)
        )
        last_position = sizes[starts] - required_overlap
        scan_lengths = (
            np.searchsorted(entry_keys, (blocks << 32) + last_position, side="right")
            - starts
        )
        yield np.repeat(probes, scan_lengths), spans(starts, scan_lengths)


@dataclass(frozen=True)
class DeltaEncodedSets:
    """Sets stored as symmetric differences from `pivot`, with their ids, copy counts and sizes."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    n_changes: np.ndarray
    changes: np.ndarray
    pivot: np.ndarray

    @classmethod
    def of(
        cls, ids: Sequence[int], copies: Sequence[int], sets: Sequence[np.ndarray]
    ) -> DeltaEncodedSets:
        """Encode `sets` against a pivot of tokens in over half of them, minimizing the deltas."""
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
        pivot = tokens[2 * counts > len(sets)]
        deltas = [
            np.setxor1d(token_set, pivot, assume_unique=True) for token_set in sets
        ]
        metadata = np.array(
            [ids, copies, list(map(len, sets)), list(map(len, deltas))], np.int64
        )
        return cls(
            *metadata, np.concatenate(deltas).view(np.int64), pivot.view(np.int64)
        )

    def pack(self) -> list[bytes]:
        return [getattr(self, field.name).tobytes() for field in fields(self)]

    @classmethod
    def unpack(cls, buffers: Sequence[bytes]) -> DeltaEncodedSets:
        return cls(*(np.frombuffer(buffer, np.int64) for buffer in buffers))

    def only(self, mask: np.ndarray) -> DeltaEncodedSets:
        metadata = (
            values[mask]
            for values in (self.ids, self.copies, self.sizes, self.n_changes)
        )
        return DeltaEncodedSets(
            *metadata, self.changes[np.repeat(mask, self.n_changes)], self.pivot
        )

    def distances(self, other: DeltaEncodedSets) -> Iterator[np.ndarray]:
        """Yield, for each set, the exact size of its symmetric difference with each `other` set."""
        pivot_diff = np.setxor1d(self.pivot, other.pivot, assume_unique=True)
        order = np.argsort(other.changes)
        other_tokens = other.changes[order]
        other_set_indices = offsets_to_segment_ids(lengths_to_offsets(other.n_changes))[
            order
        ]

        def get_distance_adjustments(tokens: np.ndarray) -> np.ndarray:
            """Return -1 for delta tokens on which the pivots differ, and +1 for all others."""
            return np.where(np.isin(tokens, pivot_diff), -1, 1)

        def sum_by_set(set_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(set_indices, values, len(other.ids)).astype(np.int64)

        other_adjustments = get_distance_adjustments(other_tokens)
        self_adjustments = get_distance_adjustments(self.changes)
        pivot_distances = len(pivot_diff) + sum_by_set(
            other_set_indices, other_adjustments
        )
        match_starts = np.searchsorted(other_tokens, self.changes)
        match_counts = (
            np.searchsorted(other_tokens, self.changes, side="right") - match_starts
        )
        for start, end in pairwise(lengths_to_offsets(self.n_changes).tolist()):
            # A token that appears in both deltas cancels out.
            shared = spans(match_starts[start:end], match_counts[start:end])
            yield pivot_distances + self_adjustments[start:end].sum() - 2 * sum_by_set(
                other_set_indices[shared], other_adjustments[shared]
            )

    def links(self, other: DeltaEncodedSets, threshold_pct: int) -> np.ndarray:
        """Return edges as rows of (set id, connected set id, number of matching documents).

        There is at most one row per set, and the edges form the same connected components as the
        full list of matching pairs. `other` must hold either these same sets or none of them.
        """
        edges = []
        component_ids = other.ids.copy()
        match_counts = np.zeros(len(other.ids), np.int64)
        members = zip(self.ids, self.copies, self.sizes, self.distances(other))
        for set_id, copies, size, distance in members:
            is_match = jaccard_slack(size + other.sizes, distance, threshold_pct) >= 0
            if is_match.any():
                matched_components = component_ids[is_match]
                component_ids[
                    np.isin(
                        component_ids,
                        matched_components[
                            matched_components != matched_components.min()
                        ],
                    )
                ] = matched_components.min()
                is_match &= other.ids != set_id
                match_counts[is_match] += copies
                edges.append(
                    (set_id, matched_components.min(), other.copies[is_match].sum())
                )
        other_edges = np.column_stack([other.ids, component_ids, match_counts])[
            match_counts > 0
        ]
        return (
            other_edges
            if self.ids[0] == other.ids[0]
            else np.vstack([other_edges, *edges])
        )
