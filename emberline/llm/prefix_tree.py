"""Prefix tree over sorted token sets, used for set similarity search within a tile.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
Probes traverse the tree in batches. A probe is pruned from a subtree as soon as its remaining
tokens, or those of the subtree's longest set, are too few to reach the required overlap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from emberline.llm.arrays import lengths_to_offsets

MAX_PROBE_CELLS = 32 * 1024**2
_SHORTEST_CUT = 64


@dataclass
class Node:
    """A tree node whose incoming edge holds tokens shared by every set in its subtree."""

    edge: np.ndarray
    ending_here: list[int]
    smallest_size: int
    longest_rest: int
    children: list["Node"] = field(default_factory=list)


class PrefixTree:
    """An index of non-empty sets of token ids, each sorted in ascending order.

    A set's size may exceed its array length, because tokens unique to that set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.roots: list[Node] = []
        sorted_ids = sorted(
            range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()
        )
        stack = [(self.roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, group in groupby(set_ids, lambda i: sets[i][depth]):
                group = list(group)
                # Split long edges so that probes can be pruned early.
                window = slice(depth, depth + max(_SHORTEST_CUT, 4 * depth))
                edge = _common_prefix(sets[group[0]][window], sets[group[-1]][window])
                suffix_lengths = [len(sets[i]) - depth - len(edge) for i in group]
                n_terminal = suffix_lengths.count(0)
                siblings.append(
                    Node(
                        edge,
                        group[:n_terminal],
                        sizes[group].min(),
                        max(suffix_lengths),
                    )
                )
                stack.append(
                    (siblings[-1].children, group[n_terminal:], depth + len(edge))
                )

    def similar(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        owned_token_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(set index, probe indices)` for pairs with Jaccard similarity >= `threshold`.

        A pair is emitted only if `owned_token_mask` is true for its first common token. This
        prevents duplicates when the same pair appears in multiple tiles.
        """
        batch_size = max(MAX_PROBE_CELLS // len(owned_token_mask), 1)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, matches in self._descend(
                probes[batch], sizes[batch], threshold, owned_token_mask
            ):
                yield set_id, start + matches

    def _descend(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        owned_token_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_ids = np.arange(len(probes))
        vocab_size = len(owned_token_mask)
        ends = lengths_to_offsets([len(probe) for probe in probes])[1:]
        token_probe_ids = np.repeat(probe_ids, np.diff(ends, prepend=0))
        tokens = np.concatenate(probes)
        sorted_keys = token_probe_ids * vocab_size + tokens
        membership = np.zeros((vocab_size, len(probes)), dtype=bool)
        membership[tokens, token_probe_ids] = True
        numerator = threshold.numerator
        denominator = threshold.denominator

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (
                overlap * (denominator + numerator)
                >= (sizes[active] + size) * numerator
            )

        stack = [(root, probe_ids, np.zeros_like(probe_ids)) for root in self.roots]
        while stack:
            node, active, prev_overlap = stack.pop()
            hits = membership[node.edge].take(active, axis=1)
            overlap = prev_overlap + hits.sum(axis=0)
            remaining = ends[active] - sorted_keys.searchsorted(
                active * vocab_size + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            is_candidate = meets_threshold(max_overlap, active, node.smallest_size)
            is_first_hit = is_candidate & (prev_overlap == 0) & (overlap > 0)
            if is_first_hit.any():
                is_candidate[is_first_hit] = owned_token_mask[
                    node.edge[hits[:, is_first_hit].argmax(axis=0)]
                ]
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                stack += [(child, active, overlap) for child in node.children]
                for set_id in node.ending_here:
                    yield set_id, active[
                        meets_threshold(overlap, active, self.sizes[set_id])
                    ]


def _common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    length = min(len(left), len(right))
    return left[: np.append(left[:length] != right[:length], True).argmax()]
