"""Signature trees for similarity search over a bounded number of token sets.

Each node stores the bitwise OR of the token bitmaps in its subtree and the range of their set sizes.
This bounds the overlap between any two sets drawn from two subtrees, so a dual-tree traversal can
prune whole pairs of subtrees.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from peerloom.llm.batches import lengths_to_offsets

BITMAP_BITS = 1 << 15
_SIGNATURE_BITS_PER_TOKEN = 4


@dataclass(slots=True, eq=False)
class Node:
    bitmap: int
    smallest: int
    largest: int
    # Maximums over the sets in this subtree: tokens in the bitmap, and tokens that collided with a set bit.
    most_shared: int
    most_folded: int
    # A representative set, and whether the whole subtree is known to be in its connected component.
    member: int
    united: bool = True
    children: tuple["Node", ...] = ()

    @classmethod
    def above(cls, left: "Node", right: "Node") -> "Node":
        return cls(
            left.bitmap | right.bitmap,
            min(left.smallest, right.smallest),
            max(left.largest, right.largest),
            max(left.most_shared, right.most_shared),
            max(left.most_folded, right.most_folded),
            left.member,
            united=False,
            children=(left, right),
        )


def compute_signature(tokens: np.ndarray) -> bytes:
    """Return a bitmap of the hashed tokens, about a tenth of their size. Its width is a power of two."""
    bits = max(1 << (_SIGNATURE_BITS_PER_TOKEN * len(tokens) - 1).bit_length(), 64)
    return np.packbits(
        np.bincount(tokens & (bits - 1), minlength=bits).astype(bool)
    ).tobytes()


class SimilarityTraversal(ABC):
    """Uses union-find to connect members whose Jaccard similarity is at least `threshold`.

    Members with equal `labels` start in the same component. Connected members are never compared, so a cluster
    of near-duplicates costs about one comparison per member.
    """

    def __init__(self, labels: Sequence[int], threshold: Fraction):
        self._part, self._whole = threshold.as_integer_ratio()
        root_by_label = {}
        self._parents = [
            root_by_label.setdefault(label, member)
            for member, label in enumerate(labels)
        ]

    @abstractmethod
    def _leaves(self, members: Sequence[int]) -> list[Node]:
        """Return leaf nodes for the members that could match, ordered so that similar sets are adjacent."""

    @abstractmethod
    def _overlap(self, left: Node, right: Node) -> int:
        """Return the overlap used to score two leaves."""

    def group_of(self, member: int) -> int:
        """Return the representative of the connected component that contains `member`."""
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def tree(self, members: Sequence[int]) -> Node | None:
        level = self._leaves(members)
        while len(level) > 1:
            unpaired = level[-1:] if len(level) % 2 else []
            level = [*map(Node.above, level[::2], level[1::2]), *unpaired]
        return level[0] if level else None

    def connect(self, left: Node | None, right: Node | None) -> None:
        """Merge the components of every matching pair of sets across two trees, which may be the same tree."""
        for left_member, right_member, _ in self.links(left, right):
            self._parents[self.group_of(left_member)] = self.group_of(right_member)

    def links(
        self, left: Node | None, right: Node | None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each matching pair of members that is not yet connected, one from each tree, with its overlap."""
        stack = [(left, right)] if left and right else []
        while stack:
            node_a, node_b = stack.pop()
            if not self._may_link(node_a, node_b) or self._all_connected(
                node_a, node_b
            ):
                continue
            if node_a is node_b:
                first, second = node_a.children
                stack += [(first, second), (second, second), (first, first)]
            elif node_a.children or node_b.children:
                stack += [
                    (a, b)
                    for a in node_a.children or (node_a,)
                    for b in node_b.children or (node_b,)
                ]
            elif self._is_enough(
                overlap := self._overlap(node_a, node_b),
                node_a.largest + node_b.largest,
            ):
                yield node_a.member, node_b.member, overlap

    def _is_enough(self, overlap: int, total_size: int) -> bool:
        return self._whole * overlap >= self._part * (total_size - overlap)

    def _may_link(self, left: Node, right: Node) -> bool:
        if self._whole * min(left.largest, right.largest) < self._part * max(
            left.smallest, right.smallest
        ):
            return False
        return self._is_enough(
            _overlap_upper_bound(left, right), left.smallest + right.smallest
        )

    def _all_connected(self, left: Node, right: Node) -> bool:
        same_component = self.group_of(left.member) == self.group_of(right.member)
        return same_component and self._is_united(left) and self._is_united(right)

    def _is_united(self, node: Node) -> bool:
        if not node.united:
            node.united = self._all_connected(*node.children)
        return node.united


def _overlap_upper_bound(left: Node, right: Node) -> int:
    bitmap_bound = (left.bitmap & right.bitmap).bit_count() + min(
        left.most_folded, right.most_folded
    )
    return min(bitmap_bound, left.most_shared, right.most_shared)


class SignaturePrefilter(SimilarityTraversal):
    """Connects candidates using only `signatures` and `sizes`. Allows false positives but no false negatives."""

    def __init__(
        self,
        signatures: Sequence[bytes],
        sizes: Sequence[int],
        labels: Sequence[int],
        threshold: Fraction,
    ):
        super().__init__(labels, threshold)
        self._signatures = signatures
        self._sizes = sizes
        self._width = min(map(len, signatures))

    def _leaves(self, members: Sequence[int]) -> list[Node]:
        return sorted(map(self._leaf, members), key=lambda leaf: leaf.bitmap)

    def _leaf(self, member: int) -> Node:
        folded = np.bitwise_or.reduce(
            np.frombuffer(self._signatures[member], np.uint8).reshape(-1, self._width)
        )
        bitmap = int.from_bytes(folded.tobytes())
        size = self._sizes[member]
        return Node(bitmap, size, size, size, size - bitmap.bit_count(), member)

    def _overlap(self, left: Node, right: Node) -> int:
        return _overlap_upper_bound(left, right)


class SignatureSearch(SimilarityTraversal):
    """Connects sets by exact similarity. `tokens` holds the concatenated non-empty sets, and `sizes` their lengths."""

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        labels: Sequence[int],
        threshold: Fraction,
        bits: int = BITMAP_BITS,
    ):
        super().__init__(labels, threshold)
        self._sizes, self._bits = sizes.tolist(), bits
        self.comparisons = 0

        # Drop tokens that occur in only one set: they add no overlap and would only saturate the bitmaps.
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = (frequencies > 1)[token_ids]
        shared_ids = (np.cumsum(frequencies > 1) - 1)[token_ids[is_shared]]
        self._shared = np.split(
            shared_ids, lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)[1:-1]]
        )

    def _leaves(self, members: Sequence[int]) -> list[Node]:
        members = [member for member in members if len(self._shared[member])]
        members.sort(
            key=lambda member: (
                self._shared[member][0],
                self._sizes[member] - len(self._shared[member]),
            )
        )
        return list(map(self._leaf, members))

    def _leaf(self, member: int) -> Node:
        shared = self._shared[member]
        size = self._sizes[member]
        flags = np.bincount(shared % self._bits).astype(bool)
        bitmap = int.from_bytes(
            np.packbits(flags, bitorder="little").tobytes(), "little"
        )
        return Node(
            bitmap, size, size, len(shared), len(shared) - bitmap.bit_count(), member
        )

    def _overlap(self, left: Node, right: Node) -> int:
        self.comparisons += 1
        return len(
            np.intersect1d(
                self._shared[left.member],
                self._shared[right.member],
                assume_unique=True,
            )
        )
