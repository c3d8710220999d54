"""A prefix tree of ordered sets for Jaccard similarity threshold search.

Each set is an integer bitset, with its first element in the highest bit. Paths are compressed, so
an edge holds a run of elements, and computing its overlap with a query is one AND and a popcount.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction


def min_overlap_fraction(threshold: Fraction) -> tuple[int, int]:
    """Return the minimum ratio of overlap to summed set sizes, as (numerator, denominator)."""
    return (threshold / (1 + threshold)).as_integer_ratio()


@dataclass
class _Node:
    label: int
    smallest_set: float = math.inf
    longest_rest: int = 0
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[tuple[int, int]] = field(default_factory=list)


class PrefixTree:
    """A set index that computes a query's overlap with each shared prefix only once.

    A set's ``size`` may exceed its bit count, since elements unique to that set can be omitted.
    """

    def __init__(self, threshold: Fraction):
        self._root = _Node(0)
        self._needed, self._out_of = min_overlap_fraction(threshold)

    def insert(self, key: int, bits: int, size: int) -> None:
        """Store a set under ``key``."""
        node = self._root
        while bits:
            leading_bit = bits.bit_length()
            child = node.children.get(leading_bit) or _Node(bits)
            split_bit = (child.label ^ bits).bit_length()
            common_prefix = child.label >> split_bit << split_bit
            if common_prefix != child.label:
                child.label ^= common_prefix
                max_suffix_size = child.label.bit_count() + child.longest_rest
                child = _Node(
                    common_prefix,
                    child.smallest_set,
                    max_suffix_size,
                    {child.label.bit_length(): child},
                )
            node.children[leading_bit] = child
            node, bits = child, bits ^ common_prefix
            node.smallest_set = min(node.smallest_set, size)
            node.longest_rest = max(node.longest_rest, bits.bit_count())
        node.ending.append((key, size))

    def similar_to(self, bits: int, size: int) -> Iterator[int]:
        """Yield the keys of stored sets whose Jaccard similarity to the query meets the threshold.

        A subtree is pruned if even its smallest set cannot meet the threshold given an upper bound
        on the overlap: the overlap so far, plus the smaller of the query's remaining elements and
        the subtree's longest suffix.
        """
        numerator = self._needed
        denominator = self._out_of
        stack = [(self._root, 0)]
        while stack:
            parent, parent_overlap = stack.pop()
            for node in parent.children.values():
                overlap = parent_overlap + (bits & node.label).bit_count()
                for key, other_size in node.ending:
                    if overlap * denominator >= numerator * (size + other_size):
                        yield key
                if node.children:
                    suffix_mask = (node.label & -node.label) - 1
                    max_overlap = overlap + min(
                        node.longest_rest, (bits & suffix_mask).bit_count()
                    )
                    if max_overlap * denominator >= numerator * (
                        size + node.smallest_set
                    ):
                        stack.append((node, overlap))
