"""Links between similar sets by a prefix-tree join."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np


class Node:
    """A run of items that the sets below it share, and what is known about these sets."""

    __slots__ = ("items", "children", "ends", "least", "most", "member")

    def __init__(self, items: list[int], size: int, member: int):
        self.items, self.children, self.ends = items, {}, -1
        self.least = self.most = size
        self.member = member  # one of the sets below if all are linked with one another, else -1


class PrefixTree:
    """Sets in a tree of their ordered items, joined with each new set.

    The join walks the tree once for all sets: what a new set shares with a run of items
    counts for every set below. A subtree is left when the items still to come, on either
    side, can't reach the overlap needed, and when all of its sets are linked with the new one
    already, directly or through others. The groups so found are exact; links within a group
    beyond the first ones are not looked for.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.root = Node([], 0, -1)
        self.sizes: list[int] = []
        self.parent: list[int] = []

    def find(self, member: int) -> int:
        parent = self.parent
        while parent[member] != member:
            parent[member] = member = parent[parent[member]]
        return member

    def add(self, items: list[int]) -> None:
        """Join a set with those in the tree, then store it."""
        member = len(self.parent)
        self.parent.append(member)
        self.sizes.append(len(items))
        self._join(items, member)
        self._insert(items, member)

    def _join(self, items: list[int], member: int) -> None:
        own, size, percent = set(items), len(items), self.percent
        stack = [(child, 0, 0) for child in self.root.children.values()]
        while stack:
            node, shared, depth = stack.pop()
            if node.member >= 0 and self.find(node.member) == self.find(member):
                continue
            shared += len(own.intersection(node.items))
            depth += len(node.items)
            to_come = min(size - bisect_right(items, node.items[-1]), node.most - depth)
            if (100 + percent) * (shared + to_come) < percent * (size + node.least):
                continue
            if node.ends >= 0 and (100 + percent) * shared >= percent * (size + depth):
                self.parent[self.find(node.ends)] = self.find(member)
            # the branch that goes on with an item of the new set is walked first
            stack += sorted(((c, shared, depth) for c in node.children.values()), key=lambda s: s[0].items[0] in own)

    def _insert(self, items: list[int], member: int) -> None:
        node, at, size = self.root, 0, len(items)
        while at < size:
            child = node.children.get(items[at])
            if child is None:
                child = node.children[items[at]] = Node(items[at:], size, member)
                child.ends = member
                return
            run, same = child.items, 1
            most = min(len(run), size - at)
            if run[:most] == items[at:at + most]:
                same = most
            else:
                while run[same] == items[at + same]:
                    same += 1
            if same < len(run):
                upper = Node(run[:same], size, child.member)
                upper.least, upper.most = child.least, child.most
                upper.children[run[same]] = child
                child.items = run[same:]
                node.children[items[at]] = child = upper
            child.least, child.most = min(child.least, size), max(child.most, size)
            if child.member >= 0 and self.find(child.member) != self.find(member):
                child.member = -1
            node, at = child, at + same
        if node.ends < 0:
            node.ends = member


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the place of one that stands for its group: sets whose Jaccard similarity reaches ``percent``
    per cent are in one group, directly or through others. Empty sets are alone.

    Items are ordered by how many of the sets hold them, most first, so that similar sets share long paths.
    """
    used, place, counts = np.unique(np.concatenate(sets) if sets else [], return_inverse=True, return_counts=True)
    rank = np.empty(len(used), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(used))
    ordered = np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])
    tree = PrefixTree(percent)
    for items in ordered:
        tree.add(np.sort(items).tolist())
    return [tree.find(i) for i in range(len(sets))]
