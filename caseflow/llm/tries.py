"""Similar sets found by walking a prefix tree that stores each shared start once."""

from __future__ import annotations

import numpy as np


class SetTrie:
    """A prefix tree over sets of integers, most widely shared members first.

    Sets are sorted as paths; each keeps only the part of its path that the set
    before it lacks, as a branch hanging at some depth of an earlier branch.
    """

    def __init__(self, sets: list[np.ndarray]):
        members, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(members), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(members))
        paths = np.split(rank[places], np.cumsum([len(s) for s in sets])[:-1])
        paths = [np.sort(p) for p in paths]
        self.order = sorted(range(len(sets)), key=lambda k: paths[k].astype(">u4").tobytes())
        self.paths = [paths[k] for k in self.order]
        self.sizes = np.array([len(p) for p in self.paths])
        self.width = len(members)
        self._hang()

    def _hang(self) -> None:
        """Find each branch's depth and parent, and group branches by their level."""
        count = len(self.paths)
        self.depth, self.parent, level = np.zeros(count, np.int64), np.full(count, -1), np.zeros(count, np.int64)
        open_branches = [0]
        for k in range(1, count):
            a, b = self.paths[k - 1], self.paths[k]
            size = min(len(a), len(b))
            apart = np.flatnonzero(a[:size] != b[:size])
            depth = self.depth[k] = apart[0] if len(apart) else size
            while open_branches and self.depth[open_branches[-1]] >= depth:
                open_branches.pop()
            if open_branches:
                self.parent[k] = open_branches[-1]
                level[k] = level[open_branches[-1]] + 1
            open_branches.append(k)
        kept = [p[d:] for p, d in zip(self.paths, self.depth)]
        self.tokens = np.concatenate(kept)
        self.starts = np.concatenate(([0], np.cumsum([len(p) for p in kept])))
        self.longest, self.shortest = self.sizes.copy(), self.sizes.copy()
        for k in range(count - 1, 0, -1):
            if (up := self.parent[k]) >= 0:
                self.longest[up] = max(self.longest[up], self.longest[k])
                self.shortest[up] = min(self.shortest[up], self.shortest[k])
        by_level = np.argsort(level, kind="stable")
        self.levels = np.split(by_level, np.cumsum(np.bincount(level))[:-1])

    def similar(self, k: int, percent: int) -> np.ndarray:
        """Sorted places of the sets whose Jaccard similarity with set ``k`` is at least ``percent``.

        A branch starts from the overlap its parent had at that depth. It is
        left out, with all that hangs on it, once even a full match of what
        remains could not reach the overlap that its shortest set needs.
        """
        held = np.zeros(self.width, bool)
        held[self.paths[k]] = True
        matches = np.concatenate(([0], np.cumsum(held[self.tokens])))
        size, found = len(self.paths[k]), []
        base, alive = np.zeros(len(self.paths), np.int64), np.zeros(len(self.paths), bool)
        for branches in self.levels:
            up, depth = self.parent[branches], self.depth[branches]
            rooted = up < 0
            branches, up, depth, rooted = (x[rooted | alive[up]] for x in (branches, up, depth, rooted))
            shared = np.where(rooted, 0, base[up] + matches[self.starts[up] + depth - self.depth[up]]
                              - matches[self.starts[up]])
            most = np.minimum(size, shared + self.longest[branches] - depth)
            able = (100 + percent) * most >= percent * (size + self.shortest[branches])
            branches, shared = branches[able], shared[able]
            if not len(branches):
                break
            base[branches], alive[branches] = shared, True
            overlap = shared + matches[self.starts[branches + 1]] - matches[self.starts[branches]]
            found.append(branches[(100 + percent) * overlap >= percent * (size + self.sizes[branches])])
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _within_reach(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Places of the sets that chains of shared rare members connect; sets without any are left out.

    Two sets with ``percent`` similarity have a member in common among the first
    ones of both, whatever the order (the prefix filter). With the rarest
    members first, frequent ones that many sets hold by chance connect nothing.
    """
    sizes = np.array([len(s) for s in sets])
    members, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((places, counts[places], owners))
    early = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes) <= np.repeat(sizes - -(-percent * sizes // 100), sizes)
    places = places[order]
    used = early & (counts[places] > 1)
    places, owners = places[used], owners[used]
    labels = np.arange(len(sets))
    while True:
        least = np.full(len(members), len(sets))
        np.minimum.at(least, places, labels[owners])
        merged = labels.copy()
        np.minimum.at(merged, labels[owners], least[places])
        merged = merged[labels]
        while (merged[merged] != merged).any():
            merged = merged[merged]
        if (merged == labels).all():
            break
        labels = merged
    by_label = np.argsort(labels, kind="stable")
    return [found for found in np.split(by_label, np.flatnonzero(np.diff(labels[by_label])) + 1) if len(found) > 1]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set; sets that a chain of similar sets connects share one.

    Only sets within reach of each other share a tree. Memory is that of the
    trees and one label per set: links are merged as they are found and never
    listed.
    """
    out = np.arange(len(sets))
    for near in _within_reach(sets, percent):
        out[near] = near[_linked_in_tree([sets[k] for k in near], percent)]
    return out


def _linked_in_tree(sets: list[np.ndarray], percent: int) -> np.ndarray:
    trie = SetTrie(sets)
    labels = np.arange(len(sets))
    for k in range(len(sets)):
        near = np.unique(labels[trie.similar(k, percent)])
        if len(near) > 1:
            labels[np.isin(labels, near)] = near[0]
    out = np.empty(len(sets), np.int64)
    out[trie.order] = labels
    return out
