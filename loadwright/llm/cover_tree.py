"""Cover trees over unit vectors, and finding near pairs by walking two of them together.

Each level divides the nodes above it into balls of half the radius; a node's
centre is also the centre of its first child. When two nodes are so far apart
that no members can be near, the pair is dropped with all below it. When they
are so close that all members must be near, it is accepted as a whole.
"""

from __future__ import annotations

import io

import numpy as np

# From the first radius at which balls can usually be told apart, down to single vectors.
RADII = (0.25, 0.125, 0.0625)
_ROUNDING = 1e-6
_PAIRS_AT_ONCE = 1 << 18


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """Unit vectors in the order of the tree, each with an id and a weight.

    Every level is given by where its nodes start and their radii; members lie
    side by side, the centre first. `group` names a vector of the tree that
    each one is connected with by near pairs.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, weights: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]],
                 group: np.ndarray | None = None):
        self.points, self.ids, self.weights, self.levels, self.group = points, ids, weights, levels, group

    @classmethod
    def grow(cls, points: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> CoverTree:
        cosines = points @ points.T
        nodes, levels = [np.arange(len(points))], []
        for radius in RADII:
            parts, radii = [], []
            for members in nodes:
                while len(members):
                    row = cosines[members[0], members]
                    inside = row >= 1 - radius * radius / 2
                    inside[0] = True
                    parts.append(members[inside])
                    radii.append(row[inside].min() if len(members) > 1 else 1.0)
                    members = members[~inside]
            nodes = parts
            sizes = np.array([len(part) for part in parts])
            levels.append((np.cumsum(sizes) - sizes, np.where(sizes > 1, distance(np.array(radii)), 0.0)))
        order = np.concatenate(nodes)
        levels.append((np.arange(len(points)), np.zeros(len(points))))
        # A level's members keep their places when it is divided further, so its starts stay right.
        return cls(points[order], ids[order], weights[order], levels)

    def save(self) -> bytes:
        data = io.BytesIO()
        np.savez(data, self.points, self.ids, self.weights, self.group, *[part for level in self.levels for part in level])
        return data.getvalue()

    @classmethod
    def load(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as file:
            points, ids, weights, group, *levels = (file[name] for name in file.files)
        return cls(points, ids, weights, list(zip(levels[::2], levels[1::2], strict=True)), group)


def _children(one: np.ndarray, other: np.ndarray, starts: tuple, below: tuple) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the given pairs of nodes."""
    (first, count), (other_first, other_count) = (
        (np.searchsorted(b, s[nodes]), np.searchsorted(b, np.append(s, size)[nodes + 1]) - np.searchsorted(b, s[nodes]))
        for nodes, (s, size), b in ((one, starts[0], below[0]), (other, starts[1], below[1])))
    pairs = count * other_count
    place = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    wide = np.repeat(other_count, pairs)
    return np.repeat(first, pairs) + place // wide, np.repeat(other_first, pairs) + place % wide


def near_pairs(one: CoverTree, other: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector of `one`, the weight of near vectors in `other`; and pairs of vectors that link the trees.

    The pairs stand for all near ones: members of a node that is part of an
    accepted pair are near its centre.
    """
    limit = float(distance(np.array(cosine)))
    weight, total = np.zeros(len(one.points), np.int64), np.append(0, np.cumsum(other.weights))
    links: list[tuple[np.ndarray, np.ndarray]] = []
    a = b = None
    for level, ((starts, radii), (other_starts, other_radii)) in enumerate(zip(one.levels, other.levels, strict=True)):
        if level == 0:  # the widest balls, all at once
            cosines = one.points[starts] @ other.points[other_starts].T
            reach = np.minimum(limit + radii + other_radii.max() + _ROUNDING, 2)
            a, b = np.nonzero(cosines >= (1 - reach * reach / 2)[:, None])
            near = cosines[a, b]
        else:
            above = one.levels[level - 1][0], other.levels[level - 1][0]
            a, b = _children(a, b, ((above[0], len(one.points)), (above[1], len(other.points))), (starts, other_starts))
            near = np.concatenate([np.einsum("ij,ij->i", one.points[starts[a[k:k + _PAIRS_AT_ONCE]]],
                                             other.points[other_starts[b[k:k + _PAIRS_AT_ONCE]]])
                                   for k in range(0, len(a), _PAIRS_AT_ONCE)] or [np.empty(0)])
        apart, around = distance(near), radii[a] + other_radii[b]
        accepted = np.where(around > 0, apart + around <= limit - _ROUNDING, near >= cosine)
        nodes, partners = a[accepted], b[accepted]
        ends = np.append(other_starts, len(other.points))
        added = np.bincount(nodes, total[ends[partners + 1]] - total[ends[partners]], len(starts)).astype(np.int64)
        weight += np.repeat(added, np.diff(np.append(starts, len(one.points))))
        links.append((starts[nodes], other_starts[partners]))
        undecided = ~accepted & (around > 0) & (apart - around <= limit + _ROUNDING)
        a, b = a[undecided], b[undecided]
    return weight, *map(np.concatenate, zip(*links, strict=True))


def connect(tree: CoverTree, cosine: float) -> None:
    """Set the tree's groups: the first vector that each one is connected with through near pairs."""
    _, a, b = near_pairs(tree, tree, cosine)
    for starts, radii in tree.levels:  # members of a ball this small are all near its centre
        sizes = np.diff(np.append(starts, len(tree.points)))
        small = radii <= float(distance(np.array(cosine))) - _ROUNDING
        a = np.append(a, np.repeat(starts[small], sizes[small]))
        b = np.append(b, np.flatnonzero(np.repeat(small, sizes)))
    group = np.arange(len(tree.points))
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        for ends in (a, b, group[a], group[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == group).all():
            tree.group = group
            return
        group = new
