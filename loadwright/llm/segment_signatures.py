"""Signatures that any two similar shingle sets have in common.

Two sets whose Jaccard similarity is at least 0.75 differ in at most a seventh
of their summed sizes. Shingles are dealt into more segments than that by their
hash, so some segments hold the same shingles in both sets: their contents are
the signatures. The number of segments depends on a band of sizes.

Cost decides the allocation. A difference changes one segment, so of a set's
signatures only one more than the differences possible are needed, and each set
passes over the rest, commonest first. A set whose shingles fall into too few
segments is given half as many wider ones, of which one differs by at most one
shingle; it is indexed with its content and with each shingle left out.

The lowest bit of a signature tells an odd slot from an even one (a set is in at
most two slots, which follow each other), the next one marks wide segments.
"""

from __future__ import annotations

import numpy as np

from loadwright.llm.shingles import scramble

# Similar: 100 * shared >= 75 * united.
SIMILAR_PERCENT = 75
WIDE = 2
SKETCH_WORDS = 8
_SALT, _DELETIONS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x5851F42D4C957F2D)


def differences(size: int, other: int) -> int:
    """The most shingles that similar sets of these sizes can differ in."""
    return (size + other) * (100 - SIMILAR_PERCENT) // (100 + SIMILAR_PERCENT)


def _largest_partner(size: int) -> int:
    return size * 100 // SIMILAR_PERCENT


def slots_of(size: int) -> list[tuple[int, int]]:
    """Slots in which a set of this size meets partners, with the most differences there.

    Slot k is for pairs whose smaller set has from 2**k to 2**(k+1) - 1 shingles.
    """
    band = size.bit_length() - 1
    slots = [(band, differences(size, _largest_partner(size)))]
    below = (1 << band) - 1
    if below and _largest_partner(below) >= size:
        slots.append((band - 1, differences(size, below)))
    return [(slot, most) for slot, most in slots if most > 0]  # sets without differences are equal


def segments_in(slot: int) -> int:
    """Enough segments that nearly every set fills more than it can have differences."""
    return (1 << slot) * (2 if slot < 6 else 1)


def most_spare(slot: int) -> int:
    """How many signatures beyond those needed a set takes at most, from its first filled segments on."""
    return (1 << slot) * 3 // 10 if slot < 9 else (1 << slot) // 10


def _deal(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)


def _starts(segment: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))


def _marked(signs: np.ndarray, slot: int, wide: int = 0) -> np.ndarray:
    return signs & ~np.uint64(3) | np.uint64(slot & 1 | wide)


def signatures(hashes: np.ndarray) -> np.ndarray:
    """Signatures of a set of ascending hashes."""
    found = []
    weights = scramble(hashes + _SALT)
    for slot, most in slots_of(len(hashes)) if len(hashes) else []:
        segment = _deal(hashes, segments_in(slot))
        starts, used = _starts(segment), most + 1 + most_spare(slot)
        end = starts[used] if len(starts) > used else len(hashes)
        place = segment[starts[:used]] * _SALT + np.uint64(slot)
        found.append(_marked(scramble(np.add.reduceat(weights[:end], starts[:used]) ^ scramble(place)), slot))
        if len(starts) <= most:
            found.append(_marked(_with_deletions(hashes, weights, slot), slot, WIDE))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def spare_signatures(hashes: np.ndarray) -> list[int]:
    """How many signatures a set may pass over in its even and in its odd slot, wide segments apart."""
    spare = [0, 0]
    for slot, most in slots_of(len(hashes)) if len(hashes) else []:
        filled = len(_starts(_deal(hashes, segments_in(slot))))
        spare[slot & 1] = min(most_spare(slot), max(0, filled - most - 1))
    return spare


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each of 512 buckets: whether it holds an odd number of shingles.

    Every bit in which two sketches differ takes at least one shingle that only
    one of the sets has, so sketches can rule a pair out but never wrongly.
    """
    odd = np.bincount((hashes & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _with_deletions(hashes: np.ndarray, weights: np.ndarray, slot: int) -> np.ndarray:
    """Contents of wide segments, whole and with each one shingle left out."""
    smaller = (2 << slot) - 1
    segments = differences(smaller, _largest_partner(smaller)) // 2 + 1
    segment = _deal(hashes, segments)
    whole = np.zeros(segments, np.uint64)
    np.add.at(whole, segment.astype(np.int64), weights)
    place = scramble(np.arange(segments, dtype=np.uint64) * _DELETIONS + np.uint64(slot))
    less = whole[segment.astype(np.int64)] - weights
    return np.concatenate([scramble(whole ^ place), scramble(less ^ place[segment.astype(np.int64)])])
