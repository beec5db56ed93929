"""Hashed word shingles of whole texts."""

from __future__ import annotations

import re

import numpy as np

SHINGLE_WORDS = 5
# A long text is hashed in blocks of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_BLANK = re.compile(rb"[ \t-\r]")


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit changes about half of the output bits."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(33)


class Shingler:
    """Hashes of the distinct shingles of a text, ascending, as 64-bit integers.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle has one, its whole sequence; a text
    without words has none.
    """

    def __init__(self, words: int = SHINGLE_WORDS):
        self._width = words
        self._weights = scramble(np.arange(1, 257, dtype=np.uint64))  # one for each byte value
        self._in_word = np.array([_BLANK.match(bytes([b])) is None for b in range(256)])
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        self._powers, self._inverses = (
            np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(size, base, np.uint64))])
            for base in (_FACTOR, _INVERSE))

    def _word_hashes(self, data: bytes) -> np.ndarray:
        """A polynomial hash of each word, from running sums over all bytes."""
        letters = np.frombuffer(data, np.uint8)
        if len(letters) > len(self._powers):
            self._grow(2 * len(letters))
        inside = np.zeros(len(letters) + 2, bool)
        inside[1:-1] = self._in_word[letters]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(self._weights[letters] * self._powers[:len(letters)], out=sums[1:])
        return scramble((sums[edges[1::2]] - sums[edges[::2]]) * self._inverses[edges[::2]])

    def __call__(self, text: str) -> np.ndarray:
        data, blocks, start = text.encode().lower(), [], 0
        while start < len(data) or not blocks:
            cut = _BLANK.search(data, start + BLOCK_BYTES)
            end = cut.end() if cut else len(data)
            blocks.append(self._word_hashes(data[start:end]))
            start = end
        hashes = np.concatenate(blocks) if len(blocks) > 1 else blocks[0]
        if not len(hashes):
            return hashes
        width = min(self._width, len(hashes))
        joined = np.full(len(hashes) - width + 1, width, np.uint64)
        for k in range(width):
            joined = joined * _FACTOR + hashes[k:len(hashes) - width + 1 + k]
        joined = np.sort(scramble(joined))
        return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]
