"""Encoding long texts by looking up their space-separated pieces.

A byte-level tokenizer splits text before it merges bytes, and its split
pattern always ends a token before white space that follows a visible character,
and before the last character of a run of white space. Pieces cut there, at
spaces and line breaks, can therefore be encoded alone and joined. Words repeat, so most pieces come from a cache and
only new ones reach the encoder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

# The tokenizer's white space (Unicode White_Space).
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A space or line break inside or at the end of a white-space run: cutting there would split a token.
# A line break after a space could be cut, but would look like one after a word once the spaces are gone.
UNSAFE_SPACE = re.compile(r"\s[ \n](?!\S)| \n")
RUN_AND_WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# Letters that every version of Unicode calls letters; the pattern never splits a run of them.
PLAIN_WORD = re.compile("[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
MARKS = ".,;:!?"
WORD_AND_MARKS = re.compile(f"({PLAIN_WORD.pattern})([{MARKS}]+)")


class _Started(NamedTuple):
    """A text's first word, which has no space before it, and the ids of the rest."""

    first: str
    rest: list[bytes]


class WordwiseEncoder:
    """Encode texts piece by piece through a bounded cache.

    encode_pieces maps a list of pieces to the packed token ids of each;
    encode_words does the same for words of letters only, given without the
    character before them (a space or a line break), which may be faster together.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]],
                 encode_words: Callable[[list[str], str], Iterable[bytes]] | None = None, max_cached: int = 600_000):
        self._encode_pieces = encode_pieces
        self._encode_words = encode_words or (
            lambda words, before: encode_pieces([before + word for word in words]))
        self._max_cached = max_cached
        # Keyed by the word, for the piece " word"; a key that begins with a line break is the piece itself.
        self._spaced: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}  # the last full cache, from which words still in use are taken over
        self._marks: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._spaced) > self._max_cached // 2:
            self._earlier, self._spaced = self._spaced, {}
        found, unknown = [], []  # each text's ids piece by piece, and where they are still to be learnt
        known = self._spaced.get
        for text in texts:
            if UNSAFE_SPACE.search(text):
                found.append(list(self._encode_pieces(RUN_AND_WORD.findall(text))))
                continue
            first, *words = text.replace("\n", " \n").split(" ")
            ids = list(map(known, words))
            if None in ids:
                unknown.append((ids, [(k, words[k]) for k, value in enumerate(ids) if value is None]))
            found.append(ids)
            if first:
                found[-1] = _Started(first, ids)
        self._learn({word for _, gaps in unknown for _, word in gaps})
        for ids, gaps in unknown:
            for k, word in gaps:
                ids[k] = self._spaced[word]
        firsts = [ids.first for ids in found if isinstance(ids, _Started)]
        starts = iter(self._encode_pieces(firsts))
        return [next(starts) + b"".join(ids.rest) if isinstance(ids, _Started) else b"".join(ids) for ids in found]

    def _learn(self, new: set[str]) -> None:
        """Cache the ids of new words, each with the space before it."""
        spaced, earlier = self._spaced, self._earlier
        if earlier:
            spaced.update([(word, earlier[word]) for word in new if word in earlier])
            new = new.difference(earlier)
        # "word," is the word's tokens and then the marks' tokens: encode each word once.
        stems = {word: word.rstrip(MARKS) for word in new}
        wanted = [stem for stem in set(stems.values()).difference(spaced) if PLAIN_WORD.fullmatch(stem)]
        spaced.update(zip([stem for stem in wanted if stem[0] != "\n"],
                          self._encode_words([stem for stem in wanted if stem[0] != "\n"], " "), strict=True))
        lines = [stem[1:] for stem in wanted if stem[0] == "\n"]
        spaced.update(zip(["\n" + word for word in lines], self._encode_words(lines, "\n"), strict=True))
        others = []
        for word, stem in stems.items():
            if stem == word or stem not in spaced or not PLAIN_WORD.fullmatch(stem):
                if word not in spaced:
                    others.append(word)
            else:
                marks = word[len(stem):]
                if marks not in self._marks:
                    if len(self._marks) > 10_000:
                        self._marks.clear()
                    self._marks[marks], = self._encode_pieces([marks])
                spaced[word] = spaced[stem] + self._marks[marks]
        spaced.update(zip(others, self._encode_pieces(
            [word if word[:1] == "\n" else " " + word for word in others]), strict=True))
