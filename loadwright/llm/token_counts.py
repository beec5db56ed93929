"""Token counts that follow edits without encoding a document again.

A document's pre-tokens, each a word with the white space before it, are the
leaves of a tree whose nodes sum lengths and token counts. An edit descends by
length to the leaves it touches, encodes only these and the neighbours that
their boundaries may join with, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadwright.llm.batches import slices, texts_of
from loadwright.llm.bpe import codec_for
from loadwright.llm.wordwise import RUN_AND_WORD, WORD_AND_MARKS

# A leaf grown past this length by edits is split again.
LONGEST_LEAF = 4096
MAX_CACHED_PIECES = 600_000


class PieceCounts(dict):
    """Number of tokens of each pre-token seen so far."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        super().__init__()
        self._encode_piece = encode_piece

    def __missing__(self, piece: str) -> int:
        if len(self) > MAX_CACHED_PIECES:
            self.clear()
        parts = WORD_AND_MARKS.fullmatch(piece)  # a word's tokens end before the marks after it
        found = self[piece] = self[parts[1]] + self[parts[2]] if parts else len(self._encode_piece(piece)) // 4
        return found


class TokenTree:
    """The token count of a text under edits."""

    def __init__(self, text: str, counts: PieceCounts):
        self._counts = counts
        self.encoded = len(text)  # characters encoded so far
        self._build(RUN_AND_WORD.findall(text))

    def _build(self, leaves: list[str]) -> None:
        size = 1 << max(0, len(leaves) - 1).bit_length()
        self._leaves, self._size = leaves + [""] * (size - len(leaves)), size
        # Rows: lengths and token counts. Node k has children 2k and 2k + 1; leaves start at `size`.
        self._sums = np.zeros((2, 2 * size), np.int64)
        self._sums[0, size:size + len(leaves)] = np.fromiter(map(len, leaves), np.int64, len(leaves))
        self._sums[1, size:size + len(leaves)] = np.fromiter(
            (sum(map(self._counts.__getitem__, RUN_AND_WORD.findall(x))) if len(x) > LONGEST_LEAF else self._counts[x]
             for x in leaves), np.int64, len(leaves))
        while size > 1:
            self._sums[:, size // 2:size] = self._sums[:, size:2 * size:2] + self._sums[:, size + 1:2 * size:2]
            size //= 2

    @property
    def tokens(self) -> int:
        return int(self._sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at position (or the last one), and where it starts."""
        node, start = 1, 0
        position = min(position, int(self._sums[0, 1]) - 1)
        while node < self._size:
            node *= 2
            left = int(self._sums[0, node])
            if position - start >= left:
                start, node = start + left, node + 1
        return node - self._size, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Put new in place of the characters from start to end (exclusive), both cut to the text."""
        length = int(self._sums[0, 1])
        start, end = min(max(start, 0), length), min(max(end, start, 0), length)
        if not length:
            self.encoded += len(new)
            self._build(RUN_AND_WORD.findall(new))
            return
        # The character before the edit and the one after it belong to what may change.
        first, offset = self._leaf_at(max(0, start - 1))
        last, last_start = self._leaf_at(end)
        if last_start + len(self._leaves[last]) == end:  # at the end of the text
            last = max(first, last)
        region = "".join(self._leaves[first:last + 1])
        region = region[:start - offset] + new + region[end - offset:]
        self.encoded += len(region)
        pieces = RUN_AND_WORD.findall(region)
        if len(region) > LONGEST_LEAF:
            self._build([x for x in self._leaves[:first] if x] + pieces + [x for x in self._leaves[last + 1:] if x])
            return
        self._leaves[first:last + 1] = [region] + [""] * (last - first)
        low, high = first + self._size, last + self._size
        self._sums[:, low:high + 1] = 0
        self._sums[:, low] = len(region), sum(map(self._counts.__getitem__, pieces))
        while low > 1:
            low, high = low // 2, high // 2
            self._sums[:, low:high + 1] = (self._sums[:, 2 * low:2 * high + 2:2]
                                           + self._sums[:, 2 * low + 1:2 * high + 2:2])


def recount_edited(docs: DataFrame, description: str) -> DataFrame:
    """Token counts of each row before and after its edits.

    docs has doc_id, text and edits: an array of start, end (code points, end
    exclusive) and text, applied one after another, each to the result of those
    before. Returns doc_id, n_tokens, n_tokens_edited, n_chars_edited and
    n_encoded_again (characters encoded because of edits). Null texts, edits
    and replacements count as empty.
    """
    names = ["doc_id", "n_tokens", "n_tokens_edited", "n_chars_edited", "n_encoded_again"]

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(codec_for(description).encode_piece)
        for batch in slices(batches):
            rows = []
            for text, edits in zip(texts_of(batch), batch.column("edits").to_pylist(), strict=True):
                tree = TokenTree(text, counts)
                before = tree.tokens
                for edit in edits or []:
                    if edit is not None:
                        tree.replace(edit["start"] or 0, edit["end"] or 0, edit["text"] or "")
                rows.append((before, tree.tokens, len(tree.text), tree.encoded - len(text)))
            columns = [pa.array([row[k] for row in rows], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "edits").mapInArrow(
        recount, f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in names[1:]))
