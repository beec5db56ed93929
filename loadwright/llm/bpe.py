"""Byte-pair encoding in linear time by backtracking, and decoding by an offset table.

One Aho-Corasick pass over the bytes finds the longest token that starts at
each position. The encoder takes these greedily, but a token is accepted only
if it is compatible with the one before it: if merging both byte strings
together would give exactly this pair. When no shorter token fits either, the
last token is taken back. The first sequence that reaches the end is the one
that merging in rank order gives.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of
from loadwright.llm.worker_memory import keep_one
from loadwright.llm.wordwise import PLAIN_WORD, WordwiseEncoder

TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Token ids gathered at once when decoding.
DECODE_IDS = 1 << 18
# Text bytes encoded at once: their words take many times as much memory.
ENCODE_BYTES = 1 << 20


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer description, read once on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary.

    Inside, tokens are numbered by merge order (the 256 bytes first), so that
    comparing two numbers tells which token BPE makes earlier.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        names = sorted(letters, key=letters.get) + [a + b for a, b in merges]
        number = {name: k for k, name in enumerate(names)}
        if len(number) != len(names):
            raise ValueError("two merges make the same token; the pair table needs one origin for each")
        self._bytes = [bytes(letters[c] for c in name) for name in names]
        self._lengths = [len(token) for token in self._bytes]
        self._vocabulary_id = [vocabulary[name] for name in names]
        self._halves = [(k, k) for k in range(256)] + [(number[a], number[b]) for a, b in merges]
        self._merged = {pair: 256 + k for k, pair in enumerate(self._halves[256:])}
        self._compatible: dict[tuple[int, int], bool] = {}
        by_bytes = {token: k for k, token in enumerate(self._bytes)}
        self._shorter = [next((by_bytes[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in by_bytes), -1)
                         for token in self._bytes]
        self._automaton = ahocorasick.Automaton()
        for k, token in enumerate(self._bytes):
            self._automaton.add_word(token.decode("latin-1"), (len(token), k))
        self._automaton.make_automaton()

        # Whole strings such as an end-of-text mark, which bypass the split pattern.
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        marks = "|".join(regex.escape(s) for s in sorted(self._special, key=len, reverse=True))
        self._special_split = regex.compile(f"({marks})") if marks else None
        self._words = WordwiseEncoder(lambda pieces: map(self.encode_piece, pieces))

        texts = dict(zip(self._vocabulary_id, self._bytes, strict=True))
        texts.update({k: content.encode() for content, k in self._special.items()})
        table = [texts.get(k, b"") for k in range(max(texts) + 1)]
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in table])]).astype(np.int64)
        self._blob = np.frombuffer(b"".join(table), np.uint8)

    def _fits(self, left: int, right: int) -> bool:
        """Whether BPE over the bytes of both tokens would give exactly this pair.

        Merges are undone from the latest to the earliest on both sides of the
        seam. If the two tokens facing each other there could have merged
        earlier than a merge already undone, BPE would have crossed the seam.
        """
        pair = left, right
        latest, answer = len(self._halves), None
        while answer is None:
            if self._merged.get((left, right), latest) < latest:
                answer = False
            elif max(left, right) < 256:
                answer = True
            elif left > right:
                latest, left = left, self._halves[left][1]
            else:  # of equal merges BPE makes the left one first, so an equal rank crosses the seam
                latest, right = right + 1, self._halves[right][0]
        if len(self._compatible) > 1_000_000:
            self._compatible.clear()
        self._compatible[pair] = answer
        return answer

    def _merge(self, data: bytes) -> list[int]:
        size, lengths, compatible = len(data), self._lengths, self._compatible
        longest = [0] * size
        for end, (length, token) in self._automaton.iter(data.decode("latin-1")):
            longest[end - length + 1] = token  # ends ascend, so the longest match stays
        token = longest[0]
        if lengths[token] == size:
            return [token]
        open_ends = [True] * (size + 1)
        tokens: list[int] = []
        at = 0
        while at < size:
            end = at + lengths[token]
            if open_ends[end] and (not tokens or (fits if (fits := compatible.get((tokens[-1], token))) is not None
                                                  else self._fits(tokens[-1], token))):
                tokens.append(token)
                at = end
                token = longest[at] if at < size else -1
            elif self._shorter[token] >= 0:
                token = self._shorter[token]
            else:  # nothing continues from here: take the last token back and try a shorter one
                open_ends[at] = False
                token = tokens.pop()
                at -= lengths[token]
        return tokens

    def encode_piece(self, piece: str) -> bytes:
        """The packed ids of a short text, without a look at the cache of words."""
        if piece[:1] != "\n" and PLAIN_WORD.fullmatch(piece):
            return array("I", [self._vocabulary_id[t] for t in self._merge(piece.encode())]).tobytes()
        ids: list[int] = []
        for part in self._special_split.split(piece) if self._special_split else [piece]:
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word in SPLIT.findall(part):
                    ids += [self._vocabulary_id[t] for t in self._merge(word.encode())]
        return array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        return self._words.encode(texts)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that form no character become U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        out = []
        for start in range(0, len(ids), DECODE_IDS):
            part = ids[start:start + DECODE_IDS]
            begins = self._offsets[part]
            lengths = self._offsets[part + 1] - begins
            ends = np.cumsum(lengths)
            out.append(self._blob[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", "replace")


def codec_for(description: str) -> BytePairCodec:
    """The worker's codec for a vocabulary."""
    return keep_one(("codec", description), lambda: BytePairCodec(description))


def encode_batches(batches: Iterator[pa.RecordBatch], description: str) -> Iterator[pa.RecordBatch]:
    codec = codec_for(description)
    for batch in slices(batches, max_bytes=ENCODE_BYTES):
        ids = codec.encode(texts_of(batch))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], description: str) -> Iterator[pa.RecordBatch]:
    codec = codec_for(description)
    for batch in slices(batches, "ids"):
        texts = [codec.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def encode_documents(docs: DataFrame, description: str) -> DataFrame:
    """doc_id and ids (packed little-endian unsigned 32-bit integers) of each row of docs.

    Reads only doc_id and text; a null text has no tokens, equal rows give
    equal rows.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: encode_batches(batches, description), f"doc_id {_id_type(docs)}, ids binary")


def decode_documents(encoded: DataFrame, description: str) -> DataFrame:
    """doc_id and text of each row of packed token ids; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: decode_batches(batches, description), f"doc_id {_id_type(encoded)}, text string")


def round_trip(docs: DataFrame, description: str) -> DataFrame:
    """doc_id, packed ids and the text decoded from them, in one pass over docs."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in encode_batches(batches, description):
            for decoded in decode_batches(iter([encoded]), description):
                ids = encoded.slice(0, decoded.num_rows)
                encoded = encoded.slice(decoded.num_rows)
                yield pa.RecordBatch.from_arrays([*ids.columns, decoded.column("text")], ["doc_id", "ids", "text"])
    return docs.select("doc_id", "text").mapInArrow(both, f"doc_id {_id_type(docs)}, ids binary, text string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them, for each document."""
    coded = round_trip(read_documents(spark, folder), tokenizer_json())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
