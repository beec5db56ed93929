"""Finding benchmark passages in training documents through an index per shard.

A benchmark item is searched as windows of 13 consecutive words; an item of
fewer words is one window. Each task indexes its documents in shards of about a
million words and looks all windows up at once. The stretches covered by any
window are merged; a document is contaminated if they hold at least a
twentieth of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of
from loadwright.llm.fm_index import FMIndex
from loadwright.session import materialize

WINDOW_WORDS = 13
CONTAMINATED_PART = 20
SHARD_WORDS = 1_000_000
# Benchmark text looked up in one pass over the documents; more text takes more passes.
PASS_BYTES = 64 << 20

# Words are digits, letters a-z and everything outside ASCII, after lower-casing A-Z.
_TO_WORDS = bytes(b if chr(b).isdigit() or chr(b).islower() or b >= 128 else b + 32 if chr(b).isupper() else 32
                  for b in range(128)) + bytes(range(128, 256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split()


class _Numbers(dict):
    """Numbers words from 1 in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self) + 1
        return found


class Windows:
    """The windows of benchmark items, each distinct one once; an item may have no id."""

    def __init__(self, items: list[tuple[str | None, str]], width: int = WINDOW_WORDS):
        numbers, rows, self.items = _Numbers(), {}, []
        for item, text in items:
            found = [numbers[word] for word in words_of(text)]
            for k in range(max(1, len(found) - width + 1) if found else 0):
                window = found[k:k + width]
                row = rows.setdefault((*[0] * (width - len(window)), *window), len(rows))
                if item is not None:
                    self.items.append((row, item))
        self.words = list(numbers)
        self.phrases = np.array(list(rows), np.int64).reshape(len(rows), width)
        self.lengths = (self.phrases > 0).sum(axis=1)


def search_shard(texts: list[str], windows: Windows) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """For each text its number of words, the merged stretches of words hit, and the items found."""
    numbers = _Numbers()
    place = {text: k for k, text in enumerate(dict.fromkeys(texts))}  # copies are indexed once
    documents = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                 for words in map(words_of, place)]
    stretches: list[list[tuple[int, int]]] = [[] for _ in documents]
    items: list[set[str]] = [set() for _ in documents]
    here = np.array([0, *(numbers.get(word, 0) for word in windows.words)])
    phrases = here[windows.phrases]
    possible = np.flatnonzero((phrases > 0).sum(axis=1) == windows.lengths)
    if len(possible) and numbers:
        index = FMIndex(documents, len(numbers))
        low, high = index.search(phrases[possible], windows.lengths[possible])
        counts = high - low
        window = np.repeat(possible, counts)
        within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = index.locate(np.repeat(low, counts) + within)
        change = np.zeros(index.size + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + windows.lengths[window], -1)
        covered = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
        begins, ends = (np.flatnonzero(np.diff(covered) == step) for step in (1, -1))
        for begin, end, k in zip(begins.tolist(), ends.tolist(),
                                 (np.searchsorted(index.starts, begins, "right") - 1).tolist(), strict=True):
            start = int(index.starts[k])
            stretches[k].append((begin - start, end - start))
        owners: dict[int, list[str]] = {}
        for row, item in windows.items:
            owners.setdefault(row, []).append(item)
        where = np.unique(np.stack([np.searchsorted(index.starts, at, "right") - 1, window]), axis=1)
        for k, row in where.T.tolist():
            items[k].update(owners.get(row, ()))
    return [(len(documents[k]), stretches[k], items[k]) for k in (place[text] for text in texts)]


def _joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


_STATE = "n_words long, stretches array<struct<start long, end long>>, items array<string>"
_STRETCHES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _search(batches: Iterator[pa.RecordBatch], windows: Windows, keep_text: bool) -> Iterator[pa.RecordBatch]:
    """Look windows up in shards of documents, adding to what earlier passes found."""
    def finish(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        shard = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        found = search_shard(texts_of(shard), windows)
        before = zip(shard.column("stretches").to_pylist(), shard.column("items").to_pylist(), strict=True)
        state = [(n, _joined(new + [(s["start"], s["end"]) for s in old]), sorted(items | set(old_items)))
                 for (n, new, items), (old, old_items) in zip(found, before, strict=True)]
        columns = [pa.array([s[0] for s in state], pa.int64()),
                   pa.array([[{"start": a, "end": b} for a, b in s[1]] for s in state], _STRETCHES),
                   pa.array([s[2] for s in state], pa.list_(pa.string()))]
        own = ["doc_id", "text"] if keep_text else ["doc_id"]
        return pa.RecordBatch.from_arrays([*map(shard.column, own), *columns],
                                          [*own, "n_words", "stretches", "items"])

    waiting, held = [], 0
    for batch in slices(batches, max_bytes=1 << 20):
        if batch.num_rows:
            waiting.append(batch)
            held += batch.column("text").nbytes
            if held >= 6 * SHARD_WORDS:  # a word and the space after it take about six bytes
                yield finish(waiting)
                waiting, held = [], 0
    if waiting:
        yield finish(waiting)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each row of docs shares with the benchmark.

    Returns doc_id, n_words, stretches (merged ranges of words, end exclusive)
    and items (ids as strings, ascending). Reads doc_id and text of docs, and
    item_id and text of benchmark. Null texts have no words; items without
    words, or an empty benchmark, match nothing; repeated rows stay apart. The
    text of an item without id is searched as well, and only its id is missing.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = docs.select("doc_id", "text", F.array().cast("array<struct<start:bigint,end:bigint>>").alias("stretches"),
                        F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(row) for row in part.collect()]))
        last = k == passes - 1
        columns = f"doc_id {id_type}, {'' if last else 'text string, '}{_STATE}"
        found = found.mapInArrow(lambda batches, w=windows, keep=not last: _search(batches, w.value, keep), columns)
        if not last:
            found = materialize(found)
    return found


def removal_spans(text: str, stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words as ranges of code points of the text."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [(words[start][0], words[end - 1][1]) for start, end in stretches]


def with_contamination(found: DataFrame) -> DataFrame:
    """Add n_hit (words in any stretch) and contaminated to the result of find_passages."""
    hit = F.aggregate("stretches", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    found = found.withColumn("n_hit", hit)
    return found.withColumn("contaminated",
                            (F.col("n_hit") > 0) & (CONTAMINATED_PART * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs, unchanged, that are not contaminated; rows without doc_id stay."""
    found = with_contamination(find_passages(docs, benchmark))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that contaminates it."""
    found = find_passages(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
    return with_contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
