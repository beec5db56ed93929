"""Ranking documents for search texts by the words they share, rare words counting most.

Documents are reduced to the search terms they hold and how often. Tasks then
take blocks of documents and go through the searches one by one. For a search,
every document gets a mask of the terms it holds; documents with the same mask
form a group, and no member can score more than the sum of its terms' highest
parts in the block. Groups are evaluated from the highest possible score down
until the next one can't reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of
from loadwright.llm.decontamination import words_of
from loadwright.session import materialize

TOP = 10
# Search text handled in one pass over the documents; more text takes more passes.
PASS_BYTES = 16 << 20
# Documents and terms held at once by a task.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_TERMS = 1 << 23
_MASK_BITS = 64
# Documents of the highest groups scored first; each further step takes twice as many.
_FIRST_STEP = 64


class Searches:
    """Distinct terms of each search, as numbers."""

    def __init__(self, ids: pa.Array, texts: list[list[str | None]]):
        self.ids = ids
        self.numbers: dict[bytes, int] = {}
        self.terms = [np.unique(np.fromiter((self.numbers.setdefault(word, len(self.numbers))
                                             for text in parts for word in words_of(text or "")), np.int64))
                      for parts in texts]


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the numbered terms each row holds with how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)  # bounded by PASS_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            sizes, terms, times = [], [], []
            for text in texts_of(batch):
                words = words_of(text)
                found = [(known[word], n) for word, n in Counter(words).items() if word in known]
                sizes.append(len(words))
                terms.append([term for term, _ in found])
                times.append([n for _, n in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "times"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n_terms long, terms array<int>, times array<long>")


class Block:
    """Some documents by term: which ones hold it, and what it adds to the score of each."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, documents: int, all_terms: int):
        self.size = rows.num_rows
        lengths = [10 + 90 * n * documents // all_terms for n in rows["n_terms"].to_pylist()]
        terms, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
        held = np.diff(rows["terms"].combine_chunks().offsets.to_numpy())
        docs = np.repeat(np.arange(self.size), held)
        parts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.array(lengths, np.int64)[docs]))
        order = np.argsort(terms, kind="stable")
        self._terms, self._docs, self._parts = terms[order], docs[order], parts[order]

    def holding(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = np.searchsorted(self._terms, [term, term + 1])
        return self._docs[start:end], self._parts[start:end]

    def best(self, terms: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores; all of the `top` best that score at least `least` are among them."""
        held = [h for h in map(self.holding, terms.tolist()) if len(h[0]) and h[1].max() > 0]
        if not held:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        masks = np.zeros((-(-len(held) // _MASK_BITS), self.size), np.uint64)
        for k, (docs, _) in enumerate(held):
            masks[k // _MASK_BITS, docs] |= np.uint64(1 << k % _MASK_BITS)
        order = np.lexsort(masks) if len(masks) > 1 else np.argsort(masks[0], kind="stable")
        masks = masks[:, order]
        starts = np.flatnonzero(np.concatenate([[True], (masks[:, 1:] != masks[:, :-1]).any(axis=0)]))
        groups = masks[:, starts]
        highest = np.zeros(len(starts), np.int64)
        for k, (_, parts) in enumerate(held):
            highest += parts.max() * (groups[k // _MASK_BITS] >> np.uint64(k % _MASK_BITS) & np.uint64(1)).astype(np.int64)
        sizes = np.diff(np.append(starts, self.size))
        by_bound = np.argsort(-highest, kind="stable")
        by_bound = by_bound[highest[by_bound] >= max(least, 1)]
        reached = np.cumsum(sizes[by_bound])
        found, scores, done, step = [], [], 0, _FIRST_STEP
        while done < len(by_bound) and highest[by_bound[done]] >= least:
            end = max(done + 1, int(np.searchsorted(reached, (reached[done - 1] if done else 0) + step, "right")))
            chosen = by_bound[done:end]
            within = np.arange(sizes[chosen].sum()) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen])
            docs = np.sort(order[np.repeat(starts[chosen], sizes[chosen]) + within])
            total = np.zeros(len(docs), np.int64)
            for holders, parts in held:
                at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
                total += np.where(holders[at] == docs, parts[at], 0)
            found.append(docs)
            scores.append(total)
            done, step = end, 2 * step
            so_far = np.concatenate(scores)
            if len(so_far) >= top:
                least = max(least, int(np.partition(so_far, -top)[-top]))
        docs, scores = np.concatenate(found or [[]]).astype(np.int64), np.concatenate(scores or [[]]).astype(np.int64)
        good = scores >= max(least, 1)
        return docs[good], scores[good]


def _rank(counted: DataFrame, searches: Searches, item_type: str, top: int) -> DataFrame:
    """item_id, doc_id and score of the best documents in each block, for every search."""
    spark = counted.sparkSession
    totals = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    documents, all_terms = totals[0], totals[1] or 1
    holding = np.zeros(len(searches.numbers), np.int64)
    counts = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counts["term"].to_numpy()] = counts["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((searches.ids, searches.terms, weights))  # bounded by PASS_BYTES
    names = ["item_id", "doc_id", "score"]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, weights = shared.value
        least = [0] * len(terms)  # what a document has to score, by the blocks before

        def finish(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(rows).combine_chunks()
            block, doc_ids = Block(table, weights, documents, all_terms), table["doc_id"].combine_chunks()
            for k, wanted in enumerate(terms):
                docs, scores = block.best(wanted, least[k], top)
                if not len(docs):
                    continue
                found = pa.table([ids.take(pa.array([k] * len(docs))), doc_ids.take(pa.array(docs)), pa.array(scores)], names)
                found = found.take(pc.sort_indices(found, [("score", "descending"), ("doc_id", "ascending")])[:top])
                if found.num_rows == top:
                    least[k] = found["score"][-1].as_py()
                yield from found.combine_chunks().to_batches()

        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= BLOCK_TERMS or sum(b.num_rows for b in waiting) >= BLOCK_DOCUMENTS:
                yield from finish(waiting)
                waiting, held = [], 0
        if held:
            yield from finish(waiting)

    id_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(rank, f"item_id {item_type}, doc_id {id_type}, score long")


def best_documents(docs: DataFrame, searches: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `top` best documents for each search.

    Reads doc_id and text of docs, and item_id and text of searches. Terms are
    runs of digits, ASCII letters and everything outside ASCII, with A-Z in
    lower case; a null text has none. Equal scores are ranked by ascending
    doc_id. Documents that share no term of any weight with a search are not
    returned for it, so a search without terms, like an empty table, gives no
    rows. Rows of searches with equal item_id (null included) form one search;
    repeated rows of docs are ranked apart.
    """
    items = searches.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    item_type = searches.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        part = part.groupBy("item_id").agg(F.collect_list("text").alias("texts")).toArrow().combine_chunks()
        wanted = Searches(pa.concat_arrays(part["item_id"].chunks or [pa.array([], part["item_id"].type)]),
                          part["texts"].to_pylist())
        ranked = _rank(materialize(count_terms(docs, wanted.numbers)), wanted, item_type, top)
        found = ranked if found is None else found.union(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return best_documents(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
