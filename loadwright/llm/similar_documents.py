"""Groups of documents that share most of their five-word shingles, found exactly.

Documents are represented by their sets of shingles, equal sets by one key.
Sets that share a signature (see segment_signatures) are candidates. Inside a
group of candidates every set is first compared with the smallest key. What is
left are pairs that could still join two separate components, and only those
are compared in a second round, so a large group of copies costs one comparison
for each member. Before texts are compared, sizes and parity sketches rule out
most pairs that are not similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of
from loadwright.llm.components import connected_components
from loadwright.llm.segment_signatures import (SIMILAR_PERCENT, SKETCH_WORDS, WIDE, parity_sketch, signatures,
                                               spare_signatures)
from loadwright.llm.shingles import Shingler
from loadwright.llm.worker_memory import keep_one
from loadwright.operators.sizing import join_checked
from loadwright.session import materialize, shuffle_partitions


def _key_of(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (null for an empty set), spare signatures and sketch of each row."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = keep_one("shingles", Shingler)
        for batch in slices(batches):
            sets = [shingles(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_key_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([spare_signatures(s) for s in sets], pa.list_(pa.int32())),
                 pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "spare", "sketch"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {id_type}, n_shingles long, set_key long, spare array<int>, sketch array<long>")


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """set_key, size, spare and sketch of each different set that has shingles."""
    return (sets.where("set_key is not null").groupBy("set_key")
            .agg(F.first("n_shingles").alias("size"), F.first("spare").alias("spare"), F.first("sketch").alias("sketch")))


def _may_be_similar(one: str, other: str) -> Column:
    """Whether sizes and sketches of two rows, given by their aliases, allow their sets to be similar."""
    size, other_size = F.col(f"{one}.size"), F.col(f"{other}.size")
    apart = sum((F.bit_count(F.col(f"{one}.sketch")[k].bitwiseXOR(F.col(f"{other}.sketch")[k]))
                 for k in range(SKETCH_WORDS)), F.lit(0))
    return ((100 * F.least(size, other_size) >= SIMILAR_PERCENT * F.greatest(size, other_size))
            & ((100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * (size + other_size)))


def _pack(signs: np.ndarray) -> bytes:
    """Ascending numbers byte plane by byte plane: the leading bytes repeat and compress well."""
    return signs.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _by_group(signs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (signature, key) pairs in order, and whether another key has the same signature."""
    order = np.lexsort((keys, signs))
    signs, keys = signs[order], keys[order]
    new = np.concatenate([[True], (signs[1:] != signs[:-1]) | (keys[1:] != keys[:-1])]) if len(signs) else []
    signs, keys = signs[new], keys[new]
    same = signs[1:] == signs[:-1]
    return signs, keys, np.concatenate([[False], same]) | np.concatenate([same, [False]])


def shared_signatures(docs: DataFrame) -> DataFrame:
    """signature and set_key of all sets that share a signature with a different set.

    Most signatures occur once. They are sent as packed arrays to the task that
    owns their part of the hash range, which keeps those that occur again.
    Signatures shared inside one batch are kept at once; a single entry then
    stands for the batch, so a very common signature stays small where it meets.
    """
    parts = shuffle_partitions(docs.sparkSession)
    names = ["part", "known", "signatures", "keys", "owners"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = keep_one("shingles", Shingler)
        for nth, batch in enumerate(slices(batches)):
            sets = {_key_of(s): s for s in map(shingles, texts_of(batch)) if len(s)}
            signs = [signatures(s) for s in sets.values()]
            if not signs:
                continue
            found, keys, shared = _by_group(
                np.concatenate(signs), np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in signs]))
            first = np.concatenate([[True], found[1:] != found[:-1]])
            part = (found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            cuts = np.searchsorted(part[first], np.arange(parts + 1))
            single, owners = found[first], keys[first]
            rows = [(k, False, single[a:b], owners[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            if shared.any():
                rows.append((nth % parts, True, found[shared], keys[shared]))
            for k, known, signs_, keys_ in rows:
                table, places = np.unique(keys_, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([known]), pa.array([_pack(signs_)], pa.binary()),
                     pa.array([table.tobytes()], pa.binary()),
                     pa.array([places.astype(np.uint32 if len(table) > 1 << 16 else np.uint16).tobytes()])], names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            for _, known, signs, table, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                signs, table = _unpack(signs), np.frombuffer(table, np.int64)
                keys = table[np.frombuffer(places, np.uint32 if len(table) > 1 << 16 else np.uint16)]
                if known:
                    yield pa.RecordBatch.from_arrays([pa.array(signs.view(np.int64)), pa.array(keys)], out)
                else:
                    waiting.append((signs, keys))
        if waiting:
            signs, keys, shared = _by_group(*map(np.concatenate, zip(*waiting, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(signs[shared].view(np.int64)), pa.array(keys[shared])], out)

    out = ["signature", "set_key"]
    packed = docs.select("text").mapInArrow(
        sign, "part int, known boolean, signatures binary, keys binary, owners binary")
    return packed.repartitionById(parts, F.col("part")).mapInArrow(meet, "signature long, set_key long")


def _without_common(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """shared without the commonest signatures of each set, as many as it has to spare.

    Two similar sets share more signatures than either has to spare. So in the
    order from common to rare that all sets follow, the rarest signature that
    they share stays with both.
    """
    shared = materialize(shared.distinct())
    groups = shared.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    slot = F.col("signature").bitwiseAND(1).cast("int")
    wide = F.col("signature").bitwiseAND(WIDE)
    order = Window.partitionBy("set_key", slot, wide).orderBy(F.desc("n"), "signature")  # no longer than the set
    return (shared.join(groups, "signature").join(sets.select("set_key", "spare"), "set_key")
            .withColumn("place", F.row_number().over(order)).where((wide > 0) | (F.col("place") > F.col("spare")[slot]))
            .select("signature", "set_key"))


def texts_for(docs: DataFrame, sets: DataFrame, keys: DataFrame) -> DataFrame:
    """set_key and the compressed text of one document that has that set, for the given keys.

    Texts take less room than their sets when they are moved to be compared.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in slices(batches):
            texts = [compressor.compress(text.encode()) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array(texts, pa.binary())],
                                             ["set_key", "packed"])
    one_each = sets.join(keys, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    chosen = join_checked(docs.select("doc_id", "text"), one_each, "doc_id")
    return chosen.select("set_key", "text").mapInArrow(pack, "set_key long, packed binary")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of set keys whose sets are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, decompressor = keep_one("shingles", Shingler), zstandard.ZstdDecompressor()
        last_key, last = None, None  # pairs of one key often follow each other
        for batch in batches:
            similar = []
            for key, *packed in zip(*(batch.column(c).to_pylist() for c in ("a", "one", "other")), strict=True):
                if key != last_key:
                    last_key, last = key, shingles(decompressor.decompress(packed[0]).decode())
                other = shingles(decompressor.decompress(packed[1]).decode())
                shared = len(np.intersect1d(last, other, assume_unique=True))
                similar.append(100 * shared >= SIMILAR_PERCENT * (len(last) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    one = join_checked(texts.select(F.col("set_key").alias("a"), F.col("packed").alias("one")), pairs, "a")
    both = one.join(texts.select(F.col("set_key").alias("b"), F.col("packed").alias("other")), "b")
    return both.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _keys_in(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sizes and sketches allow them to be similar."""
    return (pairs.join(sets.alias("one"), F.col("a") == F.col("one.set_key"))
            .join(sets.alias("other"), F.col("b") == F.col("other.set_key"))
            .where(_may_be_similar("one", "other")).select("a", "b"))


def _still_open(shared: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in separate components that share a signature, as far as they may be similar.

    Components are paired first. Many signatures are shared by exactly the same
    components and one of them says as much as all, so that a family of texts
    isn't paired anew for each signature it has in common with another.
    """
    member = sets.join(labels, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "size", "sketch", F.coalesce("component", "set_key").alias("component"))
    member = materialize(member)
    met = shared.join(member.select("set_key", "component"), "set_key").groupBy("signature", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = F.xxhash64("component")
    among = met.groupBy("signature").agg(F.count(F.lit(1)).alias("components"), F.sum("n").alias("n"), F.bit_xor(mixed).alias("x"),
                                         F.sum(F.shiftright(mixed, 24)).alias("y"))
    # Two sets alone with a signature have been compared already.
    chosen = among.where("components > 1 and n > 2").groupBy("components", "x", "y").agg(F.min("signature").alias("signature"))
    extent = member.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.min("size").alias("smallest"),
                                             F.max("size").alias("size"), F.first("sketch").alias("sketch"))
    met = materialize(met.join(chosen.select("signature"), "signature").join(extent, "component")
                      .withColumn("group", F.struct("members", "component")))
    one, other = met.alias("one"), met.alias("other")
    # Some sizes have to match; where both are single sets, their sketches as well.
    fits = ((100 * F.col("one.size") >= SIMILAR_PERCENT * F.col("other.smallest"))
            & (100 * F.col("other.size") >= SIMILAR_PERCENT * F.col("one.smallest"))
            & ((F.col("other.members") > 1) | _may_be_similar("one", "other")))
    apart = one.join(other, (F.col("one.signature") == F.col("other.signature")) & (F.col("one.group") < F.col("other.group")) & fits
                     ).select(F.col("one.component").alias("few"), F.col("other.component").alias("many")).distinct()
    # Members of the smaller component go first; those of the larger join only where they may be similar.
    return (apart.join(member.alias("one"), F.col("few") == F.col("one.component"))
            .join(member.alias("other"), (F.col("many") == F.col("other.component")) & _may_be_similar("one", "other"))
            .select(F.least("one.set_key", "other.set_key").alias("a"), F.greatest("one.set_key", "other.set_key").alias("b")))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by similarity) of each row.

    Reads doc_id and text. A null text, or one without words, has no shingles
    and is its own component. Equal texts are similar; so are repeated rows.
    """
    sets = materialize(shingle_sets(docs))
    distinct_sets = materialize(_distinct_sets(sets))
    shared = materialize(_without_common(shared_signatures(docs), distinct_sets))
    # The set that meets the most others is likeliest to be similar to them: an unedited original.
    groups = shared.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    central = materialize(shared.join(groups, "signature").groupBy("set_key").agg(F.sum("n").alias("n")))
    first = (shared.join(central, "set_key").groupBy("signature")
             .agg(F.max(F.struct("n", "set_key")).alias("top")).select("signature", F.col("top.set_key").alias("a")))
    stars = materialize(_possible(
        shared.join(first, "signature").where("a <> set_key").select("a", F.col("set_key").alias("b")).distinct(),
        distinct_sets))
    links = materialize(similar_pairs(stars, materialize(texts_for(docs, sets, _keys_in(stars)))))
    labels = connected_components(links)

    open_pairs = _still_open(shared, distinct_sets, labels).join(
        stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    open_pairs = materialize(open_pairs)
    more = materialize(similar_pairs(open_pairs, materialize(texts_for(docs, sets, _keys_in(open_pairs)))))
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    grouped = (sets.select("doc_id", "n_shingles", "set_key").join(labels, sets.set_key == labels.node, "left")
               .withColumn("component", F.coalesce("component", "set_key")))
    smallest = (grouped.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of docs, unchanged, without those similar to a document of smaller doc_id in their group."""
    others = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_groups(read_documents(spark, folder))
