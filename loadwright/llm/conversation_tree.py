"""The tree of openings that conversations share, for training on each shared part once.

A node is a distinct sequence of first turns. Conversations are first grouped
by digests of whole blocks of turns, each digest covering all blocks before it
as well. Where all conversations that share the blocks before a block also
share the block, its turns have the same members and need no more work. Only
blocks in which siblings differ are taken apart and grouped turn by turn.

Sums over a node's subtree need no walk along the tree. The conversation with
the smallest id owns all nodes of which it is the smallest member; those are
the end of its own path. So a subtree is made of what its members own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.session import materialize

BLOCK_TURNS = 4
ROOT = b""
WORD = r"[^\x20\x09-\x0D]+"
_DIGEST_BYTES = 16
_BATCH_ROWS = 4096


def _digest(value: Column) -> Column:
    return F.unhex(F.md5(value))


def _ordered_turns(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Digest and length of every turn, conversation by conversation in order, each led by a row without digest."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    id_type = turns.schema["conv_id"].dataType
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), _digest(content).alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    heads = turns.select("conv_id").union(members.select(F.col("conv_id").cast(id_type))).where(
        "conv_id is not null").distinct()
    return (rows.withColumn("is_turn", F.lit(True))
            .unionByName(heads.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest")
            .select("conv_id", "digest", "words"))


def _blocks(ordered: DataFrame, block_turns: int) -> DataFrame:
    """One row for each block of each conversation.

    path is the digest of all turns up to the block's end and before that of
    the blocks before it; depth counts the turns before the block. The root is
    a block without turns. Rows pass one by one, so a conversation of any
    length needs no more memory than a block.
    """
    names = ["conv_id", "depth", "before", "path", "digests", "words"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, depth, before, digests, words = None, 0, ROOT, [], []

        def block() -> tuple:
            joined = b"".join(digests)
            return conversation, depth, before, hashlib.md5(before + joined).digest(), joined, words

        for batch in batches:
            for conv_id, digest, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or len(digests) == block_turns:
                    if digests:
                        yield block()
                    before, depth = (ROOT, 0) if digest is None else (block()[3], depth + len(digests))
                    digests, words = [], []
                if digest is None:
                    conversation = conv_id
                    yield conv_id, 0, None, ROOT, b"", []
                else:
                    digests.append(digest)
                    words.append(length)
        if digests:
            yield block()

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = cut(batches)
        while part := list(islice(rows, _BATCH_ROWS)):
            columns = zip(*part, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    id_type = ordered.schema["conv_id"].dataType.simpleString()
    types = [pa.int64() if id_type == "bigint" else None, pa.int64(), pa.binary(), pa.binary(), pa.binary(),
             pa.list_(pa.int32())]
    return ordered.mapInArrow(in_batches, f"conv_id {id_type}, depth long, before binary, path binary, digests binary, "
                                          "words array<int>")


def _by_turn(blocks: DataFrame, totals: dict[str, str]) -> DataFrame:
    """id, parent, depth and words of every node, with totals over its members: min or sum by column of blocks."""
    def total() -> list[Column]:
        return [getattr(F, how)(name).alias(name) for name, how in totals.items()]

    whole = blocks.groupBy("path").agg(*[F.first(c).alias(c) for c in ("before", "depth", "digests", "words")], *total())
    siblings = whole.groupBy("before").agg((F.count(F.lit(1)) > 1).alias("differ"))
    marked = whole.join(siblings.where("differ"), "before", "left")

    def upto(turn: Column) -> Column:
        joined = F.concat("before", F.substring("digests", F.lit(1), turn * _DIGEST_BYTES))
        return F.when(turn == 0, F.col("before")).otherwise(_digest(joined))

    nth = F.col("nth")
    turns = (marked.withColumn("nth", F.explode(F.sequence(F.lit(1), F.size("words")))).where(F.size("words") > 0)
             .select(upto(nth).alias("id"), upto(nth - 1).alias("parent"), (F.col("depth") + nth).alias("depth"),
                     F.element_at("words", nth).alias("words"), "differ", *totals))
    node = ["id", "parent", "depth", "words"]
    apart = turns.where("differ").groupBy(node).agg(*total())
    root = whole.where(F.size("words") == 0).select(
        F.col("path").alias("id"), F.col("before").alias("parent"), "depth", F.lit(0).alias("words"), *totals)
    return root.unionByName(turns.where("differ is null").drop("differ")).unionByName(apart)


def _last_turns(blocks: DataFrame) -> DataFrame:
    """id of the node that each conversation ends with, and a SHA-256 of the conversations that end there.

    Ids are hashed one after another in ascending order, so any number of
    conversations may end at one node.
    """
    ends = (blocks.groupBy("conv_id").agg(F.max_by("path", F.struct("depth", F.size("words"))).alias("id"))
            .repartition("id").sortWithinPartitions("id", "conv_id").select("id", F.col("conv_id").cast("string")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running, done = None, None, []
        for batch in batches:
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == last:
                    running.update(f",{conv_id}".encode())
                else:
                    if running:
                        done.append((last, running.hexdigest()))
                    last, running = node, hashlib.sha256(conv_id.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), ["id", "ends_sha256"])
                done = []
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([running.hexdigest()])], ["id", "ends_sha256"])
    return ends.mapInArrow(digest, "id binary, ends_sha256 string")


def shared_openings(turns: DataFrame, members: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0).

    turns has conv_id, turn, role and text; members may name further
    conversations, which count even without turns. Turns are taken in order of
    turn, null first; turns of equal number by role, then by content. A null
    role or text equals an empty one, and a null conv_id belongs to no
    conversation. Other columns are ignored; without conversations there are
    no rows.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes of the subtree, itself
    included), saved_tokens (words that the subtree's nodes spare by holding
    each turn once) and ends_sha256 (of the ids of conversations ending here).
    """
    members = turns.select("conv_id").limit(0) if members is None else members
    blocks = materialize(_blocks(_ordered_turns(turns, members), block_turns)).withColumn("n_convs", F.lit(1).cast("long"))
    nodes = materialize(_by_turn(blocks, {"conv_id": "min", "n_convs": "sum"}))

    children = nodes.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    own = (nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
           .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
           .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth"))  # the nodes that one conversation owns
    own = materialize(own.withColumn("leaves_below", F.sum("leaf").over(from_here))
                      .withColumn("saved_below", F.sum("saved").over(from_here)))
    owned = own.groupBy("conv_id").agg(F.sum("leaf").alias("leaves_owned"), F.sum("saved").alias("saved_owned"))
    weighted = blocks.join(owned, "conv_id", "left").fillna(0, ["leaves_owned", "saved_owned"])
    within = _by_turn(weighted, {"leaves_owned": "sum", "saved_owned": "sum"}).select(
        "id", F.col("leaves_owned").alias("leaves_within"), F.col("saved_owned").alias("saved_within"))

    def below(what: str) -> Column:
        return F.col(f"{what}_below") + F.col(f"{what}_within") - F.col(f"{what}_owned")

    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (own.join(within, "id").join(owned, "conv_id").join(parents, "parent", "left").join(_last_turns(blocks), "id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", below("leaves").alias("n_leaves"),
                    below("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
