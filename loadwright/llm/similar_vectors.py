"""Groups of embeddings that point the same way, found exactly.

Equal vectors are taken together first. The others are dealt to cells around a
few of them and, in parts of bounded size, made into cover trees. Cells that
are too far apart to share a near pair are never compared; the trees of all
others are walked in pairs. A tree's task adds up the links of each vector, so
that large groups of copies are counted without listing their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents
from loadwright.llm.components import connected_components
from loadwright.llm.cover_tree import CoverTree, connect, distance, near_pairs
from loadwright.llm.shared_files import locate, new_file
from loadwright.session import materialize, scratch_path

SIMILAR_COSINE = 0.9
TREE_VECTORS = 2048
# Bound of the cells, whose centres every task knows, and of the trees one task compares with its own.
MOST_CELLS = 1024
PARTNERS = 64


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of length 1; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _list_array(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _in_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each vector with the number of the nearest centre and its distance from it."""
    width = centres.shape[1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _unit(batch.column("vector"), width) @ centres.T
            cell = cosines.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance(cosines[np.arange(len(cell)), cell]))],
                [*batch.schema.names, "cell", "away"])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(deal, f"{fields}, cell int, away double")


def _trees(celled: DataFrame, sizes: dict[int, int], width: int, cosine: float) -> DataFrame:
    """cell and file of every cover tree; a cell with many vectors has several."""
    folder = scratch_path(celled.sparkSession, "vector-trees")
    parts = F.array(*[F.lit(-(-sizes.get(cell, 0) // TREE_VECTORS)) for cell in range(max(sizes) + 1)])
    part = F.pmod(F.xxhash64("id"), F.element_at(parts, F.col("cell") + 1))

    def grow(table: pa.Table) -> pa.Table:
        tree = CoverTree.grow(_unit(_list_array(table["vector"]), width), table["id"].to_numpy(), table["n"].to_numpy())
        connect(tree, cosine)
        uri, store, path = new_file(folder, ".npz")
        with store.open_output_stream(path) as file:
            file.write(tree.save())
        return pa.table({"cell": table["cell"][:1], "file": pa.array([uri])})
    return celled.withColumn("part", part).groupBy("cell", "part").applyInArrow(grow, "cell int, file string")


def _compare(pairs: DataFrame, cosine: float) -> DataFrame:
    """Rows of two kinds: a vector a with n links into other trees' vectors, or a link between a and b."""
    def load(uri: str) -> CoverTree:
        store, path = locate(uri)
        with store.open_input_stream(path) as file:
            return CoverTree.load(file.read())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, partners in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                one = load(uri)
                near = np.zeros(len(one.ids), np.int64)
                links = [np.stack([one.ids, one.ids[one.group]])[:, one.group != np.arange(len(near))]] if uri in partners else []
                for partner in partners:
                    other = one if partner == uri else load(partner)
                    weight, a, b = near_pairs(one, other, cosine)
                    near += weight
                    if partner < uri and len(a):
                        links.append(np.unique(np.stack([one.ids[one.group[a]], other.ids[other.group[b]]]), axis=1))
                a, b = np.concatenate(links, axis=1) if links else np.empty((2, 0), np.int64)
                some = near > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(one.ids[some], a)), pa.concat_arrays([pa.nulls(some.sum(), pa.int64()), pa.array(b)]),
                     pa.concat_arrays([pa.array(near[some]), pa.nulls(len(a), pa.int64())])], ["a", "b", "n"])
    return pairs.mapInArrow(compare, "a long, b long, n long")


def similar_directions(embeddings: DataFrame, cosine: float = SIMILAR_COSINE) -> DataFrame:
    """vec_id, n_links (other rows whose cosine with it is at least `cosine`) and component_id of each row.

    component_id is the smallest vec_id reachable by links. Reads vec_id and
    embedding, an array of floating-point numbers. Vectors that are null, empty
    or zero, or that hold null or non-finite components, link with nothing, and
    neither do rows without vec_id. Shorter vectors count as filled up with
    zeros. Repeated rows are vectors of their own.
    """
    key = F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))
    usable = _usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    rows = embeddings.select("vec_id", F.when(usable, key).alias("key"))
    distinct = materialize(embeddings.where(usable).groupBy(key.alias("key")).agg(
        F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("n"), F.first("embedding").alias("vector")))
    total, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    cells = min(MOST_CELLS, -(-total // TREE_VECTORS))
    vectors = distinct.select("id", "n", "vector")
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(cells).toArrow()
    centres = _unit(_list_array(chosen["vector"]), width)
    celled = materialize(_in_cells(vectors, centres))
    extent = {r["cell"]: r for r in celled.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("away")).collect()}
    used = np.array(sorted(extent))
    reach = np.array([extent[cell]["away"] for cell in used.tolist()])
    apart = distance(centres[used] @ centres[used].T) - reach[:, None] - reach
    one, other = np.nonzero(apart <= float(distance(np.array(cosine))) + 1e-6)  # no more than MOST_CELLS squared
    near_cells = embeddings.sparkSession.createDataFrame(pa.table({"cell": used[one], "other": used[other]}))

    trees = materialize(_trees(celled, {cell: r["n"] for cell, r in extent.items()}, width, cosine))
    shares = -(-trees.count() // PARTNERS)
    partners = trees.select(F.col("cell").alias("other"), F.col("file").alias("partner"))
    pairs = (trees.join(near_cells, "cell").join(partners, "other")
             .groupBy("file", F.pmod(F.xxhash64("partner"), F.lit(shares)).alias("share"))
             .agg(F.collect_list("partner").alias("partners")))
    pairs = pairs.select("file", "partners").repartition(2 * embeddings.sparkSession.sparkContext.defaultParallelism)
    found = materialize(_compare(pairs, cosine))

    near = found.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("near"))
    labels = connected_components(found.where("b is not null").select("a", "b"))
    known = (distinct.select("key", "id").join(near, "id").join(labels, F.col("id") == F.col("node"), "left")
             .select("key", (F.col("near") - 1).alias("near"), F.coalesce("component", "id").alias("component")))
    return rows.join(known, "key", "left").select(
        "vec_id", F.coalesce("near", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal embeddings that each vector belongs to, of which the first is kept."""
    found = similar_directions(read_documents(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
