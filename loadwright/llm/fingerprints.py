"""Document fingerprints: sketches that keep every shingle hash below a fixed threshold.

The threshold is the same for all texts, so a long text keeps more hashes than
a short one and the sketch of two texts together is made from their sketches.
That lets sketches tell how much of a short text a long one contains. A text
with no hash below the threshold keeps its smallest one, which longer texts
don't keep; such a text is compared by all its hashes where they are at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of
from loadwright.llm.ranges import range_of
from loadwright.llm.shingles import Shingler
from loadwright.session import shuffle_partitions

# One hash in so many is kept.
KEEP_ONE_IN = 8


def count_small(hashes: np.ndarray, one_in: int = KEEP_ONE_IN) -> int:
    """How many of the ascending hashes lie below the threshold."""
    return int(np.searchsorted(hashes, np.uint64((1 << 64) // one_in)))


def keep_small(hashes: np.ndarray, one_in: int = KEEP_ONE_IN) -> np.ndarray:
    """The sketch of ascending distinct hashes."""
    return hashes[:max(1, count_small(hashes, one_in))]


def comparable(first: np.ndarray, second: np.ndarray, one_in: int = KEEP_ONE_IN) -> tuple[np.ndarray, np.ndarray]:
    """What to compare of two texts' hashes: their sketches, or all if one has no hash below the threshold."""
    if count_small(first, one_in) and count_small(second, one_in):
        return keep_small(first, one_in), keep_small(second, one_in)
    return first, second


def merge_sketches(first: np.ndarray, second: np.ndarray, one_in: int = KEEP_ONE_IN) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return keep_small(np.union1d(first, second), one_in)


def sketch_likeness(first: np.ndarray, second: np.ndarray) -> float:
    """Estimated Jaccard similarity of the texts' shingle sets; of two empty texts, 1."""
    shared = len(np.intersect1d(first, second, assume_unique=True))
    return shared / (len(first) + len(second) - shared) if len(first) or len(second) else 1.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Share of part's hashes that whole has as well; an empty part is contained."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 1.0


def sketch_containment(part: np.ndarray, whole: np.ndarray, one_in: int = KEEP_ONE_IN) -> float | None:
    """Estimated share of part's shingles that whole has as well; an empty part is contained.

    None (unknown) if part has no hash below the threshold.
    """
    return containment(part, whole) if count_small(part, one_in) or not len(part) else None


def to_text(sketch: np.ndarray) -> str:
    """Sixteen hexadecimal digits for each hash, ascending."""
    return sketch.astype(">u8").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def fingerprint_documents(docs: DataFrame, one_in: int = KEEP_ONE_IN) -> DataFrame:
    """doc_id and fingerprint of each row; a null or empty text has an empty fingerprint."""
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler()
        for batch in slices(batches):
            found = [to_text(keep_small(shingles(text), one_in)) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())],
                                             ["doc_id", "fingerprint"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(fingerprint, f"doc_id {id_type}, fingerprint string")


def _in_descending_order(docs: DataFrame) -> DataFrame:
    """doc_id, text, _range and _guest, each range in one partition in descending order of doc_id.

    After its own rows a range has, as guest, the row that follows them: the
    first of the range below, or of the highest range after the lowest.
    """
    parts = shuffle_partitions(docs.sparkSession)
    steps = [k / parts for k in range(1, parts)]
    cuts = docs.agg(F.percentile_approx("doc_id", steps, 100 * parts)).first()[0] if steps else None
    placed = docs.select("doc_id", "text", range_of(F.col("doc_id"), sorted(set(cuts or []))).alias("_range"))
    # One row for each range.
    tops = placed.groupBy("_range").agg(F.max("doc_id").alias("_top"))
    order = Window.orderBy("_range")
    above = F.coalesce(F.lead("_range").over(order), F.min("_range").over(Window.partitionBy()))
    guests = tops.select("_top", above.alias("_above"), F.lead("_range").over(order).isNull().alias("_wraps"))
    places = F.array(F.struct("_range", F.lit(0).alias("_guest")),
                     F.struct(F.col("_above").alias("_range"), F.when(F.col("_wraps"), 2).otherwise(1).alias("_guest")))
    own = F.slice(places, 1, F.when(F.col("_above").isNull(), 1).otherwise(2))
    return (placed.join(F.broadcast(guests), F.col("doc_id") == F.col("_top"), "left")
            .select("doc_id", "text", F.explode(own).alias("_place")).select("doc_id", "text", "_place.*")
            .repartitionById(parts, F.col("_range"))
            .sortWithinPartitions("_range", "_guest", F.desc("doc_id"), F.desc("text")))


def compare_with_edits(docs: DataFrame, one_in: int = KEEP_ONE_IN) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    The edited form replaces the last half of a text by the beginning of the
    next document in descending order of doc_id (after the last comes the
    first). Also compares with the next document itself. Reads doc_id, which
    must not be null, and text; a null text counts as empty; rows with equal
    doc_id follow each other in descending order of text.

    near_edited and near_next compare the fingerprints themselves.
    shingles_near_next and contained_in_next compare all shingles where one of
    the texts has no hash below the threshold.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, held = Shingler(), None
        for batch in slices(batches):
            rows = []
            for doc_id, text, place, guest in zip(batch.column("doc_id").to_pylist(), texts_of(batch), *(
                    batch.column(c).to_pylist() for c in ("_range", "_guest")), strict=True):
                hashes = shingles(text)
                if held is not None and held[2] == place:
                    last_id, last_text, _, last_hashes = held
                    half = len(last_text) // 2
                    edited = last_text[:len(last_text) - half] + text[:half]
                    edited_hashes = shingles(edited)
                    beside_next = comparable(last_hashes, hashes, one_in)
                    sketch, edited_sketch, next_sketch = (keep_small(h, one_in) for h in (last_hashes, edited_hashes, hashes))
                    rows.append((last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(),
                                 to_text(sketch), to_text(edited_sketch), sketch_likeness(sketch, edited_sketch),
                                 sketch_likeness(sketch, next_sketch), sketch_likeness(*beside_next), containment(*beside_next)))
                held = None if guest else (doc_id, text, place, hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "shingles_near_next", "contained_in_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 4]
    ordered = _in_descending_order(docs.select(F.col("doc_id").cast("long"), "text"))
    return ordered.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double, "
                              "shingles_near_next double, contained_in_next double")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document's fingerprint follows an edit of half its text."""
    return compare_with_edits(read_documents(spark, folder))
