"""Tokenized documents as binary files in document order, and reading them back."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of
from loadwright.llm.bpe import tokenizer_json
from loadwright.llm.patched_blocks import TokenFile, TokenFileWriter
from loadwright.llm.shared_files import locate, new_file
from loadwright.llm.wordwise import WordwiseEncoder
from loadwright.session import materialize, scratch_path, shuffle_partitions

END_OF_DOCUMENT = 0
# A file is closed after this many ids (about 128 MB).
FILE_IDS = 64_000_000
READ_IDS = 1 << 21
WORDS_TOGETHER = 2000
# Text bytes encoded at once, and words kept for later texts: small parts leave room for many words.
ENCODE_BYTES = 1 << 20
CACHED_WORDS = 2_000_000

_encoders: dict[str, WordwiseEncoder] = {}


def library_encoder(description: str) -> WordwiseEncoder:
    """The tokenizers library behind a cache of words, once for each Python worker."""
    if description not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        letters = {" ": "Ġ", "\n": "Ċ"}  # how byte-level vocabularies write them
        begins = {before: np.zeros(1 + max(tokenizer.get_vocab().values()), bool) for before in letters}
        for before, letter in letters.items():
            begins[before][[k for token, k in tokenizer.get_vocab().items() if token.startswith(letter)]] = True

        def encode_pieces(pieces: list[str]) -> list[bytes]:
            return [array("I", e.ids).tobytes()
                    for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        def encode_words(words: list[str], before: str) -> list[bytes]:
            """Encode many words as one text; only the first token of each word begins with `before`."""
            found: list[bytes] = []
            for k in range(0, len(words), WORDS_TOGETHER):
                ids, = encode_pieces([before + before.join(words[k:k + WORDS_TOGETHER])])
                cuts = 4 * np.flatnonzero(begins[before][np.frombuffer(ids, np.uint32)])
                found += [ids[a:b] for a, b in pairwise([*cuts.tolist(), len(ids)])]
            return found

        _encoders[description] = WordwiseEncoder(encode_pieces, encode_words, CACHED_WORDS)
    return _encoders[description]


def write_token_files(docs: DataFrame, folder: str, description: str, end_id: int = END_OF_DOCUMENT,
                      file_ids: int = FILE_IDS) -> DataFrame:
    """Tokenize docs and write their ids in ascending doc_id order; return the list of files.

    Reads doc_id and text. Each document ends with end_id, so a null or empty
    text has one id. A null doc_id comes first; repeated rows are written as
    often as they occur. Returns path, first_id (ids in all files before it)
    and n_ids, one row for each file. Files of failed attempts stay in the
    folder but are never listed.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(description), TaskContext.get().partitionId()
        end, writer, uri, files = np.array([end_id], np.uint32), None, None, []
        for batch in slices(batches, max_bytes=ENCODE_BYTES):
            ids = encoder.encode(texts_of(batch))
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                if writer is None:
                    uri, store, path = new_file(folder, ".ids")
                    writer = TokenFileWriter(store.open_output_stream(path), batch.schema.field("doc_id").type)
                writer.add(doc_id, np.concatenate([np.frombuffer(packed, np.uint32), end]))
                if writer.ids >= file_ids:
                    writer.close()
                    files.append((uri, writer.ids))
                    writer = None
        if writer is not None:
            writer.close()
            files.append((uri, writer.ids))
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(files), pa.int32()), pa.array(range(len(files)), pa.int32()),
             pa.array([f[0] for f in files], pa.string()), pa.array([f[1] for f in files], pa.int64())],
            ["part", "nth", "path", "n_ids"])

    ordered = (docs.select(F.col("doc_id").cast(id_type), "text")
               .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    files = materialize(ordered.mapInArrow(write, "part int, nth int, path string, n_ids long"))
    # One row for each file: small enough to number in one task.
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"), "n_ids")


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """doc_id, start (ids of all documents before it) and packed ids of every document in the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first_id in zip(*(batch.column(c).to_pylist() for c in ("path", "first_id")), strict=True):
                store, name = locate(path)
                with store.open_input_file(name) as source:
                    yield from _read_file(TokenFile(source), first_id)

    spread = files.select("path", "first_id").repartition(shuffle_partitions(files.sparkSession), "path")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, ids binary")


def _read_file(file: TokenFile, first_id: int) -> Iterator[pa.RecordBatch]:
    counts = file.documents.column("n_tokens").to_numpy()
    ends = np.cumsum(counts)
    doc_ids = file.documents.column("doc_id").combine_chunks()
    row = 0
    while row < len(counts):
        begin = ends[row] - counts[row]
        stop = max(row + 1, int(np.searchsorted(ends, begin + READ_IDS, "right")))
        ids = file.read(int(begin), int(ends[stop - 1]))
        cuts = ends[row:stop - 1] - begin
        yield pa.RecordBatch.from_arrays(
            [doc_ids.slice(row, stop - row), pa.array(first_id + ends[row:stop] - counts[row:stop], pa.int64()),
             pa.array([part.astype("<u4").tobytes() for part in np.split(ids, cuts)], pa.binary())],
            ["doc_id", "start", "ids"])
        row = stop


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Position, number and checksum of each document's ids, as read back from the token files."""
    docs = read_documents(spark, folder)
    files = write_token_files(docs, scratch_path(spark, "token-files"), tokenizer_json())
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
