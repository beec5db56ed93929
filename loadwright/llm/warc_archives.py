"""Storing crawled pages as WARC archives, equal pages once, and reading them back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of
from loadwright.llm.shared_files import locate, new_file
from loadwright.llm.warc_records import ArchiveWriter, Record, read_archive, record_bytes
from loadwright.session import materialize, scratch_path, shuffle_partitions

# Payloads of fewer bytes are stored again rather than referred to.
SMALLEST_REVISIT = 1000
ARCHIVE_BYTES = 256 << 20
# The dictionary is trained on about this many pages, each up to so many characters.
DICTIONARY_PAGES, DICTIONARY_PAGE_CHARS, DICTIONARY_BYTES = 500, 20_000, 64 << 10
PAGE = "urn:page:"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary for pages like these; empty if there are too few to learn from."""
    share = DICTIONARY_PAGES / max(1, pages.count())
    sample = (pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < share * (1 << 30)).where("html <> ''")
              .select(F.substring("html", 1, DICTIONARY_PAGE_CHARS)).limit(2 * DICTIONARY_PAGES).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row[0].encode() for row in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def mark_repeats(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """page_id, url, html and refers_to: of pages with equal html, the one with the largest page_id.

    refers_to is null for that page itself, for pages that are alone and for
    payloads below `smallest` bytes. A null html counts as empty, and a page
    without page_id repeats nothing.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sums = pages.select("page_id", F.sha1(payload).alias("_digest"), F.octet_length(payload).alias("_bytes"))
    repeated = (sums.where(F.col("_bytes") >= smallest).groupBy("_digest")
                .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    other = F.when(F.col("_kept") != F.col("page_id"), F.col("_kept"))
    return (pages.select("page_id", "url", "html", F.sha1(payload).alias("_digest"))
            .join(repeated, "_digest", "left").select("page_id", "url", "html", other.alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page and return the archives' paths.

    Reads page_id, url and html; other columns are ignored. A null html or url
    counts as empty. A page without page_id is stored whole and stands for no
    other. Archives of failed attempts stay in the folder but are not listed;
    an empty table makes none.
    """
    dictionary, date = train_dictionary(pages), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, writer = [], None
        for batch in slices(batches, "html"):
            ids, urls, others = (batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to"))
            for page_id, url, html, other in zip(ids, urls, texts_of(batch, "html"), others, strict=True):
                if writer is None:
                    uri, store, path = new_file(folder, ".warc.zst")
                    writer = ArchiveWriter(store.open_output_stream(path), dictionary)
                    paths.append(uri)
                name = f"none-{uuid.uuid4().hex}" if page_id is None else page_id  # records need an id of their own
                writer.add(record_bytes(f"{PAGE}{name}", url or "", html.encode(), date,
                                        None if other is None else f"{PAGE}{other}"))
                if writer.written >= archive_bytes:
                    writer.close()
                    writer = None
        if writer is not None:
            writer.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return materialize(mark_repeats(pages).mapInArrow(write, "path string"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row for each record in the archives (column path), with a problem where it is malformed."""
    kinds = {"record_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "problem": pa.string()}

    def rows(records: list[Record]) -> pa.RecordBatch:
        columns = zip(*records, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)],
                                          list(kinds))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = locate(path)
                held, size = [], 0
                with store.open_input_stream(name) as source:
                    for record in read_archive(source):
                        held.append(record if with_payload else record._replace(payload=None))
                        size += 500 + len(held[-1].payload or b"")
                        if size > 8 << 20:
                            yield rows(held)
                            held, size = [], 0
                if held:
                    yield rows(held)

    spread = archives.select("path").repartition(shuffle_partitions(archives.sparkSession), "path")
    return spread.mapInArrow(read, "record_id string, record_type string, url string, refers_to string, "
                             "payload_bytes long, payload_digest string, payload binary, problem string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: what kind of record each became.

    A page without page_id has none here either.
    """
    archives = write_archives(read_documents(spark, folder, "pages"), scratch_path(spark, "archives"))
    page = lambda name: F.regexp_replace(name, PAGE, "").try_cast("long")
    return read_archives(archives, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
