"""Finding secrets in texts: known forms, and strings too random to be words.

Assigned passwords, access keys and long hexadecimal strings are found by their
form. Other candidates are long unbroken strings. A window slides over each
one; the counts of its characters are updated as one enters and one leaves,
which keeps the window's Shannon entropy current. Windows above the limit of
the string's character class are reported, unless they are mostly words and
short numbers, or overlap a part that is on the list of harmless ones.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes from narrow to wide, with the entropy in bits that random strings pass and others don't.
CLASSES = (
    (re.compile(r"[0-9]+"), None),  # numbers of any kind: dates, phone numbers, identifiers
    (re.compile(r"[0-9A-Fa-f-]+"), 3.0),
    (re.compile(r"[a-z_/-]+|[A-Z_/-]+"), None),  # words
    (re.compile(r"[A-Za-z0-9]+"), 3.7),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
# What stands between separators is plain if it is words joined by capitals, a short number, or both, as in getUserById2.
PART = re.compile(r"[A-Za-z0-9]+")
PLAIN_PART = re.compile(r"(?:[A-Za-z][a-z]*(?:[A-Z][a-z]+)*|[A-Z]+)?[0-9]{0,4}")
# So many characters of a random window lie in parts that are not plain.
LEAST_RANDOM = 10
# Parts that look random and are not secret: alphabets, some of which leave letters out, and documented sample keys.
HARMLESS = re.compile(r"(?i)0?123456789|abcdefgh%s|(?-i:[A-Za-z0-9+/]{30}EXAMPLEKEY)|EXAMPLE|X{6,}"
                      % "".join(f"{letter}?" for letter in "ijklmnopqrstuvwxyz"))
UNIQUE_ID = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_SHARE = [0.0] + [n / WINDOW * log2(n / WINDOW) for n in range(1, WINDOW + 1)]
_HARMLESS_WEIGHT = WINDOW + 1


def _weights(string: str) -> list[int]:
    """For each character 1 if it lies in a part that is not plain, and far below 0 if in a harmless one."""
    weights = [0] * len(string)
    for part in PART.finditer(string):
        if not PLAIN_PART.fullmatch(part[0]):
            weights[part.start():part.end()] = [1] * len(part[0])
    if sum(weights) >= LEAST_RANDOM:
        for part in HARMLESS.finditer(string):
            weights[part.start():part.end()] = [-_HARMLESS_WEIGHT] * len(part[0])
    return weights


def random_stretches(string: str) -> list[tuple[int, int]]:
    """Where windows of the string are too random for its character class, overlapping ones joined.

    A window counts if it holds LEAST_RANDOM characters of parts that are not
    plain, and nothing harmless.
    """
    limit = next((limit for form, limit in CLASSES if form.fullmatch(string)), None)
    if limit is None or UNIQUE_ID.fullmatch(string):
        return []
    weights = _weights(string)
    if sum(weight > 0 for weight in weights) < LEAST_RANDOM:
        return []
    counts, weight = Counter(string[:WINDOW]), sum(weights[:WINDOW])
    entropy = -sum(_SHARE[n] for n in counts.values())
    found: list[tuple[int, int]] = []
    for end in range(WINDOW, len(string) + 1):
        start = end - WINDOW
        if entropy >= limit and weight >= LEAST_RANDOM:
            found[-1:] = ([(found[-1][0], end)] if found and found[-1][1] >= start
                          else found[-1:] + [(start, end)])
        if end < len(string):
            weight += weights[end] - weights[start]
            for letter, step in ((string[start], -1), (string[end], 1)):
                entropy += _SHARE[counts[letter]] - _SHARE[counts[letter] + step]
                counts[letter] += step
    return found


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in the text, by start and then in the order of KINDS."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    known = sorted(found)
    starts, reached = [start for start, _, _ in known], [0, *accumulate((end for _, _, end in known), max)]
    for match in CANDIDATE.finditer(text):
        for start, end in random_stretches(match[0]):
            start, end = start + match.start(), end + match.start()
            if reached[bisect_right(starts, start)] < end:  # no known secret holds all of it
                found.append((start, 3, end))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def scan_documents(docs: DataFrame) -> DataFrame:
    """doc_id and spans (array of kind, start, end in code points, end exclusive) of each row.

    Reads doc_id and text; a null or empty text has no spans.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[{"kind": kind, "start": start, "end": end} for start, kind, end in find_secrets(text)]
                     for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(item))],
                                             ["doc_id", "spans"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind string, start long, end long>>")


def mask_secrets(text: str, mask: str = "[secret]") -> str:
    """The text with every secret, overlapping ones together, replaced by the mask."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def mask_documents(docs: DataFrame) -> DataFrame:
    """docs with secrets in text masked; n_chars, where docs has it, is counted anew for changed texts."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            masked = pa.array([text and mask_secrets(text) for text in texts], batch.schema.field("text").type)
            changed = pc.fill_null(pc.not_equal(masked, batch.column("text")), False)
            batch = batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), masked)
            if "n_chars" in batch.schema.names:
                field = batch.schema.field("n_chars")
                counts = pc.if_else(changed, pc.utf8_length(masked).cast(field.type), batch.column("n_chars"))
                batch = batch.set_column(batch.schema.get_field_index("n_chars"), field, counts)
            yield batch
    return docs.mapInArrow(mask, docs.schema)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and where all of them lie."""
    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.kind != "entropy")
    return scan_documents(read_documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("entropy"))
