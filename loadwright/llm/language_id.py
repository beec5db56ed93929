"""Language identification by words first, then by ever shorter character n-grams.

A word seen in training scores its log frequency in each language. An unseen
word scores the mean log frequency of its five-character pieces; if none of
those is known either, of its four-character pieces, and so on down to single
characters. The language with the highest sum over a text's words wins.
"""

from __future__ import annotations

import re
import sys
import unicodedata
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.batches import read_documents, slices, texts_of
from loadwright.llm.worker_memory import keep_nothing, keep_one
from loadwright.session import materialize

UNDETERMINED = "und"


def _characters(*categories: str) -> str:
    """All characters of some Unicode categories, as ranges of a pattern's character class."""
    inside = [unicodedata.category(chr(k))[0] in categories for k in range(sys.maxunicode + 1)] + [False]
    edges = [k for k in range(len(inside)) if inside[k] != inside[k - 1]]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in zip(edges[::2], edges[1::2], strict=True))


# A word is a letter with the letters and combining marks that follow it; digits and fractions are none.
LETTERS = re.compile(f"[{_characters('L')}][{_characters('L', 'M')}]*")
LONGEST_PIECE = 5
# Labelled texts of each language that the model is fitted on; that bounds its size.
TRAINING_TEXTS = 2_000
# Letters of the words whose scores are kept at hand.
MAX_CACHED_LETTERS = 2_000_000


@cache
def script(letter: str) -> str | None:
    """The first word of a letter's name, such as LATIN or CJK; None for other characters."""
    return unicodedata.name(letter, "").partition(" ")[0] if unicodedata.category(letter)[0] == "L" else None


def pieces(word: str, length: int) -> list[str]:
    """Overlapping character n-grams of the word between its end marks."""
    marked = f"<{word}>"
    return [marked[k:k + length] for k in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies of words and character pieces, one column for each language."""

    def __init__(self, counts: dict[int, tuple[list[str], np.ndarray]], languages: list[str]):
        """counts: by length of piece (0: whole words), the terms and a row of counts for each, by language."""
        self.languages = languages
        self._tables: dict[int, tuple[dict[str, int], np.ndarray]] = {}  # by length: row of each term, and the rows
        for length, (terms, table) in counts.items():
            logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(terms) + 1))
            self._tables[length] = {term: row for row, term in enumerate(terms)}, logs
        self._scripts = {script(letter) for letter in self._tables.get(1, ((),))[0]} - {None}
        self._rows: dict[str, int] = {}
        self._letters = 0
        self._scores = np.empty((1024, len(languages)))

    def _score(self, word: str) -> np.ndarray:
        for length in (0, *range(LONGEST_PIECE, 0, -1)):
            rows, logs = self._tables.get(length, ({}, None))
            found = [rows[term] for term in (pieces(word, length) if length else [word]) if term in rows]
            if found:
                return logs[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def _totals(self, text: str) -> np.ndarray | None:
        """The summed scores of a text's words by language; None without words."""
        words = LETTERS.findall(text.lower())
        if not words or not self.languages:
            return None
        if self._letters > MAX_CACHED_LETTERS:
            self._rows.clear()
            self._letters = 0
        for word in {word for word in words if word not in self._rows}:
            row = self._rows[word] = len(self._rows)
            self._letters += len(word)
            if row == len(self._scores):
                self._scores = np.concatenate([self._scores, np.empty_like(self._scores)])
            self._scores[row] = self._score(word)
        rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        return self._scores[rows].sum(axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; UNDETERMINED and 0 for a text without letters."""
        total = self._totals(text)
        if total is None:
            return UNDETERMINED, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())

    def recognise(self, text: str) -> str | None:
        """The likeliest language, or None if the text has no letter in the scripts of those learnt."""
        total = self._totals(text)
        if total is None or self._scripts.isdisjoint(map(script, set(text))):
            return None
        return self.languages[int(total.argmax())]


def fit(labelled: DataFrame, texts: int = TRAINING_TEXTS, terms: int | None = None) -> LanguageModel:
    """Fit a model on about `texts` rows of each language, drawn by a hash of doc_id.

    Reads doc_id, text and lang; rows without text or lang teach nothing. With
    `terms`, only so many words and pieces of each length are kept for each
    language, the most frequent; a kept term has its count in every language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({}, [])
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        found: dict[tuple[str, int], Counter] = defaultdict(Counter)
        for batch in slices(batches):
            for text, lang in zip(texts_of(batch), batch.column("lang").to_pylist(), strict=True):
                found[lang, 0].update(LETTERS.findall(text.lower()))
        for lang, _ in list(found):
            for word, n in found[lang, 0].items():
                for length in range(1, LONGEST_PIECE + 1):
                    into = found[lang, length]
                    for piece in pieces(word, length):
                        into[piece] += n
        for (lang, length), counter in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counter)), pa.array([length] * len(counter), pa.int32()),
                 pa.array(counter.keys(), pa.string()), pa.array(counter.values(), pa.int64())],
                ["lang", "length", "term", "n"])

    counted = materialize(labelled.where(draw < F.element_at(shares, F.col("lang")))
                          .mapInArrow(count, "lang string, length int, term string, n long")
                          .groupBy("lang", "length", "term").agg(F.sum("n").alias("n")))
    kept = counted
    if terms is not None:  # the sample is bounded, and so is each group that is ranked here
        frequent = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "term")
        best = F.min("rank").over(Window.partitionBy("length", "term"))
        kept = counted.withColumn("rank", F.row_number().over(frequent)).withColumn("best", best).where(F.col("best") <= terms)
    found, languages, counts = kept.select("lang", "length", "term", "n").toArrow(), sorted(sizes), {}
    for length in pc.unique(found["length"]).to_pylist():
        part = found.filter(pc.equal(found["length"], length)).combine_chunks()
        words = part["term"].combine_chunks().dictionary_encode()
        table = np.zeros((len(words.dictionary), len(languages)))
        table[words.indices.to_numpy(), pc.index_in(part["lang"], pa.array(languages)).to_numpy()] = part["n"].to_numpy()
        counts[length] = words.dictionary.to_pylist(), table
    return LanguageModel(counts, languages)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of each row; reads doc_id and text, a null text is undetermined."""
    name = uuid.uuid4().hex
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the texts it was fitted on

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = keep_one(("languages", name), lambda: shared.value)
        for batch in slices(batches):
            found = [model.predict(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of docs whose text is in a language like those learnt; a missing `lang` is filled in.

    Texts without letters go, and so do those wholly in scripts that no
    labelled text has. Otherwise rows stay as they are. A model without languages can't
    tell; then all texts with letters stay.
    """
    name = uuid.uuid4().hex
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = keep_one(("languages", name), lambda: shared.value)
        for batch in slices(batches):
            if not model.languages:
                yield batch.filter(pa.array([LETTERS.search(text) is not None for text in texts_of(batch)], pa.bool_()))
                continue
            found = pa.array([model.recognise(text) for text in texts_of(batch)], pa.string())
            if "lang" in batch.schema.names:
                field = batch.schema.field("lang")
                batch = batch.set_column(batch.schema.get_field_index("lang"), field,
                                         pc.coalesce(batch.column("lang"), found.cast(field.type)))
            yield batch.filter(found.is_valid())
    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = read_documents(spark, folder)
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (identify_languages(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
