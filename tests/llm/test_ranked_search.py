"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter

import pytest

from loadwright.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(ord("A"), ord("Z") + 1)})


def terms_of(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def plain_ranking(docs, searches, top=10):
    counts = {doc_id: Counter(terms_of(text)) for doc_id, text in docs.items()}
    n_docs, n_terms = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    rows = []
    for item_id, text in searches.items():
        scores = Counter()
        for term in set(terms_of(text)):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for c in counts.values() if term in c) + 1)))
            for doc_id, c in counts.items():
                if term in c:
                    length = 10 + 90 * sum(c.values()) * n_docs // n_terms
                    scores[doc_id] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * length))
        best = sorted(((-score, doc_id) for doc_id, score in scores.items() if score > 0))[:top]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(rows, key=lambda row: (str(row[0]), row[1]))


def ranking(found):
    return sorted((tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()),
                  key=lambda row: (str(row[0]), row[1]))


@pytest.fixture(scope="module")
def collection():
    draw = random.Random(3)
    words = ["É", "Zebra", "x1", *(f"w{k}" for k in range(150))]
    docs = {k: " ".join(draw.choices(words, [1 / (j + 1) for j in range(len(words))], k=draw.choice([0, 1, 5, 40, 400])))
            for k in range(500)}
    docs |= {500 + k: "w3, W4; w5 and nothing else" for k in range(300)} | {900: None, 901: "", 902: "?! --"}
    searches = {k: " ".join(draw.sample(words, draw.choice([1, 3, 20, 100]))) for k in range(25)}
    return docs, searches | {30: None, 31: "", 32: "unheard of", 33: "w4 w5 W5"}


@pytest.mark.parametrize("first_step,pass_bytes,block", [(64, 1 << 20, 1 << 16), (1, 500, 40)])
def test_equals_scoring_every_document(spark, collection, monkeypatch, first_step, pass_bytes, block):
    monkeypatch.setattr(ranked_search, "_FIRST_STEP", first_step)
    monkeypatch.setattr(ranked_search, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    docs, searches = collection
    table = spark.createDataFrame([(*row, 0, "") for row in docs.items()], "doc_id long, text string, score int, terms string")
    wanted = spark.createDataFrame(list(searches.items()), "item_id int, text string")
    assert ranking(ranked_search.best_documents(table.repartition(3), wanted)) == plain_ranking(docs, searches)


def test_ids_of_other_types_and_repeated_searches(spark):
    docs = spark.createDataFrame([("b", "red fox"), ("a", "red fox"), ("c", "blue")], "doc_id string, text string")
    wanted = spark.createDataFrame([(None, "fox"), (None, "blue")], "item_id string, text string")
    found = ranking(ranked_search.best_documents(docs, wanted))
    assert found == [(None, *row[1:]) for row in plain_ranking({"b": "red fox", "a": "red fox", "c": "blue"}, {"": "fox blue"})]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    wanted = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), wanted).collect() == []
    assert ranked_search.best_documents(docs, wanted.limit(0)).collect() == []
