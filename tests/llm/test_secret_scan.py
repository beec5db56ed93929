"""Strings too random to be words. All keys, paths and identifiers here are made up for the test."""

import random
import string
import time
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from loadwright.llm import secret_scan

PLAIN = ["https://example.org/docs/getting-started/installation2", "/wp-content/uploads/2019/07/bread-oven-workshop.jpg",
         "/2021/03/quick-brown-fox-jumps-over", "getUserProfileByExternalId2", "/api/v2/orders/2024-01-06/lines/page12",
         "MAX_RETRY_COUNT_2_FOR_UPLOADS", "x" * 200 + "1", "DE-4711-2024-0815-2231"]


@pytest.mark.parametrize("text", PLAIN)
def test_ordinary_addresses_and_names_stay(text):
    assert secret_scan.find_secrets(text) == [] and secret_scan.mask_secrets(text) == text


@pytest.mark.parametrize("text", ["a" * 100_000 + "7", "aB" * 50_000 + "7", "EXAMPLE" * 20_000 + "q7Zr2LxW9vTb4KpN8sYd",
                                  ("ab0" * 8 + " q7Zr2LxW9vTb4KpN8sYd ") * 5_000])
def test_long_strings_take_linear_time(text):
    began = time.process_time()
    secret_scan.find_secrets(text)
    assert time.process_time() - began < 5


def plain_stretches(text, limit):
    """Windows with their entropy computed anew, overlapping or touching ones joined."""
    covered = []
    for start in range(len(text) - secret_scan.WINDOW + 1):
        window = text[start:start + secret_scan.WINDOW]
        entropy = -sum(n / len(window) * log2(n / len(window)) for n in Counter(window).values())
        if entropy >= limit - 1e-9:
            if covered and covered[-1][1] >= start:
                covered[-1] = covered[-1][0], start + len(window)
            else:
                covered.append((start, start + len(window)))
    return covered


def test_windows_have_the_entropy_of_their_characters():
    draw, limit = random.Random(8), dict(zip(range(5), (limit for _, limit in secret_scan.CLASSES), strict=True))[3]
    letters, found = string.ascii_letters + string.digits, 0
    for _ in range(300):  # no separators, and digits throughout, so that no part is plain
        text = "".join("9" + "".join(draw.choices(letters[:draw.choice([3, 12, 62])], k=draw.randint(10, 40))) for _ in range(4)) + "9z"
        if not secret_scan.HARMLESS.search(text):
            assert secret_scan.random_stretches(text) == plain_stretches(text, limit)
            found += 1
    assert found > 250


def test_scan_of_a_table(spark):
    key = "q7Zr2LxW9vTb4KpN8sYd1HmC"
    rows = spark.createDataFrame([(1, None, 5, "x"), (2, "", 5, "x"), (3, f"see {key}.", 5, "x"), (3, f"see {key}.", 5, "x"),
                                  (None, "token=abcdef", 5, "x")], "doc_id long, text string, start int, kind string")
    found = sorted((r["doc_id"] or 0, [(s.kind, s.start, s.end) for s in r["spans"]]) for r in secret_scan.scan_documents(rows).collect())
    assert found == [(0, [("assign", 0, 12)]), (1, []), (2, []), (3, [("entropy", 4, 28)]), (3, [("entropy", 4, 28)])]
    assert secret_scan.scan_documents(rows.where(F.lit(False))).collect() == []
