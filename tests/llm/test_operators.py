"""Every operator over small tables with odd rows, against plain Python or an exact round trip.

All texts, keys and passwords here are made up for the tests.
"""

import hashlib
import io
import os
import random
import zlib
from collections import Counter
from itertools import batched, product
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadwright.llm import (bpe, decontamination, fingerprints, language_id, secret_scan, sharding, similar_documents,
                            token_counts, token_files, warc_archives, warc_records)
from loadwright.llm.patched_blocks import TokenFile, TokenFileWriter, pack_blocks, unpack_blocks
from loadwright.session import scratch_path

WORDS = "the cat sat on a mat and saw nine small birds fly over old green hills at dawn".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(WORDS)}{draw.randint(0, 999)}" for _ in range(words))


LONG = prose(1, 3000)
TEXTS = [None, "", " \n\t ", "one", "Don't  stop,\n\n  naïve 日本語 🙂<|endoftext|> x", LONG, LONG, prose(2, 60),
         prose(2, 60) + " end", "x" * 5000, "\x1c a b", prose(3, 200)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with columns whose names operators also use."""
    rows = [(k, text, "shard", 7, len(text or "")) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, ids int, n_chars long").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_encoding_equals_the_library_and_decodes_back(docs, nothing, tokenizer):
    found = by_id(bpe.round_trip(docs, bpe.tokenizer_json()))
    for k, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == ids
        assert found[k]["text"] == (text or "") == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip(nothing, bpe.tokenizer_json()).count() == 0


def test_encoding_of_random_strings(tokenizer):
    draw, codec = random.Random(4), bpe.codec_for(bpe.tokenizer_json())
    texts = ["".join(draw.choice("ab \n\t'sre.,!01é中🙂 \x85") for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    for text, packed, right in zip(texts, codec.encode(texts), tokenizer.encode_batch(texts, add_special_tokens=False),
                                   strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == right.ids, text


def test_many_texts_are_encoded_a_few_at_a_time(tokenizer):
    texts = [LONG] * 150
    batch = pa.RecordBatch.from_pydict({"doc_id": range(150), "text": texts})
    parts = list(bpe.encode_batches(iter([batch]), bpe.tokenizer_json()))
    assert max(part.num_rows for part in parts) * len(LONG) <= 1 << 20
    ids = np.array(tokenizer.encode(LONG, add_special_tokens=False).ids, "<u4").tobytes()
    assert [row for part in parts for row in part.column("ids").to_pylist()] == [ids] * 150


def test_words_stay_known_in_a_large_vocabulary(monkeypatch):
    monkeypatch.setattr(token_files, "_encoders", {})
    encoder, learnt = token_files.library_encoder(bpe.tokenizer_json()), []
    encode_words = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words, before: learnt.append(len(words)) or encode_words(words, before))
    texts = [" " + " ".join(words) for words in batched(map("".join, product("abcdefghij", repeat=6)), 310_000)][:3]
    first = [encoder.encode([text]) for text in texts][0]
    assert encoder.encode([texts[0]]) == first
    assert sum(learnt) == 3 * 310_000


def test_token_files_keep_document_order(spark, docs, nothing, tokenizer):
    files = token_files.write_token_files(docs, scratch_path(spark, "test"), bpe.tokenizer_json(), file_ids=500)
    found, start = by_id(token_files.read_token_files(files)), 0
    for k, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert found[k]["start"] == start and zlib.crc32(found[k]["ids"]) == zlib.crc32(ids)
        start += len(ids) // 4
    assert token_files.read_token_files(token_files.write_token_files(
        nothing, scratch_path(spark, "test"), bpe.tokenizer_json())).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [0] * 128, [2**32 - 1] * 3, list(range(1000)), [1] * 120 + [2**31] * 8 + [9] * 200])
def test_blocks_and_random_access(ids):
    packed, lengths = pack_blocks(np.array(ids, np.uint32))
    assert unpack_blocks(packed, np.cumsum(lengths) - lengths)[:len(ids)].tolist() == ids
    data = io.BytesIO()
    data.close = lambda: None  # keep what was written
    writer = TokenFileWriter(data, pa.int64())
    writer.add(1, np.array(ids, np.uint32))
    writer.close()
    file = TokenFile(pa.BufferReader(data.getvalue()))
    for first, last in ((0, len(ids)), (len(ids) // 3, len(ids) // 2)):
        assert file.read(first, last).tolist() == ids[first:last]


def test_shards_are_even_and_slots_gapless(spark, docs, nothing):
    rows = docs.select("doc_id", "text").union(
        spark.range(100, 4000).select("id", F.when(F.col("id") % 3 == 0, "copied").otherwise(F.repeat(F.lit("ab"), F.col("id").cast("int") % 70))))
    found = sharding.assign_shards(rows, shards=5, rows_per_range=100).toPandas()
    assert len(found) == rows.count() and found.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.03 * sizes.mean() + found["size"].max()
    assert sharding.assign_shards(nothing).count() == 0


def test_copies_share_a_shard_beside_a_very_frequent_text(spark):
    text = F.when(F.col("id") % 3 == 0, "copied").otherwise(F.format_string("%06d", F.floor(F.col("id") / 15)))
    found = sharding.assign_shards(spark.range(12_000).select(F.col("id").alias("doc_id"), text.alias("text")), shards=8).toPandas()
    assert found.groupby("shard").size().between(1480, 1520).all()
    spread = found.groupby("text_crc32").shard.nunique()
    assert len(spread) == 801 and (spread > 1).sum() == 1


def test_fingerprints_follow_edits(docs, nothing):
    found = by_id(fingerprints.compare_with_edits(docs))
    texts = [t or "" for t in TEXTS]
    for k, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[k - 1][:half]
        assert found[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[k]["n_chars"] == len(text)
    assert found[6]["fingerprint"] == found[5]["fingerprint"] and found[6]["near_next"] == 1
    assert 0.4 < found[5]["near_edited"] < 0.6 and found[11]["near_next"] == 0 and found[8]["near_next"] > 0.5
    assert fingerprints.compare_with_edits(nothing).count() == 0
    a, b = (fingerprints.from_text(found[k]["fingerprint"]) for k in (5, 7))
    assert fingerprints.sketch_containment(b, fingerprints.merge_sketches(a, b)) == 1


def test_pages_without_id_or_content(spark, scratch):
    page = "made up " * 200
    rows = [(None, None, page, 1), (None, "u", None, 1), (1, "u", page, 1), (2, "u", page, 1), (3, None, "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest int")
    pages.write.parquet(f"{scratch}/pages.parquet")
    found = sorted(((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"])
                    for r in warc_archives.archived_pages(spark, scratch).collect()), key=str)
    assert found == [(1, 1600, "revisit", 2), (2, 1600, "response", None), (3, 0, "response", None), (None, 0, "response", None),
                     (None, 1600, "response", None)]
    archives = warc_archives.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc_archives.read_archives(archives).collect() == []


def test_short_texts_without_a_small_hash_are_compared_in_full(spark):
    smallest = lambda text: fingerprints.Shingler()(text)[0]
    short = next(text for k in range(100) if smallest(text := prose(k, 9)) >= (1 << 64) // fingerprints.KEEP_ONE_IN)
    rows = [(3, short), (2, f"{LONG} {short}"), (1, short), (0, f"{short} end")]
    found = by_id(fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[3]["contained_in_next"] == 1 and 0 < found[3]["shingles_near_next"] < 0.01
    assert found[1]["contained_in_next"] == 1 and found[1]["shingles_near_next"] == 5 / 6
    for k, other in ((3, 2), (2, 1), (1, 0), (0, 3)):  # likeness is that of the fingerprints as given
        own, beside, edited = (set(fingerprints.from_text(f).tolist()) for f in (
            found[k]["fingerprint"], found[other]["fingerprint"], found[k]["edited_fingerprint"]))
        assert found[k]["near_next"] == len(own & beside) / len(own | beside)
        assert found[k]["near_edited"] == len(own & edited) / len(own | edited)
    part, whole = (fingerprints.from_text(found[k]["fingerprint"]) for k in (3, 2))
    assert fingerprints.sketch_containment(part, whole) is None


def test_secrets_are_found_and_masked(spark, docs):
    random_key = "q7Zr2LxW9vTb4KpN8sYd1HmC"
    text = f'password = "hunter22x" AKIA{"Q" * 16} {"0af3" * 7} key {random_key} ABCDEFGHIJKLMNOPQRSTUVWXYZ012345 secret: abc'
    found = [(kind, text[a:b]) for a, kind, b in secret_scan.find_secrets(text)]
    assert found == [("assign", 'password = "hunter22x'), ("access", "AKIA" + "Q" * 16), ("hex", "0af3" * 7), ("entropy", random_key)]
    rows = docs.select("doc_id", F.when(F.col("doc_id") == 3, text).otherwise(F.col("text")).alias("text"), "n_chars", "ids")
    masked = by_id(secret_scan.mask_documents(rows))
    assert masked[3]["text"].count("[secret]") == 4 and masked[3]["n_chars"] == len(masked[3]["text"])
    assert all(masked[k]["text"] == t for k, t in enumerate(TEXTS) if k != 3)


def test_keys_joined_to_harmless_parts_are_masked():
    random_key = "q7Zr2LxW9vTb4KpN8sYd1HmC"  # made up, as are the strings around it
    for joined in (f"/example/{random_key}", f"example_key={random_key}", f"{random_key}/XXXXXX"):
        assert random_key not in secret_scan.mask_secrets(joined) and "[secret]" in secret_scan.mask_secrets(joined)
    for harmless in ("123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz", "3f2a9c1e-7b4d-4e8a-9f60-1c5d7e2b8a94",
                     "Q7zR2lXw9VtB4kPn8SyD1hMc5GfJ6uEXAMPLEKEY"):
        assert secret_scan.mask_secrets(harmless) == harmless


def test_languages_are_told_apart(spark, docs):
    sample = {"en": "the house and the garden with its old trees", "de": "das haus und der garten mit seinen alten bäumen"}
    rows = spark.createDataFrame([(k, sample[lang], lang) for k in range(20) for lang in sample], "doc_id long, text string, lang string")
    model = language_id.fit(rows.unionByName(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))))
    assert model.predict("the trees")[0] == "en" and model.predict("gartenhaus")[0] == "de"
    assert model.predict("12 !?") == ("und", 0.0)
    found = by_id(language_id.identify_languages(docs, model))
    assert [found[k]["lang_pred"] for k in range(3)] == ["und"] * 3
    assert {r["doc_id"] for r in language_id.keep_identified(docs, model).collect()} == set(range(3, len(TEXTS)))
    assert language_id.fit(rows.where("false")).predict("the")[0] == "und"


def test_texts_stay_where_no_language_is_labelled(docs):
    unlabelled = docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    kept = language_id.keep_identified(unlabelled, language_id.fit(unlabelled))
    assert {r["doc_id"] for r in kept.collect()} == set(range(3, len(TEXTS)))


def test_letters_and_marks_make_words():
    assert language_id.LETTERS.findall("½ ² ① Ⅷ _ 7 ___") == []
    assert language_id.LETTERS.findall("naïve x2y हिन्दी 𐐀b") == ["naïve", "x", "y", "हिन्दी", "𐐀b"]


def test_missing_languages_are_filled_in_and_foreign_letters_go(spark):
    rows = [(1, "the house", "en"), (2, "das haus", "de"), (3, "the the", None), (4, "日本語", None), (5, "½ ²", "en"), (6, "haus", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.keep_identified(table, language_id.fit(table.where("doc_id < 3")))
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(1, "en"), (2, "de"), (3, "en"), (6, "en")}


def plain_score(model_texts, word, languages):
    """Mean log frequency of the word, or of its longest known pieces, by language."""
    for length in (0, 5, 4, 3, 2, 1):
        def cut(w, length=length):
            marked = f"<{w}>"
            return [marked[k:k + length] for k in range(len(marked) - length + 1)] if length else [w]
        counts = {lang: Counter(piece for w in model_texts[lang].split() for piece in cut(w)) for lang in languages}
        terms = set().union(*counts.values())
        known = [piece for piece in cut(word) if piece in terms]
        if known:
            return [sum(log((counts[lang][p] + 0.5) / (sum(counts[lang].values()) + 0.5 * len(terms) + 1)) for p in known) / len(known)
                    for lang in languages]
    return [0.0] * len(languages)


def test_language_scores_equal_a_plain_scorer(spark):
    texts = {"a": "sun moon sunny moonlight river", "b": "sol luna soleado rio moon moon"}
    model = language_id.fit(spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(texts.items())],
                                                  "doc_id long, text string, lang string"))
    for text in ("moon", "sunlight", "lunar rio", "xyz q", "sun sun luna"):
        totals = np.sum([plain_score(texts, word, ["a", "b"]) for word in text.split()], axis=0)
        right = np.exp(totals - totals.max()) / np.exp(totals - totals.max()).sum()
        language, score = model.predict(text)
        assert language == "ab"[int(totals.argmax())] and score == pytest.approx(right.max())


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    judged = found.where("held_out and lang is not null and lang_pred <> 'und'")
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count() > 100


def test_a_kept_word_counts_in_every_language(spark):
    rows = [(1, "sun " * 10 + "moon " * 5, "a"), (2, "sun " * 9 + "moon " * 10, "b")]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), terms=1)
    language, score = model.predict("sun")
    assert language == "a" and 0.5 < score < 0.6


def test_similar_documents_against_all_pairs(spark, docs, nothing):
    draw, texts = random.Random(6), list(TEXTS)
    for base in range(12):
        words = prose(base + 50, draw.choice([3, 7, 12, 40, 90])).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    found = by_id(similar_documents.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert [found[k]["component_id"] for k in range(len(texts))] == group
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert similar_documents.similar_groups(nothing).count() == 0
    kept = {r["doc_id"] for r in similar_documents.keep_one_of_each(docs).collect()}
    assert 5 in kept and 6 not in kept and {0, 1, 2} <= kept


def test_benchmark_passages_against_a_plain_search(spark, docs, nothing):
    draw = random.Random(8)
    for _ in range(60):
        make = lambda n: " ".join(draw.choice(["a", "B", "é", "c1"]) for _ in range(n))
        texts, items = [make(draw.randint(0, 50)) for _ in range(6)], [(str(k), make(draw.randint(0, 8))) for k in range(4)]
        for text, (n, stretches, found) in zip(texts, decontamination.search_shard(texts, decontamination.Windows(items, 4)), strict=True):
            words, hit, right = text.lower().split(), set(), set()
            for item, passage in items:
                passage = passage.lower().split()
                windows = [passage[k:k + 4] for k in range(max(1, len(passage) - 3))] if passage else []
                for window in windows:
                    for k in range(len(words) - len(window) + 1):
                        if words[k:k + len(window)] == window:
                            hit.update(range(k, k + len(window)))
                            right.add(item)
            assert (n, {k for a, b in stretches for k in range(a, b)}, found) == (len(words), hit, right)
    benchmark = spark.createDataFrame([(1, " ".join(LONG.split()[100:300])), (2, None), (3, "")], "item_id int, text string")
    kept = {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert kept == set(range(len(TEXTS))) - {5, 6}
    assert decontamination.find_passages(docs, benchmark.where("false")).where("size(items) > 0").count() == 0
    assert decontamination.removal_spans("Ab, cd!", [(1, 2)]) == [(4, 6)]


def test_benchmark_text_without_an_id_is_found(spark, docs):
    benchmark = spark.createDataFrame([(None, " ".join(LONG.split()[100:300])), (2, TEXTS[7])], "item_id int, text string")
    found = by_id(decontamination.with_contamination(decontamination.find_passages(docs, benchmark)))
    assert found[5]["n_hit"] == 200 and found[5]["contaminated"] and found[5]["items"] == []
    assert found[7]["contaminated"] and found[7]["items"] == ["2"]


def test_counts_follow_edits():
    codec = bpe.codec_for(bpe.tokenizer_json())
    counts, draw = token_counts.PieceCounts(codec.encode_piece), random.Random(9)
    for _ in range(500):
        text = "".join(draw.choice("ab  \n.'s1é") for _ in range(draw.choice([0, 3, 80])))
        tree = token_counts.TokenTree(text, counts)
        for _ in range(4):
            start = draw.randint(0, len(text))
            end, new = min(len(text), start + draw.randint(0, 9)), draw.choice(["", " ", "b", "\n a."])
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert (tree.text, tree.tokens) == (text, len(codec.encode([text])[0]) // 4)


def test_archives_store_equal_pages_once(spark):
    pages = [(1, "http://a", "é" * 600), (5, None, "é" * 600), (3, "http://c", "é" * 600), (4, "http://d", None), (6, "http://e", "short"), (7, "http://f", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["record_id"]: r for r in warc_archives.read_archives(warc_archives.write_archives(table, scratch_path(spark, "test"))).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items() if r["refers_to"]} == {
        f"urn:page:{k}": ("revisit", "urn:page:5") for k in (1, 3)}
    assert all(r["problem"] is None for r in found.values())
    for page, _, html in pages:
        data = (html or "").encode()
        assert (found[f"urn:page:{page}"]["payload_bytes"], found[f"urn:page:{page}"]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())


def test_damaged_records_are_named():
    record = warc_records.record_bytes("urn:page:1", "http://a", b"abc", "2024-01-01T00:00:00Z")
    assert warc_records.parse_record(record).problem is None
    assert "digest" in warc_records.parse_record(record.replace(b"abc", b"abd")).problem
    assert "length" in warc_records.parse_record(record[:-5]).problem
    assert warc_records.parse_record(b"junk").problem
