"""Token files, packing, token counts and archives against plain re-computation."""

import hashlib
import os
import random
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from velostat.llm import packing, token_counts, token_files, warc
from velostat.llm.common import read_table
from velostat.llm.huffman import Codebook, code_lengths
from velostat.session import fresh_folder

BYTE, WORD = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
# Invented texts with odd white space, signs, marks and special strings.
TEXTS = [None, "", " ", "a", "Plain words, twice.\nPlain words, twice.", "tabs\tand  gaps \n\n end  ", "don't we'll 's <|endoftext|>!",
         "École İ, ΣΣ. 12² _x_", "word " * 9000, "x" * 5000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    read_table(spark, f"{data_dir}/sf0.001", "documents")
    rows = [(i if i != 4 else None, t, "x", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length double")


def ids_of(file, text, end):
    return array("I", [*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, end]).tobytes()


def test_code_lengths_are_bounded_and_optimal():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 1000])
    lengths = code_lengths(counts, longest=4)
    assert lengths.max() <= 4 and lengths[0] == 0
    assert sum(2.0 ** -float(n) for n in lengths if n) == 1
    ids = np.random.default_rng(0).choice(np.arange(1, 8), 3000)
    book = Codebook(lengths)
    assert (book.decode(*book.encode(ids), len(ids)) == ids).all()


def test_token_files_round_trip(spark, docs):
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(docs, BYTE, folder)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, *[i for i in range(len(TEXTS)) if i != 4]]
    start = 0
    for row in rows:
        want = ids_of(BYTE, TEXTS[4 if row["doc_id"] is None else row["doc_id"]], 0)
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(want) // 4, want)
        start += row["n_tokens"]


def test_token_files_of_an_empty_table(spark, docs):
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(docs.limit(0), BYTE, folder)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_packing_places_every_token_once(spark, docs):
    rows = packing.pack(docs, WORD).collect()
    parts = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"], r["piece"])):
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] == len(r["ids"]) // 4 <= 4096
        assert r["start"] == 4096 * r["piece"]
        parts[r["doc_id"]] = parts.get(r["doc_id"], b"") + bytes(r["ids"])
    assert parts == {None if i == 4 else i: ids_of(WORD, t, 1) for i, t in enumerate(TEXTS)}
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack(docs.limit(0), WORD).count() == 0


def test_plan_is_close_to_the_lower_bound():
    lengths = np.minimum(4096, np.random.default_rng(0).lognormal(6.5, 1.1, 50_000).astype(int) + 1)
    plan = packing.plan_sequences(Counter(lengths.tolist()))
    sequences = max(row[4] + (row[2] - row[1]) // row[3] for row in plan)
    assert sequences <= 1.001 * lengths.sum() / 4096 + 1


def test_counts_are_exact_at_every_prefix():
    with open(WORD, encoding="utf-8") as file:
        spec = file.read()
    tokenizer, counter = Tokenizer.from_str(spec), token_counts.PrefixCounter(spec)
    pick = random.Random(3)
    parts = ["a", "b ", "  ", "\n", "é", ".", "'s", "'re", "12", "_", "<|endoftext|>", "<|", "İ", "Σ", "\x1c", "的", "token", "!!"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 9))) for _ in range(1500)] + ["unbelievably long-winded"]
    for text, steps in zip(texts, counter.text_steps(texts)):
        want = [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert [token_counts.tokens_before(steps, k) for k in range(len(text) + 1)] == want, ascii(text)
        fitting = token_counts.characters_within(steps, 3)
        assert want[fitting] <= 3 and all(n > 3 for n in want[fitting + 1:])


def test_token_counts_and_truncation(spark, docs):
    counted = token_counts.with_token_counts(docs, WORD)
    for row in counted.collect():
        assert row["token_counts"]["n_tokens"] == len(ids_of(WORD, row["text"], 1)) // 4 - 1
        assert row["length"] == 1.0
    short = {r["doc_id"]: r["text"] for r in token_counts.truncated(counted, 3).collect()}
    assert short[8].split() == ["word"] * 3 and short[10] == "same"


def test_truncation_counts_decomposed_accents_once(spark):
    texts = spark.createDataFrame([(1, "e\u0301 " * 40), (2, None)], "doc_id long, text string")
    counted = token_counts.with_token_counts(texts, WORD)
    budget = counted.first()["token_counts"]["n_tokens"]
    kept = {r["doc_id"]: r["text"] for r in token_counts.truncated(counted, budget).collect()}
    assert kept == {1: "é " * 40, 2: None}


def test_archives_keep_each_payload_once(spark, docs):
    long, other = "page " * 300, "\r\n\r\nWARC/1.1\r\n" * 100
    html = {1: long, 2: long, 3: long, 4: "small", 5: "small", 6: None, 7: other, 8: "é" * 600}
    pages = spark.createDataFrame([(i, f"http://x/{i}" if i != 7 else None, h, "x") for i, h in html.items()] + [(None, None, long, "x")],
                                  "page_id long, url string, html string, payload string")
    folder = fresh_folder(spark, "archives")
    warc.write_archives(pages, folder)
    rows = warc.read_archives(spark, folder).collect()
    assert len(rows) == 9
    for r in rows:
        raw = (long if r["page_id"] is None else html[r["page_id"]] or "").encode()
        original = 3 if raw == long.encode() and r["page_id"] != 3 else None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if original else "response", original)
        assert r["payload"] is None if original else bytes(r["payload"]) == raw
