"""Corpus operators against plain versions of the same definition, on odd rows too.

All texts, pages, labels and credentials below are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import struct
import time

import tiktoken
import tokenizers
from pyspark.sql import functions as F

from fxstar.llm import bpe, html, packing, paragraphs, quality, repeated_strings, secrets, warc
from test_corpus import docs, words

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_token_ids_equal_those_of_the_public_library(spark):
    content = bpe.vocabulary()
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(7)
    texts = ["".join(draw.choice("ab Zé'st\n\t  ²5१日😀#-　\0") for _ in range(draw.randint(0, 200))) for _ in range(60)]
    texts += [None, "", "x" * 5000, texts[0], "it's we'll I'D  end  "]
    found = {r["doc_id"]: r["token_ids"] for r in bpe.encode(docs(spark, texts), content).collect()}
    assert found == {n: library.encode_ordinary(text or "") for n, text in enumerate(texts)}


def plain_secrets(text):
    """All base matches, without a keyword search before."""
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    return sorted(found + [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24])


def test_secrets_equal_a_search_by_patterns_alone():
    draw = random.Random(8)
    parts = ["password", "PassWd", "api_key", "apikey", "API_KEY", "token", "secret", "=", ":", " ", "'", '"', "abc123", "x", "AKIA",
             "Q7" * 8, "0f" * 12, "é", "\n", "==", "ſecret", "toKen"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert sorted(s for s in secrets.secret_spans(text) if s[2] != "checked") == plain_secrets(text), text


def test_archives_equal_a_plain_grouping_of_payloads(spark, scratch):
    long = [words(50 + n, 200) for n in range(3)]
    rows = [(1, "u", long[0]), (2, "u", long[0]), (2, "u", long[1]), (3, None, long[1]), (None, "u", long[0]), (None, None, None),
            (5, "http://[bad", ""), (6, "a\r\nb", "é" * 499), (7, "u", "é" * 499), (8, "u", "é" * 500), (9, "u", "é" * 500), (9, "u", "é" * 500),
            (10, "u", words(60, 40_000))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id"))
    found = warc.archive_pages(pages, f"{scratch}/archives").collect()
    last = {}
    for page, _, text in rows:
        if page is not None:
            last[text] = max(page, last.get(text, page))
    expected = []
    for page, _, text in rows:
        payload = (text or "").encode()
        refers = last[text] if page is not None and len(payload) >= 1000 and page < last[text] else None
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers))
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_ranges_cut_the_index_in_global_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 20)
    rows = [(n % 90, f"http://s{n * 7 % 13}.example/{n % 5}", "x") for n in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id"))
    found = warc.archive_pages(pages.repartition(4), f"{scratch}/archives").orderBy("range_no", "place").collect()
    keys = [warc.order(r.asDict()) for r in found]
    assert len(keys) == 200 and keys == sorted(keys) and len({r["range_no"] for r in found}) > 3


def test_cutoffs_reject_junk_only_where_labels_certify_them(spark):
    good, junk = [words(n, 60) for n in range(1200)], [words(n, 60).replace(" ", "# ") for n in range(2000, 2300)]
    given = docs(spark, good + junk).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(n, int(n < len(good))) for n in range(len(good + junk))], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.good_documents(given, labels).select("doc_id").collect()}
    assert kept == set(range(len(good)))
    few = labels.where("doc_id % 50 = 0")
    assert quality.good_documents(given, few).count() == len(good + junk)


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(1, words(1, 60), "en"), (1, "too short", "en"), (None, "too short", None), (None, words(2, 60), None), (2, None, "en")]
    given = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = quality.good_documents(given, spark.createDataFrame([], "doc_id long, quality int"))
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([rows[0], rows[3]], key=str)


def test_a_page_within_a_form_and_comments_that_are_articles():
    text = "A long paragraph of the article, with commas, and words enough to count for something here."
    assert html.main_text(f"<form><nav>Menu</nav><div><p>{text}</p><p>{text}</p></div></form>") == f"{text} {text}"
    remark = f"<section class=comments><article><p>{'Reader, ' * 99}</p></article></section>"
    assert html.main_text(f"<article><p>{text}</p><p>{text}</p>{remark}</article>") == f"{text} {text}"


def test_broken_pages_take_time_in_proportion_to_their_length():
    for part in ("<a ", "<div>x ", "<div class=ad>x ", "<p><table><div>x "):
        begin = time.process_time()
        html.main_text(part * (1_000_000 // len(part)))
        assert time.process_time() - begin < 30  # in proportion to the square, it would be minutes or hours


def without_seen_strings(texts):
    """Per text: bytes, removed bytes, removed runs and the rest, by looking up every string of 100 bytes."""
    seen, found = set(), {}
    for n, text in enumerate(texts):
        letters = (text or "").encode()
        gone = [False] * len(letters)
        for start in range(len(letters) - 99):
            part = letters[start:start + 100]
            if part in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(part)
        runs = sum(here and not before for before, here in zip([False, *gone], gone))
        found[n] = (len(letters), sum(gone), runs, bytes(b for b, g in zip(letters, gone) if not g))
    return found


def test_repeated_strings_equal_a_lookup_of_every_string(spark):
    draw = random.Random(9)
    passages = [words(n, draw.randint(12, 60)) for n in range(100, 112)] + ["ab" * 90, "é日" * 40, "x" * 99, "y" * 100, " " * 130]
    texts = ["".join(draw.choice([*passages, words(draw.randint(200, 9999), 5)]) for _ in range(draw.randint(0, 9))) for _ in range(80)]
    texts += [None, "", "z" * 3000, "z" * 100, "z" * 99, texts[0], passages[0] + passages[1], passages[1] + passages[0]]
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in repeated_strings.without_repeated_strings(docs(spark, texts)).collect()}
    assert found == without_seen_strings(texts)


def test_packed_ids_are_those_of_the_public_library(spark):
    library = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = [words(n, 7 * n) + ".\n" for n in range(60)] + [None, "", " ", "é日😀 it's", "x" * 9000, words(3, 4000)]
    pieces = packing.pack(docs(spark, texts), bpe.vocabulary()).collect()
    ids, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        known = ids.setdefault(r["doc_id"], [])
        assert r["start"] == len(known)
        known += struct.unpack(f"<{r['length']}I", r["ids"])
    assert ids == {n: [*library.encode(text or "", add_special_tokens=False).ids, 0] for n, text in enumerate(texts)}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 1024


def test_most_paragraphs_with_changed_words_are_found_and_no_others(spark):
    draw, first, changed, similar = random.Random(10), [], [], []
    for n in range(300):
        known = words(5000 + n, draw.randint(30, 120)).split()
        new = list(known)
        for _ in range(draw.randint(1, 4)):
            new[draw.randrange(len(new))] = f"changed{draw.random()}"
        sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (known, new)]
        similar.append(len(sets[0] & sets[1]) >= 0.75 * len(sets[0] | sets[1]))
        first.append(" ".join(known))
        changed.append(" ".join(new))
    found = {r["doc_id"] - len(first) for r in paragraphs.seen_before(docs(spark, first + changed)).collect()}
    expected = {n for n, near in enumerate(similar) if near}
    assert found <= expected and len(found) >= 0.95 * len(expected) > 50
