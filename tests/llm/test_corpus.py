"""Corpus operators against brute-force versions and exact round trips.

All texts, pages and credentials below are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fxstar.llm import bpe, html, linking, near_duplicates, packing, paragraphs, quality, repeated_strings, secrets, topk, warc
from fxstar.llm.regions import local_links
from fxstar.llm.shingles import similar
from fxstar.llm.suffixes import joined, suffix_array

SCHEMA = "doc_id long, text string, lang string, id string, n_chars long"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(count))


def docs(spark, texts):
    return spark.createDataFrame([(n, t, None, "clash", 0) for n, t in enumerate(texts)], SCHEMA)


def test_suffix_array_matches_sorting():
    draw = random.Random(1)
    for _ in range(100):
        text = joined([bytes(draw.choice(b"ab\0\xff") for _ in range(draw.randint(0, 20))) for _ in range(4)])
        listed = text.tolist()
        assert suffix_array(text).tolist() == sorted(range(len(listed)), key=lambda i: listed[i:])


def test_repeated_strings_go_and_the_first_stays(spark):
    shared = words(1, 30)
    rows = repeated_strings.without_repeated_strings(docs(spark, [words(2, 9) + shared, None, "", shared + "!", words(3, 40)]))
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows.collect()}
    assert found[3] == (len(shared), 1, b"!")
    assert found[0][:2] == found[4][:2] == (0, 0) and found[1] == found[2] == (0, 0, b"")


def test_near_duplicates_keep_one_of_each_group(spark):
    text = words(4, 100)
    given = docs(spark, [text, words(5, 60), text + " one more", text, None, "", "a b", "A  b"])
    kept = near_duplicates.without_near_duplicates(given)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 5, 6]
    assert kept.columns == given.columns


def test_a_large_group_far_from_its_pivot_is_not_compared_pair_by_pair(spark, monkeypatch):
    text, compared = words(20, 120), []
    whole = linking.apart

    def counted(*given):
        compared.append(whole(*given).count())
        return whole(*given)

    monkeypatch.setattr(linking, "apart", counted)
    variants = [f"{text} {words(100 + n, 2)}" for n in range(250)]
    given = docs(spark, [" ".join(text.split()[:60]), *[text] * 250, *variants])
    assert sorted(r["doc_id"] for r in near_duplicates.without_near_duplicates(given).collect()) == [0, 1]
    assert sum(compared) < 1000


def test_links_of_a_region_connect_all_similar_sets():
    def groups(links, count):
        group = list(range(count))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(n for n in range(count) if group[n] == g) for g in group}

    draw = random.Random(5)
    for _ in range(3000):
        sets = [np.array(sorted(draw.sample(range(12), draw.randint(6, 10))), dtype=np.uint64) for _ in range(5)]
        pairs = [(a, b) for a in range(5) for b in range(a) if similar(sets[a], sets[b])]
        assert groups(local_links(list(range(5)), sets), 5) == groups(pairs, 5)


def test_a_pasted_passage_is_cut_from_later_documents(spark):
    passage = f"{words(6, 20).capitalize()}. {words(7, 20).capitalize()}."
    left = paragraphs.without_seen_paragraphs(docs(spark, [f"{passage} {words(8, 12)}.", f"{words(9, 12)}. {passage}", None]))
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in left.collect()}
    assert passage in texts[0][0] and texts[1] == (f"{words(9, 12)}.", len(words(9, 12)) + 1) and texts[2][0] is None


def test_a_paragraph_with_changed_words_goes_as_a_whole(spark):
    sentences = [f"{words(30 + n, 15)}." for n in range(4)]
    changed = [" ".join([*s.split()[:7], "other", *s.split()[8:]]) for s in sentences[:1]] + sentences[1:]
    own = f"{words(40, 12)}."
    given = docs(spark, [" ".join(sentences), f"{own}\n{' '.join(changed)}", f"{words(41, 12)}. {changed[0]}"])
    texts = {r["doc_id"]: r["text"] for r in paragraphs.without_seen_paragraphs(given).collect()}
    assert texts == {0: " ".join(sentences), 1: own, 2: f"{words(41, 12)}. {changed[0]}"}


def test_tokens_decode_to_the_text_and_lie_in_one_piece_each(spark):
    texts = ["It's  a\n\n test, isn't it? ²½ é", None, "", words(10, 3000)]
    encoded = {r["doc_id"]: r for r in bpe.encode(docs(spark, texts), bpe.vocabulary()).collect()}
    assert [bytes(encoded[n]["decoded"]).decode() for n in range(4)] == [t or "" for t in texts]
    pieces = packing.pack(docs(spark, texts), bpe.vocabulary()).orderBy("doc_id", "start").collect()
    for n in range(4):
        ids = b"".join(bytes(p["ids"]) for p in pieces if p["doc_id"] == n)
        assert np.frombuffer(ids, "<u4").tolist() == [*encoded[n]["token_ids"], packing.END_TOKEN]
    sizes: dict[int, int] = {}
    for p in pieces:
        sizes[p["sequence_id"]] = sizes.get(p["sequence_id"], 0) + p["length"]
    assert max(sizes.values()) <= packing.LENGTH


def test_window_cuts_are_the_cheapest():
    assert packing.best_cuts([0, 4, 7, 10, 13], [0, 0, 5, 0, 0], length=10) in ([0, 4, 13], [0, 10, 13])


def test_secrets_need_their_checksum(spark):
    body = "A" * 30
    good = f"ghp_{body}{secrets.checksum(body)}"
    text = f'x Password = "abc123" token: ab {good} ghp_{"A" * 36} AKIA{"B" * 16} {"0f" * 12}'
    kinds = [kind for _, _, kind in secrets.secret_spans(text)]
    assert kinds == ["assign", "checked", "access", "hex"]
    clean = secrets.redact_secrets(docs(spark, [text, None])).orderBy("doc_id").collect()
    assert good not in clean[0]["text"] and "abc123" not in clean[0]["text"] and clean[1]["text"] is None


def test_quality_counts_and_rejection_of_short_texts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.quality_of(docs(spark, ["a b c d a b c\n\nx #\nx #", None, words(11, 80)]), labels).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows] == [
        (11, 2, 1, 6), (0, 0, 0, 0), (80, 0, 0, 0)]
    assert [r["kept"] for r in rows] == [False, False, True]


def test_article_without_its_surroundings():
    article = "A long paragraph, with commas, and enough text to score some points here."
    page = f'<nav><a href="/">Home</a></nav><article><h1>T &amp; t</h1><p>{article}<p>Short.</article><div class="comments"><p>{article}</div>'
    assert html.main_text(page) == f"T & t {article} Short." and html.main_text("") == ""


def test_layout_words_of_the_container_do_not_drop_the_article():
    text = "A long paragraph, with commas, and enough text to score some points here."
    for name in ("content has-sidebar", "with-comments", "post no-share", "post share"):
        page = f'<div class="{name}"><p>{text}</p><p>{text}</p><div class="related"><p>More.</p></div></div><div class="ad">Buy.</div>'
        assert html.main_text(page) == f"{text} {text}"
    assert html.main_text(f'<div><p>{text}</p></div><div class="comments"><p>{text[:40]}</p></div>') == text


def test_archives_store_equal_payloads_once_and_index_in_order(spark, scratch):
    same = "<p>" + words(12, 200)
    rows = [(1, "http://b.example/x", same), (2, "http://a.example/", "short"), (3, "http://b.example/x", same), (4, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "captured_at", F.timestamp_seconds("page_id"))
    found = warc.archive_pages(pages, f"{scratch}/archives").orderBy("range_no", "place").collect()
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in found] == [
        (4, "response", None), (2, "response", None), (1, "revisit", 3), (3, "response", None)]
    assert found[2]["payload_bytes"] == len(same)


def test_merged_runs_are_in_order():
    draw = random.Random(2)
    runs = [sorted(({"url_key": str(draw.randint(0, 9)), "captured_at": "", "page_id": draw.randint(0, 99)}
                    for _ in range(draw.randint(0, 9))), key=warc.order) for _ in range(7)]
    assert [warc.order(e) for e in warc.merged(runs)] == sorted(warc.order(e) for run in runs for e in run)


def test_best_matches_equal_a_full_search(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-3, 4, (1500, 4))
    found = list(topk.best_matches(np.arange(1500), vectors, np.arange(0, 1500, 300), vectors[::300], 5))
    for query in range(0, 1500, 300):
        best = sorted((-int(vectors[query] @ v), n) for n, v in enumerate(vectors) if n != query)[:5]
        assert sorted((-score, n) for q, n, score in found if q == query) == best
