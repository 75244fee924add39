"""Vector codes, MinHash groups, the source audit and repeated rows against brute-force versions.

All texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from fxstar.llm import minhash_duplicates, near_duplicates, paragraphs, repeated_strings, source_audit, tables, vector_codes
from pyspark.sql import functions as F


def brute_codes(rows, parts, entries, rounds):
    rows = sorted(rows)
    vectors = np.array([v for _, v in rows], dtype=object).reshape(len(rows), parts, -1)
    books = vectors[:entries].copy()

    def assigned():
        far = [[[sum((x - y) ** 2 for x, y in zip(v[p], b[p], strict=True)) for b in books] for p in range(parts)] for v in vectors]
        return [[d.index(min(d)) for d in v] for v in far], [[min(d) for d in v] for v in far]

    for _ in range(rounds):
        codes, _ = assigned()
        for p in range(parts):
            for e in range(len(books)):
                own = [v[p] for v, c in zip(vectors, codes, strict=True) if c[p] == e]
                if own:
                    books[e][p] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [(i, bytes(c), d) for (i, _), c, d in zip(rows, *assigned(), strict=True)], books


@pytest.mark.parametrize(("count", "spread"), [(60, 3), (60, 1000), (3, 5), (40, 2 ** 27)])
def test_vector_codes_equal_a_full_comparison(spark, count, spread):
    draw = random.Random(count + spread)
    rows = [(n, [draw.randint(-spread, spread) for _ in range(8)]) for n in range(count)]
    given = spark.createDataFrame([(n, [float(x) for x in v], None) for n, v in rows], "id long, vector array<double>, label string")
    coded, books = vector_codes.compress(given.repartition(3), parts=4, entries=5, rounds=4)
    expected, entries = brute_codes(rows, 4, 5, 4)
    assert sorted((r["id"], bytes(r["codes"]), r["distances"]) for r in coded.collect()) == expected
    assert books.swapaxes(0, 1).astype(int).tolist() == entries.astype(int).tolist()


def test_odd_vectors_are_left_out_and_floors_go_down(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (None, [-1.0, 2.0 ** -30])]
    kept = vector_codes.whole_numbers(spark.createDataFrame(rows, "id long, vector array<float>"))
    assert {r["id"]: r["vector"] for r in kept.collect()} == {1: [2048.0, -1.0], None: [-4096.0, 0.0]}
    coded, books = vector_codes.compress(kept.where("false").withColumn("label", F.lit(None)))
    assert coded.count() == 0 and not books.size


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        own = words_of(text)
        sets.append({tuple(own[n:n + size]) for n in range(max(len(own) - size + 1, 1))} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(n, len(sets[n]), group[n]) for n in range(len(texts))]


def variants():
    """Texts with few changes, chains of changes, a passage that many share, short texts and empty ones."""
    draw = random.Random(3)

    def some(count):
        return [draw.choice("abcdefghij") + draw.choice("klmnopqrst") + draw.choice("uvwxyz") for _ in range(count)]

    passage, texts = some(40), [None, "", " \t", "One", "one", "one two", "a b c"]
    for _ in range(4):
        base = some(90)
        for _ in range(8):
            texts.append(" ".join(base))
            base = base.copy()
            base[draw.randrange(90)] = draw.choice(["X", "y", "Zed"])
    return texts + [" ".join(passage + some(extra)) for extra in [3, 5, 8, 12, 30, 60] * 3]


def test_groups_equal_those_of_all_pairs(spark):
    texts = variants()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash_duplicates.duplicate_groups(docs).collect()
    assert sorted(map(tuple, found)) == brute_groups(texts, 3, 85)
    kept = near_duplicates.without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [n for n, _, group in brute_groups(texts, 5, 75) if n == group]


def test_the_audit_equals_plain_counting(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["en", "en", None]), draw.choice(["a", "b", "c", "é"]),
             " ".join(draw.choice(["The", "the", "cat", "çа", "x1y", "dog's"]) for _ in range(draw.randint(0, 9)))) for _ in range(80)]
    rows += [("en", "none", None), ("de", "a", "einmal"), ("de", "b", "")]
    found = source_audit.divergence(spark.createDataFrame(rows, "lang string, source string, text string"), least_documents=5, most_terms=2)
    counts, documents, expected = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 5]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            own = shares(count)
            pairs = [(o, sum(abs(own[t] - p) for t, p in shares(c).items())) for o, c in groups.items() if o != source]
            rises = [(t, own[t] - whole[t]) for t in kept if count[t] and own[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", rises)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:2 if part == "term" else None]
                expected += [(lang, source, part, *item, n) for n, item in enumerate(ranked, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_repeated_rows_keep_their_text_once_at_least(spark):
    text = " ".join(f"word{n}" for n in range(60))
    rows = [(5, text, "x"), (5, text, "x"), (5, text, "x"), (5, "Another text " + text[::-1], "y"), (6, text, "z"), (None, text, "n"), (7, None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seen_before_spans string")
    left = paragraphs.without_seen_paragraphs(docs)
    assert left.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter(
        {(5, text): 3, (5, rows[3][1]): 1, (6, ""): 1, (None, text): 1, (7, None): 1})
    strings = [(r["doc_id"], r["n_removed"], bytes(r["kept"]).decode()) for r in repeated_strings.without_repeated_strings(docs).collect()]
    assert sorted(strings) == sorted([(5, 0, text)] * 3 + [(5, 0, rows[3][1]), (6, len(text), ""), (7, 0, "")])


def test_many_short_texts_are_split_in_one_pass_and_as_each_alone(monkeypatch):
    draw = random.Random(5)
    pieces = ["Word ", "caf\u00e9 ", "end. ", "so! ", "\n", " \t", "one two three four five ", "a b c d e f g h. "]
    texts = [None, "", "\n", "five words end this text", "five more begin the next",
             *("".join(draw.choices(pieces, k=draw.randrange(30))) for _ in range(300))]
    passes = []
    monkeypatch.setattr(paragraphs, "word_bounds", lambda text, split=paragraphs.word_bounds: passes.append(text) or split(text))
    found = [found for *_, found in paragraphs.split_texts(iter([pa.record_batch({"text": pa.array(texts)})]), with_bands=True)]
    assert len(passes) == len(found) == 1

    def rows(split, number=0):
        return [(n + number, *row) for n, *row in zip(*(values.tolist() for values in split), strict=True)]

    alone = [row for n, text in enumerate(texts) for row in rows(paragraphs.paragraphs([(text or "").encode()], with_bands=True), n)]
    assert len(alone) > 300
    assert sorted(rows(found[0])) == sorted(alone)


def test_member_bits_miss_no_member(spark):
    numbers = np.concatenate([np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 3000), [0, 1, -1, 32767, 32768, 32769, 2 ** 26 - 1, 2 ** 26]])
    bits = tables.member_bits(spark.createDataFrame([(int(n),) for n in numbers], "id long"), "id")
    assert tables.may_be_member(numbers, bits).all()
    assert tables.may_be_member(np.random.default_rng(2).integers(-2 ** 62, 2 ** 62, 10000), bits).mean() < 0.01
