"""How similar texts are linked: one shuffle of the keys, groups told apart by sketches, small graphs joined at once."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from fxstar.llm import linking, minhash_duplicates, near_duplicates, regions, tables
from fxstar.llm.shingles import distance
from fxstar.llm.sketches import least_distance, least_distances, sketch_bytes
from fxstar.session import work_root
from pyspark.sql import functions as F


def test_the_keys_are_shuffled_once_to_find_those_still_open(spark, monkeypatch):
    monkeypatch.setattr(linking, "compact", lambda df: df)
    monkeypatch.setattr(linking, "broadcast_if_small", lambda df, _: F.broadcast(df) if "of" in df.columns else df)
    rows = [(1, 10, True), (1, 11, False), (2, 10, True), (2, 12, True), (3, 13, True), (4, 12, False), (4, 13, False)]
    keys = spark.createDataFrame(rows, "key long, id long, leads boolean")
    found = linking.still_open(keys, spark.createDataFrame([(10, 10), (11, 10)], "id long, component long"))
    assert sorted(tuple(r) for r in found.collect()) == [(2, 10, True, 10), (2, 12, True, 12)]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(key") == 1


def test_groups_are_told_apart_as_pair_by_pair():
    draw = np.random.default_rng(1)
    group = np.sort(draw.integers(0, 40, 200))
    linked, leads = draw.integers(0, 60, 200), draw.random(200) < 0.5
    counts = np.minimum(draw.integers(0, 2, (8, 64))[draw.integers(0, 8, 200)] + (draw.random((200, 64)) < 0.05), 2).astype(np.int32)
    expected = {(a, b) for a in range(200) for b in range(a + 1, 200) if group[a] == group[b] and linked[a] != linked[b]
                and (leads[a] or leads[b]) and least_distances(counts[a], counts[b]) <= 0.25 + 1e-9}
    one, two = linking.near_in_groups(group, linked, leads, counts, 0.25)
    assert len(one) == len(expected) > 0
    assert {(min(a, b), max(a, b)) for a, b in zip(one.tolist(), two.tolist(), strict=True)} == expected
    # A group that several batches hold comes whole.
    rows = pa.table({"key": group, "place": np.arange(200)})
    parts = list(linking.whole_groups(iter(rows.to_batches(max_chunksize=7)), ["key"]))
    assert [n for table, _ in parts for n in table.column("place").to_pylist()] == list(range(200))
    assert sorted(k for table, _ in parts for k in set(table.column("key").to_pylist())) == sorted(set(group.tolist()))


def test_small_and_large_graphs_have_the_same_components(spark, monkeypatch):
    draw = random.Random(3)
    links = spark.createDataFrame([(draw.randrange(90), draw.randrange(90)) for _ in range(60)], "a long, b long")
    small = sorted(tuple(r) for r in regions.components(links).collect())
    monkeypatch.setattr(regions, "ONE_TASK_ROWS", 0)
    assert small == sorted(tuple(r) for r in regions.components(links).collect())


def test_the_keys_of_the_tables_are_removed_after_use(spark):
    root = Path(work_root(spark).removeprefix("file:"))
    before = set(root.glob("minhash-keys-*"))
    rows = [(n, f"made up text number {n // 2} with a few more words") for n in range(6)]
    found = minhash_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}
    assert set(root.glob("minhash-keys-*")) == before


def test_open_keys_are_those_with_texts_of_several_components(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(60), draw.randrange(40), draw.random() < 0.4) for _ in range(150)]
    groups = {n: n - n % 4 for n in range(40) if n % 8 < 4}
    expected = sorted((key, n, leads, groups.get(n, n)) for key, n, leads in rows
                      if len({groups.get(m, m) for k, m, _ in rows if k == key}) > 1 and any(led for k, _, led in rows if k == key))
    found = linking.still_open(spark.createDataFrame(rows, "key long, id long, leads boolean"),
                               spark.createDataFrame([*groups.items()], "id long, component long"))
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_near_duplicates_are_found_without_a_table_of_all_keys(spark, monkeypatch):
    folders = []
    monkeypatch.setattr(tables, "new_folder", lambda root, name, make=tables.new_folder: folders.append(name) or make(root, name))
    words = [f"word{n}" for n in range(60)]
    # Texts made up for the test: the second one differs from the first in its last word.
    texts = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (3, "nothing like the others at all")],
                                  "id long, text string")
    found = near_duplicates.duplicate_groups(texts, tables.stored(near_duplicates.sketches(texts)))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1), (2, 1)]
    assert folders == []


def test_finer_sketches_tell_long_texts_apart_and_never_similar_ones():
    draw = np.random.default_rng(2)
    for size in (1, 300, 6000, 50_000):
        own = draw.integers(0, 2**63, size).astype(np.uint64)
        for shared in (0.5, 0.8, 1.0):
            other = np.concatenate([own[:int(shared * size)], draw.integers(0, 2**63, size // 5).astype(np.uint64)])
            one, two = np.sort(own), np.sort(other)
            small, fine = (least_distance(sketch_bytes(one, finer), sketch_bytes(two, finer)) for finer in (False, True))
            assert small <= fine + 1e-9 <= distance(one, two) + 2e-9
            if size >= 6000 and shared == 0.5:
                assert small < 0.5 < fine
