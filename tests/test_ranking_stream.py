"""The live monthly ranking equals a full recomputation after any batches."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from fxstar.operators import cdc
from fxstar.plans.warehouse import Warehouse
from fxstar.storage import read_table
from fxstar.streaming import ranking


def recomputed(changes):
    sums = defaultdict(list)
    for r in cdc.latest_change_per_key(changes).collect():
        if r["value"] is not None:
            sums[r["rate_date"].replace(day=1), r["char_code"]].append(r["value"])
    means = {k: Fraction(sum(v)) / len(v) for k, v in sums.items()}
    order = defaultdict(set)
    for (month, _), mean in means.items():
        order[month].add(mean)
    return sorted((*k, len(v), sum(v), 1 + sum(m > means[k] for m in order[k[0]])) for k, v in sums.items())


def test_batches_in_any_order_and_repeated_give_the_full_recomputation(spark, small, scratch):
    changes, wh = read_table(spark, small, "rate_changes"), Warehouse(spark, scratch)
    for part in (2, 0, 2, 1):
        ranking.ranking_batch(wh, changes.where(f"pmod(xxhash64(kafka_offset), 3) = {part}"))
        if part == 0:
            so_far = changes.where("pmod(xxhash64(kafka_offset), 3) <> 1")
            assert sorted(tuple(r)[:4] + tuple(r)[5:] for r in ranking.ranking(wh).collect()) == recomputed(so_far)
    assert sorted(tuple(r)[:4] + tuple(r)[5:] for r in ranking.ranking(wh).collect()) == recomputed(changes)
