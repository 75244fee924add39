"""Algebraic properties of capture and upsert on random small tables."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import day, table
from fxstar.operators import cdc
from fxstar.operators.upsert import keyed_upsert

CODES = ["AAA", "aaa", "BBB", "C C"]
DAYS = [day("2025-06-01"), day("2025-06-02"), day("2025-07-01")]

rows = st.dictionaries(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(CODES)),
    st.tuples(st.sampled_from(["N1", "N2", ""]), st.integers(1, 3), st.integers(0, 5)),
    max_size=8)


def _raw(spark, data):
    return table(spark, "raw_rates", [(d, "R1", "001", c, nominal, name, Decimal(v), None)
                                      for (d, c), (name, nominal, v) in data.items()])


def _apply(old, events):
    image = events.where("op <> 'd'").select("rate_date", "char_code", "val_id", "num_code", "nominal", "name",
                                             "value", "load_ts")
    return keyed_upsert(old, image, ["rate_date", "char_code"],
                        update={c: c for c in ["val_id", "num_code", "nominal", "name", "value", "load_ts"]})


@settings(max_examples=25, deadline=None)
@given(rows, rows)
def test_applying_the_captured_changes_gives_the_new_table_plus_deleted_keys(spark, before, after):
    old, new = _raw(spark, before), _raw(spark, after)
    result = sorted(map(tuple, _apply(old, cdc.cdc_capture(old, new)).collect()))
    deleted = {k: v for k, v in before.items() if k not in after}
    expected = sorted(map(tuple, _raw(spark, {**deleted, **after}).collect()))
    assert result == expected


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_upsert_is_idempotent(spark, target, source):
    t, s = _raw(spark, target), _raw(spark, source)
    once = _apply(t, cdc.cdc_capture(t, s))
    twice = _apply(once, cdc.cdc_capture(t, s))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
