"""Plan shape: the expensive parses are evaluated once per record."""

from __future__ import annotations

from fxstar.operators import cdc
from fxstar.sources import feed
from fxstar.sources.changes import cdc_unwrap
from fxstar.storage import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_document_is_parsed_once(spark, small):
    judged = feed.judged_documents(read_table(spark, small, "rate_docs"))
    for df in [feed.xml_shred(judged), feed.accepted_rows(judged)]:
        plan = _plan(df)
        assert plan.count("from_xml(") == 1, plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_each_change_record_is_parsed_once(spark, small):
    changes = read_table(spark, small, "rate_changes")
    for df in [cdc.latest_change_per_key(changes), cdc_unwrap(changes)]:
        plan = _plan(df)
        assert plan.count("from_json(") == 1, plan


def test_latest_change_pick_is_partial_before_its_shuffle(spark, small):
    plan = _plan(cdc.latest_change_per_key(read_table(spark, small, "rate_changes")))
    assert "partial_max_by" in plan
