"""Streaming jobs over landed files: restart, redelivery and arrival order."""

from __future__ import annotations

from pathlib import Path

import pytest
from builders import day, table, ts
from fxstar.operators import cdc
from fxstar.plans import jobs as batch_jobs
from fxstar.plans.warehouse import Warehouse
from fxstar.streaming import jobs
from test_cdc import envelope, records
from test_feed import document, docs, valute


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _business(df):
    return sorted((r["rate_date"], r["char_code"], r["val_id"], r["num_code"], r["nominal"], r["name"], r["value"],
                   r["source_lsn"]) for r in df.collect())


def _without_load_ts(df):
    # load_ts of a written row is the time of the batch that wrote it.
    return sorted(tuple(r)[:-1] for r in df.collect())


def test_replication_survives_restarts_and_redelivery(spark, scratch):
    values = [envelope("c" if i < 3 else "u", 100 + i, code=f"C{i % 3}", value=float(i)) for i in range(12)]
    values += [envelope("d", 500, code="C0"), None, envelope("c", 7, table_name="daily_xml")]
    all_records = records(spark, values)
    wh = Warehouse(spark, f"{scratch}/wh")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/ck"
    parts = [all_records.where(all_records.kafka_offset.between(lo, lo + 3)) for lo in range(0, 15, 4)]
    _land(parts[0], landing)
    _land(parts[1], landing)
    jobs.replicate_changes(spark, landing, wh, checkpoint, max_files_per_trigger=1)
    _land(parts[2], landing)
    _land(parts[0], landing)                      # redelivered after the restart
    jobs.replicate_changes(spark, landing, wh, checkpoint, max_files_per_trigger=1)
    _land(parts[3], landing)
    streamed = jobs.replicate_changes(spark, landing, wh, checkpoint, max_files_per_trigger=1)
    again = jobs.replicate_changes(spark, landing, wh, checkpoint, max_files_per_trigger=1)
    empty = table(spark, "stg_rates", [])
    expected = cdc.staging_upsert(empty, all_records, ts("2025-02-01T00:00:00"))
    assert _business(streamed) == _business(expected) == _business(again)
    assert {r["char_code"]: r["value"] for r in streamed.collect()}["C0"] == 9


def test_small_batches_do_not_rewrite_staging(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    stored = records(spark, [envelope("c", 10, code=f"C{i}", value=1.0) for i in range(5000)])
    _land(stored, f"{scratch}/landing")
    jobs.replicate_changes(spark, f"{scratch}/landing", wh, f"{scratch}/ck")
    files = sorted(Path(f"{wh.location('stg_rates')}").rglob("*.parquet"))
    steps = [("C1", 12, 2.0), ("C1", 11, 3.0), ("new", 5, 4.0), ("new", 7, 5.0), ("C2", 9, 6.0)]
    for code, lsn, value in steps:
        jobs.replicate_batch(wh, records(spark, [envelope("u", lsn, code=code, value=value)]))
    # Readers see every batch at once, though the stored months are still the same files.
    assert sorted(Path(f"{wh.location('stg_rates')}").rglob("*.parquet")) == files
    waiting = {r["char_code"]: (r["value"], r["source_lsn"]) for r in wh.read("stg_rates").collect()}
    assert len(waiting) == 5001 and [waiting[c] for c in ("C1", "new", "C2")] == [(2, 12), (5, 7), (1, 10)]
    before = _business(wh.read("stg_rates"))
    wh.apply_waiting()
    assert not wh.waiting_batches() and _business(wh.read("stg_rates")) == before


def test_landing_keeps_each_record_once(spark, scratch):
    values = [envelope("c", i, code=f"K{i}") for i in range(6)] + [None]
    recs = records(spark, values)
    wh = Warehouse(spark, f"{scratch}/wh")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/ck"
    _land(recs, landing)
    jobs.land_changes(spark, landing, wh, checkpoint)
    _land(recs.where(recs.kafka_offset < 3), landing)           # whole records landed twice
    landed = jobs.land_changes(spark, landing, wh, checkpoint)
    assert sorted(landed.collect()) == sorted(recs.collect())


def test_feed_stream_matches_batch_ingest_whatever_the_arrival_order(spark, scratch):
    rows = [
        (1, "2025-06-01", "2025-06-01 10:00:00", 200, document(valute("USD", value="80"), valute("EUR", value="1"))),
        (2, "2025-06-01", "2025-06-01 11:00:00", 200, document(valute("USD", value="81"))),
        (3, "2025-06-01", "2025-06-01 12:00:00", 200, document(valute("USD", value="bad"))),
        (4, "2025-06-02", "2025-06-02 10:00:00", 404, b"missing"),
    ]
    fetches = docs(spark, rows)
    wh = Warehouse(spark, f"{scratch}/wh")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/ck"
    _land(fetches.where("doc_id = 2"), landing)                  # the later fetch lands first
    jobs.feed_stream_ingest(spark, landing, wh, checkpoint)
    _land(fetches.where("doc_id <> 2"), landing)
    streamed = jobs.feed_stream_ingest(spark, landing, wh, checkpoint)
    expected = batch_jobs.ingest_rates(table(spark, "raw_rates", []), fetches, ts("2025-06-03T00:00:00"))
    assert _without_load_ts(streamed) == _without_load_ts(expected)
    assert {r["doc_id"] for r in wh.read("feed_quarantine").collect()} == {3, 4}
    assert [r["doc_id"] for r in wh.read("payloads").collect()] == [3]
    assert day("2025-06-01") in {r["rate_date"] for r in streamed.collect()}


def test_a_table_streams_alike_as_one_file_and_as_a_folder(spark, scratch):
    recs = records(spark, [envelope("c", i, code=f"K{i}") for i in range(8)])
    recs.repartition(3).write.parquet(f"{scratch}/parts/rate_changes.parquet")
    recs.coalesce(1).write.parquet(f"{scratch}/one")
    [only] = Path(f"{scratch}/one").glob("part-*.parquet")
    landed = [sorted(jobs.land_changes(spark, path, Warehouse(spark, f"{scratch}/wh{n}"), f"{scratch}/ck{n}").collect())
              for n, path in enumerate((f"{scratch}/parts/rate_changes.parquet", str(only)))]
    assert landed[0] == landed[1] == sorted(recs.collect())


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.land_changes(spark, f"{scratch}/none", Warehouse(spark, f"{scratch}/wh"), f"{scratch}/ck")


def test_a_job_takes_any_stream_and_a_replayed_batch_quarantines_once(spark, scratch):
    fetches = docs(spark, [(4, "2025-06-02", "2025-06-02 10:00:00", 404, b"missing")])
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.start_ordered_raw(wh)
    for _ in range(2):
        jobs.ingest_batch(wh, fetches)
    assert [r["doc_id"] for r in wh.read("feed_quarantine").collect()] == [4]
    recs = records(spark, [envelope("c", 1, code="A")])
    _land(recs, f"{scratch}/landing")
    stream = jobs.read_landed(spark, f"{scratch}/landing", recs.schema)
    assert jobs.land_changes(spark, stream, wh, f"{scratch}/ck").collect() == recs.collect()


def test_a_first_batch_run_writes_staging_once(spark, scratch, monkeypatch):
    wh, staged = Warehouse(spark, f"{scratch}/wh"), []
    whole = Warehouse.stage
    monkeypatch.setattr(Warehouse, "stage", lambda self, name, df: staged.append(name) or whole(self, name, df))
    changes = records(spark, [envelope("c", 10 + i, code=f"C{i % 3}", value=float(i)) for i in range(7)])
    now = ts("2025-02-01T00:00:00")
    expected = _business(cdc.staging_upsert(table(spark, "stg_rates", []), changes, now))
    assert _business(batch_jobs.replicate_batch_job(wh, changes, now)) == expected
    assert not staged and wh.is_partitioned("stg_rates")
    assert _business(batch_jobs.replicate_batch_job(wh, changes, now)) == expected
