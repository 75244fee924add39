"""The star schema carried along with the change topic, stopped and restarted anywhere.

The change records are made up for the test.
"""

from __future__ import annotations

import pytest
from builders import D, table, ts
from fxstar.plans import jobs as batch_jobs
from fxstar.plans.warehouse import Warehouse
from fxstar.streaming import jobs, star
from test_cdc import envelope, records

RUN = ts("2025-02-01T00:00:00")
DAYS = 20058  # 2024-12-01


def changes(spark):
    values = [envelope("c", 10 + n, code=f"C{n % 3}", days=DAYS + 20 * (n // 3), value=float(n), name=f"N{n}") for n in range(9)]
    # A correction, an older change arriving late, an earlier first day, a delete and a new code.
    values += [envelope("u", 40, "C0", DAYS + 20, 50.0), envelope("u", 3, "C0", DAYS + 20, 99.0),
               envelope("c", 41, "C1", DAYS - 40, 7.0, name="Earliest"), envelope("d", 42, "C2", DAYS), envelope("c", 43, "NEW", DAYS + 5, 8.0)]
    return records(spark, values)


def given(spark, folder):
    """A warehouse whose staging holds a row that no change touches."""
    wh = Warehouse(spark, folder)
    wh.write("stg_rates", table(spark, "stg_rates", [(RUN, ts("2024-11-05T00:00:00").date(), "R9", "009", "OLD", 1, "Old", D("3"), None)]))
    return wh


def contents(wh):
    fact = batch_jobs.star_output(wh.read("fact_rate"), wh.read("dim_currency"))
    currencies = wh.read("dim_currency").select("char_code", "name", "nominal")
    return [sorted(map(tuple, df.collect())) for df in (
        fact.select("rate_date_key", "char_code", "rate_value"), currencies, wh.read("dim_date"),
        wh.read("ods_rates").drop("load_ts"), wh.read("stg_rates").drop("event_ts"))]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder, recs = f"{tmp_path_factory.mktemp('topic')}/landing", changes(spark)
    for first in (0, 5, 10):
        recs.where(recs.kafka_offset.between(first, first + 4)).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def expected(spark, landing, tmp_path_factory):
    wh = given(spark, f"{tmp_path_factory.mktemp('batch')}/wh")
    jobs.replicate_changes(spark, landing, wh, f"{wh.root}/ck")
    batch_jobs.refresh_ods_job(wh, RUN)
    batch_jobs.load_star_job(wh, RUN.date(), RUN)
    return contents(wh)


def test_the_stream_gives_what_the_batch_jobs_give(spark, scratch, landing, expected):
    wh = given(spark, f"{scratch}/wh")
    star.continuous_star_load(spark, landing, wh, f"{scratch}/ck", RUN, max_files_per_trigger=1)
    assert contents(wh) == expected
    keys = {r["char_code"]: r["currency_key"] for r in wh.read("dim_currency").collect()}
    star.star_batch(wh, changes(spark))  # delivered once more
    assert contents(wh) == expected
    assert keys == {r["char_code"]: r["currency_key"] for r in wh.read("dim_currency").collect()}


@pytest.mark.parametrize("stop_after", ["stg_rates", "ods_rates", "dim_date", star.FIRST_ROWS, "dim_currency", "fact_rate"])
def test_a_run_that_stops_after_any_table_catches_up(spark, scratch, landing, expected, monkeypatch, stop_after):
    wh = given(spark, f"{scratch}/wh")
    star.start_star(wh, RUN)
    write, replace, stopped = Warehouse.write, Warehouse.replace_partitions, []

    def failing(step):
        def run(self, name, *args, **options):
            done = step(self, name, *args, **options)
            if name == stop_after and not stopped:
                stopped.append(name)
                raise RuntimeError("stopped for the test")
            return done
        return run

    monkeypatch.setattr(Warehouse, "write", failing(write))
    monkeypatch.setattr(Warehouse, "replace_partitions", failing(replace))
    with pytest.raises(Exception, match="stopped for the test"):
        star.continuous_star_load(spark, landing, wh, f"{scratch}/ck", RUN)
    star.continuous_star_load(spark, landing, wh, f"{scratch}/ck", RUN)
    assert stopped and contents(wh) == expected
