"""Feed decoding, parsing, validation and ingest on hand-built fetches.

Every document below is made up for the tests.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import D, day, table, ts
from fxstar.functions.codec import decode_cp1251, undecodable_bytes
from fxstar import storage
from fxstar.plans import jobs
from fxstar.plans.warehouse import Warehouse
from fxstar.sources import feed


def valute(code, value="10,5", nominal="1", name="Name", vid="R1", num="001"):
    parts = [f'<Valute ID="{vid}">' if vid is not None else "<Valute>"]
    for tag, text in [("NumCode", num), ("CharCode", code), ("Nominal", nominal), ("Name", name), ("Value", value)]:
        if text is not None:
            parts.append(f"<{tag}>{text}</{tag}>")
    parts.append("</Valute>")
    return "".join(parts)


def document(*valutes, date="01.06.2025"):
    body = "".join(valutes)
    return (f'<?xml version="1.0" encoding="windows-1251"?><ValCurs Date="{date}" name="Foreign Currency Market">'
            f"{body}</ValCurs>").encode("cp1251")


def docs(spark, rows):
    """rows: (doc_id, rate_date text, fetched_at text, status, content bytes)."""
    return table(spark, "rate_docs", [(i, day(d), ts(f), s, c) for i, d, f, s, c in rows])


def test_decoding_matches_the_code_page_for_every_byte(spark):
    every = bytes(range(256))
    row = spark.createDataFrame([(every,)], "b binary").select(
        decode_cp1251(F.col("b")).alias("t"), undecodable_bytes(F.col("b")).alias("n")).first()
    assert row["t"] == every.decode("cp1251", errors="ignore")
    assert row["n"] == 1


def _python_nominal(text):
    if text is None:
        return 1, True
    stripped = text.strip()
    if re.fullmatch(r"[+-]?[0-9]+", stripped):
        value = int(stripped)
        return (value, True) if -2 ** 31 <= value < 2 ** 31 else (None, False)
    return 1, True


def _python_value(text):
    if text is None or text == "":
        return Decimal("0.0000"), True
    dotted = text.replace(",", ".").strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", dotted):
        return None, False
    try:
        value = Decimal(dotted).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, False
    if abs(value) >= Decimal(10) ** 14:
        return None, False
    return value, True


texts = st.one_of(
    st.none(), st.just(""), st.just(" "), st.just("abc"), st.just("1.5"), st.just("1 000,5"), st.just("12,34,5"),
    st.just("nan"), st.just("inf"), st.just("1_0"), st.just("99999999999"), st.just("-2147483648"),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,16}([,.][0-9]{0,7})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    st.text(alphabet=" 0123456789,.-+eE", max_size=8))


def test_shred_takes_direct_children_in_order_with_first_repeated_field(spark):
    content = document(
        valute("USD", value=" 90,1234 ", name="Доллар &amp; США"),
        '<Valute ID="R2"><NumCode>002</NumCode><CharCode>EUR</CharCode><Nominal/><Name></Name>'
        "<Value>1,5</Value><Value>9,9</Value><Extra>x</Extra></Valute>",
        valute("GBP", vid=None, name=None),
        "<Other><Valute ID='R9'><CharCode>NST</CharCode></Valute></Other>",
    )
    judged = feed.judged_documents(docs(spark, [(1, "2025-06-01", "2025-06-01 10:00:00", 200, content)]))
    rows = feed.xml_shred(judged).orderBy("pos").collect()
    assert [r["char_code"] for r in rows] == ["USD", "EUR", "GBP"]
    usd, eur, gbp = rows
    assert usd["value_text"] == " 90,1234 " and usd["name"] == "Доллар & США"
    assert eur["nominal_text"] == "" and eur["name"] == "" and eur["value_text"] == "1,5"
    assert gbp["val_id"] is None and gbp["name"] is None
    assert [r["reason"] for r in rows] == [None, None, "missing_id"]
    assert judged.first()["verdict"] == "bad_row"


def test_verdicts_cover_every_kind_of_fetch(spark):
    good = document(valute("USD"))
    rows = [
        (1, "2025-06-01", "2025-06-01 10:00:00", 500, b"<html>error</html>"),
        (2, "2025-06-01", "2025-06-01 10:01:00", 200, b""),
        (3, "2025-06-01", "2025-06-01 10:02:00", 200, good[:-10]),
        (4, "2025-06-01", "2025-06-01 10:03:00", 200, good.replace(b"Name", b"Name\x98", 1).replace(b"</Name\x98", b"</Name")),
        (5, "2025-06-01", "2025-06-01 10:04:00", 200, document()),
        (6, "2025-06-01", "2025-06-01 10:05:00", 200, document(valute("USD", value="abc"))),
        (7, "2025-06-01", "2025-06-01 10:06:00", 200, document(valute("USD", nominal="99999999999"))),
        (8, "2025-06-01", "2025-06-01 10:07:00", 200, good),
    ]
    got = {r["doc_id"]: (r["verdict"], r["archived"], r["n_elements"])
           for r in feed.feed_quarantine(docs(spark, rows)).collect()}
    assert got == {1: ("http_error", False, None), 2: ("malformed", False, None), 3: ("malformed", False, None),
                   4: ("bad_bytes", True, 1), 5: ("empty", True, 0), 6: ("bad_row", True, 1),
                   7: ("bad_row", True, 1), 8: ("accepted", True, 1)}


def test_ingest_rejects_bad_days_whole_and_last_write_wins(spark):
    raw = table(spark, "raw_rates", [
        (day("2025-06-01"), "R0", "000", "KEEP", 1, "Kept", D("1"), ts("2025-05-01T00:00:00")),
        (day("2025-06-01"), "R0", "000", "USD", 1, "Old", D("1"), ts("2025-05-01T00:00:00")),
    ])
    rows = [
        (1, "2025-06-01", "2025-06-01 10:00:00", 200, document(valute("USD", value="80"), valute("EUR", value="1"))),
        (2, "2025-06-01", "2025-06-01 11:00:00", 200, document(valute("USD", value="81"), valute("USD", value="82"))),
        (3, "2025-06-01", "2025-06-01 12:00:00", 200, document(valute("USD", value="99"), valute("GBP", value="x"))),
        (4, "2025-06-02", "2025-06-02 10:00:00", 200, document(valute("usd", value="", nominal="abc"))),
    ]
    run = ts("2025-06-03T00:00:00")
    out = {(r["rate_date"].isoformat(), r["char_code"]): r
           for r in jobs.ingest_rates(raw, docs(spark, rows), run).collect()}
    assert sorted(out) == [("2025-06-01", "EUR"), ("2025-06-01", "KEEP"), ("2025-06-01", "USD"), ("2025-06-02", "usd")]
    assert out[("2025-06-01", "USD")]["value"] == D("82")            # later element of the later fetch
    assert out[("2025-06-01", "KEEP")]["load_ts"].isoformat() == "2025-05-01T00:00:00"
    assert out[("2025-06-01", "EUR")]["load_ts"].isoformat() == "2025-06-03T00:00:00"
    assert out[("2025-06-02", "usd")]["value"] == D("0") and out[("2025-06-02", "usd")]["nominal"] == 1


def test_archive_keeps_the_latest_archivable_fetch(spark):
    rows = [
        (1, "2025-06-01", "2025-06-01 10:00:00", 200, document(valute("USD"))),
        (2, "2025-06-01", "2025-06-01 11:00:00", 200, document(valute("USD", value="bad"))),
        (3, "2025-06-01", "2025-06-01 12:00:00", 503, b"busy"),
    ]
    judged = feed.judged_documents(docs(spark, rows))
    empty = table(spark, "payloads", [])
    out = jobs.upsert_archive(empty, jobs.archive_rows(judged, F.lit(ts("2025-06-02T00:00:00")))).collect()
    assert len(out) == 1 and out[0]["doc_id"] == 2        # a rejected row is archived all the same
    assert out[0]["payload"].startswith('<?xml version="1.0" encoding="windows-1251"?>')


def test_backfill_lists_unloaded_days_in_the_window(spark):
    raw = table(spark, "raw_rates", [
        (day(d), "R0", "000", "USD", 1, "N", D("1"), None) for d in ["2025-05-18", "2025-05-20", "2025-06-30"]])
    got = [r["rate_date"].isoformat() for r in feed.backfill_dates(raw, day("2025-05-18"), day("2025-05-22"))
           .orderBy("rate_date").collect()]
    assert got == ["2025-05-19", "2025-05-21", "2025-05-22"]
    assert feed.backfill_dates(raw, day("2025-05-22"), day("2025-05-18")).count() == 0


def test_strict_ingest_fails_before_writing(spark, scratch):
    import pytest

    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [(1, "2025-06-01", "2025-06-01 10:00:00", 200, document(valute("USD"))),
            (2, "2025-06-02", "2025-06-02 10:00:00", 200, document(valute("USD", value="abc")))]
    with pytest.raises(jobs.RejectedFetches, match="first doc_id 2"):
        jobs.ingest_rates_job(wh, docs(spark, rows), ts("2025-06-03T00:00:00"), strict=True)
    assert wh.location("raw_rates") is None and wh.location("payloads") is None
    loaded = jobs.ingest_rates_job(wh, docs(spark, rows[:1]), ts("2025-06-03T00:00:00"), strict=True)
    assert loaded["rows_parsed"] == 1


def test_text_after_the_root_makes_a_document_malformed(spark):
    good = document(valute("USD"))
    bodies = [good, good + b"garbage", good + good, good + b" <!-- note --> \n", b"<ValCurs/>", b"<ValCurs/>x"]
    fetches = docs(spark, [(i, "2025-06-01", "2025-06-01 10:00:00", 200, b) for i, b in enumerate(bodies)])
    verdicts = [r["verdict"] for r in feed.feed_quarantine(fetches).orderBy("doc_id").collect()]
    assert verdicts == ["accepted", "malformed", "malformed", "accepted", "empty", "malformed"]


def test_only_one_root_of_any_name_is_well_formed(spark):
    cases = {"<Rates>1</Rates>": True, "<A/>": True, "<A><A/><A>x</A></A> \n<!-- end -->": True, "<!DOCTYPE A><A></A >\n": True,
             "<Rates>1</Rates><Rates>2</Rates>": False, "<A/><B/>": False, "<A></A><B></B><A></A>": False, "<A/><A></A>": False,
             "<A></A> x": False, "": False}
    found = spark.createDataFrame([(t,) for t in cases], "t string").select("t", feed.ends_with_root(F.col("t"))).collect()
    assert dict(map(tuple, found)) == cases
    two = docs(spark, [(1, "2025-06-01", "2025-06-01 10:00:00", 200, document(valute("USD")) + document(valute("EUR")).split(b"?>")[-1])])
    assert [r["verdict"] for r in feed.feed_quarantine(two).collect()] == ["malformed"]


def test_every_rejected_fetch_stays_in_the_quarantine(spark, scratch):
    wh = Warehouse(spark, scratch)
    for number in (1, 2, 2):
        jobs.ingest_rates_job(wh, docs(spark, [(number, "2025-06-01", "2025-06-01 10:00:00", 404, b"missing")]), ts("2025-06-02T00:00:00"))
    assert sorted(r["doc_id"] for r in wh.read("feed_quarantine").collect()) == [1, 2]


def test_archiving_leaves_other_months_as_they_are(spark, scratch):
    def files(month):
        return sorted(storage.list_children(spark, f"{wh.location('payloads')}/month_key={month}"))

    wh, run = Warehouse(spark, scratch), ts("2025-08-01T00:00:00")
    jobs.ingest_rates_job(wh, docs(spark, [(n, f"2025-0{n}-01", "2025-07-01 10:00:00", 200, document(valute("USD"))) for n in (6, 7)]), run)
    june, july = files(202506), files(202507)
    jobs.ingest_rates_job(wh, docs(spark, [(9, "2025-07-01", "2025-07-02 10:00:00", 200, document(valute("USD")))]), run)
    assert june and files(202506) == june and files(202507) != july
    assert {r["rate_date"].month: r["doc_id"] for r in wh.read("payloads").collect()} == {6: 6, 7: 9}
