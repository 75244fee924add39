"""Landed feed fetches: scan, decode, shred, coerce and judge.

A fetch is one row ``(doc_id, rate_date, fetched_at, http_status, content)``
with the response body as bytes. Everything up to the per-document verdict
is a narrow, per-row stage: bytes are decoded with native expressions, the
document is parsed with ``from_xml`` against a declared all-text schema,
and every element is validated in place with higher-order functions over
the parsed array. Only the upsert of accepted rows shuffles.

``rate_date`` is always the requested date; no date is read from the
document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstar.functions.codec import decode_cp1251
from fxstar.functions.coerce import (nominal_digits, nominal_from_digits, value_from_number,
                                    value_number)

# Children are declared as arrays so that the first of a repeated element
# is used; the attribute ID appears as _ID. Text is kept untrimmed.
DOCUMENT_SCHEMA = (
    "Valute array<struct<_ID:string, NumCode:array<string>, CharCode:array<string>, "
    "Nominal:array<string>, Name:array<string>, Value:array<string>>>, "
    "_corrupt_record string"
)
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

def http_ok(status: Column) -> Column:
    return status.between(200, 299)


def feed_scan(docs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Successful fetches requested for dates in ``[start, end]``, unchanged."""
    return (docs.where(F.col("rate_date").between(F.lit(start), F.lit(end)) & http_ok(F.col("http_status")))
            .select("doc_id", "rate_date", "fetched_at", "content"))


def payload_decode(docs: DataFrame) -> DataFrame:
    """windows-1251 text of every successful fetch with a body."""
    ok = docs.where(http_ok(F.col("http_status")) & F.col("content").isNotNull())
    decoded = ok.select("doc_id", "rate_date", "content", decode_cp1251(F.col("content")).alias("payload"))
    return decoded.select("doc_id", "rate_date", "payload",
                          dropped_byte_count(F.col("content"), F.col("payload")).alias("dropped_bytes"))


def dropped_byte_count(content: Column, payload: Column) -> Column:
    """Bytes of ``content`` missing from its decoded ``payload``.

    Every other byte decodes to exactly one character, so the count is the
    difference of the two lengths; it reuses the decoded text.
    """
    return (F.octet_length(content) - F.char_length(payload)).cast("int")


def parse_document(payload: Column) -> Column:
    return F.from_xml(payload, DOCUMENT_SCHEMA, XML_OPTIONS)


NOT_BEGUN, CLOSED, GOES_ON = -1, 0, -2


def ends_with_root(payload: Column) -> Column:
    """Whether nothing but white space, comments and instructions follows the root element's end.

    The parser stops there and would accept any text after it, a second root
    included. Only the tags named like the root are followed: the root is closed
    once as many of them ended as began, and that must be at the end of the text.
    """
    bare = F.regexp_replace(payload, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<![A-Z][^<>]*>", "")
    bare = F.regexp_replace(bare, r"\s+$", "")
    name = F.regexp_extract(bare, r"^\s*<([^\s<>/]+)", 1)
    tags = F.regexp_extract_all(bare, F.concat(F.lit(r"<(/?\Q"), name, F.lit(r"\E(?:[\s/][^<>]*)?)>")), F.lit(1))

    def after(depth: Column, tag: Column) -> Column:
        step = F.when(tag.startswith("/"), -1).when(tag.endswith("/"), 0).otherwise(1)
        return (F.when((depth == CLOSED) | (depth == GOES_ON), GOES_ON)
                .when(depth == NOT_BEGUN, step).otherwise(depth + step))

    last = F.concat(F.lit("<"), F.element_at(tags, -1), F.lit(">"))
    return (F.size(tags) > 0) & (F.aggregate(tags, F.lit(NOT_BEGUN), after) == CLOSED) & bare.endswith(last)


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def typed_elements(elements: Column) -> Column:
    """Each parsed currency element with its text fields, typed values and verdict.

    Three passes over the array, each reading the previous pass's fields,
    so every regular expression and cast runs once per element. The result
    holds ``val_id, num_code, char_code, nominal_text, name, value_text,
    nominal, nominal_ok, value, value_ok, reason``.
    """
    text = F.transform(elements, lambda v: F.struct(
        v["_ID"].alias("val_id"),
        _first(v["NumCode"]).alias("num_code"),
        _first(v["CharCode"]).alias("char_code"),
        _first(v["Nominal"]).alias("nominal_text"),
        _first(v["Name"]).alias("name"),
        _first(v["Value"]).alias("value_text"),
        nominal_digits(_first(v["Nominal"])).alias("nominal_digits"),
        value_number(_first(v["Value"])).alias("value_number")))
    typed = F.transform(text, lambda x: F.struct(
        *[x[c].alias(c) for c in TEXT_FIELDS],
        nominal_from_digits(x["nominal_digits"]).alias("nominal"),
        value_from_number(x["value_text"], x["value_number"]).alias("value")))
    return F.transform(typed, lambda x: F.struct(
        *[x[c].alias(c) for c in TEXT_FIELDS],
        x["nominal"].alias("nominal"), x["nominal"].isNotNull().alias("nominal_ok"),
        x["value"].alias("value"), x["value"].isNotNull().alias("value_ok"),
        (F.when(x["val_id"].isNull(), "missing_id")
         .when(x["num_code"].isNull(), "missing_num_code")
         .when(x["char_code"].isNull(), "missing_char_code")
         .when(x["name"].isNull(), "missing_name")
         .when(x["value"].isNull(), "bad_value")
         .when(x["nominal"].isNull(), "nominal_overflow")).alias("reason")))


TEXT_FIELDS = ["val_id", "num_code", "char_code", "nominal_text", "name", "value_text"]


def judged_documents(docs: DataFrame) -> DataFrame:
    """Every fetch with its decoded payload, typed elements and verdict.

    Columns: doc_id, rate_date, fetched_at, http_status, payload,
    dropped_bytes, elements, verdict, archived, n_elements. Each step runs
    once per document: the text is decoded once, parsed once, and every
    element is typed and checked once.
    """
    content = F.col("content")
    decoded = docs.select(
        "doc_id", "rate_date", "fetched_at", "http_status", "content",
        F.when(http_ok(F.col("http_status")) & content.isNotNull(), decode_cp1251(content)).alias("payload"))
    parsed = decoded.select(
        "doc_id", "rate_date", "fetched_at", "http_status", "payload",
        dropped_byte_count(content, F.col("payload")).alias("dropped_bytes"),
        parse_document(F.col("payload")).alias("__doc"))
    well_formed = F.coalesce(F.col("__doc").isNotNull() & F.col("__doc._corrupt_record").isNull()
                             & ends_with_root(F.col("payload")), F.lit(False))
    typed = parsed.select(
        "doc_id", "rate_date", "fetched_at", "http_status", "payload", "dropped_bytes",
        F.when(well_formed, typed_elements(F.coalesce(F.col("__doc.Valute"), F.array()))).alias("elements"))
    n = F.size("elements")
    bad_row = F.exists("elements", lambda v: v["reason"].isNotNull())
    verdict = (F.when(~http_ok(F.col("http_status")), "http_error")
               .when(F.col("elements").isNull(), "malformed")
               .when(F.col("dropped_bytes") > 0, "bad_bytes")
               .when(n == 0, "empty")
               .when(bad_row, "bad_row")
               .otherwise("accepted"))
    judged = typed.withColumn("verdict", verdict)
    archived = ~F.col("verdict").isin("http_error", "malformed")
    return judged.withColumn("archived", archived).withColumn(
        "n_elements", F.when(archived, F.size("elements")).cast("int"))


def feed_quarantine(docs: DataFrame) -> DataFrame:
    """One verdict per fetch: accepted, archived only, or rejected with the reason."""
    return judged_documents(docs).select("doc_id", "rate_date", "verdict", "archived", "n_elements")


def xml_shred(judged: DataFrame, accepted_only: bool = False) -> DataFrame:
    """One row per direct ``Valute`` child of each well-formed document.

    Takes :func:`judged_documents` output. Rows carry the element's text
    fields, its typed values and its ``reason``, plus the fetch's
    ``fetched_at`` and ``verdict``. The documents are chosen inside the
    exploded expression rather than by a filter, so the parse is never
    repeated in a pushed-down predicate.
    """
    elements = F.col("elements")
    if accepted_only:
        elements = F.when(F.col("verdict") == "accepted", elements)
    # The outer form keeps Spark from inferring a size(elements) > 0 filter
    # below the parse, which would parse every document a second time; the
    # one null row it gives a document without elements is dropped here.
    exploded = judged.select("doc_id", "rate_date", "fetched_at", "verdict",
                             F.posexplode_outer(elements).alias("pos", "__v")).where(F.col("pos").isNotNull())
    fields = [*TEXT_FIELDS, "nominal", "nominal_ok", "value", "value_ok", "reason"]
    return exploded.select("doc_id", F.col("pos").cast("int").alias("pos"), "rate_date",
                           *[F.col(f"__v.{c}").alias(c) for c in fields], "fetched_at", "verdict")


SHRED_COLUMNS = ["doc_id", "pos", "rate_date", "val_id", "num_code", "char_code",
                 "nominal_text", "name", "value_text"]


def nominal_coerce(shred: DataFrame) -> DataFrame:
    return shred.select("doc_id", "pos", "nominal", "nominal_ok")


def value_coerce(shred: DataFrame) -> DataFrame:
    return shred.select("doc_id", "pos", "value", "value_ok")


def row_contract(shred: DataFrame) -> DataFrame:
    return shred.select("doc_id", "pos", "char_code", "reason")


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Typed rate rows of accepted documents, with their write-order columns."""
    return xml_shred(judged, accepted_only=True).select(
        "rate_date", "val_id", "num_code", "char_code", "nominal", "name", "value", "fetched_at", "doc_id", "pos")


def backfill_dates(raw_rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar dates in ``[start, end]`` with no raw rate yet.

    The window is generated as a sequence of dates (its size is the window
    length, not the data size) and anti-joined with the loaded dates.
    """
    spark = raw_rates.sparkSession
    if start > end:
        return spark.createDataFrame([], "rate_date date")
    window = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("rate_date"))
    loaded = raw_rates.select("rate_date").where(
        F.col("rate_date").between(F.lit(start), F.lit(end))).distinct()
    return window.join(loaded, "rate_date", "left_anti")
