"""Finding credentials in texts, and blanking them out.

An Aho-Corasick automaton looks for all keywords in one pass; only where one
occurs is the regular expression of its kind tried, anchored there. Tokens
whose format carries a checksum count only when it is right. Long hexadecimal
strings have no keyword and are found by their own expression.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.tables import read

# Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, CHECKED = KINDS = ("assign", "access", "hex", "checked")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_WORD = "akia"
# Prefixes of code-host and package-registry tokens: 30 random characters, then their CRC-32 in base 62.
CHECKED_WORDS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

ASSIGN_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_PATTERN = re.compile(r"AKIA[A-Z0-9]+")
CHECKED_PATTERN = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
ASSIGN_LEAST, ACCESS_LEAST = 6, 20

DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(text: str) -> str:
    """CRC-32 of ``text`` as six base-62 digits."""
    value, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


@cache
def keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in ((ASSIGN, ASSIGN_WORDS), (ACCESS, (ACCESS_WORD,)), (CHECKED, CHECKED_WORDS)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def accepted(kind: str, match: re.Match) -> bool:
    if kind == ASSIGN:
        return len(match[1]) >= ASSIGN_LEAST
    if kind == ACCESS:
        return len(match[0]) >= ACCESS_LEAST
    return checksum(match[1]) == match[2]


PATTERNS = {ASSIGN: ASSIGN_PATTERN, ACCESS: ACCESS_PATTERN, CHECKED: CHECKED_PATTERN}


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in code points, by start, then in the order of ``KINDS``.

    Within a kind, matches are leftmost and do not overlap; a match that is too
    short or fails its checksum is dropped but still takes its place.
    """
    spans = [(m.start(), m.end(), HEX) for m in HEX_PATTERN.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    # bytes.lower() changes ASCII letters only, so positions stay the same.
    for last, (kind, size) in keywords().iter(text.encode().lower().decode()):
        start = last - size + 1
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if accepted(kind, match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def redacted(text: str) -> str:
    """``text`` with every stretch covered by secrets replaced by the kind of the first."""
    out, at = [], 0
    for start, end, kind in secret_spans(text):
        if start >= at:
            out += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of every whole text: ``(id_column, spans array<struct<start, end, kind>>)``.

    A null or empty text has none. Rows with equal or null ids each give their
    own row; other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in secret_spans(text or "")]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, SPANS)], ["id", "spans"])

    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, "
                                 "spans array<struct<start: bigint, end: bigint, kind: string>>"
                           ).withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``docs`` with its secrets blanked out of the texts and ``length_column``, if there, brought up to date.

    All rows and columns stay; a null text stays null.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = [None if text is None else redacted(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, text_column, pa.array(texts, batch.schema.field(at).type))

    found = docs.mapInArrow(clean, docs.schema)
    if length_column in docs.columns:
        found = found.withColumn(length_column, F.length(text_column).cast(docs.schema[length_column].dataType))
    return found


def joined_spans(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, and where."""
    found = find_secrets(read(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)),
                        F.sha2(joined_spans(of(ASSIGN, ACCESS, HEX)), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
