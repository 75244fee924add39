"""Web archives: writing captures as WARC records, and an index in global order over all archives.

A page whose payload was captured before is stored once; its other captures
become revisit records that refer to it. Reading an archive gives a run of
index entries sorted by URL key and time. The key space is cut into ranges; for
each range one task merges the runs' entries with a loser tree. Ranges and
places within them number all captures in global order, so the history of a
URL is one stretch of the index.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.tables import broadcast_if_small, read, stored
from fxstar.session import work_root
from fxstar.storage import new_folder

LEAST_REVISIT_BYTES = 1000
# Records in an archive by the size of their payloads, so that each archive holds about half a gigabyte at most.
RECORDS_PER_ARCHIVE = {1 << 18: 2000, 1 << 24: 30, 1 << 31: 1}
CAPTURES_PER_RANGE = 20_000
MOST_RANGES = 10_000  # beyond, ranges grow instead
KEYS_PER_RANGE = 20  # looked at to place the cuts between ranges
MOST_BROADCAST_ROWS = 200_000  # of two numbers each

ENTRY = ("url_key string, captured_at string, page_id bigint, record_type string, refers_to bigint, "
         "payload_bytes bigint, payload_digest string, offset bigint, length bigint")
ARROW_ENTRY = pa.struct([(name, pa.string() if kind == "string" else pa.int64())
                         for name, kind in (field.split() for field in ENTRY.split(", "))])
ARROW_RUN = pa.list_(ARROW_ENTRY)


def url_key(url: str) -> str:
    """A key that sorts a site's pages together: host labels from the top level down, then path and query."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.strip().lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path.rstrip("/") or "/") + ("?" + parts.query if parts.query else "")


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of captures whose payload another one stores: the one with the largest id."""
    long = pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    shared = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return long.join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


HTTP_HEAD = r"""concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ',
    octet_length(payload), '\r\n\r\n')"""

RECORD = r"""concat(
    'WARC/1.1\r\nWARC-Type: ', if(refers_to is null, 'response', 'revisit'),
    '\r\nWARC-Record-ID: <urn:page:', coalesce(cast(page_id as string), ''), '>',
    if(refers_to is null, '', concat('\r\nWARC-Refers-To: <urn:page:', refers_to,
        '>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest')),
    '\r\nWARC-Target-URI: ', regexp_replace(coalesce(url, ''), '[\r\n]', ''),
    '\r\nWARC-Date: ', coalesce(captured_at, ''),
    '\r\nWARC-Payload-Digest: sha1:', digest,
    '\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: ',
    octet_length(http_head) + if(refers_to is null, octet_length(payload), 0), '\r\n\r\n',
    http_head, if(refers_to is null, payload, ''))"""


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id, url, payload, captured_at``) as WARC files into the new ``folder``."""
    pages = pages.withColumn("digest", F.sha1("payload"))
    known = broadcast_if_small(stored(revisits(pages)), MOST_BROADCAST_ROWS)
    records = pages.join(known, ["page_id", "digest"], "left").withColumn("http_head", F.expr(HTTP_HEAD))
    least = 0
    for most, number in RECORDS_PER_ARCHIVE.items():
        sized = records.where((F.octet_length("payload") >= least) & (F.octet_length("payload") < most))
        # A text file whose lines end like WARC records is a WARC file.
        (sized.select(F.expr(RECORD)).write.mode("append").option("lineSep", "\r\n\r\n")
         .option("maxRecordsPerFile", number).text(folder))
        least = most


def entries(archive: bytes) -> Iterator[dict]:
    """The index entries of an archive's records, in file order."""
    at = 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at) + 4
        head = dict(re.findall(r"([\w-]+): (.*?)\r\n", archive[at:head_end].decode()))
        block_end = head_end + int(head["Content-Length"])
        payload_start = archive.index(b"\r\n\r\n", head_end) + 4
        revisit = head["WARC-Type"] == "revisit"
        yield {
            "url_key": url_key(head["WARC-Target-URI"]), "captured_at": head["WARC-Date"],
            "page_id": int(page) if (page := head["WARC-Record-ID"][len("<urn:page:"):-1]) else None, "record_type": head["WARC-Type"],
            "refers_to": int(head["WARC-Refers-To"][len("<urn:page:"):-1]) if revisit else None,
            "payload_bytes": int(archive[head_end:payload_start].rpartition(b"Content-Length: ")[2]),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
            else hashlib.sha1(archive[payload_start:block_end]).hexdigest(),
            "offset": at, "length": block_end - at}
        at = block_end + 4


def order(entry: dict) -> tuple:
    page = entry["page_id"]
    return entry["url_key"], entry["captured_at"], page is not None, page or 0


def merged(runs: Iterable[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the top."""
    runs = [iter(run) for run in runs]
    if not runs:
        return
    done = (1,)
    heads = [next(run, None) for run in runs]
    keys = [done if head is None else (0, *order(head)) for head in heads]
    size = len(runs)
    # Node n has children 2n and 2n + 1; leaves are numbered from `size`. A node keeps the loser of its match.
    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1] if size > 1 else 0
    while keys[best] != done:
        yield heads[best]
        heads[best] = next(runs[best], None)
        keys[best] = done if heads[best] is None else (0, *order(heads[best]))
        node = (best + size) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``: their entry, archive, and place in global order.

    Ordering by ``range_no`` and ``place`` gives all captures by URL key, time and page.
    """
    def sorted_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                run = sorted(entries(batch.column("content")[row].as_buffer().to_pybytes()), key=order)
                yield pa.RecordBatch.from_arrays([batch.column("path").slice(row, 1), pa.array([run], ARROW_RUN)],
                                                 ["archive", "run"])

    runs = stored(spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
                  .mapInArrow(sorted_run, f"archive string, run array<struct<{ENTRY.replace(' ', ': ').replace(',:', ',')}>>"))
    total = runs.agg(F.coalesce(F.sum(F.size("run")), F.lit(0))).first()[0]
    ranges = min(-(-total // CAPTURES_PER_RANGE), MOST_RANGES)
    # Where ranges begin only decides how even they are.
    seen = sorted(order(r.asDict()) for r in runs.select(F.explode("run").alias("e")).select("e.url_key", "e.captured_at", "e.page_id")
                  .sample(min(1.0, KEYS_PER_RANGE * ranges / max(total, 1)), seed=1).collect()) if ranges > 1 else []
    cuts = [seen[len(seen) * n // ranges] for n in range(1, ranges)] if seen else []

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, run in zip(batch.column("archive").to_pylist(), batch.column("run").to_pylist(), strict=True):
                parts = [(n, list(part)) for n, part in groupby(run, key=lambda entry: bisect_right(cuts, order(entry)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in parts], pa.int64()), pa.array([archive] * len(parts), pa.string()),
                     pa.array([part for _, part in parts], ARROW_RUN)], ["range_no", "archive", "run"])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        runs_here = [[{**entry, "archive": archive} for entry in run] for archive, run in zip(
            table.column("archive").to_pylist(), table.column("run").to_pylist(), strict=True)]
        rows = [{**entry, "range_no": key[0].as_py(), "place": place} for place, entry in enumerate(merged(runs_here))]
        return pa.Table.from_pylist(rows, pa.schema([*ARROW_ENTRY, ("archive", pa.string()), ("range_no", pa.int64()),
                                                     ("place", pa.int64())]))

    run_type = runs.schema["run"].dataType.simpleString()
    return (runs.mapInArrow(split, f"range_no long, archive string, run {run_type}")
            .groupBy("range_no").applyInArrow(merge, f"{ENTRY}, archive string, range_no long, place long"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html, captured_at``) as archives into the new ``folder`` and index them.

    A null page has an empty payload, a null URL is empty. Of captures with equal
    payloads of at least 1000 bytes the one with the largest id is stored, the
    others refer to it. Rows with the same id are captures of their own. A row
    without an id is always stored and comes first among equals; a missing time
    is empty. Other columns are ignored.
    """
    write_archives(pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("payload"),
                                F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at")), folder)
    return index_archives(pages.sparkSession, folder)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: payload size and digest, record type, and place in the index.

    The table has no capture times; pages count as captured one second apart in the order of their ids.
    """
    pages = read(spark, folder, "pages").withColumn("captured_at", F.timestamp_seconds(F.col("page_id")))
    found = archive_pages(pages, new_folder(work_root(spark), "archives"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
                        "archive", "offset", "range_no", "place")
