"""The live rate feed as a Spark data source: one input partition per run of dates.

Each partition fetches its requested dates from a URL template and yields
one landed-fetch row per request, in the shape of the landed fetch table
(``doc_id, rate_date, fetched_at, http_status, content``), so the rest of
the pipeline treats live and landed fetches alike. Requests run on the
executors, a partition at a time; a failed request is a row with its status
and body, never a failed task, so the quarantine decides what to load.

    spark.dataSource.register(RateFeedSource)
    docs = (spark.read.format("ratefeed")
            .option("url", "https://feed.example/daily?date_req={date}")
            .option("start", "2025-05-18").option("end", "2025-06-30").load())

Instead of a range, ``dates`` lists single dates (ISO, comma-separated).
``{date}`` is replaced by the requested date as dd/MM/yyyy. ``run_id``
(default 0) keeps doc ids of different runs apart:
``doc_id = run_id * 10**8 + yyyyMMdd``.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "doc_id bigint, rate_date date, fetched_at timestamp, http_status int, content binary"


class DateRun(InputPartition):
    def __init__(self, dates: list[dt.date]):
        self.dates = dates


def fetch(url: str, timeout: float) -> tuple[int, bytes | None]:
    """Status and body of one request; a transport failure has status 0 and no body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return int(getattr(response, "status", None) or 200), response.read()
    except urllib.error.HTTPError as err:
        return int(err.code), err.read()
    except (urllib.error.URLError, OSError):
        return 0, None


class RateFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        if "dates" in options:
            self.dates = [dt.date.fromisoformat(d) for d in options["dates"].split(",") if d]
        else:
            start, end = (dt.date.fromisoformat(options[name]) for name in ("start", "end"))
            self.dates = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        self.per_partition = int(options.get("dates_per_partition", "31"))
        self.timeout = float(options.get("timeout_seconds", "30"))
        self.run_id = int(options.get("run_id", "0"))

    def partitions(self):
        return [DateRun(self.dates[i:i + self.per_partition]) for i in range(0, len(self.dates), self.per_partition)]

    def read(self, partition: DateRun):
        for day in partition.dates:
            status, body = fetch(self.url.replace("{date}", day.strftime("%d/%m/%Y")), self.timeout)
            fetched_at = dt.datetime.now(dt.timezone.utc)
            doc_id = self.run_id * 10 ** 8 + int(day.strftime("%Y%m%d"))
            yield doc_id, day, fetched_at, status, body


class RateFeedSource(DataSource):
    """Fetches the daily rate document of every date in [start, end], or of the listed dates."""

    @classmethod
    def name(cls) -> str:
        return "ratefeed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> RateFeedReader:
        return RateFeedReader(self.options)


def fetch_dates(spark: SparkSession, url: str, dates: list[dt.date], run_id: int = 0) -> DataFrame:
    """One landed-fetch row per requested date, from the feed at ``url``."""
    spark.dataSource.register(RateFeedSource)
    return (spark.read.format("ratefeed").option("url", url).option("run_id", str(run_id))
            .option("dates", ",".join(d.isoformat() for d in dates)).load())
