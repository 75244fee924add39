"""A warehouse as a folder of versioned Parquet tables.

Each table lives under ``<root>/<name>/v=<n>``; a write makes version
``n + 1`` and never touches the version being read, so a job may read a
table and write its next state in one pass, and a failed or retried job
leaves the last good version in place. A table with no version of its own
is read from the ``base`` folder (``<base>/<name>.parquet``), which is never
written. Appends add files to the newest version the warehouse owns.

Changes to staging may wait in a table beside it, so that a small batch need not
rewrite the months that it touches. ``read`` gives staging with them applied.
"""

from __future__ import annotations

from collections.abc import Callable
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxstar import schemas
from fxstar.operators import cdc
from fxstar.storage import conform, folder_bytes, list_children, path_exists, read_table, remove_own_folder


MONTH = "month_key"
STAGING, WAITING = "stg_rates", "staging_changes"


def month_of(date_col: str) -> Column:
    """yyyyMM of a date column, or of a yyyyMMdd key: the storage partition of the rate tables laid out by month."""
    if date_col.endswith("_key"):
        return F.expr(f"{date_col} div 100").cast("int")
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    base: str | None = None
    staged: list[str] = field(default_factory=list)

    def _versions(self, name: str) -> list[int]:
        out = []
        for child in list_children(self.spark, f"{self.root}/{name}"):
            if child.startswith("v="):
                path = f"{self.root}/{name}/{child}"
                if path_exists(self.spark, f"{path}/_SUCCESS"):
                    out.append(int(child[2:]))
        return sorted(out)

    def location(self, name: str) -> str | None:
        versions = self._versions(name)
        if versions:
            return f"{self.root}/{name}/v={versions[-1]}"
        return None

    def read(self, name: str) -> DataFrame:
        """The newest state of table ``name``, with its declared columns."""
        if name == STAGING and self.waiting_batches():
            return cdc.apply_in_order(self.read_newest(name), self.waiting_changes())
        return self.read_newest(name)

    def read_newest(self, name: str) -> DataFrame:
        """The newest version of table ``name``, with its declared columns."""
        path = self.location(name)
        if path is None:
            if self.base is None or not path_exists(self.spark, f"{self.base}/{name}.parquet"):
                return self.spark.createDataFrame([], schemas.TABLES[name])
            return read_table(self.spark, self.base, name)
        return self.read_version(name, path)

    def read_version(self, name: str, path: str) -> DataFrame:
        """The version of table ``name`` in the folder ``path``, with its declared columns."""
        if name in schemas.TABLES:
            df = self.spark.read.schema(schemas.TABLES[name]).option("basePath", path).parquet(path)
            return conform(df, name)
        return self.spark.read.option("basePath", path).parquet(path)

    def read_raw(self, name: str) -> DataFrame:
        """The newest version with every stored column (partition columns included)."""
        path = self.location(name)
        if path is None:
            return self.read(name)
        return self.spark.read.option("basePath", path).parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        self.write_version(name, df, partition_by, sort_within)
        return self.read(name)

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                      sort_within: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``name``; its folder."""
        versions = self._versions(name)
        path = f"{self.root}/{name}/v={(versions[-1] + 1) if versions else 1}"
        data = conform(df, name) if name in schemas.TABLES and not partition_by else df
        if partition_by:
            # Each task writes files for few partition values, and adaptive
            # execution splits a large value over many tasks.
            data = self.spark.sql(f"select /*+ rebalance({', '.join(partition_by)}) */ * from {{data}}", data=data)
        if sort_within:
            data = data.sortWithinPartitions(*(partition_by or []), *sort_within)
        # The version folder is new, so a static overwrite only clears what a
        # failed attempt left there; dynamic overwrite would skip the commit marker.
        writer = data.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read_partitioned(self, name: str, partition_col: str) -> DataFrame:
        """The newest version of ``name``, laid out by the integer ``partition_col``, with that column."""
        path = self.location(name)
        schema = T.StructType(list(schemas.TABLES[name].fields) + [T.StructField(partition_col, T.IntegerType())])
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def is_partitioned(self, name: str) -> bool:
        """Whether the newest version of ``name`` holds no unpartitioned data files."""
        path = self.location(name)
        return path is not None and not any(c.startswith("part-") for c in list_children(self.spark, path))

    def replace_partitions(self, name: str, rows: DataFrame, partition_col: str) -> None:
        """Replace, in the newest version of ``name``, the partitions that ``rows`` covers.

        ``rows`` must hold every row of each partition it touches; other
        partitions are neither read nor written. The rows are staged first,
        so no partition is read while it is overwritten. A failed replace
        leaves some partitions old and some new; re-running the same update
        converges, because the updates applied here are idempotent.
        """
        staged = self.stage(f"{name}-parts", rows)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(self.location(name)))

    def write_by_month(self, name: str, rows: DataFrame, date_col: str = "rate_date") -> DataFrame:
        """Write ``rows`` as the next version of ``name``, partitioned by the month of ``date_col``."""
        keys = [c for c in schemas.KEYS.get(name, [date_col]) if c != date_col]
        return self.write(name, rows.withColumn(MONTH, month_of(date_col)), partition_by=[MONTH], sort_within=[date_col, *keys])

    def lay_out_by_month(self, name: str, date_col: str = "rate_date") -> None:
        """Write ``name`` once partitioned by the month of ``date_col``, unless it already is."""
        if not self.is_partitioned(name):
            self.write_by_month(name, self.read_newest(name), date_col)
        if name == STAGING:
            self.apply_waiting()

    def read_months(self, name: str, months: list[int]) -> DataFrame:
        """The rows of the given months of a month-partitioned table (partition pruned)."""
        return self.read_partitioned(name, MONTH).where(F.col(MONTH).isin(months)).drop(MONTH)

    def touched_months(self, source: DataFrame, date_col: str = "rate_date") -> list[int]:
        """Months of ``source``'s dates: one entry per calendar month, a bounded list."""
        return sorted(r[0] for r in source.select(month_of(date_col)).distinct().collect() if r[0] is not None)

    def upsert_months(self, name: str, source: DataFrame,
                      upsert: Callable[[DataFrame, DataFrame], DataFrame],
                      date_col: str = "rate_date") -> list[int]:
        """Apply ``upsert(current, source)`` to the months ``source`` touches, and replace those only.

        A key that includes the date lives in the month of its date, so the
        months of the source rows are all that can change; untouched months
        are neither read nor rewritten, and a run costs the size of its
        months, not of the table. Returns the months replaced.
        """
        self.lay_out_by_month(name, date_col)
        months = self.touched_months(source, date_col)
        if months:
            updated = upsert(self.read_months(name, months), source)
            self.replace_partitions(name, updated.withColumn(MONTH, month_of(date_col)), MONTH)
        return months

    def waiting_batches(self) -> list[int]:
        """The numbers of the batches of changes that staging still has to take in."""
        path = self.location(WAITING)
        return [int(c.removeprefix("batch=")) for c in list_children(self.spark, path) if c.startswith("batch=")] if path else []

    def waiting_changes(self) -> DataFrame:
        path = self.location(WAITING)
        return self.spark.read.schema(schemas.STAGING_CHANGES).option("basePath", path).parquet(path)

    def change_staging(self, latest: DataFrame) -> None:
        """Apply the newest images of a batch to staging, which is laid out by month.

        They are stored beside it until they take more room than staging itself, so that
        all batches together write in proportion to their changes, however small each is.
        """
        if self.location(WAITING) is None:
            self.write_none_waiting()
        number = max(self.waiting_batches(), default=0) + 1
        columns = [f.name for f in schemas.STAGING_CHANGES.fields if f.name != "batch"]
        latest.select(*columns).write.parquet(f"{self.location(WAITING)}/batch={number}")
        if folder_bytes(self.spark, self.location(WAITING)) > folder_bytes(self.spark, self.location(STAGING)):
            self.apply_waiting()

    def apply_waiting(self) -> None:
        """Write the waiting changes into the months of staging that they touch. A repeated call after a failure changes nothing more."""
        if not self.waiting_batches():
            return
        changes = self.waiting_changes()
        months = self.touched_months(changes)
        if months:
            updated = cdc.apply_in_order(self.read_months(STAGING, months), changes)
            self.replace_partitions(STAGING, updated.withColumn(MONTH, month_of("rate_date")), MONTH)
        self.write_none_waiting()

    def write_none_waiting(self) -> None:
        self.write_version(WAITING, self.spark.createDataFrame([], schemas.STAGING_CHANGES), partition_by=["batch"])

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise an intermediate result under the warehouse and read it back.

        Cuts lineage, and fixes a result computed from a table before that
        table is written to.
        """
        path = f"{self.root}/_stage/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(path)
        self.staged.append(path)
        return self.spark.read.parquet(path)

    def drop_stages(self) -> None:
        """Remove the intermediate results this warehouse object staged, once nothing reads them."""
        while self.staged:
            remove_own_folder(self.spark, self.staged.pop())

    def append(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Add ``rows`` to table ``name`` without rewriting what is stored."""
        path = self.location(name)
        if path is None:
            return self.write(name, self.read(name).unionByName(conform(rows, name)),
                              partition_by=partition_by)
        writer = conform(rows, name).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.read(name)
