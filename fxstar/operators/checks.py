"""Integrity reports that stand in for database key constraints on Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Primary and unique keys checked per table.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "rate_docs": [["doc_id"]],
    "raw_rates": [["rate_date", "char_code"]],
    "stg_rates": [["rate_date", "char_code"]],
    "ods_rates": [["rate_date", "char_code"]],
    "dim_currency": [["currency_key"], ["char_code"]],
    "dim_date": [["date_key"], ["full_date"]],
    "fact_rate": [["rate_date_key", "currency_key"]],
    "rate_alerts": [["alert_id"], ["rate_date", "char_code"]],
    "top_rates": [["month_start", "char_code"]],
}


def _as_text(df: DataFrame, c: str):
    if isinstance(df.schema[c].dataType, DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values of ``df`` that occur in two or more rows (partial aggregation)."""
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    value = F.concat_ws("|", *[F.coalesce(_as_text(df, c), F.lit("")) for c in key])
    return grouped.select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                          value.alias("key_value"), F.col("n").cast("long").alias("n"))


def unique_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every primary or unique key value occurring more than once, across tables."""
    reports = [duplicate_keys(df, name, key)
               for name, df in tables.items() for key in UNIQUE_KEYS.get(name, [])]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
