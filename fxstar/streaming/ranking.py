"""Monthly averages and ranks kept current while rate changes stream in.

Two tables hold the state: the latest change of every rate key, by month, and each
currency's count and sum per month. A micro-batch replaces the months it touches in
the first, and then writes their counts and sums anew from it. Both steps give the
same when repeated, so a batch that is delivered again after a stop in between, or
records that come twice or late, leave the sums equal to a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar import schemas
from fxstar.functions.calendar import month_start
from fxstar.functions.exact import ratio_round
from fxstar.operators import cdc, marts
from fxstar.operators.upsert import keyed_upsert
from fxstar.plans.warehouse import MONTH, Warehouse, month_of
from fxstar.sources.changes import change_candidates
from fxstar.streaming.jobs import RATE_KEY, as_stream, run_until_caught_up


def newest(values: DataFrame, offered: DataFrame) -> DataFrame:
    """``values`` with the rows of ``offered`` (one per key) that come later in the log."""
    # Null positions come first, as they do when the latest change is picked.
    later = F.struct(*[F.col(f"s_{c}") for c in cdc.LSN_ORDER]) > F.struct(*[F.col(f"t_{c}") for c in cdc.LSN_ORDER])
    columns = {c: c for c in values.columns if c not in RATE_KEY}
    return keyed_upsert(values, offered, RATE_KEY, update=columns, insert=columns, condition=later)


def monthly_sums(values: DataFrame) -> DataFrame:
    """Count and exact sum of each currency's values per month; missing values do not count, and may leave a count of 0."""
    return (values.groupBy(month_start(F.col("rate_date")).alias("month_start"), "char_code")
            .agg(F.count("value").alias("n_rates"), F.sum("value").cast("decimal(38,4)").alias("sum_value")))


def ranking_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Bring the state up to date with one micro-batch of change records."""
    latest = wh.stage("ranking_latest", cdc.latest_images(change_candidates(batch), extra=("kafka_ts", "kafka_partition", "kafka_offset"))
                      .select(*[f.name for f in schemas.LATEST_VALUES.fields]))
    months = wh.upsert_months("latest_values", latest, newest)
    if months:
        sums = monthly_sums(wh.read_months("latest_values", months))
        wh.lay_out_by_month("monthly_sums", "month_start")
        wh.replace_partitions("monthly_sums", sums.withColumn(MONTH, month_of("month_start")), MONTH)
    wh.drop_stages()


def live_monthly_ranking(spark: SparkSession, source: str | DataFrame, wh: Warehouse, checkpoint: str,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep the monthly sums current from the change topic; return them with their averages and ranks.

    By default the job stops when it has caught up. With a trigger such as
    ``{"processingTime": "1 minute"}`` it runs until stopped, and ``ranking`` reads the state meanwhile.
    """
    stream = as_stream(spark, source, schemas.RATE_CHANGES, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, _: ranking_batch(wh, batch), checkpoint, trigger)
    return ranking(wh)


def ranking(wh: Warehouse) -> DataFrame:
    """The stored monthly sums with their averages and dense ranks, the highest average first."""
    sums = wh.read("monthly_sums").where("n_rates > 0")
    ranks = marts.monthly_dense_rank(sums.withColumn("avg_rate", ratio_round(F.col("sum_value"), F.col("n_rates"), 4).cast("decimal(18,4)")))
    return sums.join(ranks, ["month_start", "char_code"]).select(
        "month_start", "char_code", "n_rates", "sum_value", "avg_rate", "rank_in_month")
