"""fxstar: a Spark-native warehouse for daily keyed currency-rate series.

The library turns landed XML feed fetches into typed rate rows, captures and
applies row changes in batch or with Structured Streaming, maintains a star
schema through repeatable keyed upserts, and computes monthly top-k rankings
and rate-jump alerts in exact decimal arithmetic.

Layout:

* ``fxstar.functions``  column expressions (codec, coercion, exact decimals, calendar)
* ``fxstar.sources``    landed feed fetches, the live feed source, and the change topic
* ``fxstar.operators``  DataFrame-to-DataFrame operators: upserts, keys, star schema, marts and
                        alerts, change capture and apply, integrity checks, consistency reports,
                        size-checked broadcasts
* ``fxstar.plans``      the jobs, the Parquet warehouse they write, every job and operator as a
                        query over a folder of tables, and plain-SQL statements of the exact ones
* ``fxstar.streaming``  Structured Streaming jobs for the change topic and the feed
"""

__all__ = ["schemas", "session", "storage"]
