"""Streaming daily totals: a table kept current, and days closed by a watermark.

``daily_totals_stream`` keeps ``(account_id, date) -> total, txns`` in the
aggregation state and, after each micro-batch, stores only the days whose
totals changed (update mode). The stored batches form a change log; the
current table is the newest row per day. Late rows, however late, update
their day.

``finalized_daily_totals_stream`` closes days in event time instead. A row
is on time when it arrives less than ``lateness_days`` after the start of its
day; later rows are set aside in their own table. On-time rows feed a
watermarked aggregation whose watermark trails the newest day seen by the
same allowance, and each day is written once, when the watermark passes it.
Because every valid row's day starts no later than its arrival and rows
arrive in order, no on-time row is ever behind the watermark, and the split
between on-time and set-aside rows does not depend on how the stream is cut
into micro-batches. Days the watermark has not yet passed are not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.ledger import is_valid
from ledgerlens.streaming.arrivals import ARRIVED, first_arrivals, start, with_arrival
from ledgerlens.streaming.sinks import read_batches, write_batch_once

DAILY_SCHEMA = "account_id bigint, date date, total decimal(28,2), txns bigint"


def daily_totals_stream(arrivals: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the spend and transaction count per account and day at ``table``."""
    valid = first_arrivals(arrivals).filter(is_valid())
    daily = valid.groupBy("account_id", "date").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("txns")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table, batch_id)

    writer = daily.writeStream.outputMode("update").foreachBatch(store)
    return start(arrivals.sparkSession, writer, checkpoint, available_now)


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current daily totals: the newest stored row of each day."""
    log = read_batches(spark, table, DAILY_SCHEMA)
    latest = log.groupBy("account_id", "date").agg(F.max_by(F.struct("total", "txns"), "batch").alias("r"))
    return latest.select("account_id", "date", "r.total", "r.txns")


def _event_time() -> F.Column:
    return F.col("date").cast("timestamp")


def finalized_daily_totals_stream(
    arrivals: DataFrame,
    table: str,
    late_table: str,
    checkpoint: str,
    lateness_days: int = 2,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Write each closed day's totals to ``table`` and too-late rows to ``late_table``.

    Returns the two queries (closed days, set-aside rows); they share the
    source but keep their own checkpoints under ``checkpoint``.
    """
    valid = with_arrival(arrivals).filter(is_valid()).withColumn("event_time", _event_time())
    too_late = F.col(ARRIVED) >= F.col("event_time") + F.make_interval(days=F.lit(lateness_days))
    on_time = (
        valid.filter(~too_late)
        .withWatermark("event_time", f"{lateness_days} days")
        .dropDuplicatesWithinWatermark(["transaction_id"])
    )
    closed = on_time.groupBy("account_id", "event_time").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("txns")
    ).select("account_id", F.to_date("event_time").alias("date"), "total", "txns")
    days = start(
        arrivals.sparkSession,
        closed.writeStream.format("parquet").outputMode("append").option("path", table),
        f"{checkpoint}/days",
        available_now,
        idle_batches=True,
    )
    late_rows = (
        valid.filter(too_late)
        .drop(ARRIVED, "event_time")
        .transform(first_arrivals)
        .select("transaction_id", "account_id", "date", "amount", "loaded_at")
    )
    late = start(
        arrivals.sparkSession,
        late_rows.writeStream.format("parquet").outputMode("append").option("path", late_table),
        f"{checkpoint}/late",
        available_now,
    )
    return [days, late]


def read_finalized_daily_totals(spark: SparkSession, table: str, late_table: str) -> DataFrame:
    """Closed days with their totals beside what was set aside for them.

    Columns: ``account_id, date, total, txns`` (on-time rows; 0 for a day
    that only had late rows) and ``late_txns, late_total``.
    """
    days = spark.read.parquet(table)
    late = spark.read.parquet(late_table).groupBy("account_id", "date").agg(
        F.count(F.lit(1)).alias("late_txns"), F.sum("amount").alias("late_total")
    )
    j = days.join(late, ["account_id", "date"], "full")
    zero = F.lit(0).cast("decimal(28,2)")
    return j.select(
        "account_id",
        "date",
        F.coalesce("total", zero).alias("total"),
        F.coalesce("txns", F.lit(0).cast("bigint")).alias("txns"),
        F.coalesce("late_txns", F.lit(0).cast("bigint")).alias("late_txns"),
        F.coalesce("late_total", zero).alias("late_total"),
    )
