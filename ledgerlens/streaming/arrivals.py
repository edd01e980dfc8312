"""Reading a landing folder as an arrival-ordered stream.

Ledger rows are delivered as Parquet files in a landing folder. The file
source takes files in modification order, which is arrival order for a
landing zone; ``max_files`` bounds each micro-batch, so a large backlog is
worked off in steps of known size instead of one huge batch.

A delivered row may repeat earlier rows with the same ``transaction_id``.
``first_arrivals`` keeps the first copy and remembers its id for a time that
counts from when the row was worked off, not from when it arrived. No row is
late by that clock, so a backlog may be worked off in any order and in any
number of micro-batches without losing rows, and the state still holds only the
ids of the last ``delay``.

What a stream remembers is kept in RocksDB on the executors' disks, so it may
outgrow their memory. A checkpoint begun with another store keeps that one.
Every micro-batch looks through all remembered ids for old ones, so these
streams run none without new rows: old ids wait for the next delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# Column holding the arrival time as a zoned timestamp, which watermarks require.
ARRIVED = "arrived"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One bound for all stores of an executor, not one for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting keys would look up each one again.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Micro-batches without rows, which Spark runs after others to let go of old state and write what a watermark closes.
_IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
# Column holding the start time of the micro-batch that a row is worked off in.
_WORKED_OFF = "worked_off"


def read_landing(spark: SparkSession, landing: str, schema: StructType, max_files: int | None = 1) -> DataFrame:
    """The Parquet files of ``landing`` as a stream, ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def with_arrival(stream: DataFrame, time_col: str = "loaded_at") -> DataFrame:
    """Add ``arrived``, the arrival time as a ``timestamp`` for watermarking."""
    return stream.withColumn(ARRIVED, F.col(time_col).cast("timestamp"))


def first_arrivals(stream: DataFrame, key: str = "transaction_id", delay: str = "30 days") -> DataFrame:
    """One row per ``key``: copies worked off within ``delay`` after the first are dropped.

    The clock is the start time of the micro-batch, which a replayed batch
    keeps.
    """
    stamped = stream.withColumn(_WORKED_OFF, F.current_timestamp())
    return stamped.withWatermark(_WORKED_OFF, delay).dropDuplicatesWithinWatermark([key]).drop(_WORKED_OFF)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    available_now: bool = True,
    every: str = "1 minute",
    idle_batches: bool = False,
) -> StreamingQuery:
    """Start ``writer``, whose stream was read in ``spark``, with its checkpoint.

    ``available_now`` works off everything that has landed and stops, which
    suits scheduled runs; otherwise the query keeps running, one micro-batch
    every ``every``. Streams that write what a watermark closes need
    ``idle_batches``, so that it is written before more rows arrive.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    conf = spark.conf
    settings = STATE_STORE | {_IDLE_BATCHES: str(idle_batches).lower()}
    before = {name: conf.get(name, None) for name in settings}
    try:
        # A query takes its settings over when it starts; the session gets its own back.
        for name, value in settings.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
