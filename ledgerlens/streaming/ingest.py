"""Streaming ingest of ledger rows and statement lines.

Both jobs write through Spark's file sink, which records every committed
micro-batch in the table's ``_spark_metadata`` log: a batch replayed after a
failure replaces nothing and adds nothing twice, and readers that open the
table folder see only committed files. Rows are stored partitioned by
``status``: ``clean`` rows form the ledger, ``quarantine`` rows keep the
reason they were set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.ledger import LEDGER_COLUMNS, invalid_reason
from ledgerlens.sources.statements import STATEMENT_COLUMNS, parse_lines
from ledgerlens.streaming.arrivals import first_arrivals, start

# Nearly every row has its own value in these columns, so a dictionary would be built and then given up.
_WITHOUT_DICTIONARY = {f"parquet.enable.dictionary#{c}": "false" for c in ("transaction_id", "loaded_at")}


def _status(reason: str) -> F.Column:
    return F.when(F.col(reason).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))


def ingest_ledger_stream(
    arrivals: DataFrame, table: str, checkpoint: str, available_now: bool = True, delay: str = "30 days"
) -> StreamingQuery:
    """Append each arriving transaction once to the ledger table at ``table``.

    Repeat deliveries of a ``transaction_id`` are dropped (see
    ``first_arrivals``); invalid rows go to the quarantine partition with
    their reason. Rows dated long before they arrived are kept.
    """
    rows = first_arrivals(arrivals, delay=delay).withColumn("reason", invalid_reason())
    out = rows.select(*LEDGER_COLUMNS, "reason", _status("reason").alias("status"))
    writer = out.writeStream.format("parquet").options(**_WITHOUT_DICTIONARY).outputMode("append").partitionBy("status").option("path", table)
    return start(arrivals.sparkSession, writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The clean ledger written by ``ingest_ledger_stream``."""
    return spark.read.parquet(table).filter(F.col("status") == "clean").select(*LEDGER_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The rows ``ingest_ledger_stream`` set aside, with their reason."""
    return spark.read.parquet(table).filter(F.col("status") == "quarantine").select(*LEDGER_COLUMNS, "reason")


def ingest_statement_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving statement lines and append them to the table at ``table``.

    Parsing is per line and needs no state; the source's checkpoint records
    which landing files were taken, so a restart reads only new files.
    """
    parsed = parse_lines(lines)
    out = parsed.select(*STATEMENT_COLUMNS, "line", "reason", _status("reason").alias("status"))
    writer = out.writeStream.format("parquet").outputMode("append").partitionBy("status").option("path", table)
    return start(lines.sparkSession, writer, checkpoint, available_now)


def read_statement_stream(spark: SparkSession, table: str) -> DataFrame:
    """The typed statement rows written by ``ingest_statement_stream``."""
    return spark.read.parquet(table).filter(F.col("status") == "clean").select(*STATEMENT_COLUMNS)


def read_statement_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The statement lines that failed to parse, with their raw text and reason."""
    return spark.read.parquet(table).filter(F.col("status") == "quarantine").select(
        "file_id", "line_no", "account_id", "line", "reason"
    )
