"""Writing each account's clean ledger as headed CSV statement files.

The seven statement columns are written in fixed order: ``transaction_id``,
``date`` (``yyyy-MM-dd``), ``category``, ``vendor``, ``amount`` and
``budget_allocated`` (exactly two decimals, a leading minus when negative)
and ``payment_method``. A field holding a comma, double quote, carriage
return or line feed is quoted with inner quotes doubled; NULL is an empty
field; other text is written exactly as stored, spaces included. Reading a
file back under its header gives the seven columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import CSV_COLUMNS

HEADER = ",".join(CSV_COLUMNS)


def csv_field(c: Column) -> Column:
    """One CSV field: quoted when needed, empty for NULL."""
    text = c.cast("string")
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def csv_lines(ledger: DataFrame) -> DataFrame:
    """``account_id``, ``transaction_id`` and ``line``, the row's CSV text."""
    fields = [
        csv_field(F.col("transaction_id")),
        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("")),
        csv_field(F.col("category")),
        csv_field(F.col("vendor")),
        csv_field(F.col("amount").cast("decimal(18,2)")),
        csv_field(F.col("payment_method")),
        csv_field(F.col("budget_allocated").cast("decimal(18,2)")),
    ]
    return ledger.select("account_id", "transaction_id", F.concat_ws(",", *fields).alias("line"))


def write_account_csv(ledger: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write one headed CSV folder per account (``account_id=<id>``) under ``path``.

    Rows are range-partitioned on (account, date, id) and sorted inside each
    task, so a large account spreads over several files whose names follow
    the row order, each with its own header; no account is forced into one
    task. Without ``partitions`` Spark sizes the ranges by their bytes.
    ``path`` must not exist yet.
    """
    cols = ["account_id", *CSV_COLUMNS]
    order = ["account_id", "date", "transaction_id"]
    ranges = [partitions, *order] if partitions else order
    ordered = ledger.select(*cols).repartitionByRange(*ranges).sortWithinPartitions(*order)
    (
        ordered.write.mode("errorifexists")
        .partitionBy("account_id")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return path


# Types of the statement columns when a written CSV folder is read back.
CSV_SCHEMA = (
    "transaction_id string, date date, category string, vendor string, amount decimal(18,2), "
    "payment_method string, budget_allocated decimal(18,2), account_id bigint"
)


def read_ledger_csv(spark, path: str) -> DataFrame:
    """Read CSV folders written by ``write_account_csv`` with declared types.

    ``account_id`` comes from the folder names. An empty field reads as
    NULL. Quoted fields may hold line breaks, so each file is parsed whole by
    one task; a file holds at most one range of the writer.
    """
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
        .select("account_id", *CSV_COLUMNS)
    )
