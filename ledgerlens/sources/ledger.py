"""Reading and validating delivered ledgers.

A delivered ledger may hold copies of a transaction (identical rows under the
same ``transaction_id``), rows without an amount or date, and impossible dates.
``clean_ledger`` turns it into the ledger every report works on: valid rows,
one per transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a stored ledger, in table order.
LEDGER_COLUMNS = [
    "transaction_id",
    "account_id",
    "date",
    "category",
    "vendor",
    "amount",
    "payment_method",
    "budget_allocated",
    "loaded_at",
]

# The seven columns of the exported statement CSV, in file order.
CSV_COLUMNS = ["transaction_id", "date", "category", "vendor", "amount", "payment_method", "budget_allocated"]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("budget_allocated", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Dates before this day are treated as data-entry errors.
EARLIEST_DATE = "2000-01-01"

# The categories whose spend is fixed by agreement (rent, utilities, subscriptions) rather than by behaviour.
FIXED_COSTS = ("Rent", "Utilities", "Subscriptions")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def invalid_reason() -> Column:
    """Why a ledger row is unusable, or NULL when it is valid.

    The first reason that applies wins: a missing amount, a missing date, or
    a date before ``EARLIEST_DATE`` or after the day the row was loaded.
    """
    d = F.col("date")
    return (
        F.when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(d.isNull(), F.lit("null_date"))
        .when((d < F.lit(EARLIEST_DATE).cast("date")) | (d > F.to_date(F.col("loaded_at"))), F.lit("bad_date"))
    )


def is_valid() -> Column:
    """True for rows with an amount and a plausible date."""
    d = F.col("date")
    return (
        F.col("amount").isNotNull()
        & d.isNotNull()
        & (d >= F.lit(EARLIEST_DATE).cast("date"))
        & (d <= F.to_date(F.col("loaded_at")))
    )


def clean_ledger(txns: DataFrame) -> DataFrame:
    """Valid rows, one per ``transaction_id``.

    Copies of a transaction are identical rows, so which copy survives does
    not matter. The validity filter runs first so it is pushed into the scan;
    the de-duplication shuffles on ``transaction_id``, which spreads evenly
    even when one account holds a large share of the rows. Rows are dealt out
    first: copies are few, and looking for them in each input file would sort
    all of it in memory.
    """
    return txns.filter(is_valid()).repartition("transaction_id").dropDuplicates(["transaction_id"]).select(*LEDGER_COLUMNS)


def load_clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The clean ledger of the ``spend_txns`` table under ``root``."""
    return clean_ledger(read_table(spark, root, "spend_txns"))


# DuckDB form of ``clean_ledger`` over a ``spend_txns`` view; the DuckDB
# statements of the other answers select from it as ``v``.
CLEAN_LEDGER_SQL = """
SELECT DISTINCT ON (transaction_id) *
FROM spend_txns
WHERE amount IS NOT NULL AND date IS NOT NULL
  AND date >= DATE '2000-01-01' AND date <= CAST(loaded_at AS DATE)
"""


def with_clean_ledger(sql: str) -> str:
    """Prefix a query over ``v`` with the clean-ledger definition."""
    return f"WITH v AS ({CLEAN_LEDGER_SQL})\n{sql}"
