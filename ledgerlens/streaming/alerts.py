"""Streaming alerts: budget overruns and unusual transactions.

Both jobs compare each arriving row with everything that came before it in its
cell (an account's category, for budgets also a month). They take two steps,
so that a cell of any size is spread over many tasks:

1. Each micro-batch is summed per cell and day of arrival. Running sums over
   these few rows, on top of what earlier micro-batches left, say where each
   cell stood when each day began.
2. Rows are put in arrival order (``loaded_at``, then ``transaction_id``) only
   within one cell and day. The budget job does so only for days in which the
   cell can first have crossed its budget.

What a micro-batch leaves behind, one row per cell that it touched, is stored
under ``cells`` beside the ``alerts`` (see ``sinks``). A replayed micro-batch
starts from the same stored cells and stores nothing twice. Micro-batches
must follow arrival order, as the landing files do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.dates import month_start
from ledgerlens.functions.money import as_money
from ledgerlens.sources.ledger import FIXED_COSTS, is_valid
from ledgerlens.streaming.arrivals import first_arrivals, start
from ledgerlens.streaming.sinks import read_batches, read_newest, write_batch_once, writes_all

BUDGET_CELL = ("account_id", "category", "month")
BUDGET_CELL_SCHEMA = (
    "account_id bigint, category string, month date, spent decimal(28,2), budget decimal(18,2), alerted boolean"
)
BUDGET_ALERT_SCHEMA = (
    "account_id bigint, category string, month date, transaction_id string, "
    "alerted_at timestamp_ntz, spent decimal(28,2), budget decimal(18,2)"
)
SCORE_CELL = ("account_id", "category")
SCORE_CELL_SCHEMA = (
    "account_id bigint, category string, n bigint, mean double, m2 double, lo decimal(18,2), hi decimal(18,2)"
)
TXN_ALERT_SCHEMA = (
    "transaction_id string, account_id bigint, category string, amount decimal(18,2), "
    "prior_n bigint, prior_mean double, z double, loaded_at timestamp_ntz"
)
MIN_PRIOR = 5

_ARRIVAL = ("loaded_at", "transaction_id")


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.to_date("loaded_at"))


def _earlier_days(cell: Sequence[str]) -> Window:
    """Rows of a cell before the current day; what earlier batches left has no day and comes first."""
    return Window.partitionBy(*cell).orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)


def _so_far(cell: Sequence[str]) -> Window:
    """Rows of a cell and day up to the current one, in arrival order."""
    return Window.partitionBy(*cell, "day").orderBy(*_ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)


@contextmanager
def _held(days: DataFrame, cell: Sequence[str]) -> Iterator[DataFrame]:
    """``days`` worked out, dealt by cell and sorted once, for all that is read from them within the block."""
    held = days.repartition(*cell).sortWithinPartitions(*cell, F.asc_nulls_first("day")).persist()
    try:
        yield held
    finally:
        held.unpersist()


def budget_days(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Spend and budgets per cell and day of arrival, below what ``cells`` hold from earlier batches.

    ``gain`` is the sum of positive amounts, the most that spend can rise
    within the day; ``low`` is the smallest budget seen in it.
    """
    days = _with_day(rows).groupBy(*BUDGET_CELL, "day").agg(
        F.sum("amount").alias("spent"),
        F.sum(F.greatest("amount", F.lit(0))).alias("gain"),
        F.max("budget_allocated").alias("budget"),
        F.min("budget_allocated").alias("low"),
        F.lit(False).alias("alerted"),
    )
    return days.unionByName(cells, allowMissingColumns=True)


def new_budget_alerts(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The first row of each cell not yet alerted at which spend exceeds the largest budget so far."""
    whole, earlier = Window.partitionBy(*BUDGET_CELL), _earlier_days(BUDGET_CELL)
    stood = days.withColumns(
        {
            "spent_before": F.coalesce(F.sum("spent").over(earlier), F.lit(0)),
            "budget_before": F.max("budget").over(earlier),
            "done": F.max("alerted").over(whole),
        }
    )
    # A day that ends over budget holds the crossing, or comes after it.
    ends_over = F.col("spent_before") + F.col("spent") > F.greatest("budget_before", "budget")
    may_cross = F.col("spent_before") + F.col("gain") > F.coalesce("budget_before", "low")
    first_over = F.min(F.when(ends_over & F.col("day").isNotNull(), F.col("day"))).over(whole)
    searched = (
        stood.withColumn("first_over", first_over)
        .filter(~F.col("done") & may_cross & (F.col("first_over").isNull() | (F.col("day") <= F.col("first_over"))))
        .select(*BUDGET_CELL, "day", "spent_before", "budget_before")
    )
    so_far = _so_far(BUDGET_CELL)
    over = (
        _with_day(rows)
        .join(searched, [*BUDGET_CELL, "day"])
        .withColumns(
            {
                "spent": as_money(F.col("spent_before") + F.sum("amount").over(so_far)),
                "budget": F.greatest("budget_before", F.max("budget_allocated").over(so_far)),
            }
        )
        .filter(F.col("spent") > F.col("budget"))
    )
    alert = F.struct("transaction_id", F.col("loaded_at").alias("alerted_at"), "spent", "budget")
    return over.groupBy(*BUDGET_CELL).agg(F.min_by(alert, F.struct(*_ARRIVAL)).alias("a")).select(*BUDGET_CELL, "a.*")


def budget_cells(days: DataFrame, alerts: DataFrame, all_cells: bool) -> DataFrame:
    """Where each cell stands after the batch; only cells that it touched, unless ``all_cells``."""
    after = days.groupBy(*BUDGET_CELL).agg(
        as_money(F.sum("spent")).alias("spent"),
        F.max("budget").alias("budget"),
        F.max("alerted").alias("before"),
        F.max("day").alias("day"),
    )
    touched = after if all_cells else after.filter(F.col("day").isNotNull())
    told = alerts.select(*BUDGET_CELL, F.lit(True).alias("now"))
    alerted = F.coalesce("now", "before").alias("alerted")
    return touched.join(told, [*BUDGET_CELL], "left").select(*BUDGET_CELL, "spent", "budget", alerted)


def store_budget_alerts(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store the alerts of one micro-batch of valid rows, and where it leaves the cells."""
    spark = batch.sparkSession
    cells = read_newest(spark, f"{table}/cells", BUDGET_CELL_SCHEMA, BUDGET_CELL, batch_id)
    with _held(budget_days(batch, cells), BUDGET_CELL) as days:
        write_batch_once(new_budget_alerts(batch, days), f"{table}/alerts", batch_id)
        told = read_batches(spark, f"{table}/alerts", BUDGET_ALERT_SCHEMA, batch_id, batch_id + 1)
        write_batch_once(budget_cells(days, told, writes_all(batch_id)), f"{table}/cells", batch_id)


def _stream(rows: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    def kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Spark also runs micro-batches without rows, to clear old ids; they change no cell.
            if writes_all(batch_id) or not batch.isEmpty():
                store(batch, batch_id)
        finally:
            batch.unpersist()

    return start(rows.sparkSession, rows.writeStream.outputMode("append").foreachBatch(kept), checkpoint, available_now)


def budget_alert_stream(arrivals: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store one alert per account, category and month whose spend first exceeds its budget."""
    rows = (
        first_arrivals(arrivals)
        .filter(is_valid() & F.col("category").isNotNull())
        .withColumn("month", month_start("date"))
        .select(*BUDGET_CELL, *_ARRIVAL, "amount", "budget_allocated")
    )

    return _stream(rows, lambda batch, number: store_budget_alerts(batch, table, number), checkpoint, available_now)


def read_budget_alerts(spark: SparkSession, table: str) -> DataFrame:
    """``account_id, category, month, transaction_id, alerted_at, spent, budget``."""
    return read_batches(spark, f"{table}/alerts", BUDGET_ALERT_SCHEMA).drop("batch")


def score_days(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Count, range and sums of amounts per cell and day of arrival, below those of earlier batches.

    ``s1`` and ``s2`` are the sums of distances from the cell's mean
    ``center`` and of their squares, which stay exact where amounts are large
    and close together.
    """
    x = F.col("amount").cast("double")
    days = _with_day(rows).groupBy(*SCORE_CELL, "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("m2"),
        F.min("amount").alias("lo"),
        F.max("amount").alias("hi"),
    )
    whole = Window.partitionBy(*SCORE_CELL)
    off = F.col("mean") - F.col("center")
    return (
        days.unionByName(cells, allowMissingColumns=True)
        .withColumn("center", F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole))
        .withColumns({"s1": F.col("n") * off, "s2": F.col("m2") + F.col("n") * off * off})
    )


def new_transaction_alerts(rows: DataFrame, days: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Rows more than ``threshold`` sample deviations above the mean of their cell's earlier rows.

    Rows with fewer than ``MIN_PRIOR`` earlier ones, or whose earlier amounts
    are all equal, have no score.
    """
    earlier = _earlier_days(SCORE_CELL)
    stood = days.select(
        *SCORE_CELL,
        "day",
        "center",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "s1", "s2")],
        F.min("lo").over(earlier).alias("lo_before"),
        F.max("hi").over(earlier).alias("hi_before"),
    ).filter(F.col("day").isNotNull())
    prior = _so_far(SCORE_CELL).rowsBetween(Window.unboundedPreceding, -1)
    off = F.col("amount").cast("double") - F.col("center")
    n, s1, s2 = F.col("prior_n"), F.col("s1"), F.col("s2")
    deviation = F.sqrt(F.greatest(s2 - s1 * s1 / n, F.lit(0.0)) / (n - 1))
    scored = (
        _with_day(rows)
        .join(stood, [*SCORE_CELL, "day"])
        .withColumns(
            {
                "prior_n": F.col("n_before") + F.count(F.lit(1)).over(prior),
                "s1": F.col("s1_before") + F.coalesce(F.sum(off).over(prior), F.lit(0.0)),
                "s2": F.col("s2_before") + F.coalesce(F.sum(off * off).over(prior), F.lit(0.0)),
                "lo": F.least("lo_before", F.min("amount").over(prior)),
                "hi": F.greatest("hi_before", F.max("amount").over(prior)),
            }
        )
        .filter((n >= MIN_PRIOR) & (F.col("lo") < F.col("hi")))
        .withColumn("prior_mean", F.col("center") + s1 / n)
        .withColumn("z", F.try_divide(F.col("amount").cast("double") - F.col("prior_mean"), deviation))
    )
    return scored.filter(F.col("z") > threshold).select(
        "transaction_id", *SCORE_CELL, "amount", "prior_n", "prior_mean", "z", "loaded_at"
    )


def score_cells(days: DataFrame, all_cells: bool) -> DataFrame:
    """Each cell's figures after the batch; only cells that it touched, unless ``all_cells``."""
    n, s1 = F.sum("n"), F.sum("s1")
    after = days.groupBy(*SCORE_CELL).agg(
        n.alias("n"),
        (F.max("center") + s1 / n).alias("mean"),
        F.greatest(F.sum("s2") - s1 * s1 / n, F.lit(0.0)).alias("m2"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.max("day").alias("day"),
    )
    return (after if all_cells else after.filter(F.col("day").isNotNull())).drop("day")


def transaction_alert_stream(
    arrivals: DataFrame,
    table: str,
    checkpoint: str,
    threshold: float = 2.5,
    fixed: Sequence[str] = FIXED_COSTS,
    available_now: bool = True,
) -> StreamingQuery:
    """Store the variable-cost transactions that score above ``threshold``."""
    rows = (
        first_arrivals(arrivals)
        .filter(is_valid() & F.col("category").isNotNull() & ~F.col("category").isin(*fixed))
        .select(*SCORE_CELL, *_ARRIVAL, "amount")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        cells = read_newest(batch.sparkSession, f"{table}/cells", SCORE_CELL_SCHEMA, SCORE_CELL, batch_id)
        with _held(score_days(batch, cells), SCORE_CELL) as days:
            write_batch_once(new_transaction_alerts(batch, days, threshold), f"{table}/alerts", batch_id)
            write_batch_once(score_cells(days, writes_all(batch_id)), f"{table}/cells", batch_id)

    return _stream(rows, store, checkpoint, available_now)


def read_transaction_alerts(spark: SparkSession, table: str) -> DataFrame:
    """``transaction_id, account_id, category, amount, prior_n, prior_mean, z, loaded_at``."""
    return read_batches(spark, f"{table}/alerts", TXN_ALERT_SCHEMA).drop("batch")
